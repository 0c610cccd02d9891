from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import simhash_duplicates as simhash
from orderlake.llm.graph import connected_components


def _components(nodes, links):
    root = {node: node for node in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 299), (299, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _components({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != 200}


def test_masks_cover_every_set_of_positions():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for positions in combinations(range(simhash.BITS), radius):
            assert any(not any(m >> i & 1 for i in positions) for m in masks)


@pytest.mark.parametrize("bucket", [2000, 3])
def test_links_join_exactly_the_fingerprints_within_the_radius(spark, monkeypatch, bucket):
    # A small bucket size sends nearly all buckets through the midpoint join.
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket)
    draw = random.Random(1)
    bits = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(140):
        near = draw.choice(bits)
        for i in draw.sample(range(64), draw.randint(1, 6)):
            near ^= 1 << i
        bits.append(near)
    bits = list(dict.fromkeys(bits))
    nodes = spark.createDataFrame([(i, simhash._signed(b)) for i, b in enumerate(bits)], "node long, bits long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(nodes, 4).collect()]
    near = [(i, j) for i, j in combinations(range(len(bits)), 2) if (bits[i] ^ bits[j]).bit_count() <= 4]
    assert _components(range(len(bits)), links) == _components(range(len(bits)), near)


def test_odd_documents(spark, make_docs):
    long = " ".join(str(i) for i in range(30_000))
    docs = make_docs([None, "", " \n", "One two", "one  TWO", long, long, long + " end", "É one two three four five"])
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert [found[i]["component_id"] for i in range(9)] == [0, 0, 0, 3, 3, 5, 5, 5, 8]
    assert found[0]["bits"] == 0
    kept = simhash.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 5, 8]


def test_fingerprint_follows_the_majority_of_shingles(spark):
    text = "A b c d e f"
    hashes = [spark.range(1).select(F.xxhash64(F.lit(s))).first()[0] for s in ("a b c d", "b c d e", "c d e f")]
    counts = sum(np.array([h >> i & 1 for i in range(64)]) for h in hashes)
    assert simhash.fingerprint(text, 4) == sum(1 << i for i in range(64) if counts[i] >= 2)


def test_empty_table(make_docs):
    assert simhash.near_duplicates(make_docs([]), 4, 4).collect() == []
