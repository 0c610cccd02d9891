from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import importance_sample

TEXTS = [
    None, "", " .. ", "the The THE", "a b a b a b", "one two three four " * 30, "naïve Été 日本 x", "y" * 200 + " z", "a b", "a b",
    *(f"word{i % 7} and word{i % 5}, then {'more ' * (i % 9)}" for i in range(150)),
]
TARGET = ["one two three", None, "Four more, more words", ""]


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, least_words, longest, seed, buckets=importance_sample.BUCKETS):
    def counts(texts):
        found = np.zeros(buckets, int)
        for text in texts:
            for run in runs(text, longest)[1]:
                found[zlib.crc32(run.encode()) % buckets] += 1
        return found.tolist()

    own, wanted = counts(text for _, text in rows), counts(target)
    sizes = sum(own) + buckets, sum(wanted) + buckets
    gain = [math.floor(1000 * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1]))) for s, t in zip(own, wanted)]
    scored = []
    for doc_id, text in rows:
        words, found = runs(text, longest)
        weight = sum(gain[zlib.crc32(run.encode()) % buckets] for run in found) // max(1, len(found))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append([doc_id, len(words), len(found), weight, score, None])
    eligible = sorted((r for r in scored if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, scored), key=str)


@pytest.mark.parametrize(("percent", "least_words", "longest"), [(10, 4, 1), (50, 0, 3), (100, 0, 1), (1, 10**6, 2)])
def test_scores_and_ranks_equal_brute_force(spark, make_docs, percent, least_words, longest):
    docs, target = make_docs(TEXTS), make_docs(TARGET)
    found = importance_sample.resample(docs, target, percent, least_words, longest, seed=7).collect()
    assert sorted(map(tuple, found), key=str) == expected(list(enumerate(TEXTS)), TARGET, percent, least_words, longest, 7)


@pytest.mark.parametrize("percent", [3, 34, 99])
def test_equal_scores_and_repeated_ids_are_ranked_once_each(spark, percent):
    rows = [(i // 2 if i % 3 else None, 5, 5, 0, 10 if i < 150 else i % 4) for i in range(200)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    drawn = importance_sample.draw(scored, percent).collect()
    assert len(drawn) == 200
    kept = sorted((r for r in drawn if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in kept] == list(range(1, 2 * percent + 1))
    order = sorted(rows, key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    assert [(r["score"], r["doc_id"]) for r in kept] == [(r[4], r[0]) for r in order[: 2 * percent]]


def test_a_bracket_that_misses_the_cutoff_is_widened(spark, monkeypatch):
    monkeypatch.setattr(importance_sample, "MARGIN", 1e-9)
    rows = spark.range(5000).select((F.col("id") * 7 % 5000).alias("doc_id"), F.col("id").alias("score"))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    assert importance_sample.cutoff(rows, order, 1234, 5000)[0] == 5000 - 1234


def test_empty_tables(make_docs):
    none = make_docs([])
    assert importance_sample.resample(none, make_docs(TARGET), 10).collect() == []
    assert len(importance_sample.resample(make_docs(TEXTS), none, 10).collect()) == len(TEXTS)


def test_checksums_go_on_from_earlier_ones():
    parts = [b"", b"a", b"bc", b"d" * 47, b"e" * 48, b"f" * 49, b"g" * 300]
    data = np.frombuffer(b"".join(parts), np.uint8)
    stops = np.cumsum([len(p) for p in parts])
    before = np.array([zlib.crc32(b"x" * i) for i in range(len(parts))], np.uint32)
    found = importance_sample.continued_crc32(before, data, stops - [len(p) for p in parts], stops)
    assert found.tolist() == [zlib.crc32(b"x" * i + p) for i, p in enumerate(parts)]
    assert importance_sample.word_runs(pa.array([], pa.string()), 2, 10)[0].tolist() == []
