"""Near-duplicate documents by SimHash fingerprint, with no pair within the radius missed.

A fingerprint holds, bit by bit, what most of a text's word shingles have in
their hashes. Two fingerprints link when they differ in at most ``radius``
bits. Linked pairs are found with covering bit masks: every pair within the
radius agrees on all bits of at least one mask, so it meets in that mask's
table. Equal fingerprints are one node, and a bucket yields a spanning set of
its links rather than all pairs, so large groups of copies stay cheap.

Defined results: a NULL, empty or blank text has fingerprint zero, which
links like any other. Repeated ids each keep a row. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.graph import connected_components, first_reachable, saved
from orderlake.llm.texts import text_column

BITS = 64
# Spark's xxhash64 uses the same seed.
SEED = 42
# Fingerprints of one bucket compared in memory; larger buckets are joined through midpoints.
BUCKET_SIZE = 2000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles (ASCII letters and white space count)."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    stops = [*gaps.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], SEED) for i, j in zip(starts, stops)])
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 8 * 65_536):
        bits = np.unpackbits(np.frombuffer(hashes[first : first + 8 * 65_536], np.uint8))
        set_bits += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) of every document; ``bits`` is the fingerprint as a signed 64-bit number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in text_column(batch, "text")]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` or fewer bit positions are all outside at least one of them.

    Bit position i carries a non-zero vector of radius + 1 bits. The mask of a
    non-zero vector v keeps the positions whose vector has an odd overlap with
    v. ``radius`` vectors cannot span all radius + 1 dimensions, so some v
    overlaps evenly with each of them.
    """
    size = (1 << radius + 1) - 1
    vectors = [i % size + 1 for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between ``nodes`` (node, bits) that join everything within ``radius`` bits.

    ``bits`` must be distinct. The links span each group that is connected
    within the radius: a link may join two nodes that others connect, and not
    every near pair has a link of its own.
    """
    masks = covering_masks(radius)
    keys = F.array(*(F.struct(F.lit(t).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)))
    buckets = nodes.select("node", "bits", F.explode(keys).alias("at")).select("at.mask", "at.key", "bits", "node")
    found = saved(
        buckets.repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInPandas(lambda frames: _bucket_links(frames, radius), "a long, b long, mask int, bits long")
    )
    return found.where("b is not null").select("a", "b").distinct().union(_wide_links(found.where("b is null"), masks, radius))


def _bucket_links(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of rows sorted by bucket; members of oversized buckets pass on with ``b`` NULL."""
    rest, wide = None, None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        mask, key = frame["mask"].to_numpy(), frame["key"].to_numpy()
        edges = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
        # The last bucket may go on in the next frame.
        last = int(edges[-1]) if len(edges) else 0
        parts, wide = _complete(frame, [0, *edges.tolist()], radius, wide)
        rest = frame.iloc[last:]
        if len(rest) > BUCKET_SIZE or wide == (mask[-1], key[-1]):
            wide = (mask[-1], key[-1])
            parts.append(_passed_on(rest))
            rest = rest.iloc[:0]
        yield from parts
    if rest is not None and len(rest):
        yield from _complete(rest, [0, len(rest)], radius, wide)[0]


def _complete(frame: pd.DataFrame, edges: list[int], radius: int, wide: tuple | None) -> tuple[list[pd.DataFrame], tuple | None]:
    """Links of the buckets between ``edges``. ``wide`` names a bucket whose earlier members were passed on."""
    bits, node = frame["bits"].to_numpy().view(np.uint64), frame["node"].to_numpy()
    parts, a, b = [], [], []
    sizes = np.diff(edges)
    if wide is not None and len(sizes) and wide == (frame["mask"].iloc[0], frame["key"].iloc[0]):
        parts.append(_passed_on(frame.iloc[: edges[1]]))
        sizes[0], wide = 0, None
    starts = np.array(edges[:-1], np.int64)
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= radius]
    a.append(node[near])
    b.append(node[near + 1])
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        if size > BUCKET_SIZE:
            parts.append(_passed_on(frame.iloc[start : start + size]))
            continue
        own, ids = bits[start : start + size], node[start : start + size]
        near = np.bitwise_count(own[:, None] ^ own[None, :]) <= radius
        root = first_reachable(near)
        moved = root != np.arange(size)
        a.append(ids[moved])
        b.append(ids[root[moved]])
    a, b = np.concatenate(a), np.concatenate(b)
    parts.append(pd.DataFrame({"a": a, "b": pd.array(b, "Int64"), "mask": np.int32(0), "bits": np.int64(0)}))
    return parts, wide


def _passed_on(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"a": rows["node"], "b": pd.array([None] * len(rows), "Int64"), "mask": rows["mask"], "bits": rows["bits"]})


def _wide_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links of oversized buckets, without comparing pairs.

    Two fingerprints lie within the radius exactly if some bit pattern is
    within half of it (rounded up and down) of both. Members of a bucket agree
    on the mask's bits, so only patterns that flip other bits matter. Every
    member links to the smallest node near each of its patterns.
    """

    def flips(most: int) -> list[list[int]]:
        free = [[i for i in range(BITS) if not m >> i & 1] for m in masks]
        return [[_signed(sum(1 << i for i in x)) for n in range(most + 1) for x in combinations(own, n)] for own in free]

    def around(most: int) -> DataFrame:
        by_mask = members.sparkSession.createDataFrame(list(enumerate(flips(most))), "mask int, flips array<long>")
        return members.join(F.broadcast(by_mask), "mask").select(
            "mask", "a", F.explode("flips").alias("flip"), "bits"
        ).select("mask", "a", F.col("bits").bitwiseXOR(F.col("flip")).alias("pattern"))

    near, far = around(radius // 2), around(radius - radius // 2)
    smallest = near.groupBy("mask", "pattern").agg(F.min("a").alias("b"))
    return far.join(smallest, ["mask", "pattern"]).where("a != b").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, bits, component_id) of every document; the component is the smallest doc_id reachable over links."""
    prints = saved(fingerprints(docs, shingle_words))
    nodes = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(nodes, radius)).withColumnRenamed("component", "root")
    roots = nodes.join(groups, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(roots, "bits", "left").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The documents, keeping of each group the one with the smallest id. Rows without an id all stay."""
    found = near_duplicates(docs, shingle_words, radius)
    extra = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
