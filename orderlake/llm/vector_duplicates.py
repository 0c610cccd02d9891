"""Near-duplicate vectors within each label: binary codes find them, the original vectors decide.

A rotation is learned that spreads the vectors' variance evenly over the bits
of balanced binary codes. Codes are cut into keys, one table for each.
Vectors that share a label and a key in some table are compared by cosine.
Very full buckets are compared block by block in separate tasks.

Defined results: vectors that are NULL or zero, hold NULL or non-finite
components or have a NULL label link with nothing. Vectors of different
lengths never link. Exact copies are compared once and then counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.graph import connected_components, first_reachable, saved


@dataclass(frozen=True)
class Settings:
    """Least cosine of a link, and the shape of the index.

    ``sample`` bounds the vectors the rotations are learned from.
    As many tables are kept as find the share ``found`` of the links at the
    least cosine; closer vectors are found more often. ``block`` is the largest
    number of vectors compared with each other in one step.
    """

    cosine: float = 0.93
    sample: int = 10_000
    found: float = 0.99
    key_bits: int = 10
    block: int = 1000

    def rotations(self, length: int) -> int:
        """Codes needed for vectors of this length: a shorter code has fewer keys, so more codes are needed."""
        agree = (1 - acos(min(1.0, self.cosine)) / pi) ** min(length, self.key_bits)
        tables = log(1 - self.found) / log(max(1e-9, 1 - agree))
        return max(1, ceil(tables / max(1, length // self.key_bits)))


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal axes, rotated towards the corners of a cube."""
    centre = vectors.mean(axis=0)
    _, _, axes = np.linalg.svd(vectors - centre, full_matrices=False)
    projected = (vectors - centre) @ axes.T
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[0], axes.shape[0])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return centre, axes.T @ rotation


def table_keys(vectors: np.ndarray, projections: list[tuple[np.ndarray, np.ndarray]], key_bits: int) -> np.ndarray:
    """The key of each vector in each table."""
    keys = []
    for centre, projection in projections:
        bits = ((vectors - centre) @ projection >= 0).astype(np.int64)
        for first in range(0, max(1, bits.shape[1] - key_bits + 1), key_bits):
            part = bits[:, first : first + key_bits]
            keys.append(part @ (1 << np.arange(part.shape[1])))
    return np.column_stack(keys)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct linkable vectors per label: (label, embedding, node, size), the node being the smallest id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fine = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    return vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & fine).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("size")
    )


def unit_vectors(rows: pd.Series) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    values = np.array(rows.tolist(), np.float64)
    # Divided by the largest component first, so that squares stay finite.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _indexed(nodes: DataFrame, settings: Settings) -> DataFrame:
    """The nodes with their ``keys`` in all tables. Vectors of each length have rotations of their own."""
    projections = {}
    for length, count in nodes.groupBy(F.size("embedding")).count().collect():
        share = int(1_000_000 * min(1.0, settings.sample / count)) + 1
        drawn = nodes.where((F.size("embedding") == length) & (F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share))
        rows = drawn.select("embedding").toPandas()["embedding"]
        # The axes themselves complete samples smaller than the vectors are long.
        vectors = np.concatenate([unit_vectors(rows), np.eye(length), -np.eye(length)]) if len(rows) else np.eye(length)
        projections[length] = [learn_rotation(vectors, seed) for seed in range(settings.rotations(length))]
    shared = nodes.sparkSession.sparkContext.broadcast(projections)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, rows in frame.groupby(frame["embedding"].map(len)):
                keys = table_keys(unit_vectors(rows["embedding"]), shared.value[length], settings.key_bits)
                yield rows.assign(keys=list(keys.astype(np.int32)))

    kinds = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInPandas(index, f"{kinds}, keys array<int>")


def _buckets(indexed: DataFrame, block: int) -> DataFrame:
    """A row for each node and table, and for each pair of blocks (low, high) where its bucket needs several."""
    bucket = ["label", "width", "table", "key"]
    indexed = indexed.withColumn("width", F.size("embedding"))
    # These are few: each stands for more than ``block`` vectors.
    full = indexed.select("label", "width", F.posexplode("keys").alias("table", "key")).groupBy(bucket).count()
    full = full.where(F.col("count") > block).select(*bucket, F.ceil(2 * F.col("count") / block).cast("int").alias("blocks"))
    at = indexed.select("*", F.posexplode("keys").alias("table", "key")).join(full, bucket, "left")
    at = at.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    at = at.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return at.withColumn("other", other).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))


def _whole_buckets(frames: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames sorted by ``by``, cut anew so that none splits a bucket, with the buckets' bounds."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        changes = (frame[by].to_numpy()[1:] != frame[by].to_numpy()[:-1]).any(axis=1)
        bounds = np.concatenate([[0], np.flatnonzero(changes) + 1])
        rest = frame.iloc[bounds[-1] :]
        if len(bounds) > 1:
            yield frame.iloc[: bounds[-1]], bounds
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _compare(frames: Iterator[pd.DataFrame], by: list[str], cosine: float) -> Iterator[pd.DataFrame]:
    """Links inside each block of a bucket, or between two of its blocks.

    Gives rows (a, b, 0), which span each linked group, and rows (a, a, n) with
    the number of vectors linked to a. A pair that meets in several tables
    belongs to the first one only.
    """
    for frame, bounds in _whole_buckets(frames, by):
        links, sizes = [np.empty((0, 3), np.int64)], np.diff(bounds)
        node, size, own, table, low, high = (frame[name].to_numpy() for name in ("node", "size", "own", "table", "low", "high"))
        for first, count in zip(bounds[:-1][sizes > 1], sizes[sizes > 1]):
            part = slice(first, first + count)
            units = unit_vectors(frame["embedding"].iloc[part])
            near = units @ units.T >= cosine
            np.fill_diagonal(near, False)
            if low[first] != high[first]:
                near &= own[part, None] != own[part]
            if not near.any():
                continue
            keys = np.array(frame["keys"].iloc[part].tolist())
            for earlier in range(table[first]):
                near &= keys[:, earlier, None] != keys[:, earlier]
            ids, counts, root = node[part], near @ size[part], first_reachable(near)
            moved, some = root != np.arange(count), counts > 0
            links.append(np.column_stack([ids[moved], ids[root[moved]], np.zeros(moved.sum(), np.int64)]))
            links.append(np.column_stack([ids[some], ids[some], counts[some]]))
        yield pd.DataFrame(np.concatenate(links), columns=["a", "b", "n"])


def vector_duplicates(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(vec_id, n_links, component_id) for every vector of (vec_id, embedding, label).

    ``n_links`` counts the other vectors linked directly. The component is the
    smallest vec_id reachable over links.
    """
    nodes = saved(_usable(vectors))
    buckets = _buckets(_indexed(nodes, settings), settings.block)
    by = ["label", "width", "table", "key", "low", "high"]
    found = saved(
        buckets.repartition(*by).sortWithinPartitions(*by)
        .mapInPandas(lambda frames: _compare(frames, by, settings.cosine), "a long, b long, n long")
    )
    groups = connected_components(found.where("a != b").select("a", "b")).withColumnRenamed("component", "root")
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("near"))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label",
        "embedding",
        (F.coalesce("near", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    # Vectors that cannot link match no node: equality with NULL or NaN excluded them above.
    return vectors.select("vec_id", "embedding", "label").join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
