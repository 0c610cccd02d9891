"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a strength, linear in measures of
its text, such that the better document of a labelled pair tends to win:
logistic regression on the difference of the two documents' measures. A
quantile of the strengths then separates good from poor documents.

Defined results: a text without words has all measures zero. Without labelled
documents of both kinds every document scores 0.5 and counts as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from orderlake.llm.texts import pair_hashes, read_words, slices, text_buffer, text_column

# Documents in a block that are compared with each other, and how many of each kind it should have at least.
BLOCK = 20_000
RARE = 1000

# ASCII characters counted by kind; bytes of other characters are letters.
CHARACTER_KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "space": " \t\r",
    "newline": "\n",
    "stop": ".!?",
    "shout": "!",
    "comma": ",;:",
    "symbol": "#$%&*+<=>@^_`{|}~\\/",
    "other": "\"'()[]-",
}


def measures(column: pa.Array) -> np.ndarray:
    """A row of measures for each text, all between 0 and about 1."""
    data, at = text_buffer(column)
    words = read_words(column)
    n = np.maximum(words.counts, 1)
    size = np.maximum(np.diff(at), 1)
    kinds = np.zeros(256, np.int64)
    columns = []
    for characters in CHARACTER_KINDS.values():
        kinds[:] = 0
        kinds[list(characters.encode())] = 1
        sums = np.concatenate([[0], np.cumsum(kinds[data])])
        share = np.diff(sums[at]) / size
        columns += [share, np.sqrt(share)]
    repeats = []
    for gap in (1, 2, 3):
        same = (words.hashes[gap:] == words.hashes[:-gap]) & (words.rows[gap:] == words.rows[:-gap])
        repeats.append(np.bincount(words.rows[gap:][same], minlength=len(column)) / n)
    together = words.rows[1:] == words.rows[:-1]
    pairs = pair_hashes(words.hashes[:-1][together], words.hashes[1:][together])
    for hashes, rows in ((words.hashes, words.rows), (pairs, words.rows[1:][together])):
        order = np.lexsort((hashes, rows))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
        repeats.append(1 - np.bincount(rows[order][new], minlength=len(column)) / n)
    length = np.log1p(words.counts) / 10
    word_size = np.bincount(words.rows, words.stops - words.starts, len(column)) / n / 10
    found = np.column_stack([*columns, *repeats, length, length**2, word_size, word_size**2])
    found[words.counts == 0] = 0
    return found


@dataclass(frozen=True)
class Model:
    """Weight of each measure, the strength that separates good from poor, and the scale of scores."""

    weights: np.ndarray
    threshold: float
    scale: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Scores between 0 and 1; documents above the threshold have 0.5 or more."""
        return 1 / (1 + np.exp(-np.clip((measures(column) @ self.weights - self.threshold) * self.scale, -35, 35)))


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with their measures, as bytes, in place of their texts."""
    others = docs.drop("text")
    names = others.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pa.array([row.tobytes() for row in measures(text_column(batch, "text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), rows], [*names, "measures"])

    return docs.select(*names, "text").mapInArrow(measure, StructType([*others.schema, StructField("measures", BinaryType())]))


def _blocks(known: DataFrame, goods: int, poors: int) -> DataFrame:
    """Measured documents in blocks of about ``BLOCK`` rows that hold both kinds: one row for each block.

    Each document has its ``own`` block. Documents of a rare kind stand in
    further blocks too, so that every block has enough of them to compare with.
    """
    count = -(-(goods + poors) // BLOCK)

    def copies(rows: int) -> int:
        return min(count, max(1, -(-RARE * count // rows)))

    place = F.pmod(F.xxhash64("doc_id"), F.lit(count))
    steps = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies(goods)).otherwise(copies(poors)) - 1)
    dealt = known.select("doc_id", "label", "measures", place.alias("place"), F.explode(steps).alias("step"))

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        columns = {
            "measures": b"".join(rows["measures"].to_pylist()),
            "good": (rows["label"].to_numpy() == 1).tobytes(),
            "own": (rows["step"].to_numpy() == 0).tobytes(),
        }
        return pa.table({name: pa.array([value], pa.binary()) for name, value in columns.items()})

    block = F.pmod(F.col("place") + F.col("step"), F.lit(count))
    return dealt.groupBy(block.alias("block")).applyInArrow(gather, "measures binary, good binary, own binary")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Measures, whether good and whether in its own block, of the documents of each block."""
    for batch in batches:
        for row in batch.to_pylist():
            good, own = np.frombuffer(row["good"], bool), np.frombuffer(row["own"], bool)
            yield np.frombuffer(row["measures"]).reshape(len(good), -1), good, own


def _total(blocks: DataFrame, part) -> np.ndarray:
    """The sum over all blocks of the array that ``part`` gives for one; a single sum leaves each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(*block) for block in _read_blocks(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return sum(np.frombuffer(row["total"]) for row in blocks.mapInArrow(add, "total binary").collect())


def fit(docs: DataFrame, labels: DataFrame | None = None, rounds: int = 10) -> Model | None:
    """Learn from all labelled documents (doc_id, text); only sums over them reach the driver.

    Labels are 1 for good documents, in a column ``label`` of ``docs`` or of
    ``labels`` (doc_id, label). In each of ``rounds`` rounds every document
    meets one of the other kind at least. Texts are measured where they are
    read, so no text is shuffled.
    """
    known = _measured(docs.select("doc_id", "text", *([] if labels is not None else ["label"])))
    if labels is not None:
        known = known.join(labels.select("doc_id", "label").dropDuplicates(["doc_id"]), "doc_id")
    known = known.where("label IS NOT NULL").checkpoint()
    goods, poors = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    if not goods or not poors:
        return None
    blocks = _blocks(known, goods, poors).checkpoint()

    def moments(values: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
        return np.concatenate([values[own].sum(axis=0), (values[own] ** 2).sum(axis=0)])

    means, squares = _total(blocks, moments).reshape(2, -1) / (goods + poors)
    spread = np.sqrt(np.maximum(squares - means**2, 0))
    scale = np.where(spread > 1e-6, spread, np.inf)
    weights = np.zeros(len(scale))
    for _ in range(25):

        def slopes(values: np.ndarray, good: np.ndarray, own: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            draw, values = np.random.default_rng(0), values / scale
            winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
            pairs = max(len(winners), len(losers)) if len(winners) and len(losers) else 0
            slope, curve = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
            for _ in range(rounds):
                better, worse = (np.resize(draw.permutation(side), pairs) for side in (winners, losers))
                apart = values[better] - values[worse]
                lost = 1 / (1 + np.exp(np.clip(apart @ weights, -35, 35)))
                slope += apart.T @ lost
                curve += (apart * (lost * (1 - lost))[:, None]).T @ apart
            return np.concatenate([[pairs * rounds], slope, curve.ravel()])

        pairs, *sums = _total(blocks, slopes)
        slope = np.array(sums[: len(weights)]) / pairs - 1e-3 * weights
        curve = np.array(sums[len(weights) :]).reshape(len(weights), -1) / pairs + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    weights = weights / scale

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, _, own in _read_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(values[own] @ weights)], ["strength"])

    # Between the best document below the share of good ones and the next.
    share = poors / (goods + poors)
    around = F.percentile_approx("strength", [share, min(1.0, share + 1 / (goods + poors))], 100_000)
    below, above = blocks.mapInArrow(strengths, "strength double").agg(around).first()[0]
    return Model(weights, (below + above) / 2, 1.0)


def with_scores(docs: DataFrame, model: Model | None, column: str = "score") -> DataFrame:
    """The documents with a quality score as ``column``; a column of that name is replaced."""
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.scores(text_column(batch, "text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, column])

    return docs.mapInArrow(rate, docs.withColumn(column, F.lit(0.0).cast("double")).schema)
