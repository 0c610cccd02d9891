"""Draw the documents whose words are distributed most like those of a target text collection.

Runs of words are hashed into buckets. The gain of a bucket tells how much more
often its runs occur in the target than in the documents, and a document's
weight is the mean gain of its runs. Adding a random number that is fixed for
each document (a Gumbel number) and keeping the highest sums draws without
replacement in proportion to the weights.

The sums are never sorted as a whole. A quantile sketch brackets the cutoff,
exact counts outside the bracket confirm or widen it, and only the bracket is
sorted to find the last drawn document. The drawn documents are then ranked.

Defined results: NULL and empty texts have no runs and weight 0. Equal scores
go to the smaller id, no id before any id. Repeated rows are drawn one by one.
No documents give no rows; an empty target gives all buckets of equal counts
equal gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir, unique_name
from orderlake.llm.texts import LOWER, Words, slices, text_buffer, text_column

BUCKETS = 10_000
# Gains, weights and scores are whole thousandths.
SCALE = 1000
# Share of documents on both sides of the expected cutoff in the first bracket.
MARGIN = 0.005
# Bytes of each word that are hashed together with those of all others.
_VECTOR_BYTES = 48
SPACE = np.array([ord(" ")], np.uint8)


def _crc_table() -> np.ndarray:
    """What each byte contributes to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> np.uint32(1) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def continued_crc32(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte strings at once; each goes on from the checksum ``crc`` of what stands before it."""
    sizes = stops - starts
    order = np.argsort(-sizes, kind="stable")
    state, at = ~crc[order], starts[order]
    # The strings longer than 0, 1, 2, ... bytes stand in front.
    longer = len(sizes) - np.cumsum(np.bincount(np.minimum(sizes, _VECTOR_BYTES), minlength=_VECTOR_BYTES + 1))
    for byte, n in enumerate(longer[:_VECTOR_BYTES].tolist()):
        if not n:
            break
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + byte]) & np.uint32(255)] ^ state[:n] >> np.uint32(8)
    found = np.empty_like(crc)
    found[order] = ~state
    for i in np.flatnonzero(sizes > _VECTOR_BYTES).tolist():
        found[i] = zlib.crc32(data[starts[i] + _VECTOR_BYTES : stops[i]], int(found[i]))
    return found


def word_runs(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every run of 1 to ``longest`` words joined by a space, and the word count of each row."""
    data, at = text_buffer(column)
    words, data = Words(data, at), LOWER[data]
    crc, found, rows = np.zeros(len(words.starts), np.uint32), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in range(1, min(longest, len(words.starts)) + 1):
        firsts = len(words.starts) - size + 1
        if size > 1:
            crc = continued_crc32(crc[:firsts], SPACE, np.zeros(firsts, np.int64), np.ones(firsts, np.int64))
        crc = continued_crc32(crc, data, words.starts[size - 1 :], words.stops[size - 1 :])
        inside = words.rows[:firsts] == words.rows[size - 1 :]
        found.append((crc[inside] % np.uint32(buckets)).astype(np.int64))
        rows.append(words.rows[:firsts][inside])
    return np.concatenate(found), np.concatenate(rows), words.counts


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(word_runs(text_column(batch, "text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = docs.select("text").mapInArrow(count, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def fit(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """The gain of each bucket, from the runs of all documents and of all target texts."""
    own, wanted = (bucket_counts(texts, longest, buckets).tolist() for texts in (docs, target))
    own_total, wanted_total = sum(own) + buckets, sum(wanted) + buckets
    gains = [math.log((t + 1) * own_total / ((s + 1) * wanted_total)) for s, t in zip(own, wanted)]
    return np.array([math.floor(SCALE * gain) for gain in gains], np.int64)


def gumbel(seed: int, doc_id: str) -> Column:
    """A document's random number, from a hash of the seed and its id."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def score(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 0) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, rows, n_words = word_runs(text_column(batch, "text"), longest, len(shared.value))
            counts, sums = np.bincount(rows, minlength=batch.num_rows), np.zeros(batch.num_rows, np.int64)
            np.add.at(sums, rows, shared.value[found])
            weights = sums // np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, counts, weights))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + gumbel(seed, "doc_id"))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The rows with their place in the whole order as ``rank``, from 1 on; only the size of each part is gathered."""
    path = f"{shared_work_dir(rows.sparkSession)}/{unique_name('ranked')}"
    # An id's upper bits number the part of the sorted range, its lower 33 bits the row within it.
    place = F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", place).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("rank", 33))
    sizes = stored.groupBy("part").count().orderBy("part").collect()
    starts = accumulate((size for _, size in sizes), initial=0)
    before = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts)], "part long, before long")
    row = F.col("rank").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(before), "part").withColumn("rank", F.col("before") + row + 1).drop("part", "before")


def cutoff(rows: DataFrame, order: list[Column], n_drawn: int, total: int) -> tuple[int, object]:
    """(score, doc_id) of the ``n_drawn``-th of ``total`` rows in the order of falling scores, then ids."""
    margin = MARGIN
    while True:
        shares = [1 - n_drawn / total + side * margin for side in (-1, 1)]
        low, high = rows.agg(F.percentile_approx("score", [max(0.0, shares[0]), min(1.0, shares[1])], 10_000)).first()[0]
        above = F.lit(False) if shares[1] >= 1 else F.col("score") > high
        below = F.lit(False) if shares[0] <= 0 else F.col("score") < low
        n_above, n_inside = (x or 0 for x in rows.agg(F.count_if(above), F.count_if(~above & ~below)).first())
        if n_above < n_drawn <= n_above + n_inside:
            break
        margin *= 4
    place = ranked(rows.where(~above & ~below).select("score", "doc_id"), order)
    return tuple(place.where(F.col("rank") == n_drawn - n_above).select("score", "doc_id").first())


def draw(scored: DataFrame, percent: int, least_words: int = 0) -> DataFrame:
    """The scored rows with ``rank``: 1, 2, 3, ... for those drawn, NULL for all others.

    ``percent`` of the documents with ``least_words`` or more are drawn. The
    scored rows are read several times, so store them first.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    eligible = F.col("n_words") >= least_words
    total = scored.where(eligible).count()
    n_drawn = percent * total // 100
    undrawn = scored.withColumn("rank", F.lit(None).cast("long"))
    if not n_drawn:
        return undrawn
    score, doc_id = cutoff(scored.where(eligible), order, n_drawn, total)
    up_to_last = F.col("doc_id").isNull() if doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(doc_id))
    kept = eligible & ((F.col("score") > score) | (F.col("score") == score) & up_to_last)
    drawn = ranked(scored.where(kept), order)
    # Rows equal to the last one may exceed the number to draw.
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return undrawn.where(~kept).unionByName(drawn)


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 0, longest: int = 1, seed: int = 0) -> DataFrame:
    """All documents' scores with the ranks of the drawn ones, from texts to result."""
    path = f"{shared_work_dir(docs.sparkSession)}/{unique_name('scores')}"
    score(docs, fit(docs, target, longest), longest, seed).write.parquet(path)
    return draw(docs.sparkSession.read.parquet(path), percent, least_words)
