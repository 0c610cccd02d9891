"""Labelled documents for fitting classifiers: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int):
    """The fold a document belongs to: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def known_labels(labels: DataFrame, label: str, held_out: tuple[int, int]) -> DataFrame:
    """(doc_id, label) of every labelled document outside the held-out fold, as (number of folds, held-out fold)."""
    folds, out = held_out
    return labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != out)).select(
        "doc_id", F.col(label).cast("double").alias("label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], bound: int) -> DataFrame:
    """Up to ``bound`` labelled documents outside the held-out fold, as (doc_id, text, label).

    Each value of the label gets an equal part of the bound, so a rare one
    isn't lost among the others, and every value that occurs is drawn.
    ``held_out`` is (number of folds, held-out fold). The ids with the lowest
    hashes are drawn, so a rerun draws the same ones, and only they are
    broadcast: the documents are read once and never shuffled.
    """
    known = known_labels(labels, label, held_out)
    counts = known.groupBy("label").count().collect()
    each = max(1, bound // max(1, len(counts)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53))
    drawn = known.limit(0)
    for value, count in counts:
        # About twice as many as needed go on to the sort.
        near = min(1 << 53, int((2 * each + 100) / count * (1 << 53)))
        own = known.where((F.col("label") == value) & (place < near))
        drawn = drawn.unionByName(own.orderBy(place, "doc_id").limit(each) if count > each else own)
    return docs.select("doc_id", "text").join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id")
