"""Phrases whose words occur together more often than chance, for each language.

Texts are cut into pieces at punctuation and line ends. The longest phrase that
begins at each word, up to five words, is an edge of a weighted de Bruijn graph:
it leads from its first words to its last ones. Only edges are counted over the
texts. The count of a shorter phrase is the flow through its node: the edges
that leave it, plus the phrases that end there with their piece.

In the order of the alphabet the edges of a node stand side by side. So one pass
over the sorted edges finds all flows, even where a node's edges lie in several
parts of the order. A node whose whole flow runs along one edge says nothing
that the edge doesn't say, so it is compacted into the edge.

Defined results: NULL texts count as empty, NULL languages as ``und``. Repeated
rows count each time. Texts without frequent phrases give no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir, unique_name
from orderlake.llm.texts import LOWER, Words, slices, text_buffer, text_column

LONGEST = 5
NO_LANGUAGE = "und"
# Bytes of text handled at a time; the phrases of a text take many times its space.
SLICE = 1 << 18
# Different phrases a task adds up before passing their counts on.
KEPT_PHRASES = 100_000
# The order is cut into parts by the phrases of about so many documents for each part, taking every so many-th phrase.
SAMPLED_DOCS = 20
SAMPLE_STEP = 50

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
PHRASE_BYTES = ~BREAKS
PHRASE_BYTES[list(b" \t")] = False


def longest_phrases(batch: pa.RecordBatch, longest: int) -> pa.Table:
    """(lang, phrase, n) of the longest phrase from each word on in rows (text, lang), with a space after every word."""
    data, at = text_buffer(text_column(batch, "text"))
    words = Words(data, at, word_bytes=PHRASE_BYTES)
    first = np.arange(len(words.starts))
    breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
    last = np.ones(len(first), bool)
    last[:-1] = (breaks[words.stops[:-1]] != breaks[words.starts[1:]]) | (words.rows[:-1] != words.rows[1:])
    piece_end = np.minimum.accumulate(np.where(last, first, len(first))[::-1])[::-1]
    final = np.minimum(piece_end, first + longest - 1)

    # All words in a row, a space after each; a phrase is a part of it.
    lengths = words.stops - words.starts + 1
    ends = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(words.starts - ends[:-1], lengths) + np.arange(ends[-1])
    source[ends[1:] - 1] = 0
    joined = LOWER[data[source]]
    joined[ends[1:] - 1] = ord(" ")
    sizes = ends[final + 1] - ends[:-1]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = joined[np.repeat(ends[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(text))
    languages = batch.column(1).fill_null(NO_LANGUAGE).take(pa.array(words.rows))
    return pa.table({"lang": languages, "phrase": phrases, "n": np.ones(len(first), np.int64)})


def _grouped(tables: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return found.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "n"])


def _bounds(docs: DataFrame, parts: int, longest: int) -> list[bytes]:
    """Phrases that cut the order of the alphabet into about equal parts, judged by a sample of documents."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            phrases = longest_phrases(batch, longest)["phrase"].combine_chunks().cast(pa.large_binary())
            shown = phrases.take(pa.array(np.arange(0, len(phrases), SAMPLE_STEP)))
            yield pa.RecordBatch.from_arrays([pc.binary_slice(shown, 0, 64).cast(pa.binary())], ["phrase"])

    share = min(1.0, SAMPLED_DOCS * parts / max(1, docs.count()))
    found = sorted(bytes(row[0]) for row in docs.sample(share, seed=1).mapInArrow(some, "phrase binary").collect())
    return [found[len(found) * part // parts] for part in range(1, parts)] if found else []


def edges(docs: DataFrame, parts: int, longest: int = LONGEST) -> DataFrame:
    """(part, lang, phrase, n): occurrences of longest phrases in all documents (text, lang), added up within each task.

    ``part`` numbers the part of the alphabet's order that a phrase falls into.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_bounds(docs, parts, longest))

    def in_order(counted: pa.Table) -> Iterator[pa.RecordBatch]:
        """Sorted, so that neighbours share their first words and are stored in little space."""
        counted = counted.take(pc.sort_indices(counted["phrase"])).combine_chunks()
        phrases = counted["phrase"].combine_chunks().cast(pa.large_binary())
        cuts = [bisect_left(range(len(phrases)), bound, key=lambda row: phrases[row].as_py()) for bound in shared.value]
        part = np.repeat(np.arange(len(cuts) + 1), np.diff([0, *cuts, len(phrases)]))
        text = counted["phrase"].cast(pa.string())
        yield from pa.table({"part": part, "lang": counted["lang"], "phrase": text, "n": counted["n"]}).to_batches(50_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held = [], 0
        for batch in slices(batches, "text", SLICE):
            tables.append(_grouped([longest_phrases(batch, longest)]))
            held += len(tables[-1])
            if held > 2 * KEPT_PHRASES:
                tables = [_grouped(tables)]
                held = len(tables[0])
                if held > KEPT_PHRASES:
                    yield from in_order(tables.pop())
                    held = 0
        if held:
            yield from in_order(_grouped(tables))
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(count, "part long, lang string, phrase string, n long")


def batch_flows(lang: str, phrases: pa.Array, n: np.ndarray, least: int) -> pa.RecordBatch:
    """(lang, phrase, n): the flows through the nodes of sorted edges of one language.

    Nodes with less than ``least`` are left out, except the first and last of
    each number of words, as they may go on in other batches.
    """
    text, at = text_buffer(phrases)
    sizes = np.diff(at)
    # Bytes that each phrase shares with the one before it.
    common = np.minimum(sizes[1:], sizes[:-1])
    offsets = np.concatenate([[0], np.cumsum(common)])
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], common)
    differ = np.flatnonzero(text[np.repeat(at[1:-1], common) + within] != text[np.repeat(at[:-2], common) + within])
    next_differ = np.append(differ, offsets[-1])[np.searchsorted(differ, offsets[:-1])]
    shared = np.concatenate([[-1], np.minimum(next_differ - offsets[:-1], common)])

    spaces = np.flatnonzero(text == ord(" "))
    first_space = np.searchsorted(spaces, at)
    n_words = np.diff(first_space)
    found, flows = [b""], [np.array([n.sum()])]
    for words in range(1, int(n_words.max()) + 1):
        rows = np.flatnonzero(n_words >= words)
        # Where the phrase's first so many words end, with the space after them.
        ends = spaces[first_space[rows] + words - 1] - at[rows] + 1
        starts = np.flatnonzero(shared[rows] < ends)
        sums = np.add.reduceat(n[rows], starts)
        kept = np.unique(np.concatenate([[0], np.flatnonzero(sums >= least), [len(starts) - 1]]))
        chosen = starts[kept]
        begins = at[rows[chosen]]
        found += [text[a:b].tobytes() for a, b in zip(begins.tolist(), (begins + ends[chosen] - 1).tolist())]
        flows.append(sums[kept])
    columns = [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(flows))], ["lang", "phrase", "n"])


def node_flows(counted: DataFrame, parts: int, least: int) -> DataFrame:
    """(lang, phrase, size, n): occurrences of every phrase with ``least`` or more, and of the empty one, from edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                yield batch_flows(lang, own.column(1), own.column(2).to_numpy(), least)

    ordered = counted.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("phrase").drop("part")
    flows = ordered.mapInArrow(run, ordered.schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
    return flows.where((F.col("n") >= least) | (F.col("phrase") == "")).select(
        "lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(size).alias("size"), "n"
    )


def _first(phrase: Column, words: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), words)


def _rest(phrase: Column, first: Column) -> Column:
    return F.substring(phrase, F.length(first) + 2, F.length(phrase))


def compacted(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """The phrases of two words or more without the nodes of which one edge carries ``percent`` of the flow or more."""
    phrase, size = F.col("phrase"), F.col("size")
    nodes = F.array(_first(phrase, size - 1), _rest(phrase, _first(phrase, F.lit(1))))
    carried = phrases.where(size > 2).select("lang", F.explode(nodes).alias("phrase"), "n")
    carried = carried.groupBy("lang", "phrase").agg(F.max("n").alias("carried"))
    own = phrases.where(size > 1).join(carried, ["lang", "phrase"], "left")
    return own.where(F.col("carried").isNull() | (F.col("carried") * 100 < F.col("n") * percent)).drop("carried")


def collocations(docs: DataFrame, least: int, top: int, longest: int = LONGEST, percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of ``a`` occurrences is cut in two where its parts, of ``l`` and
    ``r`` occurrences, explain it best. The score is a thousand times its share
    of the ``n`` words of the language over the product of its parts' shares.
    """
    path = f"{shared_work_dir(docs.sparkSession)}/{unique_name('phrases')}"
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    node_flows(edges(texts, parts, longest), parts, least).write.parquet(path)
    phrases = docs.sparkSession.read.parquet(path)

    cuts = compacted(phrases, percent).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumnRenamed("n", "a").withColumn("first", _first(F.col("phrase"), F.col("cut")))
    cuts = cuts.withColumn("rest", _rest(F.col("phrase"), F.col("first")))
    parts = phrases.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": part, "part_n": count}), ["lang", part])
    cuts = cuts.join(phrases.where("size = 0").select("lang", "n"), "lang")

    exact = {name: F.col(name).cast("decimal(38,0)") for name in "alrn"}
    score = F.call_function("div", exact["a"] * exact["n"] * 1000, exact["l"] * exact["r"])
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
