"""Turn raw documents into token ids for training, in five stages.

1. Documents that the quality classifier rejects go.
2. Of each group of near duplicates the document with the smallest id stays.
3. Documents that hold passages of benchmark items go.
4. Personal data in the remaining texts is replaced by its kind, as ``<email>``.
5. Texts are encoded to token ids and decoded again.

Each stage takes (spark, docs, data_dir) and reads only what the one before
kept. ``run`` writes every stage's result to the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir, unique_name
from orderlake.llm import bpe, decontamination, labelled, personal_data, quality, queries, simhash_duplicates
from orderlake.llm.texts import unused


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score 0.5 or more for quality; all of them where no labels teach the difference."""
    labels = queries.table(spark, data_dir, "labels")
    model = quality.fit(docs, labelled.known_labels(labels, "quality", queries.QUALITY_FOLDS))
    column = unused(docs.columns, "score")
    scored = quality.with_scores(docs, model, column)
    return scored.where(F.col(column) >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_duplicates.without_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    items = queries.table(spark, data_dir, "benchmark")
    return decontamination.without_benchmark_passages(docs, items, queries.PASSAGE_WORDS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced and ``n_chars`` brought up to date."""
    spans = unused(docs.columns, "spans")
    found = personal_data.with_personal_data(docs, personal_data.fit(docs), spans)
    clean = found.withColumn("text", personal_data.masked(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(kind))
    return clean.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, text) with the text as decoded from its ids."""
    tokenizer = queries.default_tokenizer()
    decoded = bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``data_dir``."""
    folder = f"{shared_work_dir(spark)}/{unique_name('corpus')}"
    docs = queries.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
