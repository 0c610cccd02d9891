"""The text and vector operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads the whole tables it needs from
``data_dir`` and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import shared_work_dir, unique_name
from orderlake.llm import (
    bpe,
    collocations,
    decontamination,
    domain_score,
    importance_sample,
    labelled,
    license_scan,
    personal_data,
    quality,
    secret_scan,
    simhash_duplicates,
    token_files,
    toxicity,
    vector_duplicates,
)

# Labelled documents that the toxicity classifier learns from, at most about this many.
SAMPLE = 20_000
# (folds, held-out fold) of the two labels.
TOXICITY_FOLDS = (5, 0)
QUALITY_FOLDS = (3, 1)

SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
PASSAGE_WORDS = 10
TOKENIZER_FILE = "byte_bpe_50k.json"
# Follows each document in token files.
END_ID = 2

# Occurrences from which phrases are looked at, and phrases listed for each language.
PHRASE_LEAST = 100
PHRASES_LISTED = 2000

# Documents drawn for a target: their share in percent, the fewest words they have, and the seed of the draw.
DRAWN_PERCENT = 10
DRAWN_WORDS = 20
DRAW_SEED = 2024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _span_texts(spans: Column) -> Column:
    """Spans as kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _spans_of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document: counts and digest of the exact kinds, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.fit(docs), "spans")
    exact = F.filter("spans", lambda s: s["rank"] <= len(personal_data.EXACT_KINDS))
    counts = [_spans_of_kind("spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _sha256(_span_texts(exact)).alias("base_sha256"), _span_texts(F.col("spans")).alias("spans"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document: places of the exact phrases, and labels of all notices found."""
    found = license_scan.find_notices(table(spark, data_dir, "documents"))
    exact = F.filter("found", lambda s: s["exact"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda s: s["label"]))), ",")

    starts = F.transform(exact, lambda s: s["first_word"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts and digest of the known formats, and all spans."""
    found = secret_scan.scan_secrets(table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    counts = [_spans_of_kind("spans", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, _sha256(_span_texts(known)).alias("base_sha256"), _span_texts(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from labels outside the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit(labelled.labelled_sample(docs, labels, "toxic", TOXICITY_FOLDS, SAMPLE))
    return _classified(toxicity.score(docs, model), TOXICITY_FOLDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from labels outside the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit(docs, labelled.known_labels(labels, "quality", QUALITY_FOLDS))
    return _classified(quality.with_scores(docs.select("doc_id", "text"), model), QUALITY_FOLDS)


def _classified(scored: DataFrame, folds: tuple[int, int]) -> DataFrame:
    return scored.select(
        "doc_id",
        (labelled.fold("doc_id", folds[0]) == folds[1]).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each embedding among those with its label; one vector of a group is kept."""
    found = vector_duplicates.vector_duplicates(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    docs = table(spark, data_dir, "documents")
    found = simhash_duplicates.near_duplicates(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that occur in passages of benchmark items, and the items found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_passages(docs, table(spark, data_dir, "benchmark"), PASSAGE_WORDS)
    hit = F.aggregate("passages.word_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "passages.n_words",
        hit.alias("n_hit"),
        F.size("passages.item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("passages.item_ids", ",")).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they decode to."""
    tokenizer = default_tokenizer()
    encoded = bpe.encode_documents(table(spark, data_dir, "documents"), tokenizer)
    decoded = bpe.decode_documents(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("text")).alias("decoded_sha256"),
    )


def target_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to the whole corpus."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return domain_score.score(docs, domain_score.fit(docs, labels.where("quality = 1").select("doc_id")))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most above chance."""
    return collocations.collocations(table(spark, data_dir, "documents"), PHRASE_LEAST, PHRASES_LISTED)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files; the place, length and checksum of each document as read back."""
    path = f"{shared_work_dir(spark)}/{unique_name('tokens')}"
    token_files.write_token_files(table(spark, data_dir, "documents"), default_tokenizer(), END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how its words are distributed in the benchmark, and draw a tenth of them by it."""
    docs, target = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    drawn = importance_sample.resample(docs, target, DRAWN_PERCENT, DRAWN_WORDS, seed=DRAW_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
