"""Toxicity, quality and domain scores: held-out accuracy on the given tables, and odd rows."""

from __future__ import annotations

import pandas as pd
import pytest

import corpus_pipeline
from orderlake.llm import domain_score, labelled, quality, queries, toxicity


def ranked(label: pd.Series, score: pd.Series) -> float:
    """Chance that a row labelled 1 scores higher than one labelled 0."""
    ranks, good = score.rank(), label == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def _held_out(spark, folder, query, label):
    labels = queries.table(spark, folder, "labels").select("doc_id", label)
    found = query(spark, folder)
    assert found.count() == queries.table(spark, folder, "documents").count()
    return found.where("held_out").join(labels, "doc_id").dropna().toPandas()


def test_toxicity_on_held_out_documents(spark, data_root):
    rows = _held_out(spark, f"{data_root}/sf0.1", queries.document_toxicity, "toxic")
    assert ranked(rows["toxic"], rows["score"]) > 0.95
    assert rows["predicted"][rows["toxic"] == 0].mean() < 0.01


def test_quality_on_held_out_documents(spark, data_root):
    rows = _held_out(spark, f"{data_root}/sf0.1", queries.document_quality, "quality")
    assert ranked(rows["quality"], rows["score"]) > 0.98
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97


def test_domain_scores_tell_target_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = queries.target_domain_scores(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").toPandas()
    assert ranked(rows["quality"], rows["score"]) > 0.8


ODD = [None, "", "...", "word", "Ü", "bad " * 50_000, "a b c d", "a b c d"]


@pytest.fixture()
def odd_sample(spark):
    rows = [(i, text, float(i % 2)) for i, text in enumerate(ODD * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, label double")


def test_classifiers_take_odd_rows(odd_sample, make_docs):
    docs, empty = make_docs(ODD), make_docs([])
    for scored in (toxicity.score(docs, toxicity.fit(odd_sample)), quality.with_scores(docs, quality.fit(odd_sample))):
        rows = {r["doc_id"]: r["score"] for r in scored.collect()}
        assert len(rows) == len(ODD) and all(0 <= s <= 1 for s in rows.values())
        assert rows[0] == rows[1] == rows[2] and rows[6] == rows[7]
    assert quality.with_scores(docs, None).columns == [*(c for c in docs.columns if c != "score"), "score"]
    assert toxicity.score(empty, toxicity.fit(odd_sample)).collect() == []


def test_without_labels_nothing_is_rejected(odd_sample, make_docs):
    one_kind = odd_sample.where("label = 1")
    for sample in (one_kind, odd_sample.limit(0)):
        assert toxicity.fit(sample) is None and quality.fit(sample) is None
    assert {r["score"] for r in toxicity.score(make_docs(ODD), None).collect()} == {0.0}
    assert {r["score"] for r in quality.with_scores(make_docs(ODD), None).collect()} == {0.5}


def test_domain_losses_are_proper_and_odd_rows_defined(spark, make_docs):
    docs = make_docs(ODD + ["target words here"] * 5 + ["other things there"] * 5)
    target = spark.createDataFrame([(i,) for i in range(8, 13)], "doc_id long")
    models = domain_score.fit(docs, target)
    rows = {r["doc_id"]: r for r in domain_score.score(docs, models).collect()}
    assert rows[0]["n_words"] == rows[0]["score"] == rows[2]["target_loss"] == 0
    assert rows[8]["score"] > 0 > rows[13]["score"]
    # Each model's chances of all words sum to 1.
    assert (abs((2**models.word_bits).sum(axis=0) - 1) < 1e-6).all()
    same = domain_score.fit(docs, target.limit(0))
    assert all(abs(r["score"]) < 1e-9 for r in domain_score.score(docs, same).collect())
    assert domain_score.score(docs.limit(0), domain_score.fit(docs.limit(0), target)).collect() == []


def test_domain_scores_do_not_depend_on_what_is_broadcast(spark, make_docs):
    # Words of a small domain are rare in a large corpus and must still tell its documents.
    docs = make_docs([f"common words here term{i % 7} and term{i % 5} once{i}" for i in range(40)] + ["common words only"] * 40 + [None])
    target = spark.createDataFrame([(i,) for i in range(0, 40, 7)], "doc_id long")
    found = []
    for rarest in (1e-6, 0.05, 1.0):
        rows = domain_score.score(docs, domain_score.fit(docs, target, rarest)).collect()
        found.append({r["doc_id"]: (r["n_words"], r["target_loss"], r["background_loss"]) for r in rows})
    assert len(found[0]) == 81 and found[0][0][1] < found[0][0][2]
    for other in found[1:]:
        assert all(other[i] == pytest.approx(found[0][i]) for i in found[0])


def test_a_rare_toxic_word_counts_in_large_samples_too(spark, make_docs):
    # Made-up texts; one word stands in 6 of them, all toxic.
    rows = [(i, f"plain text number {i % 50}" + " zorgle" * (i % 1000 == 0), float(i % 1000 == 0)) for i in range(6000)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label double"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(make_docs(["some zorgle here", "some text here"]), model).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.5


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts; small blocks, and a poor kind so rare that it stands in several of them.
    monkeypatch.setattr(quality, "BLOCK", 50)
    monkeypatch.setattr(quality, "RARE", 5)
    rows = [(i, "BUY NOW!!! " * 9 if i % 40 == 0 else f"A calm sentence about item {i}.") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "double(doc_id % 40 != 0) AS label")
    known = quality._measured(docs).join(labels, "doc_id")
    owners = quality._blocks(known, 390, 10).toPandas()
    assert len(owners) == 8 and sum(sum(own) for own in owners["own"]) == 400
    assert all(0 in good and 1 in good for good in owners["good"])
    found = quality.with_scores(docs, quality.fit(docs, labels)).join(labels, "doc_id").toPandas()
    assert ((found["score"] >= 0.5) == (found["label"] == 1)).all()


def test_the_pipeline_passes_on_every_label(spark, make_docs, work_dir, monkeypatch):
    folder, seen = f"{work_dir}/many-labels", []
    spark.range(45_000).selectExpr("id AS doc_id", "int(id % 9 > 0) AS quality").write.parquet(f"{folder}/labels.parquet")
    monkeypatch.setattr(quality, "fit", lambda docs, labels=None: seen.append((docs if labels is None else labels).count()))
    corpus_pipeline.keep_good_documents(spark, make_docs(ODD), folder)
    outside = labelled.known_labels(queries.table(spark, folder, "labels"), "quality", queries.QUALITY_FOLDS)
    assert seen == [outside.count()] and seen[0] > 29_000
