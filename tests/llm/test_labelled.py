from __future__ import annotations

import pytest

from orderlake.llm.labelled import labelled_sample


@pytest.mark.parametrize(("bound", "ones", "zeros"), [(2, 1, 1), (10, 3, 5), (1000, 3, 500), (100_000, 3, 7997)])
def test_each_label_is_drawn_up_to_its_part_of_the_bound(spark, bound, ones, zeros):
    """A label on 3 of 8,000 documents is in every sample; the hold-out fold of one in one fold is never met."""
    docs = spark.range(8000).selectExpr("id AS doc_id", "'text' AS text", "'x' AS label")
    labels = spark.range(8000).selectExpr("id AS doc_id", "int(id % 3000 = 7) AS toxic")
    drawn = [r["label"] for r in labelled_sample(docs, labels, "toxic", (1, 1), bound).collect()]
    assert (drawn.count(1.0), drawn.count(0.0)) == (ones, zeros)


def test_no_labels_give_no_sample(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "'text' AS text")
    labels = spark.range(5).selectExpr("id AS doc_id", "int(NULL) AS toxic")
    assert labelled_sample(docs, labels, "toxic", (5, 0), 10).isEmpty()
