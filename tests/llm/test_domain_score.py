"""Domain scores against plain counting, and on target documents that the model never saw."""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from orderlake.llm import domain_score as d
from orderlake.llm import queries
from tests.llm.test_classifiers import ranked

# Made-up texts: repeated and single words and pairs, repeated texts, and texts without words.
TEXTS = [None, "", "...", "one", "b a", "a b a b", "a b a b", "Red fox runs", "red FOX sleeps", "the red fox", "the end the end the"]
TEXTS += [f"the w{i % 4} of v{i % 3} u{i}" for i in range(12)]
TARGET = [4, 5, 8, 12, 15, 16, 20]


def plain_losses() -> dict[int, tuple[float, float]]:
    """Mean losses (target, background) of each text, from counts held in memory."""
    texts = [["<begin>", *re.findall(r"[a-z0-9]+", (text or "").lower())] for text in TEXTS]
    totals = Counter(w for words in texts for w in words[1:])
    texts = [[w if w == "<begin>" or totals[w] > 1 else f"<once>{w}" for w in words] for words in texts]

    def kind(word):
        return "<once>" if word.startswith("<once>") else word

    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, text in enumerate(texts):
        for model in [1] + [0] * (i in TARGET):
            words[model].update(map(kind, text[1:]))
            pairs[model].update(zip(text, text[1:]))
    known = {pair for pair, n in pairs[1].items() if n > 1}
    sums = [sum(counts.values()) for counts in words]
    entries = len([w for w in words[1] if w != "<once>"]) + 2
    found = {}
    for i, text in enumerate(texts):
        bits = [0.0, 0.0]
        for before, word in zip(text, text[1:]):
            for model, scale in ((0, 1.0), (1, sums[0] / sums[1])):
                prior = (words[1][kind(word)] + 1) / (sums[1] + entries)
                chance = (words[model][kind(word)] * scale + d.WORD_SMOOTHING * prior) / (sums[model] * scale + d.WORD_SMOOTHING)
                starts = sum(pairs[model][pair] for pair in known if pair[0] == before) * scale
                count = pairs[model][before, word] * scale if (before, word) in known else 0
                follows = (count + d.PAIR_SMOOTHING * chance) / (starts + d.PAIR_SMOOTHING)
                bits[model] -= log2(d.PAIR_WEIGHT * follows + (1 - d.PAIR_WEIGHT) * chance)
        found[i] = tuple(b / max(1, len(text) - 1) for b in bits)
    return found


@pytest.mark.parametrize(("rarest", "bucket_words"), [(1e-6, 1_000_000), (0.05, 7), (1.0, 7)])
def test_losses_equal_plain_counting(spark, make_docs, monkeypatch, rarest, bucket_words):
    monkeypatch.setattr(d, "BUCKET_WORDS", bucket_words)
    docs, target = make_docs(TEXTS), spark.createDataFrame([(i,) for i in TARGET * 2], "doc_id long")
    rows = d.score(docs, d.fit(docs, target, rarest)).collect()
    expected = plain_losses()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert (row["target_loss"], row["background_loss"]) == pytest.approx(expected[row["doc_id"]])
        assert row["score"] == pytest.approx(row["background_loss"] - row["target_loss"])


def test_documents_of_the_target_language_outside_the_model_rank_high(spark, data_root):
    docs = queries.table(spark, f"{data_root}/sf0.01", "documents").dropna(subset=["lang"])
    seen, held_out = docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")
    models = d.fit(seen, seen.where("lang = 'de'").select("doc_id"))
    rows = d.score(held_out, models).join(held_out.select("doc_id", (F.col("lang") == "de").cast("int").alias("label")), "doc_id").toPandas()
    assert ranked(rows["label"], rows["score"]) > 0.9
