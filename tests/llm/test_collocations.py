from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderlake.llm import collocations


def expected(rows, least, top, percent=100):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                found.update(zip(*(words[i:] for i in range(size))))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i : i + size]] = max(inside[phrase[i : i + size]], a)
        rated = []
        for phrase, a in candidates.items():
            if 100 * inside[phrase] >= percent * a:
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            rated.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def made_up_rows():
    draw = random.Random(5)
    words = ["new", "York", "the", "ÉTÉ", "of", "été", "a", "x%", "日本", "(b)", "long" * 40, "a\x01", "a\x00b"]
    rows = [(" ".join(draw.choices(words, weights=range(13, 0, -1), k=draw.randint(0, 40))), draw.choice(["en", "fr", None])) for _ in range(300)]
    rows += [("New York city hall stands. ".replace(".", draw.choice(".,;:!?\n\r\t ")) * 3, "en") for _ in range(60)]
    return rows + [(None, "en"), ("", None), (" ,. ", "de"), ("a a a a a a a a", "en"), ("of the", ""), ("of the " * 9, "")]


@pytest.mark.parametrize(("least", "top", "percent"), [(5, 10_000, 100), (5, 7, 100), (12, 10_000, 60), (10**6, 5, 100)])
def test_phrases_equal_brute_force(spark, least, top, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, i) for i, (t, lang) in enumerate(rows)], "text string, lang string, n long").repartition(7)
    found = collocations.collocations(docs, least, top, percent=percent).collect()
    assert sorted(map(tuple, found)) == expected(rows, least, top, percent)


@pytest.mark.parametrize("rows", [1, 3, 17])
def test_flows_add_up_across_batches(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        test_phrases_equal_brute_force(spark, 12, 10_000, 100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string"), 1, 5).collect() == []


def test_a_task_passes_counts_on_before_it_holds_many_phrases(spark):
    # Made-up words, each of them a phrase of its own.
    rows = [("same words, " + ",".join(f"{doc}x{i}" for i in range(5000)), "en") for doc in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    same = collocations.edges(docs, 3).where("phrase = 'same words '").collect()
    assert sum(r["n"] for r in same) == 60
    assert len(same) > 1
