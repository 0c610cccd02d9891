from __future__ import annotations

import random
import re

from orderlake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        size = min(window, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(words), hit, sorted(found)


def _check(spark, docs, texts, items, window):
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_passages(docs, table, window).collect()
    known = [(i, t) for i, t in items if i is not None and t is not None]
    for row in rows:
        n_words, hit, found = _brute_force(texts[row["doc_id"]], known, window)
        spans = row["passages"]["word_spans"]
        assert row["passages"]["n_words"] == n_words
        assert {i for s in spans for i in range(s["first"], s["last"] + 1)} == hit
        assert row["passages"]["item_ids"] == found
        for chars, words in zip(row["passages"]["char_spans"], spans):
            text = texts[row["doc_id"]][chars["start"] : chars["stop"]]
            assert _words(text) == _words(texts[row["doc_id"]])[words["first"] : words["last"] + 1]
    return rows


def test_passages_equal_a_brute_force_search(spark, make_docs, monkeypatch):
    draw = random.Random(3)

    def text(n):
        return "".join(draw.choice(["a", "B", "é", "c1"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    texts = [None, "", "...", *(text(draw.randint(1, 60)) for _ in range(40)), text(20_000)]
    items = [(1, text(12)), (1, text(5)), (2, "a B"), (3, ""), (4, None), (None, "a"), (5, text(9)), (5, text(9))]
    docs = make_docs(texts)
    assert any(row["passages"]["item_ids"] for row in _check(spark, docs, texts, items, 4))
    # The same results when the items need several automata.
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 20)
    _check(spark, docs, texts, items, 4)


def test_only_documents_without_passages_stay(spark, make_docs):
    docs = make_docs(["one two three four", "zero ONE, two three", None, "one two"]).withColumnRenamed("lang", "passages")
    items = spark.createDataFrame([(7, "One two three")], "item_id long, text string")
    kept = decontamination.without_benchmark_passages(docs, items, 3)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert decontamination.without_benchmark_passages(docs, items.limit(0), 3).count() == 4
    assert decontamination.benchmark_passages(docs.limit(0), items, 3).collect() == []
