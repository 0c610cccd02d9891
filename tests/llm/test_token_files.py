from __future__ import annotations

import random

import numpy as np
import pytest

from orderlake.llm import token_files
from orderlake.llm.queries import default_tokenizer

END = 2
TEXTS = [
    "", " ", "  two  spaces ", "it's we'll CAN'T 'd", "tab\t\tnew\n\n\nline \r\n end  ", "½ ²3 4¾ ªµº ÿÀ", "naïve É größer",
    "日本語 🙂🙂 é — “quoted”", "\x00\x1c\x1f\x85\xa0 x​", "a<|endoftext|><|endoftext|> b <|endoftext", "x" * 5000,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def test_texts_have_the_ids_of_the_library(library):
    encoder = token_files.LibraryEncoder(library.to_str())
    draw = random.Random(0)
    letters = " \n'aeinorstlhdEST019.,-_<|é²ª\xa0\x85\t "
    texts = TEXTS + ["".join(draw.choices(letters + "世–" * (n % 2), k=draw.randint(1, 60))) for n in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


@pytest.mark.parametrize("different", [1, 200, 256, 257, 70_000])
def test_a_block_of_any_ids_survives_packing(different):
    draw = np.random.default_rng(different)
    values = draw.choice(1 << 21, different, replace=False)
    ids = np.concatenate([values, draw.choice(values, 1001, p=(w := 1 / np.arange(1, different + 1)) / w.sum())]).astype("<u4")
    ranked, control, data = token_files.pack_block(ids)
    assert len(control) == -(-len(ids) // 4)
    assert token_files.unpack_block(len(ids), ranked, control, data).tolist() == ids.tolist()


def test_frequent_ids_take_one_byte():
    ids = np.concatenate([np.full(1000, 50_000), np.arange(300)]).astype("<u4")
    ranked, _, data = token_files.pack_block(ids)
    assert np.frombuffer(ranked, "<u4")[0] == 50_000
    assert len(data) == 1000 + 255 + 2 * 45


@pytest.mark.parametrize("block", [1, 40, 1 << 20])
def test_files_hold_all_documents_in_order(spark, make_docs, work_dir, library, block):
    texts = [None, *TEXTS, *TEXTS]
    docs = make_docs(texts).repartition(5, "text")
    docs = docs.union(docs.where("doc_id = 3"))
    path = f"{work_dir}/tokens"
    token_files.write_token_files(docs, default_tokenizer(), END, path, block)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([3, *range(len(texts))])
    start = 0
    for row in rows:
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, END]
        assert row["start"] == start
        start += len(ids)


def test_no_documents_give_no_rows(spark, make_docs, work_dir):
    token_files.write_token_files(make_docs([]), default_tokenizer(), END, f"{work_dir}/tokens")
    assert token_files.read_token_files(spark, f"{work_dir}/tokens").collect() == []
