from __future__ import annotations

import os
import random

import numpy as np
import pytest

from orderlake.llm import bpe
from orderlake.llm.queries import default_tokenizer

TEXTS = [
    "", " ", "  two  spaces ", "it's we'll CAN'T 'd", "aaaaaaaaaaaaaaaaaaaaaaa", "tab\t\tnew\n\n\nline \r\n end  ",
    "0123456789012345678901234567890", "naïve Éauou größer 日本語のテキスト 🙂🙂 é", "\x00\x1c\x1f\x85\xa0 x​",
    "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "==========----____....!!!???", "x" * 5000,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def test_ids_and_texts_equal_the_library(library):
    with open(default_tokenizer(), encoding="utf-8") as file:
        codec = bpe.BytePairCodec(file.read())
    draw = random.Random(0)
    letters = " \n'aeinorstlhdEST019.,-_<|é世🙂\t "
    texts = TEXTS + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_documents_survive_a_round_trip(make_docs):
    docs = make_docs([None, *TEXTS])
    encoded = bpe.encode_documents(docs, os.fspath(default_tokenizer()))
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode_documents(encoded, default_tokenizer()).collect()}
    assert decoded == dict(enumerate(["", *TEXTS]))
    assert bpe.encode_documents(make_docs([]), default_tokenizer()).collect() == []
