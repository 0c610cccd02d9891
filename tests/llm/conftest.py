"""Small tables that the tests of this folder build; all texts, secrets and personal data in them are made up."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, score string, spans int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with the given texts, numbered from 0. Two more columns carry names that operators use."""

    def make(texts):
        rows = [(i, text, "en" if i % 2 else None, "x", i) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return make
