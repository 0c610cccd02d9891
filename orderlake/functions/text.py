"""Text normalisation for product names.

Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
pandas UDF. Callers apply it to distinct names only, after an aggregation has
shrunk the rows, never to every order row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space stripped from both ends of a name: Unicode white space
# (no-break space included) and the zero-width space.
EDGE_SPACE_REGEX = "^[\\s\u200b]+|[\\s\u200b]+$"


def normalize_name_text(name: str | None) -> str | None:
    """NFC form, edge white space removed, lower case."""
    if name is None:
        return None
    return re.sub(EDGE_SPACE_REGEX, "", unicodedata.normalize("NFC", name)).lower()


def _normalized_name_udf():
    """Build the UDF from local names only, so executors need no copy of this package."""
    edge = re.compile(EDGE_SPACE_REGEX)

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(lambda s: edge.sub("", unicodedata.normalize("NFC", s)).lower(), na_action="ignore")

    return F.pandas_udf(normalize, StringType())


def normalized_name(name: str | Column) -> Column:
    """Column of :func:`normalize_name_text` applied to ``name``, batch by batch."""
    return _normalized_name_udf()(name)
