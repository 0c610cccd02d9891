"""Column expressions for order rows.

All are Spark built-ins, so they stay inside whole-stage code generation and
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import DEFAULT_CATEGORY, PRODUCT_CATEGORIES

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Feed timestamps that parse: ISO date, 'T' or a space, HH:MM:SS, an optional
# fraction and an optional 'Z' or +-HH:MM offset.
FEED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# Leading or trailing white space, including no-break and zero-width spaces.
EDGE_SPACE_PATTERN = r"^[\s\p{Z}\u0085\u200B]+|[\s\p{Z}\u0085\u200B]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price, unrounded; NULL if either is NULL, NaN kept."""
    return (_col(quantity) * _col(unit_price)).cast("double")


def exact_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times unit price as DECIMAL, the price taken to two decimals.

    Sums of it do not depend on addition order. NaN and out-of-range prices
    give NULL.
    """
    return _col(quantity).try_cast("decimal(12,0)") * _col(unit_price).try_cast("decimal(18,2)")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(_MICROS_PER_HOUR)).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def product_category(
    name: str | Column = "product_name",
    categories=PRODUCT_CATEGORIES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """First category whose name list holds the exact name, else ``default``."""
    name = _col(name)
    expr = None
    for label, names in categories:
        cond = name.isin(*names)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_feed_timestamp(text: str | Column) -> Column:
    """Parse a feed timestamp text; text without a zone is UTC.

    Any text outside :data:`FEED_TIMESTAMP_PATTERN`, or naming an impossible
    date or time, gives NULL instead of failing the row.
    """
    text = _col(text)
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(FEED_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def strip_edge_space(text: str | Column) -> Column:
    """Remove leading and trailing white space, no-break and zero-width spaces included."""
    return F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")


def date_in_path(path: str | Column, key: str = "dt") -> Column:
    """The date after ``key=`` in a file path, NULL if absent or not a real date."""
    found = F.regexp_extract(_col(path), key + r"=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found != "", found.try_cast("date"))
