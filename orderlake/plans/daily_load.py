"""Daily batch load: replace one landing day's slice of bronze.

Bronze is a folder partitioned by ``load_date``. Loading day D checks D's
rows, then appends them as a new run of the ``load_date=D`` slice, which
replaces the day's previous run for every reader; other days are untouched
and loading a day twice leaves one copy.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.quality import bronze_checks, evaluate_checks, require
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.batch_orders import landing_day
from orderlake.tables import append_slices, current_slices

LOG = logging.getLogger(__name__)

DAILY_BRONZE_COLUMNS = ORDER_COLUMNS + ("source_file", "load_date", "ingestion_timestamp")


def load_landing_day(
    landed: DataFrame,
    day: str,
    path: str,
    as_of: dt.datetime | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load the files landed for ``day`` into the bronze folder ``path``.

    A day without rows or with a NULL order_id fails before anything is
    written, so the stored day stays as it is. With ``raise_on_failure`` off,
    the rows that would have been loaded are returned then. Otherwise returns
    the bronze rows of ``day``.
    """
    rows = landing_day(landed, day)
    results = evaluate_checks(rows, bronze_checks())
    if raise_on_failure:
        require(f"bronze load_date={day}", results)
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    slice_rows = rows.select(
        *ORDER_COLUMNS,
        "source_file",
        F.lit(day).cast("date").alias("load_date"),
        stamp.alias("ingestion_timestamp"),
    )
    if any(results.values()):
        LOG.warning("bronze load_date=%s not stored, violations: %s", day, results)
        return slice_rows.select(*DAILY_BRONZE_COLUMNS)
    append_slices(slice_rows, path, ["load_date"])
    current = current_slices(landed.sparkSession, path, ["load_date"])
    return current.where(F.col("load_date") == F.lit(day).cast("date")).select(*DAILY_BRONZE_COLUMNS)
