"""Reader for the daily batch order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import date_in_path
from orderlake.schemas import BATCH_ORDER_SCHEMA, LANDED_BATCH_SCHEMA, ORDER_COLUMNS


def typed_orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Order rows given in code, checked against the fixed non-null schema.

    Spark refuses a NULL in a required column here, so the rows are
    guaranteed complete; use it for small fixed sets and samples.
    """
    return spark.createDataFrame(rows, BATCH_ORDER_SCHEMA, verifySchema=True)


def read_landed_batch(spark: SparkSession, path: str) -> DataFrame:
    """Typed batch rows with the fixed schema and the file each row came from.

    The schema is given, never inferred, so a drifting file cannot change the
    column types downstream. Selections and filters on the result reach the
    Parquet scan.
    """
    return spark.read.schema(LANDED_BATCH_SCHEMA).parquet(path)


def read_batch_orders(spark: SparkSession, path: str) -> DataFrame:
    """Only the six order columns of the landed batch rows."""
    return read_landed_batch(spark, path).select(*ORDER_COLUMNS)


def landing_day(landed: DataFrame, day: str) -> DataFrame:
    """Rows of the files landed for one day, ``dt=day`` in their file path."""
    return landed.where(F.col("source_file").contains(f"dt={day}/"))


def file_date(source_file: str = "source_file"):
    """Landing day of a batch file, from the ``dt=`` part of its path."""
    return date_in_path(source_file, "dt")
