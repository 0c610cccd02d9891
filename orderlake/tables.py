"""Catalog tables on plain Parquet.

A published table is a catalog view over one immutable, versioned Parquet
folder. Replacing a table writes a new version first and only then points
the view at it, so a failed write or a failed check leaves the previous
version readable. Old versions are kept, like a table's history; removing
them is a retention decision for the operator, not for a job.

Every view definition is also logged in the namespace's folder, so
:func:`restore_tables` brings the tables back in a new session.

Tables replaced one slice at a time (a load day, a block of order ids) are
appended to as new runs of the slices they touch; readers see the latest run
of each slice. Nothing is ever deleted.

Streaming tables are file-sink folders with their own commit log; their view
reads only committed files.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """A replacement's columns differ from the stored table's."""


# Storage folder of each namespace already looked up, by (catalog, schema).
_LOCATIONS: dict[tuple[str, str], str] = {}


@dataclass(frozen=True)
class Namespace:
    """Target ``catalog.schema`` of a job; every table it writes lives there.

    ``log_views`` keeps every view definition in the namespace's folder so
    :func:`restore_tables` can bring the tables back in a new session; a
    throwaway namespace of a one-shot job can leave it off.
    """

    catalog: str
    schema: str
    log_views: bool = True

    def table(self, name: str) -> str:
        return f"`{self.catalog}`.`{self.schema}`.`{name}`"

    def ensure(self, spark: SparkSession, location: str | None = None) -> str:
        """Create the schema if missing and return its storage folder."""
        spark.catalog.setCurrentCatalog(self.catalog)
        ddl = f"CREATE DATABASE IF NOT EXISTS `{self.catalog}`.`{self.schema}`"
        if location:
            ddl += f" LOCATION '{location}'"
        spark.sql(ddl)
        _LOCATIONS.pop((self.catalog, self.schema), None)
        return self.location(spark)

    def location(self, spark: SparkSession) -> str:
        key = (self.catalog, self.schema)
        if key not in _LOCATIONS:
            rows = spark.sql(f"DESCRIBE NAMESPACE `{self.catalog}`.`{self.schema}`").collect()
            info = {r[0]: r[1] for r in rows}
            _LOCATIONS[key] = str(info["Location"]).rstrip("/")
        return _LOCATIONS[key]


# Folder, inside a namespace's storage, logging every view definition, so a
# new session (or a catalog that forgot its views) can restore the tables.
CATALOG_LOG = "_catalog"


def _define_view(spark: SparkSession, ns: Namespace, name: str, ddl: str) -> None:
    """Run a view definition and add it to the namespace's catalog log.

    Each entry is its own folder, so streams defining views at the same time
    never share a write's temporary files.
    """
    spark.sql(ddl)
    if not ns.log_views:
        return
    defined_at = time.time_ns()
    entry = spark.createDataFrame([(name, ddl, defined_at)], "table_name string, definition string, defined_at bigint")
    entry.write.mode("errorifexists").parquet(f"{ns.location(spark)}/{CATALOG_LOG}/{defined_at}_{uuid.uuid4().hex[:8]}")


def restore_tables(spark: SparkSession, ns: Namespace, location: str | None = None) -> list[str]:
    """Re-create the namespace's missing tables from their latest logged definitions.

    The session catalog may be in memory only; the versions and slices on
    storage outlive it, and the log says which one each table shows. Tables
    the catalog still knows are left as they are (one writer per table).
    Returns the restored table names.
    """
    root = ns.ensure(spark, location)
    try:
        log = spark.read.parquet(f"{root}/{CATALOG_LOG}/*")
    except AnalysisException:
        return []
    latest = log.groupBy("table_name").agg(F.max_by("definition", "defined_at").alias("definition")).collect()
    restored = []
    for row in latest:
        if not table_exists(spark, ns, row.table_name):
            spark.sql(row.definition)
            restored.append(row.table_name)
    return sorted(restored)


def table_exists(spark: SparkSession, ns: Namespace, name: str) -> bool:
    return spark.catalog.tableExists(f"{ns.catalog}.{ns.schema}.{name}")


def _select_list(schema: StructType) -> str:
    return ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def define_view(
    spark: SparkSession,
    ns: Namespace,
    name: str,
    query: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create or replace the catalog view ``name`` over a SQL query."""
    ddl = f"CREATE OR REPLACE VIEW {ns.table(name)}"
    if comment:
        ddl += f" COMMENT '{_quote(comment)}'"
    if properties:
        props = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    _define_view(spark, ns, name, f"{ddl} AS {query}")


def folder_query(path: str, schema: StructType) -> str:
    """SQL that reads the columns of ``schema`` from a Parquet folder."""
    return f"SELECT {_select_list(schema)} FROM parquet.`{path}`"


def point_view(
    spark: SparkSession,
    ns: Namespace,
    name: str,
    path: str,
    schema: StructType,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create or replace the catalog view ``name`` over the Parquet folder ``path``."""
    define_view(spark, ns, name, folder_query(path, schema), comment, properties)


def check_same_columns(stored: StructType, new: StructType, name: str) -> None:
    """Raise unless both schemas have the same column names and types, in order."""
    a = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    b = [(f.name, f.dataType.simpleString()) for f in new.fields]
    if a != b:
        raise SchemaMismatchError(f"table {name}: stored columns {a} differ from new columns {b}")


@dataclass
class StagedTable:
    """A written but not yet published table version."""

    ns: Namespace
    name: str
    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def stage_table(
    spark: SparkSession,
    df: DataFrame,
    ns: Namespace,
    name: str,
    partition_by: list[str] | None = None,
    keep_schema: bool = False,
) -> StagedTable:
    """Write ``df`` as a new version of table ``name`` without publishing it.

    With ``keep_schema`` the new version must have the stored table's column
    names and types, or :class:`SchemaMismatchError` is raised before writing.
    A partitioned version is first rebalanced on its partition columns, so
    each partition is written by few tasks (few files) while adaptive
    execution splits a partition holding a large share of the rows.
    """
    if keep_schema and table_exists(spark, ns, name):
        check_same_columns(spark.table(ns.table(name)).schema, df.schema, name)
    version = f"v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    path = f"{ns.location(spark)}/{name}/{version}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return StagedTable(ns, name, path, df.schema)


def commit_table(
    spark: SparkSession,
    staged: StagedTable,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Publish a staged version under its table name and return the table."""
    point_view(spark, staged.ns, staged.name, staged.path, staged.schema, comment, properties)
    return spark.table(staged.ns.table(staged.name))


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    ns: Namespace,
    name: str,
    keep_schema: bool = False,
    partition_by: list[str] | None = None,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace table ``name`` with ``df``: write a new version, then publish it."""
    staged = stage_table(spark, df, ns, name, partition_by=partition_by, keep_schema=keep_schema)
    return commit_table(spark, staged, comment, properties)


# Partition column holding the run that wrote a slice; the latest run is current.
SLICE_RUN = "slice_run"
# Folder, inside a slice table, logging the runs whose write completed.
RUN_LOG = "_runs"


def append_slices(df: DataFrame, path: str, slice_columns: list[str]) -> None:
    """Write ``df`` as a new run of each slice it has rows for.

    A slice is one value of ``slice_columns`` (a load date, an id block).
    Nothing is deleted: readers see only the latest run of each slice (see
    :func:`current_slices`), so replacing a slice is one append and writing
    the same rows again leaves the same current rows. The run is logged only
    after its write has committed, and readers ignore unlogged runs, so a
    write that dies half-way never becomes visible. Runs are numbered by
    time, which assumes one writer per table at a time.
    """
    run = time.time_ns()
    # Rows of a slice meet in few tasks, so each slice gets few files.
    (
        df.hint("rebalance", *slice_columns)
        .withColumn(SLICE_RUN, F.lit(run))
        .write.mode("append")
        .partitionBy(*slice_columns, SLICE_RUN)
        .parquet(path)
    )
    spark = df.sparkSession
    spark.createDataFrame([(run,)], f"{SLICE_RUN} bigint").write.mode("append").parquet(f"{path}/{RUN_LOG}")


def has_runs(spark: SparkSession, path: str) -> bool:
    """Whether any run of the slice table is complete. Errors other than a missing table are raised."""
    try:
        return not spark.read.schema(f"{SLICE_RUN} bigint").parquet(f"{path}/{RUN_LOG}").isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _slice_view_sql(path: str, slice_columns: list[str], columns: list[str]) -> str:
    keys = ", ".join(f"`{c}`" for c in slice_columns)
    on = " AND ".join([f"t.`{c}` <=> l.`{c}`" for c in slice_columns] + [f"t.`{SLICE_RUN}` = l.`_latest`"])
    cols = ", ".join(f"t.`{c}`" for c in columns)
    committed = (
        f"(SELECT * FROM parquet.`{path}` "
        f"WHERE `{SLICE_RUN}` IN (SELECT `{SLICE_RUN}` FROM parquet.`{path}/{RUN_LOG}`))"
    )
    # There are few slices. Joined by shuffle, all rows of a slice would meet in one task.
    return (
        f"SELECT /*+ BROADCAST(l) */ {cols} FROM parquet.`{path}` t LEFT SEMI JOIN "
        f"(SELECT {keys}, max(`{SLICE_RUN}`) AS `_latest` FROM {committed} GROUP BY {keys}) l ON {on}"
    )


def current_slices(spark: SparkSession, path: str, slice_columns: list[str]) -> DataFrame:
    """The rows of the latest committed run of every slice under ``path``."""
    stored = spark.read.parquet(path)
    columns = [c for c in stored.columns if c != SLICE_RUN]
    return spark.sql(_slice_view_sql(path, slice_columns, columns))


def point_slice_view(
    spark: SparkSession,
    ns: Namespace,
    name: str,
    path: str,
    slice_columns: list[str],
    columns: list[str],
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Create or replace a catalog view over the current slices of ``path``."""
    define_view(spark, ns, name, _slice_view_sql(path, slice_columns, columns), comment, properties)
    return spark.table(ns.table(name))
