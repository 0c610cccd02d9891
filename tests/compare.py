"""Row-set comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("order_batch", "order_json_lines", "order_csv_lines", "events")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, duck: tuple[list[str], list[tuple]], key: list[str] | None = None, rel: float = 1e-9):
    """Assert equal row multisets, matching rows by ``key`` (or all columns)."""
    cols, drows = duck
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    key_idx = [cols.index(k) for k in (key or cols)]

    def sort_key(row):
        return tuple((0, "") if row[i] is None else (1, str(_norm(row[i]))) for i in key_idx)

    for s, d in zip(sorted(srows, key=sort_key), sorted(drows, key=sort_key)):
        for c, a, b in zip(cols, s, d):
            assert _same(a, b, rel), f"column {c}: spark {a!r} != duckdb {b!r} in row {s}"
