"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = (
    "taxi_trips", "taxi_zones", "gdp_payloads", "fx_rate_files",
    "aq_locations", "aq_sensor_days", "weather_fetches",
)


def duckdb_over(landed_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables as views; the clock is UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landed_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_rows, duck_rows, columns, limit=5):
    """Rows that differ, as text; empty when the two results are equal as multisets."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {dict(zip(columns, ra))}\n  ref {dict(zip(columns, rb))}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark_df, con, sql: str):
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    ref_cols = [c for c in rel.columns]
    if ref_cols != cols:
        return [f"columns differ: spark {cols} vs reference {ref_cols}"]
    return diff_rows(spark_rows, rel.fetchall(), cols)
