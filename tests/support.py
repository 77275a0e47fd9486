"""Helpers for comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("claims", "customers", "products")

# Spark simple type name -> DuckDB type name, for schema comparison.
SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    """Column names, DuckDB types and rows of ``sql`` over the folder's source tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = list(rel.columns)
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    con.close()
    return names, types, rows


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_result(df) -> tuple[list[str], list[str], list[tuple]]:
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    rows = [tuple(r) for r in df.collect()]
    return names, types, rows


def compare(spark_df, tables_dir: str, sql: str) -> list[str]:
    """Differences between a Spark result and a DuckDB statement (empty when equal)."""
    s_names, s_types, s_rows = spark_result(spark_df)
    d_names, d_types, d_rows = duckdb_result(tables_dir, sql)
    problems = []
    if s_names != d_names:
        problems.append(f"columns differ: spark {s_names} duckdb {d_names}")
    mapped = [SPARK_TO_DUCKDB.get(t, t) for t in s_types]
    if mapped != d_types:
        problems.append(f"types differ: spark {mapped} duckdb {d_types}")
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; "
            f"only in spark {only_s}; only in duckdb {only_d}"
        )
    return problems
