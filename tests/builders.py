"""Small hand-built source tables for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CLAIMS = StructType(
    [
        StructField("claim_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("claim_date", TimestampNTZType()),
        StructField("claim_type", StringType()),
        StructField("claim_amount", DoubleType()),
        StructField("status", StringType()),
        StructField("country", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("registration_date", DateType()),
        StructField("tier", StringType()),
        StructField("lifetime_value", DoubleType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_code", StringType()),
        StructField("product_name", StringType()),
        StructField("version", IntegerType()),
        StructField("effective_date", StringType()),
        StructField("end_date", StringType()),
        StructField("is_current", BooleanType()),
        StructField("avg_premium", IntegerType()),
        StructField("commission_rate", IntegerType()),
        StructField("risk_category", StringType()),
    ]
)

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """A wall-clock timestamp from 'YYYY-MM-DD[ HH:MM]'."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt)


def utc(text: str) -> dt.datetime:
    return ts(text).replace(tzinfo=UTC)


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def claims(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (claim_id, customer_id, claim_date, type, amount, status, country[, ingested_at])."""
    full = []
    for r in rows:
        r = list(r)
        if len(r) == 7:
            r.append(utc("2030-01-01"))
        r[2] = ts(r[2]) if isinstance(r[2], str) or r[2] is None else r[2]
        full.append(tuple(r))
    return spark.createDataFrame(full, CLAIMS)


def customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (customer_id, name, country, registration_date, tier, lifetime_value)."""
    return spark.createDataFrame([(r[0], r[1], r[2], d(r[3]), r[4], r[5]) for r in rows], CUSTOMERS)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (code, version, effective_date, end_date[, is_current, premium, rate, risk])."""
    full = []
    for r in rows:
        code, version, start, end = r[:4]
        rest = list(r[4:]) + [None] * (4 - len(r[4:]))
        current = rest[0] if len(r) > 4 else end is None
        full.append((code, f"{code.title()} Cover", version, start, end, current, rest[1] or 1000, rest[2] or 5, rest[3] or "LOW"))
    return spark.createDataFrame(full, PRODUCTS)


STANDARD_PRODUCTS = [
    ("AUTO", 1, "2012-01-01", "2018-12-31"),
    ("AUTO", 2, "2019-01-01", None),
    ("HOME", 1, "2014-01-01", "2020-06-30"),
    ("HOME", 2, "2020-07-01", "2020-07-01"),
    ("HOME", 3, "2020-07-02", None),
    ("HEALTH", 1, "2016-01-01", None),
    ("LIFE", 1, "2015-01-01", "2021-02-28"),
    ("LIFE", 2, "2021-04-01", None),
]
