"""Conformance: key filters, name flags, record survivorship, date normalisation.

Survivorship keeps the first row per id under a fixed total order. Spark
plans ``row_number() == 1`` with a per-task group limit ahead of the shuffle,
so an id held by millions of rows (a fleet account, a bulk import) is cut to
one row inside every task and never lands whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import calendar_date
from claimlens.functions.names import is_canonical_name

CUSTOMER_COLUMNS = ("customer_id", "name", "country", "registration_date", "tier", "lifetime_value")


def drop_null_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows whose key is not NULL."""
    return df.where(F.col(key).isNotNull())


def flag_canonical_name(customers: DataFrame) -> DataFrame:
    """All rows unchanged, plus ``is_canonical_name`` (NULL when name or id is NULL)."""
    return customers.withColumn(
        "is_canonical_name", is_canonical_name(F.col("name"), F.col("customer_id"))
    )


def survivor_order() -> list[Column]:
    """Sort order that puts the preferred record of an id first.

    Canonical name, then a non-canonical name, then no name; latest
    registration date; highest lifetime value (NaN above every number, as
    Spark orders it); then name, country and tier ascending by code point.
    NULLs go last at every step. Rows equal on all of these are equal in
    every column, so the pick does not depend on row order or partitioning.
    """
    flag = is_canonical_name(F.col("name"), F.col("customer_id"))
    return [
        F.when(flag, F.lit(0)).when(~flag, F.lit(1)).otherwise(F.lit(2)),
        F.col("registration_date").desc_nulls_last(),
        F.col("lifetime_value").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("tier").asc_nulls_last(),
    ]


def survive_customers(customers: DataFrame) -> DataFrame:
    """One conformed row per non-NULL ``customer_id``, chosen by the fixed preference order.

    Written as ``row_number() == 1`` over the id: Spark plans it with a
    partial group limit before the shuffle, so every task forwards at most
    one row per id and a hot id never reaches one reducer as raw rows. The
    result does not depend on row order or partitioning, and applying it to
    its own output changes nothing.
    """
    by_id = Window.partitionBy("customer_id").orderBy(*survivor_order())
    return (
        drop_null_keys(customers.select(*CUSTOMER_COLUMNS))
        .withColumn("_rank", F.row_number().over(by_id))
        .where(F.col("_rank") == 1)
        .select(*CUSTOMER_COLUMNS)
    )


def normalize_validity_dates(products: DataFrame) -> DataFrame:
    """Products with ``effective_date`` and ``end_date`` as calendar dates (NULL if unreadable)."""
    types = {f.name: f.dataType for f in products.schema.fields}
    return products.withColumns(
        {
            "effective_date": calendar_date(F.col("effective_date"), types["effective_date"]),
            "end_date": calendar_date(F.col("end_date"), types["end_date"]),
        }
    )


def default_tier(df: DataFrame, label: str, tier: str = "tier", out: str = "customer_tier") -> DataFrame:
    """Adds ``customer_tier``: the tier, or ``label`` when it is NULL."""
    return df.withColumn(out, F.coalesce(F.col(tier), F.lit(label)))


def portfolio_filter(fact: DataFrame, codes: tuple[str, ...] | list[str]) -> DataFrame:
    """Fact rows whose resolved ``product_code`` is one of ``codes`` (exact text)."""
    return fact.where(F.col("product_code").isin(list(codes)))
