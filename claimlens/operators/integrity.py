"""Referential-integrity and key-conformance checks between claims and customers.

Anti and semi joins keep the probe side's grain, so repeated claims rows
count each time. The claims-to-customers anti joins go through the same
skew-safe join as enrichment: hot customer ids and NULL ids of the claims are
salted over many reducers instead of landing in one. Spark broadcasts the key
side on its own when statistics show it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.measures import count_where
from claimlens.operators.lookups import skew_safe_join
from claimlens.operators.quality import sum_rows


def customer_keys(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids (a NULL id never matches anything)."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def orphan_claims(claims: DataFrame, customers: DataFrame, fanout: dict | None = None) -> DataFrame:
    """Claims rows with no customer row of the same id; NULL-id claims are always orphans."""
    orphans = skew_safe_join(claims, customer_keys(customers), "customer_id", "left_anti", fanout)
    return orphans.select(*claims.columns)


def dangling_keys(claims: DataFrame, customers: DataFrame, fanout: dict | None = None) -> DataFrame:
    """One row: claims whose non-NULL customer id matches no customer."""
    with_key = claims.where(F.col("customer_id").isNotNull())
    missing = skew_safe_join(with_key, customer_keys(customers), "customer_id", "left_anti", fanout)
    return missing.agg(F.count(F.lit(1)).cast("long").alias("dangling_claims"))


def repeated_ids(customers: DataFrame) -> DataFrame:
    """Non-NULL customer ids held by two or more rows."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .count()
        .where(F.col("count") > 1)
        .select("customer_id")
    )


def duplicate_records(customers: DataFrame) -> DataFrame:
    """Every row of a repeated non-NULL id, ordered by id then registration date (NULL last)."""
    rows = skew_safe_join(
        customers, repeated_ids(customers), "customer_id", "left_semi", hash_columns=tuple(customers.columns)
    )
    return rows.select(*customers.columns).orderBy(
        F.col("customer_id").asc(), F.col("registration_date").asc_nulls_last()
    )


def lost_keys(customers: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """One row: raw and conformed id counts and how many valid raw ids were lost."""
    raw_ids = customer_keys(customers)
    clean_ids = clean_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    raw = customers.agg(
        F.count_distinct("customer_id").alias("raw_distinct_ids"),
        count_where(F.col("customer_id").isNull()).alias("raw_null_id_rows"),
    )
    clean = clean_customers.agg(F.count_distinct("customer_id").alias("clean_distinct_ids"))
    lost = raw_ids.join(clean_ids, on="customer_id", how="left_anti").agg(F.count(F.lit(1)).alias("lost_ids"))
    return sum_rows([raw, clean, lost], ["raw_distinct_ids", "raw_null_id_rows", "clean_distinct_ids", "lost_ids"])
