"""Erasure of customers from stored claims data.

A store holds four tables: ``claims``, ``customers``, the claim ``fact`` and the
``customer_summary``. Each copy of them is a run, at ``<store>/<table>/run=<run>``.
An erasure writes a new copy without the customers, publishes it, and only then
empties the older ones. So there is a complete copy at any time, and an erasure
that was stopped is completed by starting it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.bitfilter import among
from claimlens.operators.conform import CUSTOMER_COLUMNS
from claimlens.operators.lookups import skew_safe_join
from claimlens.operators.marts import customer_summary
from claimlens.operators.repair import recover_customer_ids
from claimlens.plans.batch import publish, published_run
from claimlens.plans.fact import build_fact, write_fact
from claimlens.plans.workspace import join_path
from claimlens.sources.tables import Sources

TABLES = ("claims", "customers", "fact", "customer_summary")


def _place(store: str, table: str, run: str) -> str:
    return join_path(store, table, f"run={run}")


def stored_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the copy that was published last."""
    return spark.read.parquet(_place(store, table, published_run(spark, store)))


def store_claims_data(spark: SparkSession, sources: Sources, store: str) -> None:
    """Write the four tables as a new copy and publish it."""
    run = uuid.uuid4().hex
    sources.claims.write.parquet(_place(store, "claims", run))
    sources.customers.write.parquet(_place(store, "customers", run))
    written = Sources(*(spark.read.parquet(_place(store, t, run)) for t in ("claims", "customers")), sources.products)
    fact = write_fact(build_fact(written), _place(store, "fact", run))
    customer_summary(fact).write.parquet(_place(store, "customer_summary", run))
    publish(spark, store, run)


def without_customers(sources: Sources, erased: DataFrame) -> Sources:
    """The sources without the customers whose ``customer_id`` is in ``erased``.

    Their claims stay, with a NULL customer id. All their customer rows go, those
    too that had lost the id and can be traced back to it. Rows of most other
    customers are told apart where they are read and never shuffled.
    """
    ids = erased.select("customer_id").where("customer_id is not null").distinct()
    suspect = among(ids)(F.col("customer_id"))
    found = skew_safe_join(sources.claims.where(suspect), ids.withColumn("_erased", F.lit(True)), "customer_id", "left")
    cleared = found.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id")))
    claims = sources.claims.where(~suspect).unionByName(cleared.select(*sources.claims.columns))
    recovered = recover_customer_ids(sources.customers)
    kept = recovered.where(~suspect).unionByName(recovered.where(suspect).join(ids, "customer_id", "left_anti"))
    delivered = F.when(F.col("id_source") == "delivered", F.col("customer_id")).alias("customer_id")
    return Sources(claims.select(*sources.claims.columns), kept.select(delivered, *CUSTOMER_COLUMNS[1:]), sources.products)


def _holds_any(sources: Sources, erased: DataFrame) -> bool:
    known = sources.claims.select("customer_id").union(recover_customer_ids(sources.customers).select("customer_id"))
    suspect = among(erased.select("customer_id"))(F.col("customer_id"))
    return not known.where(suspect).join(erased, "customer_id", "left_semi").isEmpty()


def _empty_older_copies(spark: SparkSession, store: str) -> None:
    """Replace every table of the other runs, those of stopped runs included, by one without rows."""
    current = published_run(spark, store)
    for table in TABLES:
        copies = spark.read.option("basePath", join_path(store, table)).parquet(join_path(store, table))
        schema = copies.drop("run").schema
        for row in copies.where(F.col("run") != current).select("run").distinct().collect():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(_place(store, table, row["run"]))


def erase_customers(spark: SparkSession, store: str, products: DataFrame, erased: DataFrame) -> DataFrame:
    """Erase the customers in ``erased`` (``customer_id``) from all tables of the store; returns the stored fact.

    Nothing is written again when the store no longer holds any of them.
    """
    held = Sources(stored_table(spark, store, "claims"), stored_table(spark, store, "customers"), products)
    if _holds_any(held, erased):
        store_claims_data(spark, without_customers(held, erased), store)
    _empty_older_copies(spark, store)
    return stored_table(spark, store, "fact")
