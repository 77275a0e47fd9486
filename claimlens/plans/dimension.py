"""The stored customer dimension, maintained by merging customer deliveries.

Survivorship picks the first row under a total order, so merging is associative,
commutative and idempotent: the best row of an id is the best of its best
rows in each delivery, whatever the split or order of the deliveries.

The stored table has a partition for each delivery with the delivery's own
winners, one row per delivered id, so the cost of a merge follows the delivery
and not the dimension. A delivery applied again replaces its partition. Readers
run survivorship over the partitions. Where these have become many, merge
:func:`current_dimension` into a new table as its first delivery.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.conform import CUSTOMER_COLUMNS, survive_customers
from claimlens.plans.workspace import join_path


def current_dimension(spark: SparkSession, table: str) -> DataFrame:
    """The stored dimension, one surviving row per id."""
    return survive_customers(spark.read.parquet(table).select(*CUSTOMER_COLUMNS))


def merge_delivery(table: str, name: str, delivery: DataFrame) -> None:
    """Merge one delivery of customer rows into the stored dimension. Rows without an id are never stored."""
    survive_customers(delivery).write.mode("overwrite").parquet(join_path(table, f"delivery={name}"))


def merge_deliveries(spark: SparkSession, table: str, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Merge named deliveries in order and return the stored dimension."""
    for name, delivery in deliveries.items():
        merge_delivery(table, name, delivery)
    return current_dimension(spark, table)


def yearly_deliveries(customers: DataFrame) -> dict[str, DataFrame]:
    """Split a customer table into deliveries by registration year, customers without a date last.

    Each delivery is a lazy frame whose date range is pushed down to the
    scan. An empty table is one empty delivery.
    """
    registered = F.col("registration_date")
    years = sorted(r[0] for r in customers.select(F.year(registered)).distinct().collect() if r[0] is not None)
    parts = {f"y{y}": customers.where((registered >= date(y, 1, 1)) & (registered <= date(y, 12, 31))) for y in years}
    return parts | {"undated": customers.where(registered.isNull())}
