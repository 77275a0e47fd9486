"""Repairs of the reference tables: overlapping product versions, customers that lost their id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.bitfilter import among
from claimlens.operators.conform import CUSTOMER_COLUMNS, normalize_validity_dates

VERSION_COLUMNS = (
    "product_code",
    "product_name",
    "version",
    "effective_date",
    "end_date",
    "is_current",
    "avg_premium",
    "commission_rate",
    "risk_category",
)
ATTRIBUTES = ("country", "registration_date", "tier", "lifetime_value")


def _in_force_by_stretch(products: DataFrame) -> DataFrame:
    """For each stretch of days between two changes of a product: ``first_day``, ``last_day`` and the row in force, ``row``."""
    dated = normalize_validity_dates(products).select(F.struct(*VERSION_COLUMNS).alias("row")).distinct()
    start, end = F.col("row.effective_date"), F.col("row.end_date")
    valid = dated.where(start.isNotNull() & (end.isNull() | (end >= start)))
    changes = valid.select("row.product_code", F.explode(F.array(start, F.date_add(end, 1))).alias("first_day"))
    by_code = Window.partitionBy("product_code").orderBy("first_day")
    stretches = (
        changes.where("first_day is not null")
        .distinct()
        .withColumn("last_day", F.date_sub(F.lead("first_day").over(by_code), 1))
        .withColumnRenamed("product_code", "code")
    )
    holds = F.col("code").eqNullSafe(F.col("row.product_code")) & (start <= F.col("first_day")) & (end.isNull() | (end >= F.col("first_day")))
    preferred = [F.col("row.version").desc_nulls_last(), start.desc(), end.desc_nulls_first()]
    preferred += [F.col(f"row.{c}").asc_nulls_last() for c in ("product_name", "avg_premium", "commission_rate", "risk_category", "is_current")]
    rank = F.row_number().over(Window.partitionBy("code", "first_day").orderBy(*preferred))
    return stretches.join(valid, holds).withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def repaired_versions(products: DataFrame) -> DataFrame:
    """Product versions of which at most one is in force on any day.

    Of overlapping versions the highest one holds, then the one with the latest
    start and end. A version that is overridden for a while comes back as a
    second row. Gaps stay, and rows without a valid interval are left out.
    """
    order = Window.partitionBy("code").orderBy("first_day")
    goes_on = F.col("row").eqNullSafe(F.lag("row").over(order)) & (F.date_sub("first_day", 1) == F.lag("last_day").over(order))
    runs = (
        _in_force_by_stretch(products)
        .withColumn("_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(order))
        .groupBy("code", "_run", "row")
        .agg(F.min("first_day").alias("first_day"), F.max(F.coalesce("last_day", F.lit("9999-12-31").cast("date"))).alias("last_day"), F.max(F.col("last_day").isNull()).alias("open"))
    )
    own = {
        "effective_date": F.col("first_day"),
        "end_date": F.when(~F.col("open"), F.col("last_day")),
        "is_current": F.col("open"),
    }
    return runs.select(*(own.get(c, F.col(f"row.{c}")).alias(c) for c in VERSION_COLUMNS))


def versions_never_in_force(products: DataFrame) -> DataFrame:
    """The rows of ``products``, with calendar dates, that hold on no day."""
    used = _in_force_by_stretch(products).select("row").distinct()
    rows = normalize_validity_dates(products).select(F.struct(*VERSION_COLUMNS).alias("_row"))
    return rows.join(used, F.col("_row").eqNullSafe(F.col("row")), "left_anti").select("_row.*")


def recover_customer_ids(customers: DataFrame) -> DataFrame:
    """Every customers row, with a missing id filled where possible, and ``id_source``.

    The id comes from a canonical name, or else from rows with an id that have
    the same country, registration date, tier and lifetime value, if these all
    carry one and the same id. Only rows that need it are looked up, and only
    among rows that may have their attributes.
    """
    named = F.expr("try_cast(substring(name, 10) as bigint)")
    named = F.when(F.col("name") == F.concat(F.lit("Customer_"), named.cast("string")), named)
    rows = customers.select(*CUSTOMER_COLUMNS).withColumn("_named", named)
    delivered = F.col("customer_id").isNotNull()
    source = F.when(delivered, F.lit("delivered")).when(F.col("_named").isNotNull(), F.lit("name"))
    rows = rows.withColumn("id_source", source).withColumn("_id", F.coalesce("customer_id", "_named"))
    attributes = F.xxhash64(*ATTRIBUTES)
    wanted = among(rows.where("id_source is null").select(attributes.alias("attributes")))
    known = (
        customers.where(delivered & F.forall(F.array(*(F.col(c).isNotNull() for c in ATTRIBUTES)), lambda x: x))
        .where(wanted(attributes))
        .groupBy(*ATTRIBUTES)
        .agg(F.min("customer_id").alias("_same"), F.max("customer_id").alias("_other"))
        .where("_same = _other")
        .drop("_other")
    )
    looked_up = rows.where("id_source is null").join(known, list(ATTRIBUTES), "left").select(
        F.col("_same").alias("customer_id"),
        *CUSTOMER_COLUMNS[1:],
        F.when(F.col("_same").isNull(), F.lit("none")).otherwise(F.lit("attributes")).alias("id_source"),
    )
    found = rows.where("id_source is not null").select(F.col("_id").alias("customer_id"), *CUSTOMER_COLUMNS[1:], "id_source")
    return found.unionByName(looked_up)
