"""Incremental refresh of the stored claim fact by ingestion time.

Each run takes the claims whose ``ingested_at`` is later than the high-water
mark of the last finished run, up to the newest present (or a given bound),
builds their fact rows against the current customers and products, and adds
them to the stored fact. A bound is a single instant and the range is half-open
``(previous, new]``, so rows with equal ``ingested_at`` always fall into the
same run.

Customers and products may change between runs. The store keeps the conformed
tables it used last. A run compares them with the current ones by one hash per
row. Where keys have changed, it keeps the new table and writes the fact rows of
earlier claims with such a key anew. Readers skip a stored row if a later run
changed one of its keys.

Every table of the store has a partition ``run=<n>`` for each run that wrote to
it. The table ``runs`` gets its row last. A run that stopped midway has none, so
its partitions are not read, and the next run has the same number and replaces
them. One run at a time may write to a store.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.conform import survive_customers
from claimlens.operators.lookups import DEFAULT_BROADCAST_ROWS, bounded_row_count, skew_safe_join
from claimlens.plans.fact import build_fact, write_counted_fact
from claimlens.plans.workspace import join_path
from claimlens.sources.tables import Sources

# A finished run: its claims, and the runs that kept the customers and products in force.
RUNS = (
    "run int, low_watermark_micros long, high_watermark_micros long, fact_rows long, "
    "customers int, products int, changes boolean"
)


def as_instant(micros: int) -> F.Column:
    """A timestamp literal for epoch microseconds (folded to a constant, so it reaches the scan)."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _partition(store: str, table: str, run: int) -> str:
    return join_path(store, table, f"run={run}")


def _keep(rows: DataFrame, store: str, table: str, run: int) -> DataFrame:
    """``rows`` stored as the partition of ``run``, read back."""
    path = _partition(store, table, run)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def finished_runs(spark: SparkSession, store: str) -> list[dict]:
    """One record per finished run, oldest first; none for a new store."""
    try:
        rows = spark.read.schema(RUNS).parquet(join_path(store, "runs")).orderBy("run").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in rows]


def changed_keys(before: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys whose rows differ between two versions of a table.

    Each row counts with its hash, positive in one version and negative in the
    other, so one aggregate finds the keys that don't add up to nothing.
    """
    columns = [F.col(c) for c in now.columns]
    row_hash = F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(20,0)")
    sides = [
        df.select(F.col(key), (row_hash * sign).alias("_hash"), F.lit(sign).alias("_rows")) for df, sign in ((now, 1), (before, -1))
    ]
    added = sides[0].union(sides[1]).where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_hash").alias("_hash"), F.sum("_rows").alias("_rows"))
    return added.where("_hash <> 0 or _rows <> 0").select(key)


def refresh_fact(
    spark: SparkSession,
    sources: Sources,
    store: str,
    upto: datetime | int | None = None,
    conformed_customers: DataFrame | None = None,
) -> dict:
    """Bring the store up to date with newly ingested claims and changed dimensions; returns the run record.

    ``upto`` (epoch microseconds or an aware datetime) caps the new
    high-water mark; by default the newest ``ingested_at`` present is used.
    A run with nothing new and nothing changed writes nothing and returns
    ``None`` as ``run``; a first run without a bound always leaves a fact, if an
    empty one. ``conformed_customers`` (for example the stored customer
    dimension) spares each run the survivorship over the whole customer table.
    """
    done = finished_runs(spark, store)
    previous = done[-1] if done else None
    run = len(done) + 1
    low = previous["high_watermark_micros"] if previous else None
    pending = sources.claims if low is None else sources.claims.where(F.col("ingested_at") > as_instant(low))
    if upto is not None:
        bound = upto if isinstance(upto, int) else int(upto.timestamp() * 1_000_000)
        pending = pending.where(F.col("ingested_at") <= as_instant(bound))
    high = pending.agg(F.max(F.unix_micros(F.col("ingested_at")))).first()[0]

    nothing = {"run": None, "low_watermark_micros": low, "high_watermark_micros": low, "fact_rows": 0}
    if high is None and previous is None and upto is not None:
        return nothing

    clean = conformed_customers if conformed_customers is not None else survive_customers(sources.customers)
    claims = pending.where(F.col("ingested_at") <= as_instant(high)) if high is not None else sources.claims.limit(0)
    kept, changes = {}, []
    for table, now, key in (("customers", clean, "customer_id"), ("products", sources.products, "product_code")):
        if previous:
            before = spark.read.parquet(_partition(store, table, previous[table]))
            changed = _keep(changed_keys(before, now, key), store, f"changed_{table}", run)
            if changed.isEmpty():
                kept[table] = previous[table], before
                continue
            changes.append(changed.withColumnRenamed("product_code", "claim_type").withColumn("_run", F.lit(run)))
        kept[table] = run, _keep(now, store, table, run)
    if changes and low is not None:
        earlier = _latest_change(sources.claims.where(F.col("ingested_at") <= as_instant(low)), changes)
        claims = claims.unionByName(earlier.where("_changed > 0").select(*claims.columns))
    elif previous and not changes and high is None:
        return nothing

    (customers_run, customers), (products_run, products) = kept["customers"], kept["products"]
    fact = build_fact(Sources(claims, customers, products), conformed_customers=customers)
    _, counts = write_counted_fact(fact, _partition(store, "fact", run), mode="overwrite")
    record = {
        "run": run,
        "low_watermark_micros": low,
        "high_watermark_micros": high if high is not None else low,
        "fact_rows": counts["fact_row_count"],
        "customers": customers_run,
        "products": products_run,
        "changes": bool(changes),
    }
    spark.createDataFrame([tuple(record.values())], RUNS).coalesce(1).write.mode("append").parquet(join_path(store, "runs"))
    return record


def _latest_change(rows: DataFrame, changes: list[DataFrame]) -> DataFrame:
    """``rows`` with ``_changed``, the last run that changed their customer or product, 0 if none did."""
    columns = rows.columns
    marks = []
    for key in ("customer_id", "claim_type"):
        of_key = [c.select(key, "_run") for c in changes if key in c.columns]
        if of_key:
            last = reduce(DataFrame.union, of_key).groupBy(key).agg(F.max("_run").alias(f"_{key}_run"))
            if bounded_row_count(last, DEFAULT_BROADCAST_ROWS) <= DEFAULT_BROADCAST_ROWS:
                rows = rows.join(F.broadcast(last), key, "left")
            else:
                rows = skew_safe_join(rows, last, key, "left")
            marks.append(F.col(f"_{key}_run"))
    return rows.select(*columns, F.greatest(F.lit(0), F.lit(0), *marks).alias("_changed"))


def stored_fact(spark: SparkSession, store: str) -> DataFrame:
    """The current fact: rows of all finished runs that no later run has replaced."""
    done = finished_runs(spark, store)
    if not done:
        raise FileNotFoundError(f"no finished refresh run in {store}")
    rows = spark.read.option("basePath", join_path(store, "fact")).parquet(*(_partition(store, "fact", r["run"]) for r in done))
    changes = []
    for r in done:
        if r["changes"]:
            for table in ("customers", "products"):
                changed = spark.read.parquet(_partition(store, f"changed_{table}", r["run"]))
                changes.append(changed.withColumnRenamed("product_code", "claim_type").withColumn("_run", F.lit(r["run"])))
    if changes:
        rows = _latest_change(rows, changes).where("run >= _changed").drop("_changed")
    return rows.drop("run")
