"""Dimension lookups: customer enrichment and the effective-date product join.

Customer enrichment is an equi-join of the claims feed with a dimension that
grows with it, so it is shuffled. One customer (a fleet account) can hold a
large share of all claims, and claims with a NULL customer id all hash to the
same reducer. Both are spread by salting. A key is hot when it holds more
rows than an average reducer partition; hot keys are found with one bounded
``freqItems`` pass and one grouped count over the key column, and each gets
as many salts as partitions its rows would fill. Its claims, and all NULL-key
claims, take a deterministic salt from a hash of claim id and date; only the
hot customer rows are replicated, once per salt. Cold keys keep salt 0, so
the dimension is not blown up.

The product join is an interval join on a small, slowly changing table. It is
broadcast only after a bounded count proves the table small; beyond that the
versions are cut into calendar months and joined on (code, month), so the join
never funnels all claims of one product code into a single task. A month of a
product that holds more claims than an average partition is salted like a hot
customer.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from claimlens.functions.dates import calendar_date

ENRICHED_COLUMNS = (
    "claim_id",
    "customer_id",
    "claim_date",
    "claim_type",
    "claim_amount",
    "status",
    "claim_country",
    "customer_name",
    "customer_country",
    "registration_date",
    "tier",
    "lifetime_value",
    "customer_match_status",
)

PRODUCT_COLUMNS = (
    "product_code",
    "product_name",
    "avg_premium",
    "commission_rate",
    "risk_category",
    "product_effective_date",
    "product_end_date",
    "product_version",
    "product_is_current",
)

FACT_COLUMNS = ENRICHED_COLUMNS + PRODUCT_COLUMNS
# Fact columns that take a lookup of the claim's customer.
CUSTOMER_COLUMNS = ENRICHED_COLUMNS[7:]
# All others: what the claim itself and its product version say.
CLAIM_VERSION_COLUMNS = ENRICHED_COLUMNS[:7] + PRODUCT_COLUMNS

# Largest product table broadcast to every task; larger ones use the month-bucket join.
DEFAULT_BROADCAST_ROWS = 100_000
# Smallest support freqItems accepts; it caps the hot-key candidates at 10,000.
MIN_FREQ_SUPPORT = 1e-4

# Earliest month with a bucket of its own in the month-bucket join: January 1990.
FIRST_MONTH = 1990 * 12

_SALT = "_salt"
_BUCKET = "_bucket"

# Fan-outs already measured in this session, by (plan hash, key, partitions).
_FANOUT_MEMO: dict[tuple, dict] = {}
_FANOUT_MEMO_SIZE = 64

# Columns hashed into a claim's salt: deterministic (a recomputed task assigns
# the same salts) and already read by the fact, so the scan stays pruned.
SALT_COLUMNS = ("claim_id", "claim_date")


def default_partitions(df: DataFrame) -> int:
    """Reducer count of the customer join: the session's shuffle partitions, at least 2."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(2, int(conf))
    except ValueError:
        return 200


def heavy_keys(df: DataFrame, key: str, support: float) -> list:
    """Keys that may hold at least ``support`` of the rows with a non-NULL key.

    One scan of the key column with map-side combining; the answer holds at
    most ``1/support`` values (false positives possible, no misses), so the
    driver receives a bounded list whatever the data size.
    """
    row = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support).first()
    if row is None or row[0] is None:
        return []
    return sorted(v for v in row[0] if v is not None)


def hot_key_fanout(df: DataFrame, key: str = "customer_id", partitions: int | None = None) -> dict:
    """Keys holding more rows than an average reducer partition, with the number of salts each needs.

    With ``P`` partitions a key is hot when it holds more than ``1/P`` of the
    rows. Candidates come from :func:`heavy_keys` (at most ``min(P, 10,000)``),
    one grouped count over the key column gives their exact sizes and the
    total, and each hot key gets ``ceil(rows / (total / P))`` salts. The salts
    over all hot keys add up to at most about ``P``, so the replicated
    dimension rows stay bounded whatever the skew.

    The answer only decides how rows are spread, never what a join returns,
    so it is remembered per input plan for the rest of the session.
    """
    partitions = partitions or default_partitions(df)
    memo_key = (df.semanticHash(), key, partitions)
    if memo_key in _FANOUT_MEMO:
        return dict(_FANOUT_MEMO[memo_key])
    fanout = measure_fanout(df, key, partitions)
    if len(_FANOUT_MEMO) >= _FANOUT_MEMO_SIZE:
        _FANOUT_MEMO.pop(next(iter(_FANOUT_MEMO)))
    _FANOUT_MEMO[memo_key] = fanout
    return dict(fanout)


def measure_fanout(df: DataFrame, key: str, partitions: int) -> dict:
    """:func:`hot_key_fanout` measured anew, for inputs seen only once such as micro-batches."""
    candidates = heavy_keys(df, key, max(1.0 / partitions, MIN_FREQ_SUPPORT))
    if not candidates:
        return {}
    k = F.col(key)
    grouped = df.groupBy(F.when(k.isin(candidates), k).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    counts = [(r["_k"], r["_n"]) for r in grouped.collect()]
    total = sum(n for _, n in counts)
    per_partition = total / partitions
    return {
        key_value: math.ceil(n / per_partition)
        for key_value, n in counts
        if key_value is not None and n > per_partition
    }


def enriched_claim_columns(claims: DataFrame) -> DataFrame:
    """The claim's own fact columns: calendar claim date and ``claim_country``."""
    types = {f.name: f.dataType for f in claims.schema.fields}
    return claims.select(
        "claim_id",
        "customer_id",
        calendar_date(F.col("claim_date"), types["claim_date"]).alias("claim_date"),
        "claim_type",
        "claim_amount",
        "status",
        F.col("country").alias("claim_country"),
    )


def salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fanout: dict,
    partitions: int,
    hash_columns: tuple[str, ...] = SALT_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt, so that rows match under the same key and salt exactly where they matched before.

    Left rows of a hot key take a salt from a hash of ``hash_columns``; the
    right rows of a hot key are repeated once per salt. NULL keys never match,
    so their left rows are spread over all ``partitions`` without any copy.
    """
    k = F.col(key)
    row_hash = F.xxhash64(*(F.col(c) for c in hash_columns))
    null_salt = F.pmod(row_hash, F.lit(partitions))
    if not fanout:
        left = left.withColumn(_SALT, F.when(k.isNull(), null_salt).otherwise(F.lit(0)).cast("int"))
        return left, right.withColumn(_SALT, F.lit(0))
    # At most min(P, 10,000) rows, so this table is safe to broadcast.
    hot = F.broadcast(
        left.sparkSession.createDataFrame(
            [(v, int(n)) for v, n in sorted(fanout.items())],
            StructType([StructField(key, left.schema[key].dataType), StructField("_fanout", IntegerType())]),
        )
    )
    salt = (
        F.when(F.col("_fanout").isNotNull(), F.pmod(row_hash, F.col("_fanout")))
        .when(k.isNull(), null_salt)
        .otherwise(F.lit(0))
    )
    left = left.join(hot, on=key, how="left").withColumn(_SALT, salt.cast("int")).drop("_fanout")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_fanout"), F.lit(1)) - F.lit(1))
    right = right.join(hot, on=key, how="left").withColumn(_SALT, F.explode(copies)).drop("_fanout")
    return left, right


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    fanout: dict | None = None,
    partitions: int | None = None,
    hash_columns: tuple[str, ...] = SALT_COLUMNS,
) -> DataFrame:
    """Equi-join on ``key`` that spreads hot keys and NULL keys of ``left`` over many reducers.

    ``right`` must hold at most one row per key (a dimension or a key set).
    ``fanout`` maps hot keys to their salt count (:func:`hot_key_fanout` on
    ``left`` when ``None``); see :func:`salted`. Works for inner, left outer,
    left semi and left anti joins.
    """
    partitions = partitions or default_partitions(left)
    if fanout is None:
        fanout = hot_key_fanout(left, key, partitions)
    left, right = salted(left, right, key, fanout, partitions, hash_columns)
    return left.join(right, on=[key, _SALT], how=how).drop(_SALT)


def enrich_claims(
    claims: DataFrame,
    clean_customers: DataFrame,
    fanout: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Left-join each claims row to its surviving customer; one row per claims row.

    ``clean_customers`` must hold one row per non-NULL id. ``fanout`` maps hot
    customer ids to their number of salts (see :func:`hot_key_fanout`, used
    when ``None``); pass ``{}`` to salt nothing but NULL keys.
    """
    cust = clean_customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("country").alias("customer_country"),
        "registration_date",
        "tier",
        "lifetime_value",
        F.lit(True).alias("_matched"),
    )
    if fanout is None:
        fanout = hot_key_fanout(claims, "customer_id", partitions)
    joined = skew_safe_join(enriched_claim_columns(claims), cust, "customer_id", "left", fanout, partitions)
    matched = F.when(F.col("_matched"), F.lit("MATCHED")).otherwise(F.lit("UNMATCHED"))
    return joined.select(*ENRICHED_COLUMNS[:-1], matched.alias("customer_match_status"))


def _version_side(products_dated: DataFrame) -> DataFrame:
    return products_dated.select(
        F.col("product_code").alias("_p_code"),
        F.col("product_name").alias("_p_name"),
        F.col("avg_premium").alias("_p_premium"),
        F.col("commission_rate").alias("_p_rate"),
        F.col("risk_category").alias("_p_risk"),
        F.col("effective_date").alias("_p_start"),
        F.col("end_date").alias("_p_end"),
        F.col("version").alias("_p_version"),
        F.col("is_current").alias("_p_current"),
    )


def _in_force() -> Column:
    d = F.col("claim_date")
    return (
        (F.col("claim_type") == F.col("_p_code"))
        & (F.col("_p_start") <= d)
        & (F.col("_p_end").isNull() | (d <= F.col("_p_end")))
    )


def _with_version(joined: DataFrame, claim_columns: list[str]) -> DataFrame:
    return joined.select(
        *claim_columns,
        F.col("_p_code").alias("product_code"),
        F.col("_p_name").alias("product_name"),
        F.col("_p_premium").alias("avg_premium"),
        F.col("_p_rate").alias("commission_rate"),
        F.col("_p_risk").alias("risk_category"),
        F.col("_p_start").alias("product_effective_date"),
        F.col("_p_end").alias("product_end_date"),
        F.col("_p_version").alias("product_version"),
        F.col("_p_current").alias("product_is_current"),
    )


def bounded_row_count(df: DataFrame, limit: int) -> int:
    """Rows of ``df``, counting no further than ``limit + 1``."""
    return df.limit(limit + 1).count()


def resolve_product_versions(
    claims: DataFrame,
    products_dated: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left interval join: every version whose validity contains the claim date.

    Needs ``claim_type`` and ``claim_date`` and keeps all columns of ``claims``.

    Both ends are inclusive, a NULL end is open, a NULL start or claim date
    never matches, and ``is_current`` is ignored. A claim in a gap keeps one
    row with NULL product columns; a claim matching k overlapping versions
    appears k times, so overlaps stay visible to the reconciliation gate.
    """
    versions = _version_side(products_dated)
    if bounded_row_count(versions, broadcast_rows) <= broadcast_rows:
        return _with_version(claims.join(F.broadcast(versions), _in_force(), "left"), claims.columns)
    return _resolve_by_month(claims, versions)


def _month_index(date_col: Column) -> Column:
    return F.year(date_col) * F.lit(12) + F.month(date_col) - F.lit(1)


def _resolve_by_month(claims: DataFrame, versions: DataFrame) -> DataFrame:
    """Shuffle variant for a large version table: equi-join on (code, month) plus the range.

    Each version is repeated once per calendar month it covers, and a claim
    meets only the versions of its own month. Months before FIRST_MONTH count
    as one bucket and so do those after the current one, which bounds the
    copies of versions that are open or end in the year 9999. A bucket with
    more claims than an average partition is salted; claims without a code or
    date match nothing and are spread over all tasks.
    """
    today = date.today()
    last = today.year * 12 + today.month

    def bounded(month: Column) -> Column:
        return F.greatest(F.lit(FIRST_MONTH), F.least(month, F.lit(last)))

    start, end = bounded(_month_index(F.col("_p_start"))), bounded(_month_index(F.coalesce("_p_end", F.lit(today))))
    right = (
        versions.where("_p_start is not null and (_p_end is null or _p_end >= _p_start)")
        .withColumn("_v_month", F.explode(F.sequence(start, end)))
        .withColumn(_BUCKET, F.xxhash64("_p_code", "_v_month"))
        .drop("_v_month")
    )
    known = F.col("claim_type").isNotNull() & F.col("claim_date").isNotNull()
    month = bounded(_month_index(F.col("claim_date")))
    left = claims.withColumn(_BUCKET, F.when(known, F.xxhash64("claim_type", month)))
    partitions = default_partitions(claims)
    hashed = tuple(c for c in SALT_COLUMNS if c in claims.columns)
    left, right = salted(left, right, _BUCKET, hot_key_fanout(left, _BUCKET, partitions), partitions, hashed)
    right = right.withColumnsRenamed({_BUCKET: "_v_bucket", _SALT: "_v_salt"})
    same = (F.col(_BUCKET) == F.col("_v_bucket")) & (F.col(_SALT) == F.col("_v_salt")) & _in_force()
    return _with_version(left.join(right, same, "left"), claims.columns)
