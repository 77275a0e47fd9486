"""Cleansing of the claims feed: repaired codes, one accepted row per claim, reasons for all others."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.rules import DEFAULT_RULES, BusinessRules

CODE_COLUMNS = ("claim_type", "status", "country")
# Among rows of one claim that are equally new and complete, the lowest of these wins, in this order.
TIE_COLUMNS = ("customer_id", "claim_date", "claim_type", "claim_amount", "status", "country")


def repaired_code(code: Column) -> Column:
    """The code without any white space and with a-z as A-Z; NULL when nothing is left."""
    text = F.translate(F.regexp_replace(code, r"(?U)\s+", ""), ascii_lowercase, ascii_uppercase)
    return F.when(text != "", text)


def check_claims(claims: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Every claims row with repaired codes, plus ``delivered`` (the row as it came) and ``reasons``.

    ``reasons`` is empty for accepted rows. A row can break several source
    checks; a row that breaks none is a ``repeated_claim`` unless it is the
    newest, then most complete, then lowest row of its claim. NULLs pass the
    checks. Each claim is ranked on its own, so the work splits by claim id.
    """
    checks = {
        "unknown_claim_type": ~F.col("claim_type").isin(list(rules.allowed_claim_types)),
        "unknown_status": ~F.col("status").isin(list(rules.allowed_statuses)),
        "negative_amount": F.col("claim_amount") < 0,
    }
    failed = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in checks.items())))
    checked = (
        claims.withColumn("delivered", F.struct(*claims.columns))
        .withColumns({c: repaired_code(F.col(c)) for c in CODE_COLUMNS})
        .withColumn("reasons", failed)
    )
    nulls = sum((F.col(c).isNull().cast("int") for c in TIE_COLUMNS), F.lit(0))
    # Rows that fail a check rank behind all others, so they never displace a good one.
    best_first = Window.partitionBy("claim_id").orderBy(
        F.size("reasons") > 0,
        F.col("ingested_at").desc_nulls_last(),
        nulls,
        *(F.col(c).asc_nulls_last() for c in TIE_COLUMNS),
        *(F.col(f"delivered.{c}").asc_nulls_last() for c in CODE_COLUMNS),
    )
    repeated = (F.size("reasons") == 0) & (F.row_number().over(best_first) > 1)
    return checked.withColumn("reasons", F.when(repeated, F.array(F.lit("repeated_claim"))).otherwise(F.col("reasons")))


def accepted_claims(checked: DataFrame) -> DataFrame:
    """The accepted rows of :func:`check_claims`, in the columns of the feed."""
    return checked.where(F.size("reasons") == 0).drop("delivered", "reasons")


def quarantined_claims(checked: DataFrame) -> DataFrame:
    """All other rows as they were delivered, each with its ``reasons``."""
    return checked.where(F.size("reasons") > 0).select("delivered.*", "reasons")
