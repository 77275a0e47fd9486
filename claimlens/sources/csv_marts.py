"""CSV export of the portfolio marts and typed CSV import for the dashboard feed.

The writer emits a header line in mart column order; NULL becomes an empty
field and text holding a comma, quote or line break is quoted. Doubles are
printed by Spark in a form that reads back to the same value (including
exponent notation such as ``1.6E8``). The reader never infers types: it
parses by header against the mart's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

HEALTH_LIFE_SCHEMA = StructType(
    [
        StructField("customer_tier", StringType()),
        StructField("claim_country", StringType()),
        StructField("product_code", StringType()),
        StructField("product_name", StringType()),
        StructField("claim_count", LongType()),
        StructField("total_claim_amount", DoubleType()),
        StructField("average_claim_amount", DoubleType()),
        StructField("approved_claims", LongType()),
        StructField("rejected_claims", LongType()),
        StructField("pending_claims", LongType()),
        StructField("approval_rate", DoubleType()),
    ]
)

PROPERTY_CASUALTY_SCHEMA = StructType(
    [
        StructField("claim_country", StringType()),
        StructField("risk_category", StringType()),
        StructField("product_code", StringType()),
        StructField("product_name", StringType()),
        StructField("product_version", IntegerType()),
        StructField("claim_count", LongType()),
        StructField("total_claim_amount", DoubleType()),
        StructField("average_claim_amount", DoubleType()),
        StructField("approved_claims", LongType()),
        StructField("rejected_claims", LongType()),
        StructField("avg_premium", IntegerType()),
        StructField("commission_rate", IntegerType()),
        StructField("approval_rate", DoubleType()),
        StructField("estimated_premium", LongType()),
        StructField("estimated_commission", DoubleType()),
    ]
)

PORTFOLIO_SCHEMAS = {
    "health_life": HEALTH_LIFE_SCHEMA,
    "property_casualty": PROPERTY_CASUALTY_SCHEMA,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as header-first CSV part files."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        # The writer trims text by default.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


# Read-side NULL marker. The parser hands a bare empty field over as this
# marker and a quoted empty field ("") as an empty string, so NULL and ''
# stay apart; the marker itself never occurs in exported text.
_BARE_EMPTY_FIELD = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header-first CSV with the declared schema: a bare empty field is NULL, ``""`` is ''."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", _BARE_EMPTY_FIELD)
        .option("emptyValue", "")
        # Quoted fields may hold line breaks; exported marts are small, so whole-file parsing is cheap.
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )


def read_portfolio_csv(spark: SparkSession, path: str, portfolio: str) -> DataFrame:
    """An exported portfolio mart, typed, without rows lacking a product code."""
    df = read_csv(spark, path, PORTFOLIO_SCHEMAS[portfolio])
    return df.where(F.col("product_code").isNotNull() & (F.col("product_code") != F.lit("")))
