"""The three source tables: locations, required columns and schema checks.

The check reads only Parquet footers (the schema), so a missing column stops a
job before any row is scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Columns each job needs, per source table, in schema order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "claims": (
        "claim_id",
        "customer_id",
        "claim_date",
        "claim_type",
        "claim_amount",
        "status",
        "country",
    ),
    "customers": (
        "customer_id",
        "name",
        "country",
        "registration_date",
        "tier",
        "lifetime_value",
    ),
    "products": (
        "product_code",
        "product_name",
        "version",
        "effective_date",
        "end_date",
        "is_current",
        "avg_premium",
        "commission_rate",
        "risk_category",
    ),
}

SOURCE_NAMES = ("claims", "customers", "products")

SCHEMA_CHECK_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("source_type", StringType(), True),
    ]
)


class MissingColumnsError(ValueError):
    """A source lacks columns the jobs need."""


@dataclass(frozen=True)
class SourcePaths:
    claims: str
    customers: str
    products: str

    @classmethod
    def in_folder(cls, folder: str) -> "SourcePaths":
        """``<folder>/claims.parquet`` and so on."""
        base = folder.rstrip("/")
        return cls(*(f"{base}/{name}.parquet" for name in SOURCE_NAMES))

    def as_dict(self) -> dict[str, str]:
        return {"claims": self.claims, "customers": self.customers, "products": self.products}


@dataclass(frozen=True)
class Sources:
    claims: DataFrame
    customers: DataFrame
    products: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"claims": self.claims, "customers": self.customers, "products": self.products}


def read_sources(spark: SparkSession, paths: SourcePaths | str) -> Sources:
    """Lazily open the three Parquet sources (only footers are read)."""
    if isinstance(paths, str):
        paths = SourcePaths.in_folder(paths)
    return Sources(*(spark.read.parquet(p) for p in (paths.claims, paths.customers, paths.products)))


def schema_report(spark: SparkSession, sources: Sources) -> DataFrame:
    """One row per required column: present (exact, case-sensitive name) and its Spark type."""
    rows = []
    for table, frame in sources.as_dict().items():
        types = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
        for column in REQUIRED_COLUMNS[table]:
            rows.append((table, column, column in types, types.get(column)))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def missing_columns(sources: Sources) -> dict[str, list[str]]:
    missing = {}
    for table, frame in sources.as_dict().items():
        names = set(frame.columns)
        lacking = [c for c in REQUIRED_COLUMNS[table] if c not in names]
        if lacking:
            missing[table] = lacking
    return missing


def require_columns(sources: Sources) -> None:
    """Raise before any row is processed when a required column is absent."""
    missing = missing_columns(sources)
    if missing:
        detail = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in missing.items())
        raise MissingColumnsError(f"source tables lack required columns: {detail}")


def check_sources(spark: SparkSession, sources: Sources) -> DataFrame:
    """Schema report of the three sources; fails when a required column is missing."""
    require_columns(sources)
    return schema_report(spark, sources)
