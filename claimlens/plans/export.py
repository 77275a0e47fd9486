"""Portfolio CSV export for the dashboard, and the dashboard's headline figures read back.

Both portfolio marts are written to ``<root>/<portfolio>`` as CSV with a
header. The feed reads them back with declared types and rolls them up into
the same per-portfolio figures ``portfolio_kpis`` computes from the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.marts import health_life_portfolio, property_casualty_portfolio
from claimlens.operators.rollups import portfolio_kpis, portfolio_rows
from claimlens.plans.workspace import join_path
from claimlens.rules import DEFAULT_RULES, BusinessRules
from claimlens.sources.csv_marts import (
    HEALTH_LIFE_SCHEMA,
    PROPERTY_CASUALTY_SCHEMA,
    read_csv,
    read_portfolio_csv,
    write_csv,
)


def export_portfolios(fact: DataFrame, root: str, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Write both portfolio marts as CSV; return data lines and summed claims per portfolio.

    ``fact`` is read twice; its stored subtotals will do as well.
    """
    spark = fact.sparkSession
    marts = {
        "health_life": (health_life_portfolio(fact, rules), HEALTH_LIFE_SCHEMA),
        "property_casualty": (property_casualty_portfolio(fact, rules), PROPERTY_CASUALTY_SCHEMA),
    }
    parts = []
    for name, (mart, schema) in marts.items():
        path = join_path(root, name)
        write_csv(mart, path)
        back = read_csv(spark, path, schema)
        parts.append(
            back.agg(
                F.lit(name).alias("portfolio"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("claim_count"),
            )
        )
    return parts[0].unionByName(parts[1])


def read_exported_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both exported portfolio marts under ``root`` as labelled portfolio rows."""
    return portfolio_rows(
        read_portfolio_csv(spark, join_path(root, "health_life"), "health_life"),
        read_portfolio_csv(spark, join_path(root, "property_casualty"), "property_casualty"),
    )


def dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per portfolio from the exported CSV folders under ``root``."""
    return portfolio_kpis(read_exported_rows(spark, root))
