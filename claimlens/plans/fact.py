"""The conformed claim fact: claims × surviving customer × product versions in force.

``build_fact`` returns the lazy plan: survivorship (a per-id top-1 limited
before the shuffle), a salted shuffle join to customers, and a size-checked
broadcast interval join to product versions. ``write_fact`` materialises it as a Parquet
table and returns the table read back, which cuts the lineage so that marts,
reports and the gate all scan the stored fact instead of re-running the
joins, and a lost executor costs a re-read, not a recomputation.

Summaries need no fact. Those without customer columns leave the customer join
out, and :func:`customer_groups` adds up claims before they meet the customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimlens.operators.conform import normalize_validity_dates, survive_customers
from claimlens.operators.lookups import (
    CLAIM_VERSION_COLUMNS,
    CUSTOMER_COLUMNS,
    DEFAULT_BROADCAST_ROWS,
    FACT_COLUMNS,
    enrich_claims,
    enriched_claim_columns,
    resolve_product_versions,
)
from claimlens.operators.marts import claim_groups
from claimlens.operators.quality import fact_row_counts
from claimlens.sources.tables import Sources


def clean_customers(sources: Sources) -> DataFrame:
    return survive_customers(sources.customers)


def enriched_claims(
    sources: Sources,
    fanout: dict | None = None,
    partitions: int | None = None,
    conformed_customers: DataFrame | None = None,
) -> DataFrame:
    """Claims with their surviving customer; ``conformed_customers`` skips survivorship when given."""
    dimension = conformed_customers if conformed_customers is not None else clean_customers(sources)
    return enrich_claims(sources.claims, dimension, fanout, partitions)


def build_fact(
    sources: Sources,
    fanout: dict | None = None,
    partitions: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    conformed_customers: DataFrame | None = None,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Lazy fact plan: one row per claims row and product version in force (or none).

    ``columns`` names the fact columns that are wanted. The customer lookup
    changes no row count, so it is left out when none of them comes from it.

    ``fanout`` maps hot customer ids to their salt count (found from the data
    when ``None``); ``partitions`` sizes the salting (default: shuffle partitions).

    ``conformed_customers`` may supply an already conformed dimension (for
    example the stored one kept by :mod:`claimlens.plans.dimension`); it must
    hold one row per customer id.
    """
    if set(columns).isdisjoint(CUSTOMER_COLUMNS):
        claims = enriched_claim_columns(sources.claims)
    else:
        claims = enriched_claims(sources, fanout, partitions, conformed_customers)
    resolved = resolve_product_versions(claims, normalize_validity_dates(sources.products), broadcast_rows)
    return resolved.select(*columns)


def customer_groups(sources: Sources, keys: Sequence[str] = ()) -> DataFrame:
    """Subtotals of the fact per customer id and ``keys``, with the customer's name, tier and lifetime value.

    Claims are added up before they are joined to the customers. A task sends
    on one row per customer and group at most, so a customer with a third of
    all claims needs no salting, and each id is in one place to be counted.
    """
    groups = claim_groups(build_fact(sources, columns=CLAIM_VERSION_COLUMNS), ("customer_id", *keys))
    customers = clean_customers(sources).select(
        "customer_id", F.col("name").alias("customer_name"), "tier", "lifetime_value"
    )
    return groups.join(customers, "customer_id", "left")


def fact_groups(sources: Sources) -> DataFrame:
    """The subtotals that most marts add up (:func:`claim_groups`), straight from the plan of the fact."""
    return claim_groups(build_fact(sources))


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the fact as a Parquet table at ``path`` and return it read back.

    The stored table cuts the lineage: later reports and marts scan it
    instead of re-running the joins, and a lost executor costs a re-read.
    """
    fact.write.mode(mode).parquet(path)
    return fact.sparkSession.read.parquet(path)


def write_counted_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> tuple[DataFrame, dict]:
    """:func:`write_fact`, with the row counts for the reconciliation taken while the rows are written."""
    seen = Observation()
    stored = write_fact(fact.observe(seen, *fact_row_counts()), path, mode)
    return stored, seen.get
