"""Ready-to-run jobs over a folder holding ``claims.parquet``, ``customers.parquet`` and ``products.parquet``.

Each function takes a SparkSession and that folder and returns a DataFrame.
Jobs that write (the fact table, marts, CSV exports, stores, stream sinks and
checkpoints) put their output in a fresh run folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import (
    cleansing,
    comparison,
    conform,
    forecast,
    integrity,
    marts,
    profile,
    quality,
    reinsurance,
    release,
    repair,
    reserving,
    review,
    rollups,
    trends,
)
from claimlens.operators.lookups import CLAIM_VERSION_COLUMNS, resolve_product_versions
from claimlens.plans import batch, dimension, export, fact as fact_plan, incremental
from claimlens.plans.workspace import join_path, run_folder
from claimlens.rules import DEFAULT_RULES
from claimlens.sources.tables import SourcePaths, Sources, check_sources, read_sources
from claimlens.streaming import claims as streaming_claims
from claimlens.streaming.sources import read_claims_stream


def _sources(spark: SparkSession, tables_dir: str) -> Sources:
    return read_sources(spark, SourcePaths.in_folder(tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_plan.build_fact(_sources(spark, tables_dir))


def _claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact without customer columns, for jobs that need none: the customers are not read."""
    return fact_plan.build_fact(_sources(spark, tables_dir), columns=CLAIM_VERSION_COLUMNS)


def _stored_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact written once, for jobs that read it several times."""
    return fact_plan.write_fact(_fact(spark, tables_dir), join_path(run_folder(spark, "fact"), "fact"))


def _stored_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subtotals from which both portfolio marts are added up, written once."""
    groups = fact_plan.fact_groups(_sources(spark, tables_dir))
    return fact_plan.write_fact(groups, join_path(run_folder(spark, "fact_groups"), "groups"))


def _portfolio_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _stored_groups(spark, tables_dir)
    return rollups.portfolio_rows(marts.health_life_portfolio(g), marts.property_casualty_portfolio(g))


# Sources and conformance.


def source_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns of the three sources, present or not, with their types; fails if any is missing."""
    return check_sources(spark, _sources(spark, tables_dir))


def customer_survivorship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One conformed customer row per id."""
    return conform.survive_customers(_sources(spark, tables_dir).customers)


def canonical_name_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with the canonical-name flag."""
    return conform.flag_canonical_name(_sources(spark, tables_dir).customers)


def normalize_validity_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with calendar validity dates."""
    return conform.normalize_validity_dates(_sources(spark, tables_dir).products)


def customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim with its surviving customer."""
    return fact_plan.enriched_claims(_sources(spark, tables_dir))


def temporal_version_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched claims with every product version in force on the claim date."""
    return _fact(spark, tables_dir)


def fact_claims_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim fact, written as a table and read back."""
    work = run_folder(spark, "fact_claims_build")
    return fact_plan.write_fact(_fact(spark, tables_dir), join_path(work, "fact"))


# Integrity.


def orphan_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows with no customer row of the same id, NULL ids included."""
    s = _sources(spark, tables_dir)
    return integrity.orphan_claims(s.claims, s.customers)


def dangling_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose non-NULL customer id matches no customer (referential integrity)."""
    s = _sources(spark, tables_dir)
    return integrity.dangling_keys(s.claims, s.customers)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row of an id held by several rows, for data-steward review."""
    return integrity.duplicate_records(_sources(spark, tables_dir).customers)


def lost_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw against conformed customer ids: conformance must lose no valid id."""
    customers = _sources(spark, tables_dir).customers
    return integrity.lost_keys(customers, conform.survive_customers(customers))


# Quality checks and the gate.


def _reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the fact's rows with the columns that the reconciliation needs, and counts them as they are written."""
    s = _sources(spark, tables_dir)
    fact = fact_plan.build_fact(s, columns=["claim_id", "product_code", "customer_match_status"])
    stored, counts = fact_plan.write_counted_fact(fact, join_path(run_folder(spark, "fact_reconciliation"), "fact"))
    return quality.fact_reconciliation(stored, s.claims, counts)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the three sources, with each table's row count."""
    return quality.null_counts(_sources(spark, tables_dir).as_dict())


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated natural-key values per source (NULL keys group together)."""
    return quality.duplicate_key_groups(_sources(spark, tables_dir).as_dict())


def negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative claim amounts and negative customer lifetime values."""
    s = _sources(spark, tables_dir)
    return quality.negative_values(s.claims, s.customers)


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses, claim types and tiers outside their allowed lists."""
    s = _sources(spark, tables_dir)
    return quality.domain_violations(s.claims, s.customers, DEFAULT_RULES)


def version_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions overlapping another version of the same code (neighbour and strict rules)."""
    return quality.version_overlaps(_sources(spark, tables_dir).products)


def invalid_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions with no start or an end before the start."""
    return quality.invalid_date_ranges(_sources(spark, tables_dir).products)


def current_version_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes without exactly one current version."""
    return quality.current_version_violations(_sources(spark, tables_dir).products)


def claims_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality profile of the raw claims."""
    return quality.claims_quality_report(_sources(spark, tables_dir).claims, DEFAULT_RULES)


def customers_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality profile of the raw customers."""
    return quality.customers_quality_report(_sources(spark, tables_dir).customers, DEFAULT_RULES)


def products_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality profile of the product versions."""
    return quality.products_quality_report(_sources(spark, tables_dir).products)


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim fact against the raw claims: counts, repeated ids, unmatched lookups."""
    return _reconciliation(spark, tables_dir)


def fact_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publish verdict over the stored fact; raises when it fails."""
    gate = quality.fact_quality_gate(_reconciliation(spark, tables_dir))
    quality.enforce_gate(gate)
    return gate


# Marts.


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executive KPIs over the whole fact: counts, amounts, status rates."""
    return marts.kpi_summary(_claim_versions(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, amounts, approvals and estimated premium and commission per product version."""
    return marts.product_summary(_claim_versions(spark, tables_dir))


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, amounts and approval rate per risk category."""
    return marts.risk_summary(_claim_versions(spark, tables_dir))


def customer_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, claim-weighted customer value and claims per customer by tier."""
    return marts.customer_tier_summary(fact_plan.customer_groups(_sources(spark, tables_dir)))


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, amounts and approvals per claim country."""
    return marts.country_summary(_claim_versions(spark, tables_dir))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and amounts per status with each status's share."""
    return marts.status_summary(_claim_versions(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, amounts and approvals per calendar month."""
    return marts.monthly_summary(_claim_versions(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim history per customer and claim country."""
    return marts.customer_summary(fact_plan.customer_groups(_sources(spark, tables_dir), ["claim_country"]))


def health_life_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health and life portfolio report by tier, country and product."""
    return marts.health_life_portfolio(_fact(spark, tables_dir))


def property_casualty_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property and casualty report by country, risk and product version."""
    return marts.property_casualty_portfolio(_claim_versions(spark, tables_dir))


def top_customers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the largest claimed amounts, for account and fraud review."""
    return marts.top_customers_by_amount(fact_plan.customer_groups(_sources(spark, tables_dir)), 100)


def country_product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims by country and product with country subtotals and a grand total."""
    return marts.country_product_rollup(_claim_versions(spark, tables_dir))


def monthly_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly claims, amounts and approvals per resolved product."""
    return marts.monthly_product_summary(_claim_versions(spark, tables_dir))


def claim_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 claim amount per claim type."""
    return marts.claim_amount_quantiles_approx(_sources(spark, tables_dir).claims)


def approx_unique_customers_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per tier (HyperLogLog++)."""
    return marts.approx_unique_customers_by_tier(_fact(spark, tables_dir))


def valid_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers rows with a customer id."""
    return conform.drop_null_keys(_sources(spark, tables_dir).customers)


def default_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim fact with ``customer_tier`` (NULL tier shown as the unknown label)."""
    return conform.default_tier(_fact(spark, tables_dir), DEFAULT_RULES.unknown_customer_tier)


def portfolio_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of each portfolio, labelled with the portfolio."""
    return marts.portfolio_fact_rows(_fact(spark, tables_dir), DEFAULT_RULES)


def claim_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim count, total and mean amount over the whole fact."""
    return marts.totals_summary(_claim_versions(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved, rejected and pending claims over the whole fact."""
    return marts.status_counts_summary(_claim_versions(spark, tables_dir), DEFAULT_RULES)


def approval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate over the whole fact."""
    return marts.approval_rate_summary(_claim_versions(spark, tables_dir), DEFAULT_RULES)


def premium_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated premium and commission per resolved product version."""
    return marts.premium_commission_by_version(_claim_versions(spark, tables_dir))


def mart_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten marts over one stored fact: rows and claims covered per mart (marts are not written)."""
    work = run_folder(spark, "mart_catalog")
    stored = fact_plan.write_fact(_fact(spark, tables_dir), join_path(work, "fact"))
    groups = fact_plan.write_fact(marts.claim_groups(stored), join_path(work, "groups"))
    return marts.mart_summary(marts.build_marts(stored, groups, DEFAULT_RULES))


# Dashboard roll-ups.


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per portfolio from the two portfolio marts."""
    return rollups.portfolio_kpis(_portfolio_rows(spark, tables_dir))


def portfolio_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and amounts per portfolio and country, biggest first."""
    return rollups.portfolio_by_country(_portfolio_rows(spark, tables_dir))


def portfolio_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per portfolio and category (tier or risk), biggest first."""
    return rollups.portfolio_by_category(_portfolio_rows(spark, tables_dir))


def portfolio_approval_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate per portfolio and category from summed counts."""
    return rollups.portfolio_approval_by_category(_portfolio_rows(spark, tables_dir))


def portfolio_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty rows of each portfolio mart in key order, with the mart size."""
    g = _stored_groups(spark, tables_dir)
    return rollups.portfolio_preview(marts.health_life_portfolio(g), marts.property_casualty_portfolio(g))


# Profiling.


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the sources and of each built stage; the customer join is stored and runs once."""
    s = _sources(spark, tables_dir)
    work = run_folder(spark, "stage_row_counts")
    clean = fact_plan.write_fact(conform.survive_customers(s.customers), join_path(work, "clean_customers"))
    enriched = fact_plan.write_fact(
        fact_plan.enriched_claims(s, conformed_customers=clean), join_path(work, "enriched_claims")
    )
    return profile.stage_row_counts(
        {
            "claims": s.claims,
            "customers": s.customers,
            "products": s.products,
            "clean_customers": clean,
            "enriched_claims": enriched,
            "fact": resolve_product_versions(enriched, conform.normalize_validity_dates(s.products)),
        }
    )


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every value of the categorical columns."""
    return profile.value_frequencies(_sources(spark, tables_dir).as_dict())


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest calendar claim date."""
    return profile.date_range(_sources(spark, tables_dir).claims)


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer ids referenced by claims and held by customers."""
    s = _sources(spark, tables_dir)
    return profile.key_cardinality(s.claims, s.customers)


def amount_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean and total claim amount."""
    return profile.amount_statistics(_sources(spark, tables_dir).claims)


def duplicate_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and registration span of every repeated customer id."""
    return profile.duplicate_group_summary(_sources(spark, tables_dir).customers)


def orphan_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan claims, and how many of them have no customer id at all."""
    s = _sources(spark, tables_dir)
    return profile.orphan_breakdown(s.claims, s.customers)


def canonical_name_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows with the canonical name, another name, or none."""
    return profile.canonical_name_distribution(_sources(spark, tables_dir).customers)


def canonical_per_duplicate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For repeated ids, how many have 0, 1, 2… canonical-name rows."""
    return profile.canonical_per_duplicate_histogram(_sources(spark, tables_dir).customers)


def conformance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL ids and repeated ids before and after conformance."""
    customers = _sources(spark, tables_dir).customers
    return profile.conformance_audit(customers, conform.survive_customers(customers))


def match_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched claims that found their customer and those that did not."""
    return profile.match_status_distribution(fact_plan.enriched_claims(_sources(spark, tables_dir)))


def fact_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, rows without a product version and rows without a customer."""
    return profile.fact_coverage(_fact(spark, tables_dir))


def version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per claim type and resolved version."""
    return profile.version_usage(_claim_versions(spark, tables_dir))


def join_fanout_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many versions each claim matched; overlaps show as several rows."""
    s = _sources(spark, tables_dir)
    return profile.join_fanout_histogram(s.claims, s.products)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product versions with normalised validity dates."""
    return profile.version_history(_sources(spark, tables_dir).products)


def version_boundary_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims on the first or last day of their product version."""
    return profile.version_boundary_claims(_claim_versions(spark, tables_dir))


def unmatched_product_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims without a product version, with the reason."""
    return profile.unmatched_product_claims(_claim_versions(spark, tables_dir), _sources(spark, tables_dir).products)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim month, how late claims arrive after the event."""
    return profile.late_arrival_profile(_sources(spark, tables_dir).claims)


# Claim analysis and review.


def claim_severity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and amounts per product version and amount band, to watch large losses drift."""
    return trends.claim_severity_bands(_claim_versions(spark, tables_dir))


def customer_claim_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers have 1, 2, 3 and more claims per year."""
    return trends.customer_claim_frequency_histogram(_sources(spark, tables_dir).claims)


def version_transition_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims in the 30 days before and after each version change of a product."""
    s = _sources(spark, tables_dir)
    return trends.version_transition_claims(s.claims, s.products)


def fraud_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims that need a fraud review, with every reason, most suspicious first."""
    return review.fraud_review_queue(_sources(spark, tables_dir).claims)


def claims_feed_cleansing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted claims with repaired codes; all others go to a quarantine table with their reasons."""
    work = run_folder(spark, "claims_feed_cleansing")
    checked = fact_plan.write_fact(
        cleansing.check_claims(_sources(spark, tables_dir).claims), join_path(work, "checked")
    )
    cleansing.quarantined_claims(checked).write.parquet(join_path(work, "quarantine"))
    return cleansing.accepted_claims(checked)


def claims_reserve_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected final amount per claim quarter, from a loss development triangle that is kept as a table."""
    work = run_folder(spark, "claims_reserve_projection")
    reported = fact_plan.write_fact(
        reserving.reported_amounts(_sources(spark, tables_dir).claims), join_path(work, "reported")
    )
    triangle = fact_plan.write_fact(
        reserving.development_triangle(reported, valuation="2024-Q4"), join_path(work, "triangle")
    )
    return reserving.projected_reserves(reported, triangle)


def anonymised_claims_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims for outside analysis; no row can be traced to fewer than five customers."""
    enriched = fact_plan.enriched_claims(_sources(spark, tables_dir))
    coarse = fact_plan.write_fact(
        release.coarse_claims(enriched, DEFAULT_RULES.unknown_customer_tier),
        join_path(run_folder(spark, "anonymised_claims_release"), "coarse"),
    )
    return release.anonymised_claims(coarse, k=5)


def reinsurance_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reinsurers owe for large approved claims: 100,000 retained a claim, 2,000,000 recovered a year."""
    accepted = cleansing.accepted_claims(cleansing.check_claims(_sources(spark, tables_dir).claims))
    large = fact_plan.write_fact(
        accepted.where(F.col("claim_amount") > reinsurance.RETENTION), join_path(run_folder(spark, "reinsurance_recoveries"), "large")
    )
    return reinsurance.reinsurance_recoveries(large)


def product_version_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions without overlaps; rows in force on no day go to a table of their own."""
    products = _sources(spark, tables_dir).products
    unused = join_path(run_folder(spark, "product_version_repair"), "never_in_force")
    repair.versions_never_in_force(products).write.parquet(unused)
    return repair.repaired_versions(products)


def customer_id_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with lost ids filled in where name or attributes tell them; the rest goes to a table for review."""
    work = run_folder(spark, "customer_id_recovery")
    found = fact_plan.write_fact(repair.recover_customer_ids(_sources(spark, tables_dir).customers), join_path(work, "customers"))
    found.where("id_source = 'none'").drop("id_source").write.parquet(join_path(work, "review"))
    return found


# Batch, export and stores.


def claims_reporting_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole reporting run; marts land in a fresh folder under the shared root."""
    work = run_folder(spark, "claims_reporting_batch")
    return batch.run_reporting_batch(
        spark,
        SourcePaths.in_folder(tables_dir),
        output_root=join_path(work, "marts"),
        staging_root=join_path(work, "staging"),
    )


def reporting_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published figures that changed between the claims ingested before 2025 and all claims."""
    s = _sources(spark, tables_dir)
    work = run_folder(spark, "reporting_run_comparison")
    before = s.claims.where(F.col("ingested_at") < F.lit("2025-01-01T00:00:00Z").cast("timestamp"))
    runs = {}
    for run, claims in (("earlier", before), ("later", s.claims)):
        fact = fact_plan.write_fact(fact_plan.build_fact(Sources(claims, s.customers, s.products)), join_path(work, "fact", run))
        batch.write_marts(fact, batch.run_root(join_path(work, "marts"), run))
        runs[run] = batch.run_marts(spark, join_path(work, "marts"), run)
    return comparison.compare_marts(runs["earlier"], runs["later"])


def pending_claims_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of approval and expected cost of every pending claim; the learned weights are stored as a table."""
    s = _sources(spark, tables_dir)
    work = run_folder(spark, "pending_claims_forecast")
    accepted = cleansing.accepted_claims(cleansing.check_claims(s.claims))
    claims = fact_plan.enriched_claims(Sources(accepted, s.customers, s.products))
    claims = fact_plan.write_fact(
        claims.select("claim_id", "claim_type", "claim_amount", "status", "claim_country", "tier"), join_path(work, "claims")
    )
    decided = claims.where(F.col("status").isin("APPROVED", "REJECTED"))
    forecast.fit_approval_weights(decided, F.col("status") == "APPROVED").write.parquet(join_path(work, "weights"))
    weights = spark.read.parquet(join_path(work, "weights"))
    return forecast.forecast_claims(claims.where(F.col("status") == "PENDING"), weights)


def portfolio_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes both portfolio marts as CSV with a header; rows and claims per file set."""
    work = run_folder(spark, "portfolio_csv_export")
    return export.export_portfolios(_stored_groups(spark, tables_dir), join_path(work, "csv"))


def dashboard_feed_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the portfolio marts as CSV, then computes the dashboard figures from the files."""
    work = run_folder(spark, "dashboard_feed_from_csv")
    root = join_path(work, "csv")
    export.export_portfolios(_stored_groups(spark, tables_dir), root).collect()
    return export.dashboard_feed(spark, root)


def parquet_mart_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ten marts as Parquet folders and reads them back (no gate)."""
    work = run_folder(spark, "parquet_mart_sink")
    paths = batch.write_marts(_stored_fact(spark, tables_dir), join_path(work, "marts"), DEFAULT_RULES)
    return batch.written_mart_summary(spark, paths)


def csv_mart_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports both portfolio marts as CSV, then reads the rows back by header with declared types."""
    work = run_folder(spark, "csv_mart_source")
    root = join_path(work, "csv")
    export.export_portfolios(_stored_groups(spark, tables_dir), root).collect()
    return export.read_exported_rows(spark, root)


def customer_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the stored customer dimension from yearly deliveries (by registration year)."""
    customers = _sources(spark, tables_dir).customers
    store = join_path(run_folder(spark, "customer_dimension_merge"), "dimension")
    return dimension.merge_deliveries(spark, store, dimension.yearly_deliveries(customers))


def incremental_fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extends a stored fact run by run, as the claims arrive in four portions by ingestion time."""
    s = _sources(spark, tables_dir)
    store = join_path(run_folder(spark, "incremental_fact_refresh"), "store")
    ends = s.claims.agg(F.percentile_approx(F.unix_micros("ingested_at"), [0.25, 0.5, 0.75])).first()[0] or []
    for end in [*ends, None]:
        incremental.refresh_fact(spark, s, store, upto=end)
    return incremental.stored_fact(spark, store)


# Streaming.


def _stream_inputs(spark: SparkSession, tables_dir: str, work: str):
    s = _sources(spark, tables_dir)
    clean = streaming_claims.materialize_customers(s.customers, join_path(work, "clean_customers"))
    stream = read_claims_stream(spark, SourcePaths.in_folder(tables_dir).claims)
    return stream, clean, s.products


def streaming_fact_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the claims read as a stream, through a checkpointed Parquet sink."""
    work = run_folder(spark, "streaming_fact_claims")
    stream, clean, products = _stream_inputs(spark, tables_dir, work)
    return streaming_claims.run_fact_stream(
        stream, clean, products, join_path(work, "fact"), join_path(work, "checkpoint")
    )


def streaming_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary kept current as claims stream in; late claims update their month."""
    work = run_folder(spark, "streaming_monthly_summary")
    stream, clean, products = _stream_inputs(spark, tables_dir, work)
    return streaming_claims.run_monthly_summary_stream(stream, clean, products, work)


def streaming_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country totals kept current as claims stream in."""
    work = run_folder(spark, "streaming_country_summary")
    stream, clean, products = _stream_inputs(spark, tables_dir, work)
    return streaming_claims.run_country_summary_stream(stream, clean, products, work)


def daily_claims_with_lateness_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time claims per day from the stream; late rows go to their own sink."""
    work = run_folder(spark, "daily_claims_with_lateness_cutoff")
    stream = read_claims_stream(spark, SourcePaths.in_folder(tables_dir).claims)
    daily, _late = streaming_claims.run_daily_claims_with_cutoff(stream, work, lateness_days=7)
    return daily
