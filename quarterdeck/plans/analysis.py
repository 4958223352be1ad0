"""Audit, dimension and reconciliation jobs over the raw and refined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.dates import compact_date
from quarterdeck.operators import audits, dimensions, panel, reports, revisions
from quarterdeck.operators.compare import compare_tables
from quarterdeck.operators.conform import conform
from quarterdeck.operators.quality import reason_counts, with_reasons
from quarterdeck.plans.landed import silver_from_variant
from quarterdeck.plans.medallion import run_store, filings, gold_of, silver_of
from quarterdeck.schemas import SILVER_MEASURES
from quarterdeck.sources.raw import read_raw
from quarterdeck.sources.tables import TableStore


def bronze_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Route unusable raw filings to quarantine with reasons; count rows per reason.

    Clean rows go unchanged to the clean bronze table and flagged rows, with
    their reasons list, to the quarantine table. The two row counts are
    observed during the writes and must add up to the input.
    """
    store = run_store(spark, "bronze_quarantine")
    raw = filings(spark, raw_dir)
    tagged = with_reasons(raw)
    n_clean = store.write(tagged.filter(F.size("reasons") == 0).drop("reasons"), "bronze_clean")
    n_bad = store.write(tagged.filter(F.size("reasons") > 0), "bronze_quarantine")
    n_in = raw.count()
    if n_clean + n_bad != n_in:
        raise RuntimeError(f"quarantine split lost rows: {n_clean} + {n_bad} != {n_in}")
    return reason_counts(store.read("bronze_quarantine"))


def orphan_filings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Filings whose certificate has no institution record, per certificate."""
    return audits.orphan_filings(filings(spark, raw_dir), read_raw(spark, raw_dir, "institutions"))


def restatement_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bank-quarters restated with different figures, with version and batch counts."""
    return audits.restatements(conform(filings(spark, raw_dir)))


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per ingest batch, rows that arrived after a newer quarter of their bank."""
    return audits.late_arrivals(conform(filings(spark, raw_dir)))


def peer_group_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Banks moving between asset-size peer groups, per report date and direction."""
    return audits.peer_group_transitions(gold_of(spark, raw_dir))


def bank_asset_growth_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Year-over-year asset growth per bank and report date."""
    return audits.asset_growth_yoy(silver_of(spark, raw_dir, "none"))


def missing_quarter_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarter ends each bank skipped between its first and last filing."""
    return audits.missing_quarters(silver_of(spark, raw_dir, "none"))


def bank_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One summary row per bank over its gold history."""
    return audits.bank_profiles(gold_of(spark, raw_dir))


def current_institutions_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current record of every bank, from the raw institution pulls."""
    return dimensions.current_institutions(read_raw(spark, raw_dir, "institutions"))


def institutions_upsert(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge institution pulls into the current-bank dimension of ``store`` (by default a new, empty one).

    Matched banks update when the pull wins, new banks are inserted, and no
    stored bank is deleted.
    """
    store = store or run_store(spark, "institutions_upsert")
    pulls = read_raw(spark, raw_dir, "institutions")
    store.ensure("institutions", dimensions.current_institutions(pulls).schema)
    merged = dimensions.merge_latest(store.read("institutions"), pulls)
    store.write(merged, "institutions")
    return store.read("institutions")


def gold_with_institutions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every gold row with its bank's current name, city, state and open status.

    A left join on the bank key; AQE broadcasts the dimension only when its
    measured size is under the broadcast threshold and sort-merge joins it
    otherwise.
    """
    dim = current_institutions_of(spark, raw_dir).select(
        F.col("cert").alias("dim_cert"),
        dimensions.strip_blanks("NAME").alias("name"),
        dimensions.strip_blanks("CITY").alias("city"),
        dimensions.strip_blanks("STNAME").alias("state"),
        F.col("ACTIVE").alias("active"),
    )
    gold = gold_of(spark, raw_dir).select("cert", "report_date", "total_assets", "nim", "peer_group")
    joined = gold.join(dim, gold["cert"].cast("bigint") == dim["dim_cert"], "left")
    return joined.select("cert", "report_date", "total_assets", "nim", "peer_group",
                         "name", "city", "state", "active")


def state_quarterly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Banks, total assets and mean margin per state and report date."""
    dim = current_institutions_of(spark, raw_dir).select(
        F.col("cert").alias("dim_cert"), dimensions.strip_blanks("STNAME").alias("state")
    )
    gold = gold_of(spark, raw_dir).filter(F.col("report_date").isNotNull())
    joined = gold.join(dim, gold["cert"].cast("bigint") == dim["dim_cert"], "left")
    return joined.groupBy("state", "report_date").agg(
        F.countDistinct("cert").alias("banks"),
        F.sum("total_assets").alias("total_assets"),
        F.round(F.avg("nim"), 4).alias("avg_nim"),
    )


def failed_bank_last_filing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each failed bank's failure facts and the metrics of its last filing before failing."""
    failed = dimensions.latest_failures(read_raw(spark, raw_dir, "failures"))
    return dimensions.last_filing_before(failed, gold_of(spark, raw_dir))


def failures_by_peer_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failures and failed assets per failure year and last-filing peer group."""
    rows = failed_bank_last_filing(spark, raw_dir)
    return rows.groupBy(F.year("fail_date").alias("fail_year"), "peer_group_sort").agg(
        F.count(F.lit(1)).alias("failures"), F.sum("total_assets").alias("total_assets")
    )


def institution_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dated history of each bank's name, charter class, city and state."""
    return dimensions.institution_history(read_raw(spark, raw_dir, "inst_history"))


def history_action_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Structure-change events and affected banks per year and action."""
    return dimensions.action_counts(read_raw(spark, raw_dir, "inst_history"))


def summary_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Source industry totals against the sum of bank-level silver, per report date."""
    summary = read_raw(spark, raw_dir, "industry_summary")
    side_a = (
        summary.withColumn("report_date", compact_date("REPDTE"))
        .filter(F.col("report_date").isNotNull())
        .distinct()
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("summary_versions"), F.max("ASSET").alias("summary_assets"))
    )
    side_b = (
        silver_of(spark, raw_dir, "none")
        .filter(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("silver_banks"), F.sum("total_assets").alias("silver_assets"))
    )
    joined = side_a.join(side_b, "report_date", "full_outer")
    return joined.select(
        "report_date",
        F.coalesce("summary_versions", F.lit(0)).cast("bigint").alias("summary_versions"),
        "summary_assets",
        "silver_banks",
        "silver_assets",
        (F.col("summary_assets") - F.col("silver_assets")).alias("asset_gap"),
    )


def capital_watchlist(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Filings with a tier-1 capital ratio under 8% or down 2 points or more on the prior filing."""
    return audits.capital_watchlist(gold_of(spark, raw_dir))


def deposit_growth_qoq(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarter-over-quarter deposit and loan growth per bank filing."""
    return audits.balance_growth_qoq(gold_of(spark, raw_dir))


def quarterly_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Income per single quarter and over four quarters, from figures filed year to date."""
    return panel.quarterly_income(silver_of(spark, raw_dir, "none"))


def bank_peer_standing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every bank's standing within its size group at each report date, for four metrics."""
    store = run_store(spark, "bank_peer_standing")
    known = gold_of(spark, raw_dir).filter("cert is not null and report_date is not null")
    metrics = ["nim", "npl_ratio", "roa", "tier1_capital_ratio"]
    store.write(known.select("cert", "report_date", "peer_group_sort", *metrics), "peer_metrics")
    return reports.peer_standing(store.read("peer_metrics"), metrics)


def average_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each report date's industry averages as they stood after every batch that touched it."""
    return revisions.average_revisions(filings(spark, raw_dir))


def feed_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where the columnar filings and the landed documents disagree, per bank and report date."""
    documents = silver_from_variant(spark, raw_dir)
    return compare_tables(
        silver_of(spark, raw_dir, "none"), documents, ["cert", "report_date"], SILVER_MEASURES, ("filings", "documents")
    )
