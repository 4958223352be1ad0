"""Audits of raw and refined filings: restatements, late arrivals, orphans,
peer-group moves, year-over-year growth, quarter gaps and bank profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.metrics import pct_change
from quarterdeck.operators.panel import period_window
from quarterdeck.schemas import SILVER_MEASURES


def restatements(typed: DataFrame) -> DataFrame:
    """Bank-quarters whose figures arrived in more than one version.

    A version is a distinct tuple of the ten measures, NULL equal to NULL
    (a struct of the measures is grouped by value). Groups are
    (cert, report_date) with NULL as a value. Partial aggregation runs before
    the shuffle, so a bank that re-files constantly sends one partial row per
    map task and distinct value, not its raw rows.
    """
    version = F.struct(*SILVER_MEASURES)
    out = typed.groupBy("cert", "report_date").agg(
        F.countDistinct(version).alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.countDistinct(F.struct("total_assets")) > 1).alias("assets_changed"),
    )
    return out.filter(F.col("versions") > 1)


def late_arrivals(typed: DataFrame) -> DataFrame:
    """Per ingest batch: rows, and rows that arrived after a newer quarter of their bank.

    A row is late when an earlier-ingested row of the same non-NULL cert has
    a later report date. Rows are first counted per (batch, cert, ingest
    time, report date); per bank the newest report date seen in strictly
    earlier ingest times comes from a running max over the bank's distinct
    ingest times, so a window holds one row per ingest time, never raw rows.
    """
    counted = typed.groupBy("batch_id", "cert", "ingested_at", "report_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_time = (
        typed.filter(F.col("cert").isNotNull() & F.col("report_date").isNotNull())
        .groupBy("cert", "ingested_at")
        .agg(F.max("report_date").alias("newest"))
    )
    before = Window.partitionBy("cert").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_time.select("cert", "ingested_at", F.max("newest").over(before).alias("seen_before"))
    joined = counted.join(seen, ["cert", "ingested_at"], "left")
    is_late = (F.col("report_date") < F.col("seen_before")) & F.col("cert").isNotNull()
    return joined.groupBy("batch_id").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(is_late, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("late_rows"),
    )


def orphan_filings(raw: DataFrame, institutions: DataFrame) -> DataFrame:
    """Filings whose CERT has no institution record, counted per CERT (NULL is one value).

    Filings are aggregated per CERT before the anti join, so the join sees one
    row per bank instead of every filing of a heavily re-filing bank.
    """
    per_cert = raw.groupBy("CERT").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("REPDTE").alias("report_dates")
    )
    known = institutions.select("CERT").filter(F.col("CERT").isNotNull()).distinct()
    orphans = per_cert.join(known, "CERT", "left_anti")
    return orphans.select(F.col("CERT").alias("cert"), "rows", "report_dates")


def peer_group_transitions(gold: DataFrame) -> DataFrame:
    """Banks moving between peer groups from one filing to the next, per date and direction."""
    prior = F.lag("peer_group_sort", 1).over(period_window())
    moves = gold.select("report_date", prior.alias("from_group"), F.col("peer_group_sort").alias("to_group"))
    moves = moves.filter(
        F.col("report_date").isNotNull()
        & F.col("from_group").isNotNull()
        & (F.col("from_group") != F.col("to_group"))
    )
    return moves.groupBy("report_date", "from_group", "to_group").agg(F.count(F.lit(1)).alias("banks"))


def asset_growth_yoy(silver: DataFrame) -> DataFrame:
    """Asset growth against the same bank's filing exactly one year earlier.

    The prior date is ``add_months(report_date, -12)``, so February 29 maps to
    February 28. Silver is unique per (cert, report_date), so the equi-join
    finds at most one prior row and no key is skewed.
    """
    rows = silver.filter(F.col("cert").isNotNull() & F.col("report_date").isNotNull()).select(
        "cert", "report_date", "total_assets"
    )
    prior = rows.select(
        "cert",
        F.col("report_date").alias("prior_date"),
        F.col("total_assets").alias("prior_year_assets"),
    )
    joined = rows.withColumn("prior_date", F.add_months("report_date", -12)).join(
        prior, ["cert", "prior_date"], "left"
    )
    growth = F.when(F.col("total_assets").isNotNull(), pct_change("total_assets", "prior_year_assets"))
    return joined.select("cert", "report_date", "total_assets", "prior_year_assets", growth.alias("yoy_pct"))


def _quarter_index(d) -> F.Column:
    return F.year(d) * 4 + F.quarter(d) - 1


def _quarter_end(idx) -> F.Column:
    year = F.floor(idx / 4).cast("int")
    month = ((idx % 4) + 1) * 3
    return F.last_day(F.make_date(year, month.cast("int"), F.lit(1)))


def missing_quarters(silver: DataFrame) -> DataFrame:
    """Quarter ends strictly between a bank's first and last quarter-end filing that it skipped.

    Only report dates that are calendar quarter ends count. Each bank's span
    expands into at most the number of quarters it covers, then an anti join
    removes the quarters it filed.
    """
    d = F.col("report_date")
    is_qe = (F.month(d).isin(3, 6, 9, 12)) & (d == F.last_day(d))
    filed = silver.filter(F.col("cert").isNotNull() & d.isNotNull() & is_qe).select(
        "cert", _quarter_index(d).alias("q")
    ).distinct()
    span = filed.groupBy("cert").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    expected = span.filter(F.col("hi") - F.col("lo") > 1).select(
        "cert", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("q")
    )
    gaps = expected.join(filed, ["cert", "q"], "left_anti")
    return gaps.select("cert", _quarter_end(F.col("q")).alias("missing_date"))


def bank_profiles(gold: DataFrame) -> DataFrame:
    """One row per bank: first and last quarter, quarters filed, latest band, mean margin."""
    rows = gold.filter(F.col("cert").isNotNull())
    return rows.groupBy("cert").agg(
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
        F.count("report_date").alias("quarters"),
        F.max_by("peer_group_sort", "report_date").alias("latest_peer_group_sort"),
        F.avg("nim").alias("avg_nim"),
        F.max("total_assets").alias("max_total_assets"),
    )


def capital_watchlist(gold: DataFrame, minimum: float = 8.0, drop: float = 2.0) -> DataFrame:
    """Filings whose tier-1 capital ratio is under ``minimum`` or fell ``drop`` points or more.

    The prior filing is gold's prior row (same bank, previous report date,
    spanning missing quarters).
    """
    prior = F.lag("tier1_capital_ratio", 1).over(period_window())
    rows = gold.select("cert", "report_date", "tier1_capital_ratio", "peer_group", prior.alias("prior_ratio"))
    rows = rows.filter(F.col("cert").isNotNull() & F.col("report_date").isNotNull())
    change = F.col("tier1_capital_ratio") - F.col("prior_ratio")
    out = rows.select(
        "cert", "report_date", "tier1_capital_ratio",
        F.col("prior_ratio").alias("prior_tier1_capital_ratio"),
        change.alias("ratio_change"),
        F.coalesce(F.col("tier1_capital_ratio") < minimum, F.lit(False)).alias("below_minimum"),
        F.coalesce(change <= -drop, F.lit(False)).alias("sharp_drop"),
        "peer_group",
    )
    return out.filter(F.col("below_minimum") | F.col("sharp_drop"))


def balance_growth_qoq(gold: DataFrame) -> DataFrame:
    """Quarter-over-quarter growth of deposits and net loans per filing, in percent.

    Growth is against the prior row, NULL unless the prior value is positive.
    """
    w = period_window()
    prior_dep = F.lag("total_deposits", 1).over(w)
    prior_loans = F.lag("net_loans", 1).over(w)
    return gold.select(
        "cert", "report_date", "total_deposits",
        prior_dep.alias("prior_deposits"),
        pct_change("total_deposits", prior_dep).alias("deposits_qoq_chg"),
        "net_loans",
        prior_loans.alias("prior_net_loans"),
        pct_change("net_loans", prior_loans).alias("loans_qoq_chg"),
    )
