"""Bronze -> silver -> gold for bank financials, and the reports built on gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.dates import compact_date, fiscal_quarter
from quarterdeck.functions.metrics import safe_divide
from quarterdeck.operators.conform import conform
from quarterdeck.operators.dedup import keep_latest
from quarterdeck.operators.panel import gold_metrics
from quarterdeck.operators.quality import expectation_metrics, flag_rows, summarize_flags
from quarterdeck.operators.reports import (
    approx_percentiles,
    nearest_rank_percentiles,
    period_averages,
    quarterly_summary,
    top_k_per_period,
)
from quarterdeck.schemas import (
    FINANCIALS_FIELDS,
    GOLD_COLUMNS,
    QUALITY_FLAGS,
    SILVER_COLUMNS,
    SILVER_EXPECTATIONS,
    SILVER_KEYS,
    SILVER_MEASURES,
)
from quarterdeck.session import new_database_name, new_run_dir
from quarterdeck.sources.raw import read_raw
from quarterdeck.sources.tables import TableStore, schema_rows

SILVER_FLAGGED_COLUMNS = SILVER_COLUMNS + list(QUALITY_FLAGS)
RAW_FINANCIAL_COLUMNS = [n for n, _ in FINANCIALS_FIELDS] + ["ingested_at", "source", "batch_id"]


# --- layer builders: DataFrame -> DataFrame ---------------------------------

def silver_rows(bronze: DataFrame) -> DataFrame:
    """Typed, deduplicated silver: one row per (cert, report_date), NULL a value.

    The latest ``ingested_at`` wins; ties go to the greatest row comparing the
    measures, then source and batch id, NULL lowest. No row is dropped for bad
    or missing values.
    """
    typed = conform(bronze)
    return keep_latest(
        typed, SILVER_KEYS, ["ingested_at"], tie_break=[*SILVER_MEASURES, "source", "batch_id"]
    )


def build_silver(bronze: DataFrame, quality: str = "flags") -> DataFrame:
    """Silver with quality flags (``quality="flags"``) or without (``"none"``)."""
    silver = silver_rows(bronze)
    if quality == "flags":
        return flag_rows(silver).select(*SILVER_FLAGGED_COLUMNS)
    if quality == "none":
        return silver.select(*SILVER_COLUMNS)
    raise ValueError(f"unknown quality mode {quality!r}")


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold: silver less flags plus margin, NPL ratio, peer group and QoQ changes."""
    return gold_metrics(silver)


def filings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw financial filings table."""
    return read_raw(spark, raw_dir, "filings")


def silver_of(spark: SparkSession, raw_dir: str, quality: str = "flags") -> DataFrame:
    """Silver built from the raw filings, not stored."""
    return build_silver(filings(spark, raw_dir), quality)


def gold_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold built from the raw filings, not stored."""
    return build_gold(silver_of(spark, raw_dir, "none"))


def run_store(spark: SparkSession, name: str) -> TableStore:
    """A table store of its own for one run of job ``name``."""
    return TableStore(spark, new_run_dir(spark, name), new_database_name(name))


# --- jobs: (spark, raw_dir) -> DataFrame ---------------------------------------

def silver_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store flagged silver, replacing the table whole, partitioned by report date."""
    store = run_store(spark, "silver_financials")
    store.write(silver_of(spark, raw_dir), "silver_financials", partition_by=["report_date"])
    return store.read("silver_financials", SILVER_FLAGGED_COLUMNS)


def gold_bank_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store gold metrics, replacing rows and schema, partitioned by report date."""
    store = run_store(spark, "gold_bank_metrics")
    store.write(gold_of(spark, raw_dir), "gold_bank_metrics", partition_by=["report_date"])
    return store.read("gold_bank_metrics", GOLD_COLUMNS)


def dedup_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest raw record per (CERT, REPDTE) text pair, untyped, ties broken by value."""
    raw = filings(spark, raw_dir)
    tie = ["ASSET", "DEP", "LNLSNET", "INTINC", "EINTEXP", "NIEXP", "NETINC", "NPERFV",
           "RBC1RWAJ", "ROA", "ROE", "source", "batch_id"]
    return keep_latest(raw, ["CERT", "REPDTE"], ["ingested_at"], tie).select(*RAW_FINANCIAL_COLUMNS)


def quarterly_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bank count and mean metrics for the five newest report dates."""
    return quarterly_summary(gold_of(spark, raw_dir), 5)


def period_averages_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bank count and mean metrics for every report date."""
    return period_averages(gold_of(spark, raw_dir))


def silver_quality_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row control totals of the silver quality flags."""
    return summarize_flags(silver_of(spark, raw_dir))


def silver_expectations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store unflagged silver with its quality property; report expectation pass/fail."""
    store = run_store(spark, "silver_expectations")
    silver = silver_of(spark, raw_dir, "none")
    store.write(
        silver,
        "silver_financials",
        partition_by=["report_date"],
        comment="Typed, deduplicated bank financials, one row per bank and report date",
        properties={"quality": "silver"},
    )
    return expectation_metrics(store.read("silver_financials"), SILVER_EXPECTATIONS)


def fiscal_quarter_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver rows per report date with its ``YYYY-Qn`` calendar-quarter label."""
    silver = silver_of(spark, raw_dir, "none").filter(F.col("report_date").isNotNull())
    return (
        silver.groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("report_date", fiscal_quarter("report_date").alias("fiscal_quarter"), "rows")
    )


def loans_to_deposits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loans-to-deposits per silver row; NULL on a zero or missing denominator."""
    silver = silver_of(spark, raw_dir, "none")
    return silver.select(
        "cert", "report_date", "net_loans", "total_deposits",
        safe_divide("net_loans", "total_deposits").alias("loans_to_deposits"),
    )


def peer_group_quarterly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bank count and mean metrics per report date and asset-size peer group."""
    out = period_averages(gold_of(spark, raw_dir), by=["report_date", "peer_group_sort", "peer_group"])
    return out.select("report_date", "peer_group_sort", "peer_group", "bank_count",
                      "avg_nim", "avg_npl_ratio", "avg_roa")


def top_banks_by_assets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten largest banks by total assets on every report date."""
    gold = gold_of(spark, raw_dir).filter(
        F.col("cert").isNotNull() & F.col("report_date").isNotNull() & F.col("total_assets").isNotNull()
    )
    ranked = top_k_per_period(
        gold.select("report_date", "cert", "total_assets", "peer_group"),
        "report_date", [F.col("total_assets").desc(), F.col("cert").asc()], 10,
    )
    return ranked.select("report_date", F.col("rank").cast("int"), "cert", "total_assets", "peer_group")


def nim_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact nearest-rank 10th, 50th and 90th percentile of margin per report date."""
    return nearest_rank_percentiles(gold_of(spark, raw_dir), "report_date", "nim")


def approx_nim_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentile of margin per report date."""
    return approx_percentiles(gold_of(spark, raw_dir), "report_date", "nim")


def approx_bank_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact rows and distinct banks by a HyperLogLog sketch per report date."""
    silver = silver_of(spark, raw_dir, "none").filter(F.col("report_date").isNotNull())
    return silver.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cert", 16)).alias("approx_banks"),
    )


def write_partitioned(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store flagged silver partitioned by report date; rows per stored partition."""
    store = run_store(spark, "write_partitioned")
    silver = silver_of(spark, raw_dir)
    store.write(silver, "silver_financials", partition_by=["report_date"])
    stored = store.read("silver_financials")
    return stored.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))


def write_replace_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write silver, then overwrite the same table with gold; report the final columns."""
    store = run_store(spark, "write_replace_schema")
    silver = silver_of(spark, raw_dir)
    store.write(silver, "layer")
    store.write(build_gold(store.read("layer")), "layer", schema_mode="replace")
    return schema_rows(spark, store.read("layer").schema)


def materialize_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish gold as a stored table with a comment and ``quality=gold``."""
    store = run_store(spark, "materialize_table")
    store.write(
        gold_of(spark, raw_dir),
        "gold_bank_metrics",
        partition_by=["report_date"],
        comment="Bank metrics: margin, NPL ratio, peer group and quarter-over-quarter changes",
        properties={"quality": "gold"},
    )
    props = store.properties("gold_bank_metrics")
    comment = store.comment("gold_bank_metrics")
    stored = store.read("gold_bank_metrics")
    return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("gold_bank_metrics").alias("table_name"),
        F.lit(props.get("quality")).cast("string").alias("quality"),
        F.lit(bool(comment)).alias("has_comment"),
        F.col("row_count"),
    )


def medallion_refresh(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store bronze, silver and gold in order, each replacing its table.

    Each layer reads the stored layer before it. A failing layer raises, so
    the later layers are not written and keep their previous contents in ``store``.
    """
    return refresh(store or run_store(spark, "medallion_refresh"), filings(spark, raw_dir))


def refresh(store: TableStore, raw: DataFrame) -> DataFrame:
    """Rebuild bronze, silver and gold in ``store``; one row per layer with its count."""
    counts = {}
    counts["bronze"] = store.write(
        raw.withColumn("report_date", compact_date("REPDTE")), "bronze_financials",
        partition_by=["report_date"],
    )
    bronze = store.read("bronze_financials", RAW_FINANCIAL_COLUMNS)
    counts["silver"] = store.write(build_silver(bronze), "silver_financials", partition_by=["report_date"])
    silver = store.read("silver_financials", SILVER_FLAGGED_COLUMNS)
    counts["gold"] = store.write(build_gold(silver), "gold_bank_metrics", partition_by=["report_date"])
    rows = [(layer, counts[layer]) for layer in ("bronze", "silver", "gold")]
    return store.spark.createDataFrame(rows, "layer string, row_count bigint")
