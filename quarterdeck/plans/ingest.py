"""Ingest from the paged JSON source: scans, audits, resume points and bronze loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.records import typed_fields
from quarterdeck.operators.quality import expectation_metrics, row_counts
from quarterdeck.plans.medallion import run_store, build_gold, build_silver
from quarterdeck.schemas import (
    DATASET_FIELDS,
    FAILURES_FIELDS,
    FINANCIALS_FIELDS,
    INSTITUTIONS_FIELDS,
    SILVER_COLUMNS,
    SILVER_EXPECTATIONS,
)
from quarterdeck.session import new_run_dir
from quarterdeck.sources import landing_writer, pages
from quarterdeck.sources.raw import read_raw
from quarterdeck.sources.tables import TableStore

FINANCIALS_COLUMNS = [n for n, _ in FINANCIALS_FIELDS]
#: Most records that one run of the registered financials ingest takes.
INGEST_CAP = 50_000


class IncompleteFetch(RuntimeError):
    """A page below the run's total or cap has no successful response."""


def api_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The recorded responses of the paged source, one row per request."""
    return read_raw(spark, raw_dir, "api_pages")


def paged_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every record of every accepted page, all runs and endpoints, envelope removed."""
    return pages.scan_records(api_pages(spark, raw_dir))


def _typed(spark: SparkSession, raw_dir: str, endpoint: str) -> DataFrame:
    return pages.typed_scan(api_pages(spark, raw_dir), endpoint, DATASET_FIELDS[endpoint])


def scan_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Financial records in the declared thirteen-field schema."""
    return _typed(spark, raw_dir, "financials")


def scan_institutions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bank master records in the declared schema."""
    return _typed(spark, raw_dir, "institutions")


def scan_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Institution history events in the declared schema."""
    return _typed(spark, raw_dir, "history")


def scan_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bank failure events in the declared schema."""
    return _typed(spark, raw_dir, "failures")


def paged_scan_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per fetch run: requests, throttling, errors, accepted pages, records, completeness."""
    return pages.fetch_audit(api_pages(spark, raw_dir))


def paged_scan_resume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per incomplete run: where a restart resumes and how many records remain."""
    return pages.resume_points(api_pages(spark, raw_dir))


def newest_records(scan: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records by report date and bank, newest first (a top-k)."""
    order = [
        F.col("REPDTE").desc_nulls_last(), F.col("CERT").desc_nulls_last(),
        F.col("run_id").asc(), F.col("page_offset").asc(), F.col("item_no").asc(),
    ]
    return scan.orderBy(*order).limit(n)


def paged_scan_newest(spark: SparkSession, raw_dir: str, n: int = 50_000) -> DataFrame:
    """At most ``n`` financial records with the newest report dates."""
    return newest_records(scan_financials(spark, raw_dir), n)


def scan_selected(
    spark: SparkSession, raw_dir: str, endpoint: str, fields: Sequence[str], filters: str | None = None
) -> DataFrame:
    """Only the requested fields and rows of an endpoint's records; all rows without ``filters``.

    ``fields`` are projected and ``filters`` (a SQL predicate over them) is
    applied right where records are parsed, before anything is shuffled, the
    way a source applies a pushed-down field list and filter.
    """
    declared = dict(DATASET_FIELDS[endpoint])
    wanted = [(f.upper(), declared[f.upper()]) for f in fields]
    recs = pages.page_records(api_pages(spark, raw_dir).filter(F.col("endpoint") == endpoint))
    typed = recs.select("run_id", "page_offset", "item_no", *typed_fields("rec", wanted))
    return typed.filter(F.expr(filters)) if filters else typed


def paged_scan_pushdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Assets and deposits filed since 2020 by banks that report assets."""
    return scan_selected(
        spark, raw_dir, "financials", ["CERT", "REPDTE", "ASSET", "DEP"], "REPDTE >= '20200101' AND ASSET > 0"
    )


def utc_stamp(spark: SparkSession, ts: F.Column, fmt: str) -> F.Column:
    """A timestamp column as UTC text."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, tz), fmt)


def fetch_latest(
    spark: SparkSession, responses: DataFrame, endpoint: str, cap: int | None = None
) -> tuple[DataFrame, dt.datetime]:
    """Records of the endpoint's latest run, checked complete, in fetch order, at most ``cap`` if given.

    Raises ``IncompleteFetch`` when a page below the run's total, its own cap
    or ``cap`` has no accepted response. Records keep their position
    ``page_offset + item_no`` and only positions below the cap are kept, so
    the cap is exact without sorting.
    """
    run = pages.latest_runs(responses, [endpoint])
    mine = responses.join(run.select("run_id"), "run_id", "left_semi")
    accepted = pages.accepted_pages(mine)
    extent = pages.requested_extent(mine).join(
        mine.groupBy("run_id").agg(F.max("fetched_at").alias("last_at")), "run_id"
    )
    state = pages.chain_state(accepted).join(extent, "run_id").collect()
    if not state:
        raise IncompleteFetch(f"no accepted page for the latest {endpoint} run")
    s = state[0]
    if s.total is None:
        raise IncompleteFetch(f"latest {endpoint} run {s.run_id} has no total")
    need = min(s.total, s.extent if s.capped else s.total, s.total if cap is None else cap)
    have = s.chain_end or 0
    if have < need:
        raise IncompleteFetch(
            f"latest {endpoint} run {s.run_id}: pages cover {have} of {need} records"
        )
    recs = pages.page_records(mine, accepted)
    recs = recs.filter(F.col("page_offset") + F.col("item_no") < F.lit(need))
    return recs, s.last_at


def bronze_financials_from_api(
    spark: SparkSession,
    responses: DataFrame,
    at: dt.datetime | None = None,
    source: str = "api/financials",
    cap: int | None = None,
) -> DataFrame:
    """Columnar bronze rows of the latest financials fetch with audit columns.

    ``ingested_at`` is ``at`` (by default when the run's last page was
    fetched, so a rerun reproduces it), ``source`` the tag and ``batch_id``
    ``at`` formatted ``yyyyMMdd_HHmmss`` in UTC.
    """
    recs, last_at = fetch_latest(spark, responses, "financials", cap)
    at_col = F.lit(at).cast("timestamp") if at is not None else F.lit(last_at).cast("timestamp")
    return recs.select(*typed_fields("rec", FINANCIALS_FIELDS)).select(
        *FINANCIALS_COLUMNS,
        at_col.alias("ingested_at"),
        F.lit(source).alias("source"),
        utc_stamp(spark, at_col, "yyyyMMdd_HHmmss").alias("batch_id"),
    )


def store_by_report_date(store: TableStore, rows: DataFrame, name: str, **options) -> int:
    """Store ``rows`` partitioned by a copy of REPDTE.

    Partition folders cannot tell an empty text from NULL, so REPDTE itself stays in the files.
    """
    return store.write(rows.withColumn("_repdte", F.col("REPDTE")), name, ["_repdte"], **options)


def bronze_ingest_api(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Overwrite columnar bronze, partitioned by REPDTE, from the latest financials fetch.

    Fails before writing anything when a page has no successful response.
    """
    store = run_store(spark, "bronze_ingest_api")
    bronze = bronze_financials_from_api(spark, api_pages(spark, raw_dir), cap=INGEST_CAP)
    store_by_report_date(store, bronze, "bronze_financials")
    return store.read("bronze_financials", [*FINANCIALS_COLUMNS, "ingested_at", "source", "batch_id"])


MULTI_DATASETS = {
    "financials": (FINANCIALS_FIELDS, 100_000, True),
    "institutions": (INSTITUTIONS_FIELDS, 500_000, False),
    "failures": (FAILURES_FIELDS, 500_000, False),
}


def bronze_ingest_multi(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Overwrite three bronze tables from the latest fetches, merging old and new columns.

    Financials carry ``_ingested_at``, ``_source`` and ``_batch_id`` and are
    partitioned by REPDTE; institutions and failures carry ``_ingested_at``.
    One row per table with the records written.
    """
    store = run_store(spark, "bronze_ingest_multi")
    responses = api_pages(spark, raw_dir)
    counts = []
    for endpoint, (fields, cap, by_date) in MULTI_DATASETS.items():
        recs, last_at = fetch_latest(spark, responses, endpoint, cap)
        at_col = F.lit(last_at).cast("timestamp")
        cols = [*typed_fields("rec", fields), at_col.alias("_ingested_at")]
        write = store.write
        if by_date:
            write = partial(store_by_report_date, store)
            cols += [
                F.lit(f"api/{endpoint}").alias("_source"),
                utc_stamp(spark, at_col, "yyyyMMdd_HHmmss").alias("_batch_id"),
            ]
        counts.append((endpoint, write(recs.select(*cols), name=endpoint, schema_mode="merge")))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def declared_tables_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh bronze, silver and gold in dependency order, each with comment and quality.

    Silver's four expectations are measured over the stored silver and kept
    as a table beside it; they never drop rows.
    """
    store = run_store(spark, "declared_tables_refresh")
    bronze = bronze_financials_from_api(spark, api_pages(spark, raw_dir), cap=INGEST_CAP)
    layers = [
        ("bronze_financials", "bronze", "Raw financial records from the paged source"),
        ("silver_financials", "silver", "Typed, deduplicated financials per bank and report date"),
        ("gold_bank_metrics", "gold", "Margin, NPL ratio, peer group and quarter-over-quarter changes"),
    ]
    store_by_report_date(store, bronze, layers[0][0], comment=layers[0][2], properties={"quality": "bronze"})
    silver = build_silver(store.read(layers[0][0]), quality="none")
    store.write(silver, layers[1][0], ["report_date"], comment=layers[1][2], properties={"quality": "silver"})
    stored_silver = store.read(layers[1][0], SILVER_COLUMNS)
    store.write(expectation_metrics(stored_silver, SILVER_EXPECTATIONS), "silver_financials_expectations")
    store.write(build_gold(stored_silver), layers[2][0], ["report_date"], comment=layers[2][2],
                properties={"quality": "gold"})
    counted = row_counts({name: store.read(name) for name, _, _ in layers})
    quality = F.create_map(*[x for name, q, _ in layers for x in (F.lit(name), F.lit(q))])
    return counted.select("table_name", quality[F.col("table_name")].alias("quality"), "row_count")


def latest_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``dataset, record`` and the page it came on, for the records of each endpoint's latest fetch run."""
    responses = api_pages(spark, raw_dir)
    latest = pages.latest_runs(responses).select("run_id")
    recs = pages.scan_records(responses.join(latest, "run_id", "left_semi"))
    return recs.select(F.col("endpoint").alias("dataset"), "page_offset", "record")


def land_ndjson(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land each endpoint's latest records as ndjson files; read the files back."""
    root = f"{new_run_dir(spark, 'land_ndjson')}/landing"
    landing_writer.land_records(latest_records(spark, raw_dir), root, "ndjson")
    return landing_writer.read_ndjson_landing(spark, root)


def land_json_array(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land each endpoint's latest records as gzip JSON-array files; read them back."""
    root = f"{new_run_dir(spark, 'land_json_array')}/landing"
    landing_writer.land_records(latest_records(spark, raw_dir), root, "arrays")
    return landing_writer.read_array_landing(spark, root)
