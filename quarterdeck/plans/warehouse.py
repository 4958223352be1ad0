"""The file-based build: fetched records to landed files, document tables, silver view and gold table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators.quality import not_null_checks
from quarterdeck.plans.ingest import IncompleteFetch, api_pages
from quarterdeck.plans.landed import DOCUMENT_COLUMNS, ensure_bronze_tables, silver_view_sql
from quarterdeck.plans.medallion import build_gold, run_store
from quarterdeck.plans.sync import fetch_states
from quarterdeck.schemas import GOLD_COLUMNS, NOT_NULL_TESTS
from quarterdeck.session import storage_root
from quarterdeck.sources import landing, pages
from quarterdeck.sources.landing_writer import land_records
from quarterdeck.sources.tables import TableStore

log = logging.getLogger(__name__)
WAREHOUSE_COLUMNS = [c for c in GOLD_COLUMNS if c not in ("ingested_at", "source", "batch_id")]


def land_latest(responses: DataFrame, folder: str, stamp: str | None = None) -> list[str]:
    """Land the records of each endpoint's latest fetch as array files under ``folder``.

    Raises ``IncompleteFetch`` before anything is landed if a requested page never came.
    """
    storage_root(responses.sparkSession)
    latest = responses.join(pages.latest_runs(responses).select("run_id"), "run_id", "left_semi")
    accepted = pages.accepted_pages(latest).checkpoint()
    failed = fetch_states(latest, accepted).filter("missing_pages > 0").collect()
    if failed:
        raise IncompleteFetch("; ".join(f"fetch {r.run_id} lacks {r.missing_pages} pages" for r in failed))
    records = pages.page_records(latest, accepted)
    return land_records(records.select(F.col("endpoint").alias("dataset"), "page_offset", F.to_json("rec").alias("record")), folder, "arrays", stamp)


def load_landed(store: TableStore, folder: str) -> dict[str, int]:
    """Append every landed file not loaded yet to its dataset's document table; rows added per dataset.

    A file is known by its name, which lies in the same rows as its documents,
    so a stopped load and the table never disagree. ``loaded_at`` is the time
    stamp in the name, shared by all files of a landing. Files with a line that
    is no JSON array add nothing.
    """
    spark = store.spark
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    parts = F.split("path", "/")
    found = found.select("path", F.element_at(parts, -2).alias("dataset"), F.element_at(parts, -1).alias("source_file"))
    datasets = sorted(r.dataset for r in found.select("dataset").distinct().collect())
    ensure_bronze_tables(store, datasets)
    added = {}
    for name in datasets:
        loaded = store.read(f"raw_{name}").select("source_file").distinct()
        paths = [r.path for r in found.filter(F.col("dataset") == name).join(loaded, "source_file", "left_anti").collect()]
        if not paths:
            continue
        documents, _ = landing.documents(landing.numbered_lines(spark, paths), style="arrays")
        stamp = F.regexp_extract("source_file", r"_(\d{8}T\d{6}Z)", 1)
        documents = documents.withColumn("loaded_at", F.to_timestamp(stamp, "yyyyMMdd'T'HHmmssX"))
        added[name] = store.append(documents.select(*DOCUMENT_COLUMNS), f"raw_{name}")
    return added


def build_warehouse(store: TableStore, responses: DataFrame, folder: str, stamp: str | None = None) -> DataFrame:
    """Land, load, publish silver and store gold in ``store``; return the not-null assertions' results.

    The last folder of ``folder`` must be named ``arrays``. Silver is a catalog
    view over the financial documents, gold a table. Failed assertions are
    logged and kept in table ``assertions``; they don't stop the build.
    """
    land_latest(responses, folder, stamp)
    load_landed(store, folder)
    query = silver_view_sql(store.qualified("raw_financials"), tie_break=())
    silver = store.create_view("silver_financials", query, "Latest landed financials per bank and report date")
    store.write(build_gold(silver), "gold_bank_metrics", ["report_date"], comment="Bank metrics built from landed documents")
    store.write(not_null_checks({"silver": silver, "gold": store.read("gold_bank_metrics")}, NOT_NULL_TESTS), "assertions")
    results = store.read("assertions")
    for r in results.filter("not passed").collect():
        log.warning("%s rows of %s have no %s", r.failures, r.model, r.column_name)
    return results


def document_warehouse_build(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Gold built from landed files of each endpoint's latest fetch.

    With a ``store`` of an earlier build the new fetch adds to its tables; without one they start empty.
    """
    store = store or run_store(spark, "document_warehouse_build")
    build_warehouse(store, api_pages(spark, raw_dir), f"{store.root}/landing/arrays")
    return store.read("gold_bank_metrics", WAREHOUSE_COLUMNS)
