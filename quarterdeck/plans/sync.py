"""Keep lasting bronze, silver and gold in step with the fetches of the paged source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.records import typed_fields
from quarterdeck.operators.dedup import keep_latest
from quarterdeck.plans.ingest import FINANCIALS_COLUMNS, api_pages, utc_stamp
from quarterdeck.plans.medallion import build_gold, build_silver
from quarterdeck.schemas import FINANCIALS_FIELDS, GOLD_COLUMNS, SILVER_COLUMNS, SILVER_KEYS, SILVER_MEASURES
from quarterdeck.session import new_run_dir, storage_root
from quarterdeck.sources import pages
from quarterdeck.sources.lasting import LastingTables

FETCHES = "run_id string, ingested_at timestamp"
SYNC_COLUMNS = [c for c in GOLD_COLUMNS if c not in ("source", "batch_id")]


def fetch_states(responses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per fetch run: when its last accepted page came, and requested pages that none was accepted for."""
    asked = responses.select("run_id", "page_offset").distinct()
    came = asked.join(accepted.select("run_id", "page_offset", "fetched_at"), ["run_id", "page_offset"], "left")
    return came.groupBy("run_id").agg(
        F.max("fetched_at").alias("ingested_at"), F.count_if(F.col("fetched_at").isNull()).alias("missing_pages")
    )


def sync_financials(tables: LastingTables, responses: DataFrame) -> DataFrame:
    """Load each whole fetch of financials that the tables don't hold yet; return the failed ones.

    A fetch with a requested page that never came adds nothing and is reported
    with its number of missing pages, also in table ``failed_fetches``. It loads
    later, once the pages have come. Bronze keeps every fetch's rows. The new
    rows compete with stored silver under the silver ordering, so fetches may
    come together, one at a time or in any order. All tables change in one step.
    """
    spark = tables.spark
    storage_root(spark)
    responses = responses.filter(F.col("endpoint") == "financials")
    accepted = pages.accepted_pages(responses).checkpoint()
    states = fetch_states(responses, accepted).checkpoint()
    failed = tables.staged(states.filter("missing_pages > 0").select("run_id", "missing_pages"), "failed_fetches")
    loaded = tables.read("fetches", empty=FETCHES)
    new = states.filter("missing_pages = 0").join(loaded.select("run_id"), "run_id", "left_anti").drop("missing_pages")
    if new.isEmpty() and tables.folders("gold"):
        tables.commit(replace={"failed_fetches": failed})
        return tables.read("failed_fetches")

    records = pages.page_records(responses, accepted.join(new.select("run_id"), "run_id", "left_semi"))
    rows = records.select("run_id", *typed_fields("rec", FINANCIALS_FIELDS)).join(new, "run_id")
    audit = {"source": F.lit("api/financials"), "batch_id": utc_stamp(spark, F.col("ingested_at"), "yyyyMMdd_HHmmss")}
    bronze = tables.staged(rows.withColumns(audit).select("run_id", *FINANCIALS_COLUMNS, "ingested_at", *audit), "bronze")
    silver = build_silver(tables.at(bronze), "none")
    if tables.folders("silver"):
        both = tables.read("silver").unionByName(silver)
        silver = keep_latest(both, SILVER_KEYS, ["ingested_at"], [*SILVER_MEASURES, "source", "batch_id"])
    silver = tables.staged(silver.select(*SILVER_COLUMNS), "silver")
    gold = tables.staged(build_gold(tables.at(silver)), "gold")
    tables.commit(
        append={"bronze": bronze, "fetches": tables.staged(new.select("run_id", "ingested_at"), "fetches")},
        replace={"silver": silver, "gold": gold, "failed_fetches": failed},
    )
    return tables.read("failed_fetches")


def financials_sync(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Gold after loading every whole fetch of financials into the tables under ``root``.

    Without ``root`` the tables start empty, in a folder of this run.
    """
    tables = LastingTables(spark, root or new_run_dir(spark, "financials_sync"))
    sync_financials(tables, api_pages(spark, raw_dir))
    return tables.read("gold").select(*SYNC_COLUMNS)
