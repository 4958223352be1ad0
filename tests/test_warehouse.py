"""The file-based build, step by step, and the silver view that outlives its session."""

import logging

import pytest
from pyspark.sql import functions as F

from quarterdeck.plans import landed, medallion_sql, warehouse
from quarterdeck.plans.ingest import IncompleteFetch, api_pages
from quarterdeck.plans.medallion import run_store
from quarterdeck.schemas import FINANCIALS_FIELDS
from quarterdeck.sources.tables import TableStore
from tests import brute_pages as B
from tests.support import assert_rows_match, assert_same
from tests.test_sync import folder_with_filings


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_gold_matches_reference_sql(spark, data_root, tmp_path, folder):
    d = str(data_root / folder)
    pages = [r for r in B.load(d, "api_pages") if r["endpoint"] == "financials"]
    starts = {}
    for r in pages:
        starts[r["run_id"]] = min(starts.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    latest = max(starts, key=lambda run: (starts[run], run))
    records = [rec for run, _, _, _, rec in B.records(pages) if run == latest]
    held = [r for r in records if all(any(r.get(k) is not None for k in (n, n.lower())) for n in ("CERT", "REPDTE"))]
    rows = [(*[B.typed(r, n, t) for n, t in FINANCIALS_FIELDS], starts[latest], "", "") for r in held]
    want = folder_with_filings(d, tmp_path, rows, [n for n, _ in FINANCIALS_FIELDS] + ["ingested_at", "source", "batch_id"])
    sql = f"SELECT * EXCLUDE (ingested_at, source, batch_id) FROM ({medallion_sql.GOLD_BANK_METRICS})"
    assert_rows_match(warehouse.document_warehouse_build(spark, d), want, sql)


def test_steps_of_a_build(spark, sf0001, caplog):
    store = run_store(spark, "test_warehouse")
    responses, folder = api_pages(spark, sf0001), f"{store.root}/landing/arrays"
    missing = responses.withColumn("status", F.when(F.col("page_offset") == 0, 500).otherwise(F.col("status")))
    with pytest.raises(IncompleteFetch):
        warehouse.build_warehouse(store, missing, folder)
    assert not store.exists("raw_financials")  # stopped before landing

    with caplog.at_level(logging.WARNING):
        results = warehouse.build_warehouse(store, responses, folder, "20240101T000000Z").collect()
    assert len(results) == 5
    assert len(caplog.messages) == sum(not r.passed for r in results)
    documents = store.read("raw_financials").count()
    assert warehouse.load_landed(store, folder) == {}  # each file loads once
    with pytest.raises(FileExistsError):
        warehouse.land_latest(responses, folder, "20240101T000000Z")

    later = TableStore(spark.newSession(), store.root, store.database)
    assert_same(later.read("silver_financials").drop("source"), store.read("silver_financials").drop("source"))
    warehouse.build_warehouse(later, api_pages(later.spark, sf0001), folder, "20240102T000000Z")
    assert later.read("raw_financials").count() == 2 * documents
    assert {r[0].day for r in later.read("silver_financials").select("ingested_at").distinct().collect()} == {2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lasting_view_equals_the_session_view(spark, data_root, folder):
    d = str(data_root / folder)
    assert_same(landed.materialize_view(spark, d), landed.silver_from_variant(spark, d))
