"""Lasting tables, and fetches of financials loaded into them."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterdeck.plans import medallion_sql, sync
from quarterdeck.plans.ingest import api_pages
from quarterdeck.schemas import FINANCIALS_FIELDS
from quarterdeck.session import new_run_dir
from quarterdeck.sources.lasting import LastingTables
from tests import brute_pages as B
from tests.support import RAW_TABLES, assert_rows_match, assert_same


def folder_with_filings(data_dir, path, rows, columns):
    """The raw tables with other filings, for the reference SQL."""
    for name in RAW_TABLES:
        os.symlink(f"{data_dir}/{name}.parquet", path / f"{name}.parquet")
    os.unlink(path / "filings.parquet")
    kinds = {"string": "string", "bigint": "Int64", "double": "float64"}
    frame = pd.DataFrame(rows, columns=columns).astype({n: kinds[t] for n, t in FINANCIALS_FIELDS})
    frame.to_parquet(path / "filings.parquet")
    return str(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_holds_every_whole_fetch(spark, data_root, tmp_path, folder):
    d = str(data_root / folder)
    pages = [r for r in B.load(d, "api_pages") if r["endpoint"] == "financials"]
    came = B.accepted(pages)
    failed = {r["run_id"] for r in pages if (r["run_id"], r["page_offset"]) not in came}
    last = {run: max(r["fetched_at"] for (x, _), (r, _) in came.items() if x == run) for run, _ in came}
    rows = [(*[B.typed(rec, n, t) for n, t in FINANCIALS_FIELDS], last[run], "", "") for run, _, _, _, rec in B.records(pages) if run not in failed]
    want = folder_with_filings(d, tmp_path, rows, [n for n, _ in FINANCIALS_FIELDS] + ["ingested_at", "source", "batch_id"])
    sql = f"SELECT * EXCLUDE (source, batch_id) FROM ({medallion_sql.GOLD_BANK_METRICS})"
    assert_rows_match(sync.financials_sync(spark, d), want, sql)


def test_later_sessions_add_only_new_fetches(spark, sf001):
    root = new_run_dir(spark, "test_sync")
    responses = api_pages(spark, sf001).filter("endpoint = 'financials'")
    runs = [r.run_id for r in responses.select("run_id").distinct().orderBy(F.desc("run_id")).collect()]
    for session, some in ((spark, runs[:1]), (spark.newSession(), runs[:3]), (spark.newSession(), runs)):
        tables = LastingTables(session, root)
        sync.sync_financials(tables, api_pages(session, sf001).filter(F.col("run_id").isin(some)))
    assert_same(LastingTables(spark, root).read("gold").select(*sync.SYNC_COLUMNS), sync.financials_sync(spark, sf001))
    held = {name: LastingTables(spark, root).folders(name) for name in ("bronze", "silver", "gold")}
    assert len(held["bronze"]) <= 3
    sync.financials_sync(spark, sf001, root)  # nothing new, nothing written
    assert {name: LastingTables(spark, root).folders(name) for name in held} == held


def test_a_failed_fetch_is_reported_and_changes_nothing(spark, sf001):
    root = new_run_dir(spark, "test_sync_failed")
    tables = LastingTables(spark, root)
    responses = api_pages(spark, sf001).filter("endpoint = 'financials'")
    whole, broken = (r.run_id for r in responses.groupBy("run_id").agg(F.max("page_offset").alias("at")).orderBy("at", "run_id").limit(2).collect())
    assert sync.sync_financials(tables, responses.filter(F.col("run_id") == whole)).count() == 0
    before = tables.folders("bronze"), tables.folders("silver"), tables.folders("gold")
    mine = responses.filter(F.col("run_id") == broken)
    report = sync.sync_financials(tables, mine.withColumn("body", F.when(F.col("page_offset") > 0, F.col("body"))))
    assert [(r.run_id, r.missing_pages) for r in report.collect()] == [(broken, 1)]
    assert before == (tables.folders("bronze"), tables.folders("silver"), tables.folders("gold"))
    assert sync.sync_financials(tables, mine).count() == 0  # its page has come now
    assert {r.run_id for r in tables.read("fetches").collect()} == {whole, broken}


def test_a_stopped_change_is_not_seen(spark):
    tables = LastingTables(spark, new_run_dir(spark, "test_lasting"))
    assert tables.read("t", empty="x int").count() == 0
    with pytest.raises(KeyError):
        tables.read("t")
    tables.commit(append={"t": tables.staged(spark.range(2), "t")})
    tables.staged(spark.range(5), "t")  # stopped before its commit
    assert tables.read("t").count() == 2
    tables.commit(append={"t": tables.staged(spark.range(1), "t")}, replace={"u": tables.staged(spark.range(7), "u")})
    assert (tables.read("t").count(), tables.read("u").count()) == (3, 7)
