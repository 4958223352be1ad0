import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarterdeck.plans import analysis, incremental, medallion, medallion_sql
from tests.support import assert_rows_match, assert_same

CASES = [
    (medallion.silver_financials, medallion_sql.SILVER_FINANCIALS, 1e-9),
    (medallion.gold_bank_metrics, medallion_sql.GOLD_BANK_METRICS, 1e-9),
    (medallion.period_averages_job, medallion_sql.PERIOD_AVERAGES, 1.01e-4),
    (medallion.quarterly_summary_job, medallion_sql.QUARTERLY_SUMMARY, 1.01e-4),
    (medallion.dedup_latest, medallion_sql.DEDUP_LATEST, 1e-9),
    (medallion.silver_quality_summary, medallion_sql.SILVER_QUALITY_SUMMARY, 1e-9),
    (medallion.silver_expectations, medallion_sql.SILVER_EXPECTATIONS, 1e-9),
    (medallion.fiscal_quarter_label, medallion_sql.FISCAL_QUARTER_LABEL, 1e-9),
    (medallion.loans_to_deposits, medallion_sql.LOANS_TO_DEPOSITS, 1e-9),
    (medallion.peer_group_quarterly_summary, medallion_sql.PEER_GROUP_QUARTERLY_SUMMARY, 1.01e-4),
    (medallion.top_banks_by_assets, medallion_sql.TOP_BANKS_BY_ASSETS, 1e-9),
    (medallion.nim_percentiles, medallion_sql.NIM_PERCENTILES, 1e-9),
    (medallion.write_partitioned, medallion_sql.WRITE_PARTITIONED, 1e-9),
    (medallion.medallion_refresh, medallion_sql.MEDALLION_REFRESH, 1e-9),
]


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, tol):
    data_dir = str(data_root / folder)
    assert_rows_match(job(spark, data_dir), data_dir, sql, abs_tol=tol)


def test_a_failed_layer_leaves_later_ones_readable(spark, sf0001):
    store = medallion.run_store(spark, "test_refresh")
    medallion.medallion_refresh(spark, sf0001, store)
    silver, gold = store.read("silver_financials").count(), store.read("gold_bank_metrics").count()
    with pytest.raises(AnalysisException):  # bronze is stored, silver lacks a column
        medallion.refresh(store, medallion.filings(spark, sf0001).drop("ROE"))
    assert "ROE" not in store.read("bronze_financials").columns
    assert (store.read("silver_financials").count(), store.read("gold_bank_metrics").count()) == (silver, gold)


def test_stored_layers_resume(spark, sf0001):
    store = medallion.run_store(spark, "test_resume")
    raw = medallion.filings(spark, sf0001)
    first = incremental.batch_order(raw)[:3]
    incremental.IncrementalLayers(store).merge(raw.filter(F.col("batch_id").isin(first)), first)
    assert_same(incremental.silver_incremental_merge(spark, sf0001, store), medallion.silver_of(spark, sf0001))
    pulls = analysis.institutions_upsert(spark, sf0001, store)
    assert_same(analysis.institutions_upsert(spark, sf0001, store), pulls)
