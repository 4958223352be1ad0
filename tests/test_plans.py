"""Plan checks: transforms stay in the JVM and every window is partitioned."""

import pytest

from quarterdeck.plans import analysis, ingest, landed, medallion

JOBS = [
    medallion.quarterly_summary_job, medallion.dedup_latest, medallion.top_banks_by_assets,
    medallion.nim_percentiles, medallion.approx_nim_quantiles, medallion.loans_to_deposits,
    analysis.restatement_audit, analysis.late_arrival_report, analysis.peer_group_transitions,
    analysis.bank_asset_growth_yoy, analysis.missing_quarter_gaps, analysis.gold_with_institutions,
    analysis.failed_bank_last_filing, analysis.institution_scd2, analysis.summary_reconciliation,
    ingest.paged_scan, ingest.scan_financials, ingest.paged_scan_audit, ingest.paged_scan_resume,
    landed.landing_file_inventory, landed.schema_drift_report, landed.scan_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_partitioned_windows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [ln for ln in plan.splitlines() if ln.lstrip(" +-:").startswith("Window [")]
    for line in windows:
        # windowspecdefinition(...) lists partition keys first, then sort
        # orders (ASC/DESC), then the frame: a partitioned window starts with a key.
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(",", 1)[0]
            assert not (" ASC" in first or " DESC" in first or first.startswith(("specifiedwindowframe", "unspecifiedframe"))), line


def test_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(medallion.silver_of(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
