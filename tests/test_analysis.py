import pytest

from quarterdeck.plans import analysis, analysis_sql
from tests.support import assert_rows_match

CASES = [
    (analysis.bronze_quarantine, analysis_sql.BRONZE_QUARANTINE, 1e-9),
    (analysis.orphan_filings, analysis_sql.ORPHAN_FILINGS, 1e-9),
    (analysis.restatement_audit, analysis_sql.RESTATEMENT_AUDIT, 1e-9),
    (analysis.late_arrival_report, analysis_sql.LATE_ARRIVAL_REPORT, 1e-9),
    (analysis.peer_group_transitions, analysis_sql.PEER_GROUP_TRANSITIONS, 1e-9),
    (analysis.bank_asset_growth_yoy, analysis_sql.BANK_ASSET_GROWTH_YOY, 1e-9),
    (analysis.missing_quarter_gaps, analysis_sql.MISSING_QUARTER_GAPS, 1e-9),
    (analysis.bank_profile, analysis_sql.BANK_PROFILE, 1e-9),
    (analysis.institutions_upsert, analysis_sql.INSTITUTIONS_UPSERT, 1e-9),
    (analysis.gold_with_institutions, analysis_sql.GOLD_WITH_INSTITUTIONS, 1e-9),
    (analysis.state_quarterly_summary, analysis_sql.STATE_QUARTERLY_SUMMARY, 1.01e-4),
    (analysis.failed_bank_last_filing, analysis_sql.FAILED_BANK_LAST_FILING, 1e-9),
    (analysis.failures_by_peer_group, analysis_sql.FAILURES_BY_PEER_GROUP, 1e-9),
    (analysis.institution_scd2, analysis_sql.INSTITUTION_SCD2, 1e-9),
    (analysis.history_action_counts, analysis_sql.HISTORY_ACTION_COUNTS, 1e-9),
    (analysis.summary_reconciliation, analysis_sql.SUMMARY_RECONCILIATION, 1e-9),
    (analysis.capital_watchlist, analysis_sql.CAPITAL_WATCHLIST, 1e-9),
    (analysis.deposit_growth_qoq, analysis_sql.DEPOSIT_GROWTH_QOQ, 1e-9),
    (analysis.quarterly_income, analysis_sql.QUARTERLY_INCOME, 1e-6),
    (analysis.bank_peer_standing, analysis_sql.BANK_PEER_STANDING, 1e-9),
    (analysis.average_revisions, analysis_sql.AVERAGE_REVISIONS, 1e-9),
]


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, tol):
    data_dir = str(data_root / folder)
    assert_rows_match(job(spark, data_dir), data_dir, sql, abs_tol=tol)
