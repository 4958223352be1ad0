"""Reference SQL (DuckDB dialect) stating what the medallion jobs return.

Each constant reads the raw tables as views named after them and computes
the job's published rows with plain SQL, independently of the Spark code.
Tests compare the Spark jobs with these.
"""

TYPED_FILINGS = """
typed AS (
  SELECT
    CASE WHEN regexp_full_match(REPDTE, '[0-9]{8}')
         THEN try_strptime(REPDTE, '%Y%m%d')::DATE END AS report_date,
    TRY_CAST(CERT AS INTEGER) AS cert,
    ASSET AS total_assets, DEP AS total_deposits, LNLSNET AS net_loans,
    CASE WHEN NOT isnan(INTINC) THEN INTINC END AS interest_income,
    CASE WHEN NOT isnan(EINTEXP) THEN EINTEXP END AS interest_expense,
    CASE WHEN NOT isnan(NETINC) THEN NETINC END AS net_income,
    CASE WHEN NOT isnan(NPERFV) THEN NPERFV END AS nonperforming_assets,
    CASE WHEN NOT isnan(RBC1RWAJ) THEN RBC1RWAJ END AS tier1_capital_ratio,
    CASE WHEN NOT isnan(ROA) THEN ROA END AS roa,
    CASE WHEN NOT isnan(ROE) THEN ROE END AS roe,
    ingested_at, source, batch_id
  FROM filings
)"""

SILVER_ROWS = f"""
WITH {TYPED_FILINGS},
silver_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cert, report_date
    ORDER BY ingested_at DESC NULLS LAST, total_assets DESC NULLS LAST,
      total_deposits DESC NULLS LAST, net_loans DESC NULLS LAST,
      interest_income DESC NULLS LAST, interest_expense DESC NULLS LAST,
      net_income DESC NULLS LAST, nonperforming_assets DESC NULLS LAST,
      tier1_capital_ratio DESC NULLS LAST, roa DESC NULLS LAST, roe DESC NULLS LAST,
      source DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM typed
),
silver AS (SELECT * EXCLUDE (rn) FROM silver_ranked WHERE rn = 1)"""

SILVER_FINANCIALS = f"""
{SILVER_ROWS}
SELECT *,
  total_assets IS NULL AS dq_missing_assets,
  total_assets < 0 AS dq_negative_assets,
  tier1_capital_ratio IS NULL AS dq_missing_capital_ratio,
  report_date IS NULL AS dq_missing_report_date
FROM silver"""

GOLD_ROWS = f"""
{SILVER_ROWS},
metrics AS (
  SELECT *,
    interest_income - interest_expense AS net_interest_income,
    CASE WHEN total_assets > 0 THEN
      (interest_income - interest_expense) / total_assets * 100 * (4.0::DOUBLE / quarter(report_date))
    END AS nim,
    nonperforming_assets AS npl_ratio,
    CASE WHEN total_assets < 100000 THEN 'Community (<$100M)'
         WHEN total_assets < 1000000 THEN 'Mid-Size ($100M-$1B)'
         WHEN total_assets < 10000000 THEN 'Regional ($1B-$10B)'
         WHEN total_assets < 100000000 THEN 'Large ($10B-$100B)'
         ELSE 'Mega (>$100B)' END AS peer_group,
    CASE WHEN total_assets < 100000 THEN 1
         WHEN total_assets < 1000000 THEN 2
         WHEN total_assets < 10000000 THEN 3
         WHEN total_assets < 100000000 THEN 4
         ELSE 5 END::INTEGER AS peer_group_sort
  FROM silver
),
lagged AS (
  SELECT *,
    lag(total_assets) OVER w AS p_assets, lag(nim) OVER w AS p_nim,
    lag(npl_ratio) OVER w AS p_npl, lag(roa) OVER w AS p_roa
  FROM metrics
  WINDOW w AS (PARTITION BY cert ORDER BY report_date ASC NULLS FIRST)
),
gold AS (
  SELECT report_date, cert, total_assets, total_deposits, net_loans, interest_income,
    interest_expense, net_income, nonperforming_assets, tier1_capital_ratio, roa, roe,
    ingested_at, source, batch_id, net_interest_income, nim, npl_ratio, peer_group,
    peer_group_sort,
    CASE WHEN p_assets > 0 THEN (total_assets - p_assets) / p_assets * 100 END AS assets_qoq_chg,
    nim - p_nim AS nim_qoq_chg,
    npl_ratio - p_npl AS npl_ratio_qoq_chg,
    roa - p_roa AS roa_qoq_chg
  FROM lagged
)"""

GOLD_BANK_METRICS = f"""
{GOLD_ROWS}
SELECT * FROM gold"""

PERIOD_AVERAGES = f"""
{GOLD_ROWS}
SELECT report_date, count(DISTINCT cert) AS bank_count,
  round(avg(nim), 4) AS avg_nim, round(avg(npl_ratio), 4) AS avg_npl_ratio,
  round(avg(roa), 4) AS avg_roa
FROM gold WHERE nim IS NOT NULL
GROUP BY report_date"""

QUARTERLY_SUMMARY = f"""
{PERIOD_AVERAGES}
ORDER BY report_date DESC LIMIT 5"""

DEDUP_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CERT, REPDTE
    ORDER BY ingested_at DESC NULLS LAST, ASSET DESC NULLS LAST, DEP DESC NULLS LAST,
      LNLSNET DESC NULLS LAST, INTINC DESC NULLS LAST, EINTEXP DESC NULLS LAST,
      NIEXP DESC NULLS LAST, NETINC DESC NULLS LAST, NPERFV DESC NULLS LAST,
      RBC1RWAJ DESC NULLS LAST, ROA DESC NULLS LAST, ROE DESC NULLS LAST,
      source DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM filings) WHERE rn = 1"""

SILVER_QUALITY_SUMMARY = f"""
WITH flagged AS ({SILVER_FINANCIALS})
SELECT count(*)::BIGINT AS total_rows,
  sum(dq_missing_assets::INT)::BIGINT AS missing_assets,
  sum(dq_negative_assets::INT)::BIGINT AS negative_assets,
  sum(dq_missing_capital_ratio::INT)::BIGINT AS missing_capital_ratio,
  sum(dq_missing_report_date::INT)::BIGINT AS missing_report_date
FROM flagged"""

SILVER_EXPECTATIONS = f"""
{SILVER_ROWS}
SELECT rule, passed::BIGINT AS passed, (total - passed)::BIGINT AS failed FROM (
  SELECT 'non_null_assets' AS rule, count_if(total_assets IS NOT NULL) AS passed, count(*) AS total FROM silver
  UNION ALL SELECT 'positive_assets', count_if(total_assets > 0), count(*) FROM silver
  UNION ALL SELECT 'non_null_report_date', count_if(report_date IS NOT NULL), count(*) FROM silver
  UNION ALL SELECT 'non_null_capital_ratio', count_if(tier1_capital_ratio IS NOT NULL), count(*) FROM silver
)"""

FISCAL_QUARTER_LABEL = f"""
{SILVER_ROWS}
SELECT report_date, strftime(report_date, '%Y') || '-Q' || quarter(report_date)::VARCHAR AS fiscal_quarter,
  count(*)::BIGINT AS rows
FROM silver WHERE report_date IS NOT NULL GROUP BY report_date"""

LOANS_TO_DEPOSITS = f"""
{SILVER_ROWS}
SELECT cert, report_date, net_loans, total_deposits,
  CASE WHEN total_deposits <> 0 THEN net_loans::DOUBLE / total_deposits END AS loans_to_deposits
FROM silver"""

PEER_GROUP_QUARTERLY_SUMMARY = f"""
{GOLD_ROWS}
SELECT report_date, peer_group_sort, peer_group, count(DISTINCT cert) AS bank_count,
  round(avg(nim), 4) AS avg_nim, round(avg(npl_ratio), 4) AS avg_npl_ratio,
  round(avg(roa), 4) AS avg_roa
FROM gold WHERE nim IS NOT NULL
GROUP BY report_date, peer_group_sort, peer_group"""

TOP_BANKS_BY_ASSETS = f"""
{GOLD_ROWS}
SELECT report_date, rank::INTEGER AS rank, cert, total_assets, peer_group FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY total_assets DESC, cert ASC) AS rank
  FROM gold WHERE cert IS NOT NULL AND report_date IS NOT NULL AND total_assets IS NOT NULL)
WHERE rank <= 10"""

NIM_PERCENTILES = f"""
{GOLD_ROWS},
ranked AS (
  SELECT report_date, nim,
    row_number() OVER (PARTITION BY report_date ORDER BY nim) AS pos,
    count(*) OVER (PARTITION BY report_date) AS n
  FROM gold WHERE nim IS NOT NULL
)
SELECT report_date, max(n)::BIGINT AS n,
  max(CASE WHEN pos = (n * 10 + 99) // 100 THEN nim END) AS p10,
  max(CASE WHEN pos = (n * 50 + 99) // 100 THEN nim END) AS p50,
  max(CASE WHEN pos = (n * 90 + 99) // 100 THEN nim END) AS p90
FROM ranked GROUP BY report_date"""

WRITE_PARTITIONED = f"""
{SILVER_ROWS}
SELECT report_date, count(*)::BIGINT AS rows FROM silver GROUP BY report_date"""

MEDALLION_REFRESH = f"""
{SILVER_ROWS}
SELECT 'bronze' AS layer, (SELECT count(*) FROM filings)::BIGINT AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'gold', (SELECT count(*) FROM silver)::BIGINT"""
