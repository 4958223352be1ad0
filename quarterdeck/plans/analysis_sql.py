"""Reference SQL (DuckDB dialect) stating what the audit and dimension jobs return.

Written as direct, brute-force statements of each definition (correlated
subqueries, full self-joins) so they check the Spark plans independently.
"""

from quarterdeck.plans.medallion_sql import GOLD_ROWS, SILVER_ROWS, TYPED_FILINGS

BRONZE_QUARANTINE = """
WITH r AS (
  SELECT
    CERT IS NULL AS missing_cert,
    REPDTE IS NULL AS missing_report_date,
    REPDTE IS NOT NULL AND NOT coalesce(regexp_full_match(REPDTE, '[0-9]{8}')
      AND try_strptime(REPDTE, '%Y%m%d') IS NOT NULL, false) AS bad_report_date,
    ASSET IS NULL AS missing_assets,
    coalesce(ASSET < 0, false) AS negative_assets,
    coalesce(isnan(INTINC) OR isnan(EINTEXP), false) AS nan_income
  FROM filings)
SELECT 'missing_cert' AS reason, count_if(missing_cert)::BIGINT AS rows FROM r
UNION ALL SELECT 'missing_report_date', count_if(missing_report_date)::BIGINT FROM r
UNION ALL SELECT 'bad_report_date', count_if(bad_report_date)::BIGINT FROM r
UNION ALL SELECT 'missing_assets', count_if(missing_assets)::BIGINT FROM r
UNION ALL SELECT 'negative_assets', count_if(negative_assets)::BIGINT FROM r
UNION ALL SELECT 'nan_income', count_if(nan_income)::BIGINT FROM r"""

ORPHAN_FILINGS = """
SELECT CERT AS cert, count(*)::BIGINT AS rows, count(DISTINCT REPDTE)::BIGINT AS report_dates
FROM filings
WHERE CERT IS NULL OR CERT NOT IN (SELECT CERT FROM institutions WHERE CERT IS NOT NULL)
GROUP BY CERT"""

RESTATEMENT_AUDIT = f"""
WITH {TYPED_FILINGS},
v AS (
  SELECT cert, report_date, count(*) AS versions FROM (
    SELECT DISTINCT cert, report_date, total_assets, total_deposits, net_loans, interest_income,
      interest_expense, net_income, nonperforming_assets, tier1_capital_ratio, roa, roe
    FROM typed) GROUP BY cert, report_date),
a AS (
  SELECT cert, report_date, count(*) AS n_assets FROM (
    SELECT DISTINCT cert, report_date, total_assets FROM typed) GROUP BY cert, report_date),
g AS (
  SELECT cert, report_date, count(*) AS rows, count(DISTINCT batch_id) AS batches,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM typed GROUP BY cert, report_date)
SELECT g.cert, g.report_date, v.versions::BIGINT AS versions, g.rows::BIGINT AS rows,
  g.batches::BIGINT AS batches, g.first_ingested_at, g.last_ingested_at,
  a.n_assets > 1 AS assets_changed
FROM g
JOIN v ON g.cert IS NOT DISTINCT FROM v.cert AND g.report_date IS NOT DISTINCT FROM v.report_date
JOIN a ON g.cert IS NOT DISTINCT FROM a.cert AND g.report_date IS NOT DISTINCT FROM a.report_date
WHERE v.versions > 1"""

LATE_ARRIVAL_REPORT = f"""
WITH {TYPED_FILINGS},
flagged AS (
  SELECT t.batch_id, t.ingested_at, EXISTS (
    SELECT 1 FROM typed s
    WHERE s.cert = t.cert AND s.ingested_at < t.ingested_at AND s.report_date > t.report_date
  ) AS is_late
  FROM typed t)
SELECT batch_id, min(ingested_at) AS ingested_at, count(*)::BIGINT AS rows,
  count_if(is_late)::BIGINT AS late_rows
FROM flagged GROUP BY batch_id"""

PEER_GROUP_TRANSITIONS = f"""
{GOLD_ROWS},
moves AS (
  SELECT report_date,
    lag(peer_group_sort) OVER (PARTITION BY cert ORDER BY report_date ASC NULLS FIRST) AS from_group,
    peer_group_sort AS to_group
  FROM gold)
SELECT report_date, from_group, to_group, count(*)::BIGINT AS banks FROM moves
WHERE report_date IS NOT NULL AND from_group IS NOT NULL AND from_group <> to_group
GROUP BY report_date, from_group, to_group"""

BANK_ASSET_GROWTH_YOY = f"""
{SILVER_ROWS},
s AS (SELECT cert, report_date, total_assets FROM silver
      WHERE cert IS NOT NULL AND report_date IS NOT NULL)
SELECT a.cert, a.report_date, a.total_assets, b.total_assets AS prior_year_assets,
  CASE WHEN b.total_assets > 0 AND a.total_assets IS NOT NULL
       THEN (a.total_assets - b.total_assets) / b.total_assets * 100 END AS yoy_pct
FROM s a LEFT JOIN s b
  ON a.cert = b.cert AND b.report_date = CAST(a.report_date - INTERVAL 1 YEAR AS DATE)"""

MISSING_QUARTER_GAPS = f"""
{SILVER_ROWS},
q AS (SELECT DISTINCT cert, report_date FROM silver
      WHERE cert IS NOT NULL AND report_date IS NOT NULL
        AND month(report_date) IN (3, 6, 9, 12) AND report_date = last_day(report_date)),
span AS (SELECT cert, min(report_date) AS lo, max(report_date) AS hi FROM q GROUP BY cert),
cal AS (
  SELECT span.cert, span.lo, span.hi, last_day(CAST(t.g AS DATE)) AS missing_date
  FROM span, LATERAL generate_series(date_trunc('month', span.lo)::TIMESTAMP,
                                     date_trunc('month', span.hi)::TIMESTAMP,
                                     INTERVAL 3 MONTH) AS t(g))
SELECT cal.cert, cal.missing_date FROM cal
WHERE cal.missing_date > cal.lo AND cal.missing_date < cal.hi
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.cert = cal.cert AND q.report_date = cal.missing_date)"""

BANK_PROFILE = f"""
{GOLD_ROWS}
SELECT cert, min(report_date) AS first_report_date, max(report_date) AS last_report_date,
  count(report_date)::BIGINT AS quarters,
  arg_max(peer_group_sort, report_date) AS latest_peer_group_sort,
  avg(nim) AS avg_nim, max(total_assets) AS max_total_assets
FROM gold WHERE cert IS NOT NULL GROUP BY cert"""

CURRENT_INSTITUTIONS = """
SELECT CERT AS cert, NAME, CITY, STNAME, ASSET, DEP, NETINC, REPDTE, ACTIVE, _ingested_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CERT ORDER BY _ingested_at DESC NULLS LAST, NAME DESC NULLS LAST,
      CITY DESC NULLS LAST, STNAME DESC NULLS LAST, ASSET DESC NULLS LAST, DEP DESC NULLS LAST,
      NETINC DESC NULLS LAST, REPDTE DESC NULLS LAST, ACTIVE DESC NULLS LAST) AS rn
  FROM institutions) WHERE rn = 1"""

INSTITUTIONS_UPSERT = CURRENT_INSTITUTIONS

GOLD_WITH_INSTITUTIONS = f"""
{GOLD_ROWS},
dim AS ({CURRENT_INSTITUTIONS})
SELECT g.cert, g.report_date, g.total_assets, g.nim, g.peer_group,
  trim(d.NAME) AS name, trim(d.CITY) AS city, trim(d.STNAME) AS state, d.ACTIVE AS active
FROM gold g LEFT JOIN dim d ON g.cert = d.cert"""

STATE_QUARTERLY_SUMMARY = f"""
{GOLD_ROWS},
dim AS ({CURRENT_INSTITUTIONS})
SELECT trim(d.STNAME) AS state, g.report_date, count(DISTINCT g.cert)::BIGINT AS banks,
  sum(g.total_assets)::BIGINT AS total_assets, round(avg(g.nim), 4) AS avg_nim
FROM gold g LEFT JOIN dim d ON g.cert = d.cert
WHERE g.report_date IS NOT NULL
GROUP BY trim(d.STNAME), g.report_date"""

FAILED_BANK_ROWS = f"""
{GOLD_ROWS},
f AS (
  SELECT *, CASE WHEN regexp_full_match(FAILDATE, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 THEN CAST(try_strptime(FAILDATE, '%m/%d/%Y') AS DATE) END AS fail_date
  FROM failures),
fl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CERT ORDER BY fail_date DESC NULLS LAST,
      RESTYPE DESC NULLS LAST, COST DESC NULLS LAST) AS rn FROM f) WHERE rn = 1),
lf AS (
  SELECT fl.CERT, g.report_date, g.total_assets, g.nim, g.npl_ratio, g.roa,
    g.tier1_capital_ratio, g.peer_group_sort,
    row_number() OVER (PARTITION BY fl.CERT ORDER BY g.report_date DESC) AS rn
  FROM fl JOIN gold g
    ON g.cert = fl.CERT AND g.report_date IS NOT NULL AND g.report_date <= fl.fail_date),
failed AS (
  SELECT fl.CERT AS cert, fl.fail_date, fl.RESTYPE AS restype, fl.COST AS cost,
    lf.report_date AS last_report_date, lf.total_assets, lf.nim, lf.npl_ratio, lf.roa,
    lf.tier1_capital_ratio, lf.peer_group_sort
  FROM fl LEFT JOIN lf ON lf.CERT = fl.CERT AND lf.rn = 1)"""

FAILED_BANK_LAST_FILING = f"""
{FAILED_BANK_ROWS}
SELECT * FROM failed"""

FAILURES_BY_PEER_GROUP = f"""
{FAILED_BANK_ROWS}
SELECT CAST(year(fail_date) AS INTEGER) AS fail_year, peer_group_sort, count(*)::BIGINT AS failures,
  sum(total_assets)::BIGINT AS total_assets
FROM failed GROUP BY year(fail_date), peer_group_sort"""

INSTITUTION_SCD2 = """
WITH e AS (
  SELECT DISTINCT CERT,
    CASE WHEN regexp_full_match(PROCDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(PROCDATE, '%Y-%m-%d') AS DATE) END AS d,
    upper(trim(ACTION)) AS action, INSTNAME, CLASS, PCITY, PSTALP
  FROM inst_history),
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CERT, d ORDER BY action DESC NULLS LAST,
      INSTNAME DESC NULLS LAST, CLASS DESC NULLS LAST, PCITY DESC NULLS LAST,
      PSTALP DESC NULLS LAST) AS rn
    FROM e WHERE d IS NOT NULL) WHERE rn = 1)
SELECT CERT AS cert, d AS valid_from, lead(d) OVER (PARTITION BY CERT ORDER BY d) AS valid_to,
  action, INSTNAME AS name, CLASS AS class, PCITY AS city, PSTALP AS state,
  lead(d) OVER (PARTITION BY CERT ORDER BY d) IS NULL AS is_current
FROM w"""

HISTORY_ACTION_COUNTS = """
WITH r AS (
  SELECT DISTINCT CERT, INSTNAME, CLASS, PCITY, PSTALP, PROCDATE, upper(trim(ACTION)) AS action
  FROM inst_history)
SELECT CAST(year(CASE WHEN regexp_full_match(PROCDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(PROCDATE, '%Y-%m-%d') END) AS INTEGER) AS year,
  action, count(*)::BIGINT AS events, count(DISTINCT CERT)::BIGINT AS banks
FROM r GROUP BY ALL"""

SUMMARY_RECONCILIATION = f"""
{SILVER_ROWS},
s AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(REPDTE, '[0-9]{{8}}')
                          THEN CAST(try_strptime(REPDTE, '%Y%m%d') AS DATE) END AS report_date
  FROM industry_summary),
a AS (SELECT report_date, count(*) AS summary_versions, max(ASSET) AS summary_assets
      FROM s WHERE report_date IS NOT NULL GROUP BY report_date),
b AS (SELECT report_date, count(*) AS silver_banks, sum(total_assets) AS silver_assets
      FROM silver WHERE report_date IS NOT NULL GROUP BY report_date)
SELECT coalesce(a.report_date, b.report_date) AS report_date,
  coalesce(a.summary_versions, 0)::BIGINT AS summary_versions, a.summary_assets,
  b.silver_banks::BIGINT AS silver_banks, b.silver_assets::BIGINT AS silver_assets,
  (a.summary_assets - b.silver_assets)::BIGINT AS asset_gap
FROM a FULL OUTER JOIN b ON a.report_date = b.report_date"""

CAPITAL_WATCHLIST = f"""
{GOLD_ROWS},
p AS (
  SELECT cert, report_date, tier1_capital_ratio, peer_group,
    lag(tier1_capital_ratio) OVER (PARTITION BY cert ORDER BY report_date ASC NULLS FIRST) AS prior_ratio
  FROM gold)
SELECT cert, report_date, tier1_capital_ratio, prior_ratio AS prior_tier1_capital_ratio,
  tier1_capital_ratio - prior_ratio AS ratio_change,
  coalesce(tier1_capital_ratio < 8.0, false) AS below_minimum,
  coalesce(tier1_capital_ratio - prior_ratio <= -2.0, false) AS sharp_drop,
  peer_group
FROM p
WHERE cert IS NOT NULL AND report_date IS NOT NULL
  AND (coalesce(tier1_capital_ratio < 8.0, false) OR coalesce(tier1_capital_ratio - prior_ratio <= -2.0, false))"""

DEPOSIT_GROWTH_QOQ = f"""
{GOLD_ROWS},
p AS (
  SELECT *, lag(total_deposits) OVER w AS prior_deposits, lag(net_loans) OVER w AS prior_net_loans
  FROM gold WINDOW w AS (PARTITION BY cert ORDER BY report_date ASC NULLS FIRST))
SELECT cert, report_date, total_deposits, prior_deposits,
  CASE WHEN prior_deposits > 0 THEN (total_deposits - prior_deposits) / prior_deposits * 100 END AS deposits_qoq_chg,
  net_loans, prior_net_loans,
  CASE WHEN prior_net_loans > 0 THEN (net_loans - prior_net_loans) / prior_net_loans * 100 END AS loans_qoq_chg
FROM p"""

QUARTERLY_INCOME = f"""
{SILVER_ROWS},
filed AS (
  SELECT cert, report_date, interest_income - interest_expense AS nii, net_income AS ni
  FROM silver
  WHERE cert IS NOT NULL AND report_date = last_day(report_date) AND month(report_date) IN (3, 6, 9, 12)),
q AS (
  SELECT f.cert, f.report_date,
    CASE WHEN month(f.report_date) = 3 THEN f.nii ELSE f.nii - p.nii END AS nii,
    CASE WHEN month(f.report_date) = 3 THEN f.ni ELSE f.ni - p.ni END AS ni
  FROM filed f LEFT JOIN filed p
    ON p.cert = f.cert AND p.report_date = last_day(f.report_date - INTERVAL 3 MONTH))
SELECT a.cert, a.report_date, a.nii AS net_interest_income_q, a.ni AS net_income_q,
  a.nii + b.nii + c.nii + d.nii AS net_interest_income_4q, a.ni + b.ni + c.ni + d.ni AS net_income_4q
FROM q a
LEFT JOIN q b ON b.cert = a.cert AND b.report_date = last_day(a.report_date - INTERVAL 3 MONTH)
LEFT JOIN q c ON c.cert = a.cert AND c.report_date = last_day(a.report_date - INTERVAL 6 MONTH)
LEFT JOIN q d ON d.cert = a.cert AND d.report_date = last_day(a.report_date - INTERVAL 9 MONTH)"""

_STANDING = """CASE WHEN {m} IS NOT NULL THEN
    100 * cume_dist() OVER (PARTITION BY report_date, peer_group_sort, {m} IS NULL ORDER BY {m}) END AS {m}_standing"""

BANK_PEER_STANDING = f"""
{GOLD_ROWS}
SELECT cert, report_date, peer_group_sort,
  count(*) OVER (PARTITION BY report_date, peer_group_sort) AS peers,
  {", ".join(_STANDING.format(m=m) for m in ("nim", "npl_ratio", "roa", "tier1_capital_ratio"))}
FROM gold WHERE cert IS NOT NULL AND report_date IS NOT NULL"""

AVERAGE_REVISIONS = f"""
WITH {TYPED_FILINGS},
known AS (
  SELECT t.*, a.as_of, row_number() OVER (
    PARTITION BY a.as_of, cert, t.report_date
    ORDER BY ingested_at DESC, total_assets DESC NULLS LAST, total_deposits DESC NULLS LAST, net_loans DESC NULLS LAST,
      interest_income DESC NULLS LAST, interest_expense DESC NULLS LAST, net_income DESC NULLS LAST,
      nonperforming_assets DESC NULLS LAST, tier1_capital_ratio DESC NULLS LAST, roa DESC NULLS LAST,
      roe DESC NULLS LAST, source DESC, batch_id DESC) AS rn
  FROM typed t JOIN (SELECT DISTINCT report_date, ingested_at AS as_of FROM typed) a
    ON t.report_date = a.report_date AND t.ingested_at <= a.as_of),
m AS (
  SELECT *, CASE WHEN total_assets > 0 THEN
    (interest_income - interest_expense) / total_assets * 100 * (4.0::DOUBLE / quarter(report_date)) END AS nim
  FROM known WHERE rn = 1)
SELECT report_date, as_of, count(DISTINCT CASE WHEN nim IS NOT NULL THEN cert END) AS bank_count, avg(nim) AS avg_nim,
  avg(CASE WHEN nim IS NOT NULL THEN nonperforming_assets END) AS avg_npl_ratio,
  avg(CASE WHEN nim IS NOT NULL THEN roa END) AS avg_roa
FROM m GROUP BY report_date, as_of"""
