"""The risk model's backtest: what each date's model may know, and how it scores."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from quarterdeck.operators import backtest, risk
from quarterdeck.plans.medallion_sql import SILVER_ROWS
from quarterdeck.plans.risk import failure_risk_backtest
from tests.support import assert_rows_match

NAMES = ["roa", "capital", "noise"]
OUTCOMES = f"""
{SILVER_ROWS},
f AS (SELECT CERT AS cert, min(try_strptime(FAILDATE, '%m/%d/%Y')::DATE) AS failed_on FROM failures GROUP BY CERT),
s AS (SELECT s.cert, report_date, (report_date + INTERVAL 1 YEAR)::DATE AS until, failed_on FROM silver s LEFT JOIN f ON f.cert = s.cert
  WHERE s.cert IS NOT NULL AND report_date IS NOT NULL)
SELECT report_date, count(*) AS banks, count_if(coalesce(failed_on <= until, false)) AS failed, ceil(count(*) / 10)::BIGINT AS top_decile
FROM s WHERE coalesce(failed_on > report_date, true) AND until <= (SELECT max(report_date) FROM s) GROUP BY report_date"""


def made_up(spark):
    # Made-up filings for the test: weak banks have low returns and capital and fail one after another.
    rng = random.Random(6)
    rows, failures = [], []
    for cert in range(200):
        weak = cert % 5 == 0
        for q in range(16):
            day = dt.date(2010 + q // 4, [3, 6, 9, 12][q % 4], [31, 30, 30, 31][q % 4])
            roa = None if rng.random() < 0.1 else rng.gauss(-0.5 if weak else 1.0, 0.8)
            rows.append((cert, day, roa, rng.gauss(8.0 if weak else 12.0, 2.0), rng.random()))
        if weak:
            failures += [(cert, dt.date(2010, 9, 1) + dt.timedelta(days=cert * 6)), (cert, dt.date(2040, 1, 1)), (cert, None)]
    return spark.createDataFrame(rows, "cert int, report_date date, roa double, capital double, noise double"), failures


def outcomes(spark, features, failures):
    return backtest.known_outcomes(features, spark.createDataFrame(failures, "cert long, fail_date date")).cache()


def test_each_model_equals_the_risk_model_on_the_outcomes_known_then(spark):
    features, failures = made_up(spark)
    known = outcomes(spark, features, failures)
    models = backtest.fit_models(known, NAMES)
    for k in (3, len(models.known_by) - 1):
        train = known.filter(F.col("known_by") <= F.lit(models.known_by[k])).withColumn("label", F.col("label").cast("double"))
        rows = risk.score(risk.fit_risk_model(train, NAMES), train).select(*NAMES, "risk_score").toPandas()
        x = np.where(np.isnan(rows[NAMES]), models.fill[k], rows[NAMES]) / models.scale[k]
        ours = 1 / (1 + np.exp(-(x @ models.weights[k][:-1] + models.weights[k][-1])))
        assert np.abs(ours - rows.risk_score).max() < 0.02
    hits = backtest.top_decile_hits(known, models, NAMES).filter("top_decile_failed is not null").agg(F.sum("top_decile_failed"), F.sum("failed")).first()
    assert hits[0] > 0.4 * hits[1]


def test_later_failures_change_no_earlier_model(spark):
    features, failures = made_up(spark)
    changed = [(c, d) for c, d in failures if d is None or d < dt.date(2012, 1, 1)] + [(1, dt.date(2012, 2, 1))]
    one, other = (backtest.fit_models(outcomes(spark, features, f), NAMES) for f in (failures, changed))
    early = [k for k, day in enumerate(one.known_by) if day < dt.date(2012, 1, 1)]
    assert len(early) > 2 and one.known_by[: len(early)] == other.known_by[: len(early)]
    assert np.allclose(one.weights[early], other.weights[early], atol=1e-6)
    assert not np.allclose(one.weights[-1], other.weights[-1], atol=1e-2)


def test_outcomes_match_reference_sql(spark, sf001):
    got = failure_risk_backtest(spark, sf001)
    assert_rows_match(got.drop("top_decile_failed"), sf001, OUTCOMES)
    assert got.filter("top_decile_failed > least(failed, top_decile)").count() == 0


def test_no_known_outcomes(spark):
    features, failures = made_up(spark)
    known = outcomes(spark, features.limit(0), failures)
    assert backtest.top_decile_hits(known, backtest.fit_models(known, NAMES), NAMES).count() == 0
