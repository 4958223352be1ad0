import datetime as dt
import random

from pyspark.sql import functions as F

from quarterdeck.operators import risk
from quarterdeck.operators.dimensions import latest_failures
from quarterdeck.plans.risk import failure_risk_model
from quarterdeck.sources.raw import read_raw


def _made_up_filings(spark, n_banks=300, seed=7):
    # Made-up filings for the test: low capital and negative returns precede failure.
    rnd = random.Random(seed)
    rows, failed = [], []
    for cert in range(1, n_banks + 1):
        weak = rnd.random() < 0.2
        for q in range(12):
            d = dt.date(2010 + q // 4, [3, 6, 9, 12][q % 4], [31, 30, 30, 31][q % 4])
            roa = rnd.gauss(-1.0 if weak else 1.0, 0.5)
            cap = rnd.gauss(6.0 if weak else 14.0, 2.0)
            rows.append((cert, d, roa, cap, 1000.0 + cert, float(rnd.random() < 0.1)))
        if weak:
            failed.append((cert, dt.date(2012, 12, 15)))
    return (
        spark.createDataFrame(rows, "cert int, report_date date, roa double, tier1_capital_ratio double, log_assets double, noise double"),
        spark.createDataFrame(failed, "cert int, fail_date date"),
    )


def test_labels_mark_failures_within_four_quarters(spark):
    feats = spark.createDataFrame(
        [(1, dt.date(2011, 9, 30)), (1, dt.date(2011, 12, 31)), (1, dt.date(2012, 12, 31)), (2, dt.date(2011, 12, 31))],
        "cert int, report_date date",
    )
    failed = spark.createDataFrame([(1, dt.date(2012, 10, 1))], "cert int, fail_date date")
    got = {(r.cert, r.report_date): r.label for r in risk.label_filings(feats, failed).collect()}
    assert got == {
        (1, dt.date(2011, 9, 30)): 0.0,   # failure more than twelve months later
        (1, dt.date(2011, 12, 31)): 1.0,  # within twelve months
        (2, dt.date(2011, 12, 31)): 0.0,  # never failed
    }                                     # filings after the failure are dropped


def test_model_separates_held_out_banks(spark):
    feats, failed = _made_up_filings(spark)
    labeled = risk.label_filings(feats, failed)
    train = labeled.filter(F.col("cert") % 3 != 0)
    test = labeled.filter(F.col("cert") % 3 == 0)
    cols = ["roa", "tier1_capital_ratio", "log_assets", "noise"]
    model = risk.fit_risk_model(train, cols)
    auc = risk.holdout_auc(model, test)
    assert auc is not None and auc > 0.9
    # The binned AUC agrees with the exact rank-sum AUC.
    scored = [(r.risk_score, r.label) for r in risk.score(model, test).select("risk_score", "label").collect()]
    pos = [s for s, y in scored if y == 1]
    neg = [s for s, y in scored if y == 0]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(exact - auc) < 0.01


def test_only_final_outcomes_are_learned(spark):
    dates = spark.createDataFrame([(dt.date(2011, 12, 31),), (dt.date(2012, 3, 31),)], "report_date date")
    assert [r[0] for r in dates.filter(risk.outcome_known(dt.date(2012, 12, 31))).collect()] == [dt.date(2011, 12, 31)]


def test_surviving_banks_are_ranked_by_risk(spark, sf0001):
    rows = failure_risk_model(spark, sf0001).collect()
    failed = {r.CERT for r in latest_failures(read_raw(spark, sf0001, "failures")).collect()}
    assert rows and not failed & {r.cert for r in rows}
    scores = [r.risk_score for r in rows]
    assert all(r.rank == 1 + sum(s > r.risk_score for s in scores) for r in rows)
