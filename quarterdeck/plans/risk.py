"""Failure-risk model job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.dates import us_date
from quarterdeck.operators import backtest, risk
from quarterdeck.operators.dimensions import latest_failures
from quarterdeck.operators.reports import running_counts
from quarterdeck.plans.medallion import run_store, gold_of
from quarterdeck.sources.raw import read_raw


def failure_risk_model(spark: SparkSession, raw_dir: str, holdout_share: float = 0.2) -> DataFrame:
    """Score each bank's risk of failing within four quarters of its latest filing.

    Filings are labeled by recorded failures once four more quarters have been
    filed. The model is checked on the newest ``holdout_share`` of them, having
    learned only from outcomes known before those, then refit on all. The
    held-out AUC is stored beside the scores. Output: one row per bank without
    a recorded failure, its latest report date, risk score and rank (1 =
    riskiest, equal scores share one).
    """
    store = run_store(spark, "failure_risk_model")
    failed = latest_failures(read_raw(spark, raw_dir, "failures")).select(
        F.col("CERT").alias("cert"), "fail_date"
    )
    feats = risk.filing_features(gold_of(spark, raw_dir))
    store.write(feats, "filing_features", partition_by=["report_date"])
    feats = store.read("filing_features")
    newest = feats.agg(F.max("report_date")).first()[0]
    final = risk.label_filings(feats, failed).filter(risk.outcome_known(newest))
    store.write(final, "labeled_filings", partition_by=["report_date"])
    labeled = store.read("labeled_filings")
    cutoff = labeled.select(
        F.date_from_unix_date(F.percentile_approx(F.unix_date("report_date"), 1 - holdout_share)).alias("c")
    ).first().c
    train = labeled.filter(risk.outcome_known(cutoff))
    test = labeled.filter(F.col("report_date") > F.lit(cutoff))
    auc = risk.holdout_auc(risk.fit_risk_model(train), test)
    model = risk.fit_risk_model(labeled)
    latest = risk.latest_per_bank(feats).join(failed.select(F.col("cert").cast("int")), "cert", "left_anti")
    scored = risk.score(model, latest).select("cert", "report_date", "risk_score")
    store.write(spark.createDataFrame([(auc,)], "holdout_auc double"), "model_evaluation")
    store.write(scored, "risk_scores")
    scores = store.read("risk_scores").withColumns({"all": F.lit(1), "safety": -F.col("risk_score")})
    places = running_counts(scores, "all", "safety").withColumn("rank", F.col("__cum") - F.col("__c") + 1)
    return scores.join(places, ["all", "safety"]).select("cert", "report_date", "risk_score", "rank")


def failure_risk_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per report date, failures within a year among the tenth of banks that a model of that date finds riskiest.

    Each date's model knows only outcomes that were final by that date.
    """
    store = run_store(spark, "failure_risk_backtest")
    failures = read_raw(spark, raw_dir, "failures").select(F.col("CERT").alias("cert"), us_date("FAILDATE").alias("fail_date"))
    store.write(risk.filing_features(gold_of(spark, raw_dir)), "filing_features")
    store.write(backtest.known_outcomes(store.read("filing_features"), failures), "known_outcomes")
    known = store.read("known_outcomes")
    return backtest.top_decile_hits(known, backtest.fit_models(known))
