"""Failure-risk scoring: label filings by a failure in the next four quarters,
learn a logistic model on filing metrics, score each bank's latest filing.

Features and labels are DataFrame expressions; imputation, scaling and the
logistic regression are Spark ML stages, which fit by distributed
aggregation, so no filing leaves the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.metrics import safe_divide

FEATURES = [
    "nim", "npl_ratio", "roa", "roe", "tier1_capital_ratio", "log_assets",
    "loans_to_deposits", "assets_qoq_chg", "roa_qoq_chg", "nim_qoq_chg",
]
HORIZON_MONTHS = 12


def filing_features(gold: DataFrame) -> DataFrame:
    """Per dated filing of a known bank: the model's feature columns."""
    rows = gold.filter(F.col("cert").isNotNull() & F.col("report_date").isNotNull())
    return rows.select(
        "cert", "report_date",
        *[F.col(c).cast("double").alias(c) for c in
          ["nim", "npl_ratio", "roa", "roe", "tier1_capital_ratio", "assets_qoq_chg", "roa_qoq_chg", "nim_qoq_chg"]],
        F.log1p(F.greatest(F.col("total_assets"), F.lit(0)).cast("double")).alias("log_assets"),
        safe_divide("net_loans", "total_deposits").alias("loans_to_deposits"),
    )


def outcome_known(by: dt.date | None, horizon_months: int = HORIZON_MONTHS) -> Column:
    """The filing's outcome period had ended by that date, so its label is final."""
    return F.add_months("report_date", horizon_months) <= F.lit(by).cast("date")


def label_filings(features: DataFrame, failed: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Add ``label``: 1 when the bank failed within ``horizon_months`` after the filing.

    ``failed`` holds one row per bank with ``cert`` and ``fail_date``.
    Filings dated on or after the failure are dropped.
    """
    f = failed.select(F.col("cert").cast("int").alias("cert"), "fail_date")
    joined = features.join(f, "cert", "left")
    joined = joined.filter(F.col("fail_date").isNull() | (F.col("report_date") < F.col("fail_date")))
    within = F.col("fail_date") <= F.add_months("report_date", horizon_months)
    return joined.withColumn("label", F.coalesce(within, F.lit(False)).cast("double")).drop("fail_date")


def _balanced(df: DataFrame) -> DataFrame:
    counts = df.groupBy().agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    pos = counts.pos or 0.0
    neg = counts.n - pos
    w_pos = (neg / pos) if pos else 1.0
    return df.withColumn("weight", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(1.0)))


def fit_risk_model(labeled: DataFrame, features: Sequence[str] = FEATURES, reg: float = 0.01) -> PipelineModel:
    """Fit impute -> assemble -> scale -> class-weighted logistic regression."""
    imputed = [f"{c}_i" for c in features]
    stages = [
        Imputer(inputCols=list(features), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(_balanced(labeled))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``risk_score``: the model's probability of failure within the horizon."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(rows)
    return out.withColumn("risk_score", vector_to_array("probability")[1])


def holdout_auc(model: PipelineModel, test: DataFrame, bins: int = 10_000) -> float | None:
    """Area under the ROC curve on held-out labeled rows; None without both classes.

    Scores are counted into ``bins`` equal-width bins per class by a
    distributed aggregate, and the curve is integrated over the bin table,
    which has at most ``bins`` rows; ties within a bin count half, as in
    the rank-sum form of the AUC.
    """
    scored = score(model, test)
    hist = (
        scored.groupBy(F.least(F.floor(F.col("risk_score") * bins), F.lit(bins - 1)).alias("b"))
        .agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
        .orderBy("b")
        .collect()
    )
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if not total_pos or not total_neg:
        return None
    area, neg_below = 0.0, 0.0
    for r in hist:
        area += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return area / (total_pos * total_neg)


def latest_per_bank(df: DataFrame) -> DataFrame:
    """Each bank's latest filing (top-1 per bank, limited before the shuffle)."""
    w = Window.partitionBy("cert").orderBy(F.col("report_date").desc())
    return df.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r")
