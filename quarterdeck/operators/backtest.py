"""Backtest of the failure-risk model: one model per report date, fitted together.

A date's model may learn only from outcomes known by then, so its training rows
are those of the date before plus the outcomes that ended since. All models are
fitted in the same few passes over the filings: each pass adds up the gradient
and curvature of every model on the executors, and the driver solves one small
equation per model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.operators.risk import FEATURES, HORIZON_MONTHS

#: Most passes over the filings; the fit settles after about eight.
PASSES = 25
#: Size of the sketches that medians come from: exact up to about as many values, then within 0.1 % of their rank.
SKETCH = 4096


class Models(NamedTuple):
    """One logistic model per date on which outcomes became known, each row for one model."""

    known_by: list  #: dates, ascending
    usable: np.ndarray  #: whether both failed and surviving banks were known
    fill: np.ndarray  #: medians that stand in for missing values
    scale: np.ndarray  #: standard deviations
    weights: np.ndarray  #: coefficients of the scaled features, then the intercept


def known_outcomes(features: DataFrame, failures: DataFrame) -> DataFrame:
    """Filings before any failure of their bank, whose outcome year has ended by the latest filing.

    ``failures`` has ``cert, fail_date``, any number per bank. Adds ``known_by``,
    the end of the outcome year, and ``label``, 1 if the bank failed in it.
    """
    newest = features.agg(F.max("report_date").alias("newest")).first().newest
    first = failures.filter("fail_date is not null").groupBy(F.col("cert").cast("int").alias("cert")).agg(F.min("fail_date").alias("fail_date"))
    rows = features.join(first, "cert", "left").filter("fail_date is null or fail_date > report_date")
    rows = rows.withColumn("known_by", F.add_months("report_date", HORIZON_MONTHS)).filter(F.col("known_by") <= F.lit(newest).cast("date"))
    return rows.withColumn("label", F.coalesce(F.col("fail_date") <= F.col("known_by"), F.lit(False)).cast("int")).drop("fail_date")


def _statistics(rows: DataFrame, names: Sequence[str]) -> list:
    """Per date on which outcomes became known, over all rows known by then: counts, sums and medians."""
    sums = {"n": F.count("*"), "failed": F.sum("label")}
    for c in names:
        sums |= {f"{c}_n": F.count(c), f"{c}_sum": F.sum(c), f"{c}_squares": F.sum(F.col(c) * F.col(c))}
    sketches = [F.kll_sketch_agg_double(c, SKETCH).alias(f"{c}_kll") for c in names]
    per_date = rows.groupBy("known_by").agg(*[s.alias(c) for c, s in sums.items()], *sketches)
    so_far = Window.orderBy("known_by").rowsBetween(Window.unboundedPreceding, 0)  # one small row per date
    known = per_date.select("known_by", *[F.sum(c).over(so_far).alias(c) for c in sums], *[F.kll_merge_agg_double(f"{c}_kll").over(so_far).alias(f"{c}_kll") for c in names])
    median = lambda c: F.when(F.col(f"{c}_n") > 0, F.kll_sketch_get_quantile_double(f"{c}_kll", F.lit(0.5)))
    return known.withColumns({f"{c}_median": median(c) for c in names}).drop(*[f"{c}_kll" for c in names]).orderBy("known_by").collect()


def _totals(models: Models, weight: np.ndarray, inputs: DataFrame) -> np.ndarray:
    """Gradient and curvature of each model's loss, summed over its training rows: one flat row per model."""
    ends = np.array(models.known_by, "datetime64[D]")
    width = len(models.fill[0]) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(ends), width + width * width))
        for batch in batches:
            first = np.searchsorted(ends, batch["known_by"].to_numpy(zero_copy_only=False).astype("datetime64[D]"))
            order = np.argsort(first, kind="stable")
            values = batch["inputs"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width - 1)[order]
            label = batch["label"].to_numpy()[order]
            upto = np.searchsorted(first[order], np.arange(len(ends)), "right")
            for k in np.flatnonzero(models.usable & (upto > 0)):
                x = values[: upto[k]]
                x = np.column_stack([np.where(np.isnan(x), models.fill[k], x) / models.scale[k], np.ones(len(x))])
                y = label[: upto[k]]
                chance = 1 / (1 + np.exp(-np.clip(x @ models.weights[k], -500, 500)))
                w = np.where(y == 1, weight[k], 1.0)
                totals[k, :width] += x.T @ (w * (chance - y))
                totals[k, width:] += ((x * (w * chance * (1 - chance))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["place", "total"])

    parts = inputs.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(len(ends) * (width + width * width))
    for r in parts:
        out[r.place] = r.total
    return out.reshape(len(ends), -1)


def fit_models(known: DataFrame, names: Sequence[str] = FEATURES, reg: float = 0.01) -> Models:
    """Fit the risk model once per date on which outcomes became known, on all outcomes known by then.

    Medians stand in for missing values, features are scaled to variance 1,
    failed and surviving banks weigh the same in total, and ``reg`` holds
    coefficients down, as in ``fit_risk_model``. Dates without both kinds of
    banks get no usable model.
    """
    rows = _statistics(known, names)
    column = lambda name: np.array([[r[f"{c}_{name}"] or 0 for c in names] for r in rows], float).reshape(len(rows), len(names))
    n, failed = (np.array([r[c] for r in rows], float) for c in ("n", "failed"))
    fill, missing = column("median"), n[:, None] - column("n")
    mean = (column("sum") + missing * fill) / n[:, None]
    variance = (column("squares") + missing * fill**2 - n[:, None] * mean**2) / np.maximum(n - 1, 1)[:, None]
    usable = (failed > 0) & (failed < n)
    weight = np.where(usable, (n - failed) / np.maximum(failed, 1), 1.0)
    models = Models([r.known_by for r in rows], usable, fill, np.sqrt(np.where(variance > 1e-12, variance, 1.0)), np.zeros((len(rows), len(names) + 1)))

    inputs = known.select("known_by", "label", F.array(*[F.coalesce(c, F.lit(float("nan"))) for c in names]).alias("inputs"))
    held = np.diag([reg] * len(names) + [1e-9])
    width = len(names) + 1
    for _ in range(PASSES if usable.any() else 0):
        totals = _totals(models, weight, inputs)
        moved = 0.0
        for k in np.flatnonzero(usable):
            mass = n[k] - failed[k] + weight[k] * failed[k]
            gradient = totals[k, :width] / mass + held @ models.weights[k]
            step = np.linalg.solve(totals[k, width:].reshape(width, width) / mass + held, gradient)
            step /= max(1.0, np.abs(step).max() / 3)  # no leaps where the curvature is slight
            models.weights[k] -= step
            moved = max(moved, np.abs(step).max())
        if moved < 1e-6:
            break
    return models


def top_decile_hits(known: DataFrame, models: Models, names: Sequence[str] = FEATURES) -> DataFrame:
    """Per report date: banks, failures within a year, and how many of these the date's model put in its riskiest tenth.

    Equal scores go by the smaller cert. ``top_decile_failed`` is NULL for dates
    that had no usable model yet. A date's ranking holds one row per bank.
    """
    spark = known.sparkSession
    plans = []
    for k, day in enumerate(models.known_by):
        until = models.known_by[k + 1] if k + 1 < len(models.known_by) else None
        if models.usable[k]:
            plans.append((day, until, models.fill[k].tolist(), (models.weights[k][:-1] / models.scale[k]).tolist()))
    dates = known.select("report_date").distinct()
    plans = spark.createDataFrame(plans, "since date, until date, fill array<double>, slopes array<double>")
    current = (F.col("report_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("report_date") < F.col("until")))
    per_date = dates.join(F.broadcast(plans), current, "left").select("report_date", "fill", "slopes")
    risk = sum((F.coalesce(c, F.get("fill", F.lit(i))) * F.get("slopes", F.lit(i)) for i, c in enumerate(names)), F.lit(0.0))
    ranked = known.join(per_date, "report_date").select("report_date", "cert", "label", F.when(F.col("slopes").isNotNull(), risk).alias("risk"))
    place = F.row_number().over(Window.partitionBy("report_date").orderBy(F.desc("risk"), "cert"))
    size = F.ceil(F.count("*").over(Window.partitionBy("report_date")) / 10)
    return (
        ranked.withColumns({"place": place, "top_decile": size}).groupBy("report_date", "top_decile")
        .agg(F.count("*").alias("banks"), F.sum("label").alias("failed"),
             F.sum(F.when(F.col("risk").isNotNull(), F.when(F.col("place") <= F.col("top_decile"), F.col("label")).otherwise(0))).alias("top_decile_failed"))
        .select("report_date", "banks", F.col("failed").cast("bigint"), "top_decile", "top_decile_failed")
    )
