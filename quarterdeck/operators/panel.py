"""Per-bank time-series metrics: prior-period lags and the gold metric set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterdeck.functions.metrics import (
    annualized_margin,
    band,
    delta,
    net_interest_income,
    npl_ratio,
    pct_change,
)
from quarterdeck.schemas import GOLD_ADDED, PEER_GROUP_BOUNDS, PEER_GROUP_LABELS


def period_window(entity: str = "cert", period: str = "report_date") -> WindowSpec:
    """Rows of one entity in period order, a NULL period first.

    The previous row, not the previous calendar quarter, is the prior period,
    so comparisons span missing quarters.
    """
    return Window.partitionBy(entity).orderBy(F.col(period).asc_nulls_first())


def gold_metrics(silver: DataFrame) -> DataFrame:
    """Append the nine gold columns to typed, deduplicated silver rows.

    Row count is unchanged. Quality-flag columns, if present, are dropped.
    The only shuffle is by ``cert`` for the lags; per bank the window holds
    one row per report date, so its size is bounded by the number of quarters.
    """
    base = [c for c in silver.columns if not c.startswith("dq_")]
    w = period_window()
    nim = annualized_margin("interest_income", "interest_expense", "total_assets", "report_date")
    with_metrics = silver.select(*base).withColumns(
        {
            "net_interest_income": net_interest_income("interest_income", "interest_expense"),
            "nim": nim,
            "npl_ratio": npl_ratio("nonperforming_assets"),
            "peer_group": band("total_assets", PEER_GROUP_BOUNDS, PEER_GROUP_LABELS),
            "peer_group_sort": band(
                "total_assets", PEER_GROUP_BOUNDS, list(range(1, len(PEER_GROUP_LABELS) + 1))
            ).cast("int"),
        }
    )
    prior = {c: F.lag(c, 1).over(w) for c in ["total_assets", "nim", "npl_ratio", "roa"]}
    out = with_metrics.withColumns(
        {
            "assets_qoq_chg": pct_change("total_assets", prior["total_assets"]),
            "nim_qoq_chg": delta("nim", prior["nim"]),
            "npl_ratio_qoq_chg": delta("npl_ratio", prior["npl_ratio"]),
            "roa_qoq_chg": delta("roa", prior["roa"]),
        }
    )
    return out.select(*base, *GOLD_ADDED)


def quarterly_income(silver: DataFrame) -> DataFrame:
    """Income per single quarter and over four quarters, from figures filed year to date.

    Takes filings of known banks dated on a quarter end. A quarter's income is
    the filed figure less that of the quarter end before, or the figure itself
    in a year's first quarter. It is NULL when a needed figure is missing; an
    older quarter never stands in. A four-quarter sum needs all four.
    """
    date = F.col("report_date")
    rows = silver.filter(
        F.col("cert").isNotNull() & (date == F.last_day(date)) & (F.month(date) % 3 == 0)
    ).select(
        "cert", "report_date",
        net_interest_income("interest_income", "interest_expense").alias("net_interest_income"),
        "net_income",
    )
    w = period_window()
    year = w.rowsBetween(-3, 0)

    def months_back(n: int) -> Column:
        return F.last_day(F.add_months(date, -n))

    def single(filed: str) -> Column:
        before = F.when(F.lag(date).over(w) == months_back(3), F.lag(filed).over(w))
        return F.when(F.month(date) == 3, F.col(filed)).otherwise(F.col(filed) - before)

    def four(quarter: str) -> Column:
        whole = (F.count(quarter).over(year) == 4) & (F.min(date).over(year) == months_back(9))
        return F.when(whole, F.sum(quarter).over(year))

    filed = ["net_interest_income", "net_income"]
    return (
        rows.withColumns({f"{c}_q": single(c) for c in filed})
        .withColumns({f"{c}_4q": four(f"{c}_q") for c in filed})
        .select("cert", "report_date", *[f"{c}_q" for c in filed], *[f"{c}_4q" for c in filed])
    )
