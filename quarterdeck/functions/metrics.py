"""Bank metrics and generic numeric helpers as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero or NULL denominator.

    Negative values divide normally.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def net_interest_income(income: Column | str, expense: Column | str) -> Column:
    """Interest income less interest expense."""
    return _col(income) - _col(expense)


def annualized_margin(
    income: Column | str, expense: Column | str, assets: Column | str, period: Column | str
) -> Column:
    """Net interest margin in percent, annualized from year-to-date figures.

    ``(income - expense) / assets * 100 * (4.0 / quarter)`` over period-end
    assets, evaluated in doubles in that order. NULL unless ``assets > 0``.
    """
    assets = _col(assets)
    margin = (
        (_col(income) - _col(expense)) / assets * F.lit(100) * (F.lit(4.0) / F.quarter(_col(period)))
    )
    return F.when(assets > 0, margin)


def npl_ratio(nonperforming: Column | str) -> Column:
    """The non-performing ratio as reported; the source already sends a ratio."""
    return _col(nonperforming)


def band(c: Column | str, bounds: Sequence[float], labels: Sequence) -> Column:
    """Label ``c`` by the first exclusive upper bound it falls under.

    ``labels`` has one more entry than ``bounds``; the last label takes every
    other value, NULL included.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs one more label than bounds")
    c = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(c < bound, F.lit(label)) if expr is None else expr.when(c < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def pct_change(current: Column | str, prior: Column | str) -> Column:
    """Percent change from ``prior`` to ``current``; NULL unless ``prior > 0``."""
    current, prior = _col(current), _col(prior)
    return F.when(prior > 0, (current - prior) / prior * F.lit(100))


def delta(current: Column | str, prior: Column | str) -> Column:
    """Difference from the prior value, in the value's own units."""
    return _col(current) - _col(prior)
