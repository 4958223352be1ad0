"""Keep-latest deduplication of restated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_order(order_by: Sequence[str], tie_break: Sequence[str]) -> list[Column]:
    """Descending sort keys, NULL lowest: the winner of a group sorts first."""
    return [F.col(c).desc_nulls_last() for c in [*order_by, *tie_break]]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): the greatest by ``order_by``.

    Ties go to the greatest row comparing ``tie_break`` columns in turn, NULL
    lowest; by default every other column, so the winner never depends on
    input order. Floating NaN sorts above every number, as Spark orders it.

    Planned as ``row_number() = 1`` over a window, which Spark runs with a
    partial group limit before the shuffle: each map task forwards at most one
    row per key, so a bank that re-files constantly does not pile its raw rows
    onto one reducer.
    """
    if tie_break is None:
        taken = set(keys) | set(order_by)
        tie_break = [c for c in df.columns if c not in taken]
    w = Window.partitionBy(*keys).orderBy(*latest_order(order_by, tie_break))
    rank = "__latest_rank"
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
