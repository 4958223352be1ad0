"""Data-quality rules on one rule type: row flags, tracked expectations,
not-null assertions, quarantine reasons and control totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import compact_date
from quarterdeck.schemas import QUALITY_FLAGS, QUARANTINE_REASONS, SILVER_EXPECTATIONS


def flag_column(kind: str, column: str) -> Column:
    """``missing``: the column IS NULL; ``negative``: ``< 0``, NULL on NULL input."""
    c = F.col(column)
    if kind == "missing":
        return c.isNull()
    if kind == "negative":
        return c < 0
    raise ValueError(f"unknown flag kind {kind!r}")


def flag_rows(df: DataFrame, flags: Mapping[str, tuple[str, str]] = QUALITY_FLAGS) -> DataFrame:
    """Add one nullable boolean column per flag; no row is dropped."""
    return df.withColumns({name: flag_column(kind, col) for name, (kind, col) in flags.items()})


def summarize_flags(df: DataFrame, flags: Sequence[str] = tuple(QUALITY_FLAGS)) -> DataFrame:
    """One row: ``total_rows`` and, per flag, the sum of true flags.

    Output names drop the ``dq_`` prefix. A sum skips NULL flags and is NULL
    when every flag is NULL, so a missing measure is not counted as passing.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.sum(F.col(f).cast("bigint")).alias(f.removeprefix("dq_")) for f in flags]
    return df.agg(*aggs)


def expectation_metrics(df: DataFrame, rules: Mapping[str, str] = SILVER_EXPECTATIONS) -> DataFrame:
    """Rows ``(rule, passed, failed)``, tracking rules without enforcing them.

    One pass computes every rule's ``count_if``; a NULL predicate counts as
    failed, so ``passed + failed`` is the row count.
    """
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.expr(pred)).alias(f"__p{i}") for i, pred in enumerate(rules.values())]
    totals = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule"), F.col(f"__p{i}").alias("passed"))
                for i, n in enumerate(names)
            ]
        )
    ).alias("r")
    return totals.select("__total", stacked).select(
        F.col("r.rule").alias("rule"),
        F.col("r.passed").alias("passed"),
        (F.col("__total") - F.col("r.passed")).alias("failed"),
    )


def not_null_checks(models: Mapping[str, DataFrame], tests: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows ``(model, column_name, failures, passed)`` for not-null assertions.

    Each model is scanned once, counting NULLs of all its tested columns.
    """
    parts = []
    for model, df in models.items():
        cols = [c for m, c in tests if m == model]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
        ).alias("t")
        parts.append(
            counts.select(stacked).select(
                F.lit(model).alias("model"),
                F.col("t.column_name").alias("column_name"),
                F.col("t.failures").cast("bigint").alias("failures"),
                (F.col("t.failures") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reasons(df: DataFrame) -> Column:
    """The list of reasons a raw financial row is unusable, empty when clean.

    Reasons: missing CERT, missing REPDTE, REPDTE that is not an eight-digit
    real date, missing ASSET, negative ASSET, NaN interest income or expense.
    """
    repdte = F.col("REPDTE")
    tests = {
        "missing_cert": F.col("CERT").isNull(),
        "missing_report_date": repdte.isNull(),
        "bad_report_date": repdte.isNotNull() & compact_date(repdte).isNull(),
        "missing_assets": F.col("ASSET").isNull(),
        "negative_assets": F.coalesce(F.col("ASSET") < 0, F.lit(False)),
        "nan_income": F.coalesce(F.isnan("INTINC") | F.isnan("EINTEXP"), F.lit(False)),
    }
    return F.filter(
        F.array(*[F.when(tests[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull()
    )


def with_reasons(df: DataFrame, column: str = "reasons") -> DataFrame:
    """Add the quarantine ``reasons`` list to raw financial rows."""
    return df.withColumn(column, quarantine_reasons(df))


def reason_counts(tagged: DataFrame, column: str = "reasons") -> DataFrame:
    """Rows ``(reason, rows)`` for every reason, zero included.

    Counting is one aggregate of ``count_if(array_contains(...))`` per reason,
    so a row with several reasons counts under each.
    """
    aggs = [
        F.count_if(F.array_contains(F.col(column), r)).alias(f"__r{i}")
        for i, r in enumerate(QUARANTINE_REASONS)
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("reason"), F.col(f"__r{i}").alias("rows"))
                for i, r in enumerate(QUARANTINE_REASONS)
            ]
        )
    ).alias("q")
    return tagged.agg(*aggs).select(stacked).select(
        F.col("q.reason").alias("reason"), F.col("q.rows").cast("bigint").alias("rows")
    )


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count, combined with ``unionByName``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
