"""Typing, key filtering and publishing of raw financial records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import compact_date
from quarterdeck.functions.metrics import nan_to_null
from quarterdeck.schemas import SILVER_AUDIT, SILVER_SPEC, ColumnSpec, spark_type


def conform_column(c: Column, spec: ColumnSpec, strict: bool = False) -> Column:
    """Type one raw column per its spec.

    Dates are compact ``yyyyMMdd`` report dates, doubles lose NaN, and other
    values use ``try_cast`` so bad input becomes NULL (``cast`` when strict).
    """
    if spec.dtype == "date":
        out = compact_date(c, strict=strict)
    elif strict:
        out = c.cast(spark_type(spec.dtype))
    else:
        out = c.try_cast(spark_type(spec.dtype))
    if spec.dtype == "double":
        out = nan_to_null(out)
    return out.alias(spec.name)


def conform(
    df: DataFrame,
    spec: Sequence[ColumnSpec] = SILVER_SPEC,
    keep: Sequence[str] = SILVER_AUDIT,
    strict: bool = False,
) -> DataFrame:
    """Select, type and rename raw fields in one projection; keep audit columns."""
    cols = [conform_column(F.col(s.raw), s, strict) for s in spec]
    present = set(df.columns)
    cols += [F.col(k) for k in keep if k in present]
    return df.select(*cols)


def with_metric(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` holds a value."""
    return df.filter(F.col(column).isNotNull())


def stamp_batch(
    df: DataFrame, source: str, at: Column | None = None, prefix: str = "", batch_format: str = "yyyyMMdd_HHmmss"
) -> DataFrame:
    """Add ingest audit columns: ingest time, a constant source tag and a batch id.

    ``at`` defaults to the query's current time; the batch id is ``at``
    formatted in the session time zone (UTC for the jobs here). ``prefix``
    (such as ``"_"``) is put before each audit column name.
    """
    at = F.current_timestamp() if at is None else at
    return df.withColumns(
        {
            f"{prefix}ingested_at": at,
            f"{prefix}source": F.lit(source),
            f"{prefix}batch_id": F.date_format(at, batch_format),
        }
    )


def stamp_file(df: DataFrame, file_col: str = "_source_file", time_col: str = "_loaded_at") -> DataFrame:
    """Add the source file name and the load time to rows read from files."""
    return df.withColumns(
        {file_col: F.col("_metadata.file_name"), time_col: F.current_timestamp()}
    )
