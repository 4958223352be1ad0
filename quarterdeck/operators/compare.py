"""Row-by-row and column-by-column differences of two tables with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str], names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """One row per key of either table, with ``status`` and ``different_columns``.

    ``keys`` are unique in both tables; a NULL key matches NULL. The status is
    ``<name>_only`` where one table lacks the key, else ``equal`` or
    ``different``. Values compare exactly, NULL being equal to NULL alone; the
    names of those that differ are listed in the order of ``columns``.
    """
    a, b = (df.select(*keys, F.struct(*columns).alias("values")).alias(side) for df, side in ((left, "a"), (right, "b")))
    match = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    in_a, in_b = F.col("a.values").isNotNull(), F.col("b.values").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(in_a & in_b & ~F.col(f"a.values.{c}").eqNullSafe(F.col(f"b.values.{c}")), F.lit(c)) for c in columns
    ]))
    status = (
        F.when(~in_b, f"{names[0]}_only").when(~in_a, f"{names[1]}_only")
        .when(F.size("different_columns") == 0, "equal").otherwise("different")
    )
    joined = a.join(b, match, "full_outer").withColumn("different_columns", changed)
    return joined.select(*[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys], status.alias("status"), "different_columns")
