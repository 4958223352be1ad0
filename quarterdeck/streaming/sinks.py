"""Idempotent micro-batch sinks on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.sources.tables import TableStore

EPOCH = "_epoch"


def ensure_epoch_table(store: TableStore, name: str, schema: T.StructType) -> None:
    """A table partitioned by micro-batch id, created if absent."""
    store.ensure(name, T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())]), [EPOCH])


def write_epoch(store: TableStore, df: DataFrame, name: str, epoch: int) -> None:
    """Replace micro-batch ``epoch``'s partition of ``name`` with ``df``.

    A replayed micro-batch overwrites what its earlier attempt wrote, so the
    sink is exactly-once. A replay has the same rows, so an empty batch has
    nothing to clear.
    """
    store.overwrite_partitions(df.withColumn(EPOCH, F.lit(epoch).cast("long")), name, count=False, rebalance=False)


def read_epochs(store: TableStore, name: str) -> DataFrame:
    """All committed rows of an epoch-partitioned table, without the epoch column."""
    return store.read(name).drop(EPOCH)
