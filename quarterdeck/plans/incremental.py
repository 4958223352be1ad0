"""Batch-by-batch maintenance of silver and gold, ending equal to a full rebuild.

Silver and gold are stored partitioned by a hash bucket of the bank key.
Merging an ingest batch rewrites only the buckets its banks fall in: the
stored rows of those buckets compete with the batch under the silver
ordering, and gold is recomputed from the full silver history of those
buckets' banks. Merged batch ids are logged; a batch already in the log is
skipped, and re-merging one changes nothing anyway, so a stopped run
resumes with the first unmerged batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.operators.conform import conform
from quarterdeck.operators.dedup import keep_latest
from quarterdeck.operators.panel import gold_metrics
from quarterdeck.plans.medallion import SILVER_FLAGGED_COLUMNS, run_store, build_silver, filings
from quarterdeck.schemas import (
    FINANCIALS_FIELDS,
    GOLD_COLUMNS,
    SILVER_KEYS,
    SILVER_MEASURES,
    struct_of,
)
from quarterdeck.sources.tables import TableStore

BUCKETS = 64
SILVER_TIE = [*SILVER_MEASURES, "source", "batch_id"]


def cert_bucket(c: Column | str = "cert", buckets: int = BUCKETS) -> Column:
    """Hash bucket of the bank key; a NULL key has its own fixed bucket."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def merge_silver(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming silver rows; per key the winner under the silver ordering."""
    both = current.select(*SILVER_FLAGGED_COLUMNS).unionByName(incoming.select(*SILVER_FLAGGED_COLUMNS))
    return keep_latest(both, SILVER_KEYS, ["ingested_at"], SILVER_TIE)


class IncrementalLayers:
    """Stored silver (and optionally gold) maintained one ingest batch at a time."""

    def __init__(self, store: TableStore, with_gold: bool = False):
        self.store = store
        self.with_gold = with_gold
        spark = store.spark
        silver_schema = build_silver(spark.createDataFrame([], _raw_schema())).schema
        store.ensure("silver", T.StructType([*silver_schema.fields, T.StructField("bucket", T.IntegerType())]),
                     ["bucket"])
        if with_gold:
            gold_schema = gold_metrics(spark.createDataFrame([], silver_schema)).schema
            store.ensure("gold", T.StructType([*gold_schema.fields, T.StructField("bucket", T.IntegerType())]),
                         ["bucket"])
        store.ensure(
            "merged_batches",
            T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("merged_at", T.TimestampType())]),
        )

    def merged(self) -> set[str]:
        return {r.batch_id for r in self.store.read("merged_batches").collect()}

    def merge(self, raw_batch: DataFrame, batch_ids: list[str]) -> None:
        """Merge raw filings; ``batch_ids`` names the ingest batches that are whole with them."""
        incoming = build_silver(raw_batch)
        touched = [r.bucket for r in conform(raw_batch).select(cert_bucket().alias("bucket")).distinct().collect()]
        if touched:
            current = self.store.read("silver").filter(F.col("bucket").isin(touched))
            merged = merge_silver(current, incoming).withColumn("bucket", cert_bucket())
            self.store.overwrite_partitions(merged, "silver", count=False)
            if self.with_gold:
                history = self.store.read("silver").filter(F.col("bucket").isin(touched))
                gold = gold_metrics(history.select(*SILVER_FLAGGED_COLUMNS)).withColumn("bucket", cert_bucket())
                self.store.overwrite_partitions(gold, "gold", count=False)
        if not batch_ids:
            return
        log = self.store.spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
        log = log.withColumn("merged_at", F.current_timestamp())
        self.store.append(log, "merged_batches", count=False)

    def silver(self) -> DataFrame:
        return self.store.read("silver").select(*SILVER_FLAGGED_COLUMNS)

    def gold(self) -> DataFrame:
        return self.store.read("gold").select(*GOLD_COLUMNS)


def _raw_schema() -> T.StructType:
    return struct_of([*FINANCIALS_FIELDS, ("ingested_at", "timestamp"), ("source", "string"),
                      ("batch_id", "string")])


def batch_order(raw: DataFrame) -> list[str]:
    """Ingest batch ids in order of their first ingest time, then id."""
    rows = raw.groupBy("batch_id").agg(F.min("ingested_at").alias("t")).orderBy("t", "batch_id").collect()
    return [r.batch_id for r in rows]


def apply_batches(layers: IncrementalLayers, raw: DataFrame, at_once: int = 8) -> None:
    """Merge every not-yet-merged batch of ``raw``, in ingest order, ``at_once`` or more in a step.

    A step of several batches gives the same layers as one step for each. As a
    step rewrites the stored rows of the banks it touches, it takes up to three
    times as many batches as are merged already. So a long backlog needs few
    steps, and the rows they rewrite stay in proportion to it.
    """
    done = layers.merged()
    new = [b for b in batch_order(raw) if b not in done]
    merged = len(done)
    while new:
        step, new = new[: max(at_once, 3 * merged)], new[max(at_once, 3 * merged) :]
        layers.merge(raw.filter(F.col("batch_id").isin(step)), step)
        merged += len(step)


def silver_incremental_merge(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver after merging every ingest batch in order; equal to a full rebuild.

    With the ``store`` of a stopped or earlier run, the first unmerged batch comes next.
    """
    layers = IncrementalLayers(store or run_store(spark, "silver_incremental_merge"))
    apply_batches(layers, filings(spark, raw_dir))
    return layers.silver()


def gold_incremental_refresh(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Gold after refreshing only the touched banks per batch; equal to a full rebuild.

    With the ``store`` of a stopped or earlier run, the first unmerged batch comes next.
    """
    layers = IncrementalLayers(store or run_store(spark, "gold_incremental_refresh"), with_gold=True)
    apply_batches(layers, filings(spark, raw_dir))
    return layers.gold()
