"""Streams of raw financial filings: continuous silver, running counts, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.operators.conform import conform
from quarterdeck.operators.quality import reason_counts, with_reasons
from quarterdeck.plans.incremental import IncrementalLayers
from quarterdeck.sources.tables import TableStore
from quarterdeck.streaming.sinks import ensure_epoch_table, read_epochs, write_epoch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def upsert_silver(
    filings: DataFrame, layers: IncrementalLayers, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep stored silver current as raw filings arrive.

    Each micro-batch is typed, flagged, deduplicated and merged on
    (cert, report_date) under the silver ordering, so a row arriving after a
    newer version of its key never replaces it, and replaying a micro-batch
    changes nothing.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        layers.merge(batch, [])  # may hold only part of an ingest batch, so none is logged as merged

    writer = filings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def bank_counts(
    filings: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running rows and distinct banks per report date, updated every micro-batch.

    Two stateful queries keep their state in the checkpoint: a count of rows
    per date, and a distinct count of (date, bank) pairs after streaming
    de-duplication. Each emits the dates it changed, with absolute counts, into
    an epoch-partitioned table; the latest emission per date is current. The
    pairs grow with the filings, so state is kept in RocksDB, on disk.
    """
    typed = conform(filings).filter(F.col("report_date").isNotNull())
    rows = typed.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))
    banks = (
        typed.filter(F.col("cert").isNotNull())
        .dropDuplicates(["report_date", "cert"])
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("banks"))
    )
    ensure_epoch_table(store, "date_rows", rows.schema)
    ensure_epoch_table(store, "date_banks", banks.schema)

    def sink(name: str):
        return lambda batch, epoch: write_epoch(store, batch, name, epoch)

    q1 = rows.writeStream.outputMode("update").foreachBatch(sink("date_rows"))
    q2 = banks.writeStream.outputMode("update").foreachBatch(sink("date_banks"))
    conf = filings.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:  # a query keeps the settings that it starts with
        return (
            _start(q1.option("checkpointLocation", f"{checkpoint}/rows"), available_now),
            _start(q2.option("checkpointLocation", f"{checkpoint}/banks"), available_now),
        )
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def current_bank_counts(store: TableStore) -> DataFrame:
    """The latest emitted rows and banks per report date."""
    def latest(name: str, col: str) -> DataFrame:
        t = store.read(name)
        return t.groupBy("report_date").agg(F.max_by(col, "_epoch").alias(col))

    rows = latest("date_rows", "rows")
    banks = latest("date_banks", "banks")
    return rows.join(banks, "report_date", "left").select(
        "report_date", "rows", F.coalesce("banks", F.lit(0)).cast("bigint").alias("banks")
    )


def quarantine(
    filings: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route each arriving raw row to clean bronze or to quarantine with its reasons."""
    tagged_schema = with_reasons(filings).schema
    ensure_epoch_table(store, "bronze_clean", filings.schema)
    ensure_epoch_table(store, "bronze_quarantine", tagged_schema)

    def route(batch: DataFrame, epoch: int) -> None:
        tagged = with_reasons(batch)
        write_epoch(store, tagged.filter(F.size("reasons") == 0).drop("reasons"), "bronze_clean", epoch)
        write_epoch(store, tagged.filter(F.size("reasons") > 0), "bronze_quarantine", epoch)

    writer = filings.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def quarantine_counts(store: TableStore) -> DataFrame:
    """Rows per quarantine reason over everything routed so far."""
    return reason_counts(read_epochs(store, "bronze_quarantine"))


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
