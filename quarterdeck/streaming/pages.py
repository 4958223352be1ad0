"""A stream of recorded source responses turned into page records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.sources import pages
from quarterdeck.sources.tables import TableStore
from quarterdeck.streaming.filings import _start
from quarterdeck.streaming.sinks import ensure_epoch_table, read_epochs, write_epoch

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
)


def ingest_pages(
    responses: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep, per page, the records of its best response as responses stream in.

    Each micro-batch appends the records of its acceptable responses, tagged
    with their request id, and the responses' ranks (attempt, fetch time,
    request id). The current records of a page are those of its top-ranked
    response, so a later, better response replaces the page's records and a
    worse one changes nothing.
    """
    ensure_epoch_table(store, "page_records", RECORD_SCHEMA)
    ensure_epoch_table(store, "page_candidates", CANDIDATE_SCHEMA)

    def load(batch: DataFrame, epoch: int) -> None:
        # One small row per page, kept so that the bodies are parsed once to find it.
        accepted = pages.accepted_pages(batch).persist()
        try:
            recs = pages.page_records(batch, accepted)
            recs = recs.join(accepted.select("run_id", "page_offset", "request_id"), ["run_id", "page_offset"])
            write_epoch(
                store,
                recs.select("request_id", "run_id", "endpoint", "page_offset", "item_no",
                            F.to_json("rec").alias("record")),
                "page_records", epoch,
            )
            write_epoch(store, accepted.select(*CANDIDATE_SCHEMA.fieldNames()), "page_candidates", epoch)
        finally:
            accepted.unpersist()

    writer = responses.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def current_page_records(store: TableStore) -> DataFrame:
    """Records of each page's best response so far."""
    cands = read_epochs(store, "page_candidates")
    best = cands.groupBy("run_id", "page_offset").agg(
        F.max(F.struct("attempt", "fetched_at", "request_id")).alias("b")
    ).select(F.col("b.request_id").alias("request_id"))
    recs = read_epochs(store, "page_records").join(best, "request_id", "left_semi")
    return recs.select("run_id", "endpoint", "page_offset", "item_no", "record")
