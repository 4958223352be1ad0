"""Streams of landed files: exactly-once ndjson loads and document loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.functions.records import unwrap
from quarterdeck.plans.landed import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from quarterdeck.sources import landing
from quarterdeck.sources.tables import TableStore
from quarterdeck.streaming.filings import _start
from quarterdeck.streaming.sinks import EPOCH, ensure_epoch_table, read_epochs, write_epoch


def landed_file_stream(spark: SparkSession, root: str, max_files: int | None = None, label: str | None = None) -> DataFrame:
    """Lines of landed files under ``root`` as a stream; all of a file's lines arrive in one micro-batch.

    ``file_path`` is the path below ``root`` prefixed with ``label`` (by
    default the root's folder name). The file source tracks files by path in
    its checkpoint, so a file is read once however often the job runs; a copy
    under a new name is new. ``landing.number_lines`` numbers a micro-batch's lines.
    """
    base = root.rstrip("/").rsplit("/", 1)[-1]
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    below = F.concat(F.lit(f"{label or base}/"), F.substring_index("file_path", f"/{base}/", -1))
    return landing.text_lines(reader.load(root)).withColumn("file_path", below)


def load_ndjson_incremental(
    spark: SparkSession, ndjson_root: str, out_dir: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Stream landed ndjson files into a record table and a quarantine of bad lines.

    Records: one row per non-blank line that parses as a JSON object, with
    the dataset (folder under the root), file path, line number and the
    object without its ``data`` envelope as JSON text. Unparseable lines go
    to quarantine. Each micro-batch has its own partition of both tables, which
    a repeated attempt replaces, so every file counts once across reruns,
    stops and restarts.
    """

    def load(batch: DataFrame, epoch: int) -> None:
        lines = landing.parsed_lines(landing.number_lines(batch))
        good = lines.filter(F.col("value").isNotNull())
        tables = {
            "records": good.select("dataset", "file_path", "line_no", F.to_json(unwrap("value")).alias("record")),
            "quarantine": lines.filter(~F.col("blank") & F.col("value").isNull()).select("dataset", "file_path", "line_no", "line"),
        }
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/{EPOCH}={epoch}")

    writer = landed_file_stream(spark, ndjson_root, max_files, "landing/ndjson").writeStream.foreachBatch(load)
    return _start(writer.option("checkpointLocation", checkpoint), available_now)


def load_documents_stream(
    spark: SparkSession, arrays_root: str, store: TableStore, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Stream landed JSON-array files into one document table per dataset.

    Files arrive whole, so each micro-batch checks its own files: a file with
    a line that is not a JSON array appends nothing and is reported in the
    rejected-files table.
    """
    ensure_epoch_table(store, "documents", DOCUMENT_SCHEMA)
    ensure_epoch_table(store, "rejected_files", _rejected_schema(spark))
    stream = landed_file_stream(spark, arrays_root, max_files, "landing/arrays")

    def load(batch: DataFrame, epoch: int) -> None:
        # One small row per file, kept so that the lines are judged once.
        files = landing.judged_files(batch).persist()
        try:
            docs = landing.file_documents(landing.number_lines(batch), files)
            write_epoch(store, docs.select(*DOCUMENT_COLUMNS), "documents", epoch)
            write_epoch(store, landing.rejected_files(files), "rejected_files", epoch)
        finally:
            files.unpersist()

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def _rejected_schema(spark: SparkSession):
    empty = spark.createDataFrame([], landing.LINE_SCHEMA)
    return landing.bad_files(landing.parsed_lines(empty)).schema


def loaded_documents(store: TableStore) -> DataFrame:
    return read_epochs(store, "documents").select(*DOCUMENT_COLUMNS)
