"""Follow the live paged source into lasting bronze tables, one per endpoint."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.sources import paged_http


def follow_source(
    spark: SparkSession, options: Mapping[str, str], out_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append an endpoint's records that ``out_dir`` does not hold yet; with ``every`` (such as "1 hour"), keep on.

    ``options`` are those of the ``paged_json`` source. A record's position is
    its place in the collection. The checkpoint holds how many records are
    stored, so a restart requests the next ones, and the file sink's log keeps
    a repeated attempt from storing any twice.
    """
    paged_http.register(spark)
    records = spark.readStream.format("paged_json").options(**options).load()
    records = records.select("endpoint", (F.col("page_offset") + F.col("item_no")).alias("position"), "record")
    name = options["endpoint"]
    writer = records.writeStream.format("parquet").option("path", f"{out_dir}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def followed_records(spark: SparkSession, out_dir: str, endpoint: str) -> DataFrame:
    """An endpoint's bronze table: ``endpoint, position, record`` (JSON text without its envelope)."""
    return spark.read.parquet(f"{out_dir}/{endpoint}")
