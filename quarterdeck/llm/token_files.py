"""Count the tokens of every document in flat token files that have no index.

A file is one run of token ids in which each document ends with a separator.
Blocks of a file are searched for separators independently; a prefix scan over
the blocks' totals then places every separator in its file and gives a document
that spans blocks its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.llm.tables import settled


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_token_files(spark: SparkSession, path: str, width: int = 2, size: int = 1 << 20) -> DataFrame:
    """Flat files under ``path`` in blocks of about ``size`` bytes (``file, block, data``), each of whole ids of ``width`` bytes.

    Files may have any size: only their lengths are listed, and each task reads its own ranges. An empty file has no block.
    """
    step = max(1, size // width) * width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                system, place = file_system(file)
                with system.open_input_file(place) as f:
                    data = f.read_at(step, block * step)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), pa.array([data], pa.binary())], names=["file", "block", "data"])

    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    last = F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / step).cast("long")
    ranges = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return ranges.repartition("file", "block").mapInArrow(read, "file string, block long, data binary")


def count_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """One row per document: ``file, document, first_token, n_tokens, complete``.

    ``blocks`` has ``file, block, data``: consecutive pieces of each file in the
    order of ``block``, as little-endian unsigned ids of ``width`` bytes; a piece
    holds whole ids. Documents are numbered from 0 in their file and
    ``n_tokens`` leaves the separator out, so two separators in a row enclose a
    document of 0 tokens. Ids after the last separator form a document with
    ``complete`` false. Null or empty data counts as no ids. Other columns of
    ``blocks`` come back on the row of each document that ends in the block,
    with ``nth``, the document's number among those; they are null for an
    incomplete one. (An extra column named like a result column is dropped.)
    """
    own = {"file", "block", "data", "document", "first_token", "n_tokens", "complete", "nth"}
    extra = [c for c in blocks.columns if c.lower() not in own]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column("data"):
                ids = np.frombuffer(data.as_py() or b"", f"<u{width}")
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == separator))
            kept = [batch.column(c) for c in ("file", "block", *extra)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))], names=["file", "block", *extra, "_size", "_ends"])

    kept = blocks.select("file", "block", *extra).schema.add("_size", T.LongType()).add("_ends", T.ArrayType(T.LongType()))
    found = settled(blocks.select("file", "block", "data", *extra).mapInArrow(search, kept))

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("file", "block", "_size", F.size("_ends").alias("_count"), F.get("_ends", F.size("_ends") - 1).alias("_last"))
    placed = (
        totals.withColumns({"_start": F.coalesce(F.sum("_size").over(before), F.lit(0)), "_earlier": F.coalesce(F.sum("_count").over(before), F.lit(0))})
        .withColumn("_open", F.coalesce(F.max(F.col("_start") + F.col("_last")).over(before) + 1, F.lit(0)))
    )
    ended = (
        found.where(F.size("_ends") > 0).join(placed.select("file", "block", "_start", "_earlier", "_open"), ["file", "block"])
        .select("*", F.posexplode("_ends").alias("nth", "_end"))
        .withColumn("first_token", F.when(F.col("nth") == 0, F.col("_open")).otherwise(F.col("_start") + F.get("_ends", F.col("nth") - 1) + 1))
        .select("file", (F.col("_earlier") + F.col("nth")).cast("long").alias("document"), "first_token",
                (F.col("_start") + F.col("_end") - F.col("first_token")).alias("n_tokens"), F.lit(True).alias("complete"), "nth", *extra)
    )
    left = (
        placed.groupBy("file").agg(F.sum("_count").cast("long").alias("document"), F.coalesce(F.max(F.col("_start") + F.col("_last")) + 1, F.lit(0)).alias("first_token"), F.sum("_size").alias("_total"))
        .select("file", "document", "first_token", (F.col("_total") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("complete"))
        .where("n_tokens > 0")
    )
    return ended.unionByName(left, allowMissingColumns=True)
