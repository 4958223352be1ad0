"""Landing sinks: records written as named JSON files, one set per dataset.

Spark's text writer writes the files into a staging folder. Once all are whole
they are moved to ``<root>/<dataset>/<dataset>_<yyyyMMddTHHmmssZ>_<number>.json``
(``.json.gz`` for compressed arrays), so readers never see half a file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.records import elements
from quarterdeck.sources.landing import numbered_lines


def utc_stamp(at: dt.datetime | None = None) -> str:
    """``yyyyMMddTHHmmssZ`` of ``at`` (default now) in UTC."""
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def land_records(records: DataFrame, root: str, style: str = "ndjson", stamp: str | None = None) -> list[str]:
    """Write ``(dataset, record)`` rows as landed files and return their paths.

    ``style="ndjson"``: one JSON object per line. ``style="arrays"``: gzip files
    whose lines are JSON arrays; rows that are equal in all columns besides
    ``record``, such as those of one fetched page, share a line. Record text is
    written as given, JSON nulls included. Nothing is written if files with
    this time stamp exist.
    """
    if style not in ("ndjson", "arrays"):
        raise ValueError(f"unknown landing style {style!r}")
    spark = records.sparkSession
    stamp = stamp or utc_stamp()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.globStatus(path(f"{root}/*/*_{stamp}_*")):
        raise FileExistsError(f"files stamped {stamp} already exist under {root}")

    lines = records.select("dataset", "record")
    if style == "arrays":
        groups = records.groupBy(*[c for c in records.columns if c != "record"]).agg(F.collect_list("record").alias("held"))
        lines = groups.select("dataset", F.concat(F.lit("["), F.array_join("held", ","), F.lit("]")).alias("record"))
    stage = f"{root}/_staged-{uuid.uuid4().hex}"
    packing, ending = ("gzip", "json.gz") if style == "arrays" else ("none", "json")
    lines.write.partitionBy("dataset").option("compression", packing).text(stage)
    landed = []
    for folder in files.globStatus(path(f"{stage}/dataset=*")) or []:
        dataset = folder.getPath().getName().partition("=")[2]
        files.mkdirs(path(f"{root}/{dataset}"))
        for number, part in enumerate(files.globStatus(path(f"{stage}/dataset={dataset}/part-*"))):
            landed.append(f"{root}/{dataset}/{dataset}_{stamp}_{number:05d}.{ending}")
            if not files.rename(part.getPath(), path(landed[-1])):
                raise OSError(f"could not move a landed file to {landed[-1]}")
    files.delete(path(stage), True)
    return landed


def read_ndjson_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed ndjson files read back: dataset (folder), file name and each line's record."""
    raw = spark.read.option("recursiveFileLookup", True).text(root)
    parts = F.split(F.col("_metadata.file_path"), "/")
    return raw.select(
        F.element_at(parts, -2).alias("dataset"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("value").alias("record"),
    )


def read_array_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON-array files read back: one row per array element with line and item."""
    parts = F.split("file_path", "/")
    items = numbered_lines(spark, root).select(
        F.element_at(parts, -2).alias("dataset"), F.element_at(parts, -1).alias("file_name"), "line_no",
        F.posexplode(elements(F.parse_json("line"))).alias("item_no", "rec"),
    )
    return items.select("dataset", "file_name", "line_no", F.col("item_no").cast("int"), F.to_json("rec").alias("record"))
