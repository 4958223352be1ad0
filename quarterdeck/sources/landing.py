"""Landed JSON files, as rows of ``(file_path, line_no, line, landed_at)``.

Paths look like ``landing/<style>/<dataset>/<name>``: ``ndjson`` files hold
one JSON object per line, ``arrays`` files one JSON array of records per
line. Everything here is set-based over lines: validity, records, file
fingerprints and field statistics are aggregates, so no file, dataset or
group of copies is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.functions.records import elements, parse_json_value, unwrap

LINE_SCHEMA = "file_path string, line_no int, line string, landed_at timestamp"

# Modulus for per-line hashes in file fingerprints: the largest 31-bit prime.
_PRIME = 2_147_483_647


def path_parts(df: DataFrame) -> DataFrame:
    """Add ``style``, ``dataset`` and ``file_name`` from ``file_path``."""
    parts = F.split("file_path", "/")
    return df.withColumns(
        {
            "style": F.element_at(parts, -3),
            "dataset": F.element_at(parts, -2),
            "file_name": F.element_at(parts, -1),
        }
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``blank`` and ``value``: the parsed JSON of the style's kind, else NULL."""
    df = path_parts(lines)
    value = F.when(
        F.col("style") == "arrays", parse_json_value("line", kind="array")
    ).otherwise(parse_json_value("line", kind="object"))
    return df.withColumns({"blank": _is_blank(F.col("line")), "value": value})


def bad_files(parsed: DataFrame) -> DataFrame:
    """Files holding at least one non-blank line that does not parse, with the count."""
    bad = ~F.col("blank") & F.col("value").isNull()
    per_file = parsed.groupBy("file_path").agg(F.count_if(bad).alias("bad_lines"))
    return per_file.filter(F.col("bad_lines") > 0)


def records(
    parsed: DataFrame,
    styles: Sequence[str] | None = None,
    datasets: Sequence[str] | None = None,
    whole_files_only: bool = False,
    envelope: bool = True,
) -> DataFrame:
    """One row per record: ndjson lines (item_no 0) and array elements (0-based item_no).

    ``rec`` is the record as VARIANT, with a ``data`` envelope removed unless
    ``envelope=False``. With ``whole_files_only`` a file that has any bad
    line contributes nothing.
    """
    df = parsed.filter(F.col("value").isNotNull())
    if styles is not None:
        df = df.filter(F.col("style").isin(list(styles)))
    if datasets is not None:
        df = df.filter(F.col("dataset").isin(list(datasets)))
    if whole_files_only:
        df = df.join(bad_files(parsed).select("file_path"), "file_path", "left_anti")
    items = F.when(F.col("style") == "arrays", elements("value")).otherwise(F.array("value"))
    out = df.select(
        "file_path", "style", "dataset", "file_name", "line_no", "landed_at",
        F.posexplode(items).alias("item_no", "elem"),
    )
    rec = unwrap("elem") if envelope else F.col("elem")
    return out.select(
        "file_path", "style", "dataset", "file_name", "line_no",
        F.col("item_no").cast("int"), "landed_at", rec.alias("rec"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: dataset, style, lines, blank and bad lines, records, landing time, copy-of.

    ``duplicate_of`` names the earliest-landed other file (ties to the smaller
    path) with exactly the same ``(line_no, line)`` pairs, when it landed
    earlier. Files are grouped by a content fingerprint (line count and two
    independent hash sums, each hash reduced modulo a prime so the sums
    cannot overflow); each file is compared only with its
    group's earliest member, never pairwise, and that one candidate is then
    verified line by line.
    """
    parsed = parsed_lines(lines)
    n_items = F.when(
        ~F.col("blank") & F.col("value").isNotNull(),
        F.when(F.col("style") == "arrays", F.size(elements("value"))).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    stats = parsed.groupBy("file_path").agg(
        F.first("dataset").alias("dataset"),
        F.first("style").alias("style"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("value").isNull()).alias("bad_lines"),
        F.sum(n_items).cast("bigint").alias("records"),
        F.max("landed_at").alias("landed_at"),
        F.sum(F.pmod(F.xxhash64("line_no", "line"), F.lit(_PRIME))).alias("h1"),
        F.sum(F.pmod(F.hash("line", "line_no").cast("bigint"), F.lit(_PRIME))).alias("h2"),
    )
    dup = copies_of(lines, stats)
    out = stats.join(dup, "file_path", "left")
    return out.select(
        "file_path", "dataset", "style", "lines", "blank_lines", "bad_lines", "records",
        "landed_at", "duplicate_of",
    )


def copies_of(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """``(file_path, duplicate_of)`` for files that repeat an earlier-landed file exactly."""
    fp = ["lines", "h1", "h2"]
    first = stats.groupBy(*fp).agg(F.min(F.struct("landed_at", "file_path")).alias("first"))
    cand = (
        stats.join(first, fp)
        .filter(F.col("first.landed_at") < F.col("landed_at"))
        .select("file_path", F.col("first.file_path").alias("duplicate_of"), "lines")
    )
    mine = lines.select("file_path", "line_no", "line").join(cand, "file_path")
    theirs = lines.select(
        F.col("file_path").alias("duplicate_of"), "line_no", "line"
    )
    matched = mine.join(theirs, ["duplicate_of", "line_no", "line"], "left_semi")
    verified = matched.groupBy("file_path", "duplicate_of", "lines").agg(F.count(F.lit(1)).alias("m"))
    return verified.filter(F.col("m") == F.col("lines")).select("file_path", "duplicate_of")


def field_drift(lines: DataFrame) -> DataFrame:
    """Per (dataset, upper-cased field): first file, files, records holding it, JSON nulls.

    Records are every parsed ndjson line and array element, envelope removed.
    Each record's keys are upper-cased and merged inside the row (a key is
    null only if every spelling of it is null), so the shuffle carries one
    partial count per (dataset, field, file), not one row per record field.
    """
    recs = records(parsed_lines(lines))
    m = F.try_variant_get("rec", "$", "map<string,variant>")
    keys = F.array_distinct(F.transform(F.map_keys(m), lambda k: F.upper(k)))
    per_key = F.transform(
        keys,
        lambda key: F.struct(
            key.alias("field"),
            F.forall(
                F.filter(F.map_entries(m), lambda e: F.upper(e["key"]) == key),
                lambda e: F.is_variant_null(e["value"]),
            ).alias("is_null"),
        ),
    )
    kv = recs.select("dataset", "file_path", "landed_at", F.explode(per_key).alias("f"))
    per_file = kv.groupBy("dataset", F.col("f.field").alias("field"), "file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("f.is_null").alias("null_records"),
    )
    out = per_file.groupBy("dataset", "field").agg(
        F.min(F.struct("landed_at", "file_path")).alias("first"),
        F.count(F.lit(1)).alias("files"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("null_records").cast("bigint").alias("null_records"),
    )
    return out.select(
        "dataset", "field", F.col("first.file_path").alias("first_file"), "files", "records",
        "null_records",
    )


def judged_files(lines: DataFrame, style: str = "arrays") -> DataFrame:
    """Per file of one style: ``file_path``, its number of ``bad_lines`` and ``loaded_at``, when its records landed."""
    parsed = parsed_lines(lines.select("file_path", "line", "landed_at")).filter(F.col("style") == style)
    holds = F.when(F.col("style") == "arrays", F.size(elements("value")) > 0).otherwise(F.col("value").isNotNull())
    return parsed.groupBy("file_path").agg(
        F.count_if(~F.col("blank") & F.col("value").isNull()).alias("bad_lines"),
        F.max(F.when(holds, F.col("landed_at"))).alias("loaded_at"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Those of the ``judged_files`` that have bad lines."""
    return files.filter("bad_lines > 0").select("file_path", "bad_lines")


def file_documents(lines: DataFrame, files: DataFrame, style: str = "arrays") -> DataFrame:
    """Documents of the ``judged_files`` without bad lines; all their lines parse, so none is judged again."""
    good = files.filter("bad_lines = 0").select("file_path", "loaded_at")
    value = F.try_parse_json("line")
    items = elements(value) if style == "arrays" else F.when(value.isNotNull(), F.array(value))
    return (
        path_parts(lines.drop("landed_at")).filter(F.col("style") == style).join(good, "file_path")
        .select("dataset", F.col("file_name").alias("source_file"), "line_no", F.posexplode(items).alias("item_no", "rec"), "loaded_at")
        .withColumns({"item_no": F.col("item_no").cast("int"), "raw_data": F.to_json("rec")})
        .select("dataset", "source_file", "line_no", "item_no", "raw_data", "loaded_at")
    )


def documents(lines: DataFrame, style: str = "arrays") -> tuple[DataFrame, DataFrame]:
    """``(documents, rejected)`` for files of one style.

    Documents are one row per record kept as sent, envelope included:
    dataset, source_file, line_no, item_no, raw_data (JSON text) and
    loaded_at (the file's landing time). A file with any bad line yields no
    documents and one rejected row with its bad-line count.
    """
    files = judged_files(lines, style)
    return file_documents(lines, files, style), rejected_files(files)


def text_lines(raw: DataFrame) -> DataFrame:
    """A text source's lines with their file, the split they were read in and the file's time of landing."""
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line, landed_at`` for ``text_lines`` of whole files.

    A line's number is its place in its split plus the lines of the file's
    earlier splits. Only one small row per split is gathered for that, so files
    may be of any size.
    """
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    splits = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(splits, ["file_path", "block"]).select("file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line", "landed_at")


def numbered_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Text files under ``root`` as ``file_path, line_no, line, landed_at``, read in splits."""
    return number_lines(text_lines(spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)))
