"""Bank dimensions: current institution records, dated history, failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import iso_date, us_date
from quarterdeck.operators.dedup import keep_latest

INSTITUTION_VALUES = ["NAME", "CITY", "STNAME", "ASSET", "DEP", "NETINC", "REPDTE", "ACTIVE"]


def strip_blanks(c: Column | str) -> Column:
    """Text without surrounding white space; case and inner spacing kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def current_institutions(pulls: DataFrame) -> DataFrame:
    """One row per CERT (NULL a value): the latest pull, ties to the greatest values."""
    latest = keep_latest(pulls, ["CERT"], ["_ingested_at"], INSTITUTION_VALUES)
    return latest.select(F.col("CERT").alias("cert"), *INSTITUTION_VALUES, "_ingested_at")


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert pulls into a current dimension: update matched, insert new, delete nothing.

    The stored winner and the new pulls compete under the same ordering, so
    merging pulls one by one or all at once gives the same dimension.
    """
    incoming = updates.select(F.col("CERT").alias("cert"), *INSTITUTION_VALUES, "_ingested_at")
    both = current.unionByName(incoming)
    return keep_latest(both, ["cert"], ["_ingested_at"], INSTITUTION_VALUES)


def normalized_action(c: Column | str = "ACTION") -> Column:
    """Structure-change action trimmed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_blanks(c))


def history_events(history: DataFrame) -> DataFrame:
    """Distinct events with a readable date and a normalized action."""
    return (
        history.select(
            "CERT",
            iso_date("PROCDATE").alias("event_date"),
            normalized_action().alias("action"),
            "INSTNAME", "CLASS", "PCITY", "PSTALP",
        )
        .filter(F.col("event_date").isNotNull())
        .distinct()
    )


def institution_history(history: DataFrame) -> DataFrame:
    """Dated history (type-2 dimension) of each bank's name, class, city and state.

    Per bank and date one event stands: the greatest by (action, INSTNAME,
    CLASS, PCITY, PSTALP), NULL lowest. It is valid from its date to the
    bank's next event date; the last one is current.
    """
    events = keep_latest(
        history_events(history), ["CERT", "event_date"], ["action"],
        ["INSTNAME", "CLASS", "PCITY", "PSTALP"],
    )
    nxt = F.lead("event_date", 1).over(Window.partitionBy("CERT").orderBy("event_date"))
    return events.select(
        F.col("CERT").alias("cert"),
        F.col("event_date").alias("valid_from"),
        nxt.alias("valid_to"),
        "action",
        F.col("INSTNAME").alias("name"),
        F.col("CLASS").alias("class"),
        F.col("PCITY").alias("city"),
        F.col("PSTALP").alias("state"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def action_counts(history: DataFrame) -> DataFrame:
    """Events and affected banks per (year, normalized action); NULL year is a group."""
    rows = history.select(
        "CERT", "INSTNAME", "CLASS", "PCITY", "PSTALP", "PROCDATE",
        normalized_action().alias("action"),
    ).distinct()
    rows = rows.withColumn("year", F.year(iso_date("PROCDATE")))
    return rows.groupBy("year", "action").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("CERT").alias("banks")
    )


def latest_failures(failures: DataFrame) -> DataFrame:
    """One row per failed bank: its latest failure, ties to the greatest RESTYPE, then COST."""
    typed = failures.withColumn("fail_date", us_date("FAILDATE"))
    return keep_latest(typed, ["CERT"], ["fail_date"], ["RESTYPE", "COST"])


def last_filing_before(failed: DataFrame, gold: DataFrame) -> DataFrame:
    """Each failed bank with its last gold filing dated on or before the failure.

    The equi-join on the bank meets one failure row per bank with that bank's
    filings (at most one per quarter), then the latest qualifying filing is kept.
    """
    filings = gold.filter(F.col("report_date").isNotNull()).select(
        F.col("cert").cast("bigint").alias("CERT"),
        F.col("report_date").alias("last_report_date"),
        "total_assets", "nim", "npl_ratio", "roa", "tier1_capital_ratio", "peer_group_sort",
    )
    keys = failed.select("CERT", "fail_date").filter(F.col("fail_date").isNotNull())
    cands = keys.join(filings, "CERT").filter(F.col("last_report_date") <= F.col("fail_date"))
    w = Window.partitionBy("CERT").orderBy(F.col("last_report_date").desc())
    last = cands.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r", "fail_date")
    out = failed.join(last, "CERT", "left")
    return out.select(
        F.col("CERT").alias("cert"), "fail_date",
        F.col("RESTYPE").alias("restype"), F.col("COST").alias("cost"),
        "last_report_date", "total_assets", "nim", "npl_ratio", "roa",
        "tier1_capital_ratio", "peer_group_sort",
    )
