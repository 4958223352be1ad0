"""The paged JSON source, read from its recorded responses.

Every HTTP request of a fetch run is one row: run, endpoint, page offset and
limit, status, attempt, fetch time and the raw body. A page is *accepted*
when a status-200 response for it parses as a JSON object holding a
``data`` array; among several, the highest attempt wins, then the latest
fetch (then the highest request id). Records are the elements of accepted
pages, with a ``{"data": {...}}`` envelope removed.

Page selection looks only at small metadata columns, so the shuffle that
picks a winner per page never moves response bodies; bodies are parsed
where they are scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.records import elements, is_array, parse_json_value, typed_fields, unwrap


def parsed_body(body: Column | str = "body") -> Column:
    """The body as a VARIANT when it is a JSON object with a ``data`` array, else NULL."""
    v = parse_json_value(body, kind="object")
    return F.when(is_array(F.try_variant_get(v, "$.data", "variant")), v)


def page_responses(api_pages: DataFrame) -> DataFrame:
    """Response metadata with ``usable`` (an acceptable 200), item count and meta.total."""
    v = F.col("parsed")
    usable = (F.col("status") == 200) & v.isNotNull()
    # A column of its own lets Spark share one parse between most uses.
    return api_pages.withColumn("parsed", parsed_body()).select(
        "request_id", "run_id", "endpoint", "page_offset", "page_limit", "status", "attempt",
        "fetched_at",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.when(usable, F.size(elements(v, "$.data"))).alias("items"),
        F.when(usable, F.try_variant_get(v, "$.meta.total", "bigint")).alias("total"),
    )


def accepted_pages(api_pages: DataFrame) -> DataFrame:
    """One row per accepted page: run, endpoint, offset, request id, items, total, fetch time.

    Chosen by an aggregate of ``max(struct(attempt, fetched_at, request_id))``
    per (run, offset) over usable responses, which combines map-side.
    """
    resp = page_responses(api_pages).filter("usable")
    best = F.max(F.struct("attempt", "fetched_at", "request_id", "items", "total", "endpoint"))
    win = resp.groupBy("run_id", "page_offset").agg(best.alias("w"))
    return win.select(
        "run_id",
        F.col("w.endpoint").alias("endpoint"),
        "page_offset",
        F.col("w.request_id").alias("request_id"),
        F.col("w.items").alias("items"),
        F.col("w.total").alias("total"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.attempt").alias("attempt"),
    )


def page_records(api_pages: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Records of accepted pages as VARIANT: run, endpoint, offset, item_no, rec.

    The accepted request ids are semi-joined back to the responses, so only
    winning bodies, known to be valid, are parsed again and exploded.
    """
    if accepted is None:
        accepted = accepted_pages(api_pages)
    winners = api_pages.join(accepted.select("request_id"), "request_id", "left_semi")
    items = winners.select(
        "run_id", "endpoint", "page_offset",
        F.posexplode(elements(F.try_parse_json("body"), "$.data")).alias("item_no", "elem"),
    )
    return items.select(
        "run_id", "endpoint", "page_offset", F.col("item_no").cast("int"), unwrap("elem").alias("rec")
    )


def scan_records(api_pages: DataFrame) -> DataFrame:
    """Records of every accepted page as JSON text, envelope removed."""
    recs = page_records(api_pages)
    return recs.select("run_id", "endpoint", "page_offset", "item_no", F.to_json("rec").alias("record"))


def typed_scan(api_pages: DataFrame, endpoint: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Records of one endpoint in a declared typed schema; unknown fields dropped."""
    recs = page_records(api_pages.filter(F.col("endpoint") == endpoint))
    return recs.select("run_id", "page_offset", "item_no", *typed_fields("rec", fields))


def chain_state(accepted: DataFrame) -> DataFrame:
    """Per run: whether accepted pages chain from 0 and where the chain ends.

    Pages are ordered by offset within a run; a page continues the chain when
    it starts where the previous page ended. The window holds one small
    metadata row per page, never a body.
    """
    w = Window.partitionBy("run_id").orderBy("page_offset")
    ends = accepted.withColumn("page_end", F.col("page_offset") + F.col("items"))
    linked = ends.withColumn("prev_end", F.lag("page_end").over(w))
    starts_ok = F.when(F.col("prev_end").isNull(), F.col("page_offset") == 0).otherwise(
        F.col("page_offset") == F.col("prev_end")
    )
    broken = F.sum(F.when(starts_ok, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    flagged = linked.withColumn("broken_before", broken)
    latest = F.max(F.struct("fetched_at", "page_offset", "total"))
    return flagged.groupBy("run_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("items").cast("bigint").alias("records"),
        latest["total"].alias("total"),
        F.max(F.when(F.col("broken_before") == 0, F.col("page_end"))).alias("chain_end"),
        (F.max("broken_before") == 0).alias("contiguous"),
        F.max_by("page_end", "page_offset").alias("last_end"),
    )


def fetch_audit(api_pages: DataFrame) -> DataFrame:
    """Per run: requests, throttling, errors, accepted pages, records and completeness."""
    resp = page_responses(api_pages)
    counts = resp.groupBy("run_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_if(F.col("status") == 500).alias("server_errors"),
        F.count_if((F.col("status") == 200) & ~F.col("usable")).alias("bad_bodies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    chain = chain_state(accepted_pages(api_pages)).drop("endpoint")
    out = counts.join(chain, "run_id", "left")
    complete = F.coalesce(F.col("contiguous") & (F.col("last_end") >= F.col("total")), F.lit(False))
    return out.select(
        "run_id", "endpoint", "requests", "throttled", "server_errors", "bad_bodies",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "total", complete.alias("complete"), "first_fetched_at", "last_fetched_at",
    )


def resume_points(api_pages: DataFrame) -> DataFrame:
    """Per incomplete run: the offset a restart resumes from and the records remaining."""
    runs = api_pages.groupBy("run_id").agg(F.first("endpoint").alias("endpoint"))
    chain = chain_state(accepted_pages(api_pages)).drop("endpoint")
    out = runs.join(chain, "run_id", "left").select(
        "run_id", "endpoint",
        F.coalesce("chain_end", F.lit(0)).cast("bigint").alias("resume_offset"),
        "total",
    )
    out = out.filter(F.col("total").isNull() | (F.col("total") > F.col("resume_offset")))
    return out.withColumn("remaining", F.col("total") - F.col("resume_offset"))


def latest_runs(api_pages: DataFrame, endpoints: Sequence[str] | None = None) -> DataFrame:
    """The run of each endpoint whose first request is the latest."""
    firsts = api_pages.groupBy("endpoint", "run_id").agg(F.min("fetched_at").alias("first_at"))
    if endpoints is not None:
        firsts = firsts.filter(F.col("endpoint").isin(list(endpoints)))
    best = firsts.groupBy("endpoint").agg(F.max(F.struct("first_at", "run_id")).alias("b"))
    return best.select("endpoint", F.col("b.run_id").alias("run_id"))


def requested_extent(api_pages: DataFrame) -> DataFrame:
    """Per run: the end of the furthest page requested, and whether that page was a short one.

    A run that stops at a record cap asks for a short last page, so only then
    is the extent a cap. A run whose last request was for a full page may just
    have been interrupted.
    """
    return api_pages.groupBy("run_id").agg(
        F.max(F.col("page_offset") + F.col("page_limit")).alias("extent"),
        (F.max_by("page_limit", "page_offset") < F.max("page_limit")).alias("capped"),
    )
