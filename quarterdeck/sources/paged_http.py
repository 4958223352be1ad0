"""A live offset-paged JSON API as a Spark data source (``format("paged_json")``).

The driver asks for one record to learn ``meta.total`` and splits the
collection into page ranges; each partition's pages are fetched by an
executor. Requests are paced per partition, throttled responses (HTTP 429)
are retried up to five attempts with waits of 1, 2, 4 and 8 seconds
(scaled by ``backoff_base``), and any other error raises, so a partial read
never passes for a complete one. The number of partitions bounds how many
requests run at once.

Rows are ``(endpoint, page_offset, item_no, record)`` with the record as JSON
text, envelope removed; typing happens in Spark with
``quarterdeck.functions.records.typed_fields``. With a schema of their own
(``spark.read.schema("CERT bigint, REPDTE string")``) they are those fields
instead: only these are requested, and comparisons with constants in a Spark
``filter`` become part of the request. Spark filters the rows again.

As a stream (``spark.readStream``) the source's place is the number of records
read, so each trigger, also after a restart, requests only records that came since.

Options: ``base_url``, ``endpoint``, ``fields`` (comma list sent to the API),
``filters`` (sent as is), ``sort_by``, ``sort_order``, ``page_size`` (1000),
``max_records`` (0 = all), ``delay`` (seconds between pages, 0.2),
``timeout`` (30), ``max_partitions`` (16), ``backoff_base`` (1.0) and
``transport`` (``module:function`` taking ``(url, timeout)`` and returning
``(status, body)``; default HTTP GET).
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from decimal import Decimal, InvalidOperation

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StringType, StructType

SCHEMA = "endpoint string, page_offset bigint, item_no int, record string"
#: How the API writes comparisons.
RANGES = {GreaterThan: "{{{} TO *}}", GreaterThanOrEqual: "[{} TO *]", LessThan: "{{* TO {}}}", LessThanOrEqual: "[* TO {}]"}
MAX_ATTEMPTS = 5


class PageRange(InputPartition):
    """Pages ``[start, end)`` of the collection, in record offsets."""

    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; return the status and the body text (also for HTTP errors)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def page_url(options: dict, offset: int, limit: int) -> str:
    """The request URL for one page, with field list, filter and sort pushed to the API."""
    params = {"limit": str(limit), "offset": str(offset), "output": "json"}
    for key in ("fields", "filters", "sort_by", "sort_order"):
        if options.get(key):
            params[key] = options[key]
    base = options["base_url"].rstrip("/")
    return f"{base}/{options['endpoint']}?{urllib.parse.urlencode(params)}"


def fetch_page(options: dict, offset: int, limit: int, transport, sleep=time.sleep) -> dict:
    """One page as parsed JSON, retrying throttled requests; raise on any other failure."""
    url = page_url(options, offset, limit)
    base = float(options.get("backoff_base", 1.0))
    timeout = float(options.get("timeout", 30))
    for attempt in range(1, MAX_ATTEMPTS + 1):
        status, body = transport(url, timeout)
        if status == 200:
            page = json.loads(body)
            if not isinstance(page, dict) or not isinstance(page.get("data"), list):
                raise ValueError(f"response for {url} holds no data array")
            return page
        if status != 429:
            raise RuntimeError(f"HTTP {status} for {url}")
        if attempt < MAX_ATTEMPTS:
            sleep(base * 2 ** (attempt - 1))
    raise RuntimeError(f"still throttled after {MAX_ATTEMPTS} attempts: {url}")


def resolve_transport(spec: str | None):
    if not spec:
        return http_get
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def unwrap(record):
    if isinstance(record, dict) and isinstance(record.get("data"), dict):
        return record["data"]
    return record


def filter_text(condition: Filter) -> str | None:
    """A Spark filter in the API's words, None if it has none for it."""
    name = ".".join(getattr(condition, "attribute", ()))
    values = condition.value if isinstance(condition, In) else [getattr(condition, "value", None)]
    if not name or not values or any(isinstance(v, bool) or not isinstance(v, str | int | float) for v in values):
        return None
    words = [json.dumps(v) for v in values]
    if isinstance(condition, EqualTo | In):
        return f"{name}:({' OR '.join(words)})" if len(words) > 1 else f"{name}:{words[0]}"
    if type(condition) in RANGES:
        return f"{name}:{RANGES[type(condition)].format(words[0])}"
    return None


def typed_value(value, text: bool):
    """A JSON value as text, or as a number if it is one or spells one; else None."""
    if value is None or (text and isinstance(value, str)):
        return value
    if text:
        return json.dumps(value, separators=(",", ":"))
    try:
        number = Decimal(str(value).strip())
    except InvalidOperation:
        return None
    return number if number.is_finite() and not isinstance(value, bool) else None


class PagedJson:
    """What batch and streaming reads share: the source's length, page ranges and their rows."""

    def __init__(self, options: dict, schema: StructType):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", 1000))
        self.fields = None
        if schema.names != [c.split()[0] for c in SCHEMA.split(", ")]:
            self.fields = [(f.name, f.dataType) for f in schema.fields]
            self.options["fields"] = ",".join(schema.names)

    def length(self) -> int:
        """Records to read: the source's total, up to ``max_records``."""
        head = fetch_page(self.options, 0, 1, resolve_transport(self.options.get("transport")))
        total = (head.get("meta") or {}).get("total")
        cap = int(self.options.get("max_records", 0))
        if total is None and not cap:
            raise ValueError("the source reports no total and no max_records was given")
        return min(int(total), cap) if (total is not None and cap) else int(total if total is not None else cap)

    def ranges(self, start: int, end: int) -> list[PageRange]:
        """Records ``start`` to before ``end`` as ranges of whole pages."""
        if end <= start:
            return [PageRange(start, start)]
        pages = -(-(end - start) // self.page_size)
        parts = max(1, min(int(self.options.get("max_partitions", 16)), pages))
        per = -(-pages // parts) * self.page_size
        return [PageRange(s, min(end, s + per)) for s in range(start, end, per)]

    def row(self, offset: int, item: int, record) -> tuple:
        if self.fields is None:
            return self.options["endpoint"], offset, item, json.dumps(record, separators=(",", ":"))
        values = []
        for name, kind in self.fields:
            value = typed_value(record.get(name.upper(), record.get(name.lower())), isinstance(kind, StringType))
            if isinstance(value, Decimal):
                value = int(value) if kind.typeName() in ("long", "integer") else float(value)
            values.append(value)
        return tuple(values)

    def read(self, partition: PageRange) -> Iterator[tuple]:
        transport = resolve_transport(self.options.get("transport"))
        delay = float(self.options.get("delay", 0.2))
        offset = partition.start
        while offset < partition.end:
            limit = min(self.page_size, partition.end - offset)
            page = fetch_page(self.options, offset, limit, transport)
            items = page["data"]
            for i, rec in enumerate(items[:limit]):
                yield self.row(offset, i, unwrap(rec))
            if len(items) < limit:
                raise RuntimeError(
                    f"page at offset {offset} returned {len(items)} of {limit} records; "
                    "the collection changed while it was read"
                )
            offset += limit
            if delay and offset < partition.end:
                time.sleep(delay)


class PagedJsonReader(PagedJson, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        known = [text for text in map(filter_text, filters) if text]
        if self.fields is not None and known:
            asked = [f"({self.options['filters']})"] if self.options.get("filters") else []
            self.options["filters"] = " AND ".join(asked + known)
        return filters

    def partitions(self) -> list[PageRange]:
        return self.ranges(0, self.length())


class PagedJsonStreamReader(PagedJson, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        return {"records": self.length()}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return self.ranges(start["records"], end["records"])


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json")``: an offset-paged JSON collection."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> PagedJsonReader:
        return PagedJsonReader(self.options, schema)

    def streamReader(self, schema: StructType) -> PagedJsonStreamReader:
        return PagedJsonStreamReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("paged_json")`` available in ``spark``, with filters passed on to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedJsonDataSource)
