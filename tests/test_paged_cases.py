"""Paging cases on made-up recorded responses."""

import datetime as dt
import json

import pytest

from quarterdeck.plans import ingest
from quarterdeck.sources import pages

SCHEMA = ("request_id bigint, run_id string, endpoint string, request_url string, page_offset bigint, "
          "page_limit int, status int, attempt int, fetched_at timestamp, body string")
T0 = dt.datetime(2024, 1, 1)


def _body(total, offset, n, wrapped=True):
    recs = [{"REPDTE": "20231231", "CERT": offset + i, "ASSET": 1000 + offset + i} for i in range(n)]
    data = [{"data": r} for r in recs] if wrapped else recs
    return json.dumps({"meta": {"total": total}, "data": data})


def _responses(spark, rows):
    out = []
    for i, (offset, limit, status, attempt, body) in enumerate(rows):
        out.append((i + 1, "run-1", "financials", f"/api/financials?offset={offset}", offset, limit,
                    status, attempt, T0 + dt.timedelta(seconds=i), body))
    return spark.createDataFrame(out, SCHEMA)


def test_short_last_page_and_retries(spark):
    # Made-up responses for the test: a throttled page, a cut-off body, bare and wrapped records.
    rows = [
        (0, 1000, 429, 1, '{"error": "rate limit"}'),
        (0, 1000, 200, 2, _body(2500, 0, 1000)),
        (1000, 1000, 200, 1, _body(2500, 1000, 1000)[:50]),
        (1000, 1000, 200, 2, _body(2500, 1000, 1000, wrapped=False)),
        (2000, 500, 200, 1, _body(2500, 2000, 500)),
    ]
    bronze = ingest.bronze_financials_from_api(spark, _responses(spark, rows))
    certs = sorted(r.CERT for r in bronze.collect())
    assert certs == list(range(2500))
    capped = ingest.bronze_financials_from_api(spark, _responses(spark, rows), cap=1500)
    assert sorted(r.CERT for r in capped.collect()) == list(range(1500))


def test_missing_page_fails_before_writing(spark):
    # Made-up responses for the test: the middle page never succeeds.
    rows = [(0, 100, 200, 1, _body(300, 0, 100))] + [(100, 100, 429, a, "{}") for a in range(1, 6)] + [
        (200, 100, 200, 1, _body(300, 200, 100))
    ]
    with pytest.raises(ingest.IncompleteFetch):
        ingest.bronze_financials_from_api(spark, _responses(spark, rows))
    resume = pages.resume_points(_responses(spark, rows)).collect()
    assert [(r.resume_offset, r.total, r.remaining) for r in resume] == [(100, 300, 200)]


def test_empty_source_gives_typed_empty_scan(spark):
    rows = [(0, 100, 200, 1, json.dumps({"meta": {"total": 0}, "data": []}))]
    scan = pages.typed_scan(_responses(spark, rows), "financials", ingest.DATASET_FIELDS["financials"])
    assert scan.count() == 0
    assert scan.columns[:4] == ["run_id", "page_offset", "item_no", "REPDTE"]
