"""JSON validity, numbers in text and interrupted fetches, on hand-made rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarterdeck.functions.records import field, fold_names, parse_json_value
from quarterdeck.plans.ingest import IncompleteFetch, fetch_latest, store_by_report_date
from quarterdeck.plans.medallion import run_store

VALID = {
    '{"a":1}': True, '{"a":1}\r': True, '\t{"a":1}\t': True, "[1, 2]": True, " 7 ": True,
    '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "1],[2": False, '{"a":': False, "": False, None: False,
}


def test_text_must_hold_exactly_one_value(spark):
    rows = spark.createDataFrame([(t,) for t in VALID], "text string")
    got = {r.text: r.ok for r in rows.select("text", parse_json_value("text").isNotNull().alias("ok")).collect()}
    assert got == VALID


def test_only_plain_numbers_in_text_count(spark):
    texts = {"12.5": 12.5, " -3 ": -3.0, "1e2": 100.0, "1d": None, "NaN": None, "Infinity": None, "x": None}
    rows = spark.createDataFrame([(t, json.dumps({"ROA": t})) for t in texts], "text string, line string")
    got = {r.text: r.v for r in rows.select("text", field(F.parse_json("line"), "roa", "double").alias("v")).collect()}
    assert got == texts


def test_names_match_in_any_case(spark):
    lines = {
        '{"Cert": 9, "Name": "X"}': (9, "X"), '{"CERT": 1, "name": "y"}': (1, "y"), '{"Cert": null, "cert": "4", "nAME": ""}': (4, ""),
        '{"Cert": 2, "CERT": 3}': (3, None), "{}": (None, None),
    }
    rows = spark.createDataFrame([(t,) for t in lines], "line string").withColumn("rec", fold_names(F.parse_json("line")))
    got = rows.select("line", field("rec", "CERT", "bigint").alias("c"), field("rec", "NAME", "string").alias("n")).collect()
    assert {r.line: (r.c, r.n) for r in got} == lines


def test_empty_report_date_survives_storage(spark):
    store = run_store(spark, "empty_dates")
    rows = spark.createDataFrame([("", 1), (None, 2), ("20231231", 3)], "REPDTE string, CERT long")
    assert store_by_report_date(store, rows, "bronze") == 3
    assert {r.CERT: r.REPDTE for r in store.read("bronze").collect()} == {1: "", 2: None, 3: "20231231"}


def pages(limits, total=300):
    """Made-up responses of one run: a page of 100 records at a time, with the limits asked for."""
    at = dt.datetime(2024, 1, 1)
    out = []
    for i, limit in enumerate(limits):
        body = json.dumps({"meta": {"total": total}, "data": [{"CERT": 100 * i + k} for k in range(limit)]})
        out.append((i + 1, "r", "financials", "", 100 * i, limit, 200, 1, at, body))
    return out


@pytest.mark.parametrize(("limits", "rows"), [([100], None), ([100, 100, 100], 300), ([100, 50], 150)])
def test_interrupted_fetch_fails_but_a_short_cap_loads(spark, limits, rows):
    schema = "request_id long, run_id string, endpoint string, request_url string, page_offset long, page_limit int, status int, attempt int, fetched_at timestamp, body string"
    responses = spark.createDataFrame(pages(limits), schema)
    if rows is None:
        with pytest.raises(IncompleteFetch):
            fetch_latest(spark, responses, "financials", 50_000)
    else:
        assert fetch_latest(spark, responses, "financials", 50_000)[0].count() == rows
