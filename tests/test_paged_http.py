import pytest
from pyspark.sql import functions as F

from quarterdeck.functions.records import typed_fields
from quarterdeck.schemas import FINANCIALS_FIELDS
from quarterdeck.sources import paged_http
from quarterdeck.streaming import live


def _read(spark, transport, **opts):
    paged_http.register(spark)
    reader = (
        spark.read.format("paged_json")
        .option("base_url", "http://api.invalid")
        .option("endpoint", "financials")
        .option("fields", "REPDTE,CERT,ASSET")
        .option("page_size", 1000)
        .option("delay", 0)
        .option("backoff_base", 0.001)
        .option("transport", transport)
    )
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def test_reads_every_record_once_in_page_ranges(spark):
    df = _read(spark, "tests.fakes.api:transport", max_partitions=3)
    rows = df.collect()
    assert len(rows) == 2500
    typed = df.select(*typed_fields(F.parse_json("record"), FINANCIALS_FIELDS))
    got = sorted((r.CERT, r.ASSET) for r in typed.collect())
    assert got == [(i, 1000 + i) for i in range(2500)]


def test_cap_inside_a_page_is_exact(spark):
    df = _read(spark, "tests.fakes.api:transport", max_records=1500)
    assert sorted(r.page_offset + r.item_no for r in df.collect()) == list(range(1500))


def test_retries_run_out(spark):
    with pytest.raises(Exception, match="throttled"):
        _read(spark, "tests.fakes.api:always_throttled").collect()


def test_server_error_raises_without_retrying(spark):
    with pytest.raises(Exception, match="HTTP 500"):
        _read(spark, "tests.fakes.api:server_error").collect()


def test_fetch_page_waits_double_each_time():
    waits = []
    calls = iter([(429, ""), (429, ""), (200, '{"meta": {"total": 1}, "data": [1]}')])
    page = paged_http.fetch_page({"base_url": "http://x", "endpoint": "e"}, 0, 1, lambda u, t: next(calls), waits.append)
    assert page["data"] == [1] and waits == [1.0, 2.0]
    assert "fields=REPDTE%2CCERT" in paged_http.page_url(
        {"base_url": "http://x", "endpoint": "financials", "fields": "REPDTE,CERT", "filters": "CERT:1"}, 0, 10
    )


def test_fields_and_filters_become_part_of_the_request(spark):
    paged_http.register(spark)
    options = {"base_url": "http://api.invalid", "endpoint": "x", "transport": "tests.fakes.api:telling", "filters": "STATE:1 OR STATE:2"}
    df = spark.read.format("paged_json").schema("CERT bigint, NAME string, ROA double").options(**options).load()
    assert [tuple(r) for r in df.collect()] == [(c, "CERT,NAME,ROA where STATE:1 OR STATE:2", None) for c in (5, 7, 1)]
    rows = df.filter("CERT >= 5 and CERT in (5, 7) and NAME <> 'x'").collect()
    assert sorted(r.CERT for r in rows) == [5, 7]  # Spark filters again, as this API ignores filters
    assert {r.NAME for r in rows} == {"CERT,NAME,ROA where (STATE:1 OR STATE:2) AND CERT:[5 TO *] AND CERT:(5 OR 7)"}


def test_stream_asks_only_for_new_records(spark, tmp_path):
    source = tmp_path / "source"
    options = {"base_url": f"http://api.invalid{tmp_path}", "endpoint": "source", "transport": "tests.fakes.api:growing", "page_size": "10", "delay": "0"}
    for total in (25, 25, 38):
        source.write_text(str(total))
        live.follow_source(spark, options, str(tmp_path / "bronze"), str(tmp_path / "progress")).awaitTermination()
        got = live.followed_records(spark, str(tmp_path / "bronze"), "source").collect()
        assert sorted(r.position for r in got) == list(range(total))
    asked = {tuple(map(int, p.name.split(".")[1:])) for p in tmp_path.glob("source.*")}
    assert asked == {(0, 1), (0, 10), (10, 10), (20, 5), (25, 10), (35, 3)}
