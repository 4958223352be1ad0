import datetime as dt

import pytest

from quarterdeck.plans import ingest
from quarterdeck.schemas import DATASET_FIELDS
from tests import brute_pages as B

FOLDERS = ["sf0.01", "odd"]


def _utc(ts):
    if ts is not None and ts.tzinfo is not None:
        return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_scan_matches_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    rows = B.load(d, "api_pages")
    want = sorted((r, e, o, i, B.canon(rec)) for r, e, o, i, rec in B.records(rows))
    got = sorted(
        (x.run_id, x.endpoint, x.page_offset, x.item_no, B.canon(B.json.loads(x.record, parse_float=B.Decimal)))
        for x in ingest.paged_scan(spark, d).collect()
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("endpoint", ["financials", "institutions", "history", "failures"])
def test_typed_scans_match_brute_force(spark, data_root, folder, endpoint):
    d = str(data_root / folder)
    rows = B.load(d, "api_pages")
    fields = DATASET_FIELDS[endpoint]
    want = sorted(
        (r, o, i, *[B.typed(rec, n, t) for n, t in fields])
        for r, e, o, i, rec in B.records(rows) if e == endpoint
    )
    job = getattr(ingest, f"scan_{endpoint}")
    df = job(spark, d)
    assert df.columns == ["run_id", "page_offset", "item_no", *[n for n, _ in fields]]
    got = sorted(tuple(x) for x in df.collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_and_resume_match_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    stats = B.run_stats(B.load(d, "api_pages"))
    audit = {r.run_id: r for r in ingest.paged_scan_audit(spark, d).collect()}
    assert set(audit) == set(stats)
    for run, s in stats.items():
        a = audit[run]
        assert (a.endpoint, a.requests, a.throttled, a.server_errors, a.bad_bodies, a.pages,
                a.records, a.total, a.complete) == (
            s["endpoint"], s["requests"], s["throttled"], s["server_errors"], s["bad_bodies"],
            s["pages"], s["records"], s["total"], s["complete"])
        assert _utc(s["first"]) == a.first_fetched_at and _utc(s["last"]) == a.last_fetched_at
    resume = {r.run_id: r for r in ingest.paged_scan_resume(spark, d).collect()}
    want = {run: s for run, s in stats.items() if s["total"] is None or s["total"] > s["chain_end"]}
    assert set(resume) == set(want)
    for run, s in want.items():
        r = resume[run]
        assert r.resume_offset == s["chain_end"]
        assert r.remaining == (None if s["total"] is None else s["total"] - s["chain_end"])


def test_newest_is_exact_top_n(spark, sf001):
    scan = ingest.scan_financials(spark, sf001).collect()

    def key(x):
        return (
            (x.REPDTE is None, tuple(-ord(c) for c in x.REPDTE) if x.REPDTE else ()),
            (x.CERT is None, -(x.CERT or 0)), x.run_id, x.page_offset, x.item_no,
        )

    want = sorted(scan, key=key)[:500]
    got = ingest.paged_scan_newest(spark, sf001, n=500).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert ingest.paged_scan_newest(spark, sf001).count() == len(scan)


def test_bronze_ingest_api_loads_latest_complete_run(spark, sf001):
    df = ingest.bronze_ingest_api(spark, sf001)
    rows = B.load(sf001, "api_pages")
    firsts = {}
    for r in rows:
        if r["endpoint"] == "financials":
            firsts[r["run_id"]] = min(firsts.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    latest = max(firsts, key=lambda k: firsts[k])
    recs = [x for x in B.records(rows) if x[0] == latest]
    assert df.count() == min(len(recs), 50_000)
    assert df.select("batch_id").distinct().count() == 1
    assert df.columns[-3:] == ["ingested_at", "source", "batch_id"]


def test_declared_refresh_counts(spark, sf001):
    out = {r.table_name: (r.quality, r.row_count) for r in ingest.declared_tables_refresh(spark, sf001).collect()}
    assert out["bronze_financials"][0] == "bronze"
    assert out["silver_financials"][1] == out["gold_bank_metrics"][1]
    assert out["silver_financials"][1] <= out["bronze_financials"][1]
