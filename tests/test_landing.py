import datetime as dt
import math

import pytest

from quarterdeck.plans import landed
from quarterdeck.schemas import DATASET_FIELDS
from tests import brute_landing as L
from tests.brute_pages import canon, load

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_inventory_matches_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    want = sorted(L.inventory(load(d, "landing_lines")))
    got = sorted(tuple(r) for r in landed.landing_file_inventory(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_matches_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    fs = L.files(load(d, "landing_lines"))
    acc = {}
    for path, lines in fs.items():
        style, ds, _ = L.parts(path)
        landed_at = max(L.utc(r["landed_at"]) for r in lines)
        for line_no, item, rec in L.file_records(path, lines):
            if not isinstance(rec, dict):
                continue
            keys = {}
            for k, v in rec.items():
                keys.setdefault(k.upper(), []).append(v is None)
            for k, nulls in keys.items():
                a = acc.setdefault((ds, k), {"first": None, "files": set(), "records": 0, "nulls": 0})
                a["files"].add(path)
                a["records"] += 1
                a["nulls"] += all(nulls)
                cand = (landed_at, path)
                a["first"] = cand if a["first"] is None or cand < a["first"] else a["first"]
    want = sorted((ds, k, a["first"][1], len(a["files"]), a["records"], a["nulls"]) for (ds, k), a in acc.items())
    got = sorted(tuple(r) for r in landed.schema_drift_report(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_documents_match_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    want = []
    for path, lines in L.files(load(d, "landing_lines")).items():
        style, ds, name = L.parts(path)
        if style != "arrays" or L.is_bad_file(path, lines):
            continue
        landed_at = max(L.utc(r["landed_at"]) for r in lines)
        for line_no, item, rec in L.file_records(path, lines, envelope=False):
            want.append((ds, name, line_no, item, canon(rec), landed_at))
    got = [
        (r.dataset, r.source_file, r.line_no, r.item_no, canon(L.json.loads(r.raw_data, parse_float=L.Decimal)), r.loaded_at)
        for r in landed.bronze_load_variant(spark, d).collect()
    ]
    assert sorted(got) == sorted(want)


def _silver_brute(d):
    rows = []
    for path, lines in L.files(load(d, "landing_lines")).items():
        style, ds, name = L.parts(path)
        if style != "arrays" or ds != "financials" or L.is_bad_file(path, lines):
            continue
        landed_at = max(L.utc(r["landed_at"]) for r in lines)
        for _, _, rec in L.file_records(path, lines):
            if not (L.present(rec, "CERT") and L.present(rec, "REPDTE")):
                continue
            rep = L.typed_field(rec, "REPDTE", "string")
            try:
                rd = dt.datetime.strptime(rep, "%Y%m%d").date() if rep and len(rep) == 8 and rep.isdigit() else None
            except ValueError:
                rd = None
            cert = L.typed_field(rec, "CERT", "bigint")
            if cert is not None and not (-2**31 <= cert < 2**31):
                cert = None

            def dbl(n):
                x = L.typed_field(rec, n, "double")
                return None if x is None or math.isnan(x) else x

            vals = [L.typed_field(rec, "ASSET", "bigint"), L.typed_field(rec, "DEP", "bigint"),
                    L.typed_field(rec, "LNLSNET", "bigint"), dbl("INTINC"), dbl("EINTEXP"), dbl("NETINC"),
                    dbl("NPERFV"), dbl("RBC1RWAJ"), dbl("ROA"), dbl("ROE")]
            rows.append((rd, cert, *vals, landed_at, name))
    best = {}

    def rank(r):
        key = [r[12], r[13], *r[2:12]]
        return tuple((x is not None, x if x is not None else 0) for x in key)

    for r in rows:
        k = (r[1], r[0])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return list(best.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_from_variant_matches_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    want = sorted(_silver_brute(d), key=repr)
    got = sorted((tuple(r) for r in landed.silver_from_variant(spark, d).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_not_null_tests_count_nulls(spark, data_root, folder):
    d = str(data_root / folder)
    silver = _silver_brute(d)
    out = {(r.model, r.column_name): (r.failures, r.passed) for r in landed.not_null_tests(spark, d).collect()}
    assert out[("silver", "cert")][0] == sum(r[1] is None for r in silver)
    assert out[("silver", "report_date")][0] == sum(r[0] is None for r in silver)
    assert out[("silver", "total_assets")][0] == sum(r[2] is None for r in silver)
    assert out[("gold", "cert")][0] == out[("silver", "cert")][0]
    assert all(p == (f == 0) for f, p in out.values())
    assert len(out) == 5


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_summary_matches_brute_force(spark, data_root, folder):
    d = str(data_root / folder)
    fields = DATASET_FIELDS["summary"]
    want = []
    for path, lines in L.files(load(d, "landing_lines")).items():
        if L.parts(path)[1] != "summary":
            continue
        for line_no, item, rec in L.file_records(path, lines):
            want.append((path, line_no, item, *[L.typed_field(rec, n, t) for n, t in fields]))
    got = [tuple(r) for r in landed.scan_summary(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_files_institutions(spark, data_root, folder):
    d = str(data_root / folder)
    cols = ["CERT", "NAME", "CITY", "STNAME", "ASSET", "DEP", "NETINC", "REPDTE", "ACTIVE", "ZIP"]
    types = {"CERT": "bigint", "ASSET": "bigint", "DEP": "bigint", "ACTIVE": "bigint", "NETINC": "double"}
    want = []
    for path, lines in L.files(load(d, "landing_lines")).items():
        style, ds, name = L.parts(path)
        if style != "ndjson" or ds != "institutions" or L.is_bad_file(path, lines):
            continue
        for line_no, _, rec in L.file_records(path, lines):
            want.append((*[L.typed_field(rec, c, types.get(c, "string")) for c in cols], name, line_no))
    df = landed.bronze_load_files(spark, d)
    assert df.columns == [*cols, "_source_file", "line_no"]
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(want, key=repr)


def test_bronze_tables_default_load_time(spark):
    from quarterdeck.plans.medallion import run_store

    store = run_store(spark, "test_bronze_tables")
    names = landed.ensure_bronze_tables(store)
    assert names == [f"raw_{d}" for d in landed.DATASETS]
    landed.ensure_bronze_tables(store)  # a second call changes nothing
    table = store.qualified("raw_failures")
    spark.sql(f"INSERT INTO {table} (dataset, source_file, line_no, item_no, raw_data) "
              "VALUES ('failures', 'f.json', 1, 0, '{}')")
    row = spark.table(table).first()
    assert row.loaded_at is not None and row.raw_data == "{}"


def test_load_files_rerun_adds_nothing_and_new_fields_widen(spark, sf001):
    from pyspark.sql import functions as F

    from quarterdeck.plans.medallion import run_store
    from quarterdeck.sources.raw import read_raw

    store = run_store(spark, "test_load_files")
    lines = read_raw(spark, sf001, "landing_lines")
    first = landed.load_ndjson_files(store, lines, landed.LOAD_FILE_DATASETS)
    assert first["institutions"] > 0
    assert landed.load_ndjson_files(store, lines, landed.LOAD_FILE_DATASETS) == {d: 0 for d in landed.LOAD_FILE_DATASETS}
    # Made-up later file for the test: it adds a ZIP field.
    later = spark.createDataFrame(
        [("landing/ndjson/institutions/institutions_20990101T000000Z.json", 1,
          '{"CERT": 9, "NAME": "Test Bank", "ZIP": "01234"}', None)],
        "file_path string, line_no int, line string, landed_at timestamp",
    ).withColumn("landed_at", F.current_timestamp())
    assert landed.load_ndjson_files(store, later, ["institutions"]) == {"institutions": 1}
    table = store.read("bronze_institutions")
    assert table.filter(F.col("ZIP").isNotNull()).count() == 1
    assert table.filter(F.col("ZIP").isNull()).count() == first["institutions"]
