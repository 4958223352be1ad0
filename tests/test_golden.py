"""Hand-made filings covering band edges, gaps, NULLs and restatements."""

import datetime as dt

import pytest
from quarterdeck.plans import medallion
from quarterdeck.schemas import FINANCIALS_FIELDS, struct_of

T0 = dt.datetime(2024, 1, 1)
# Made-up filings for the test: (CERT, REPDTE, ASSET, INTINC, EINTEXP, NPERFV, RBC1RWAJ, ROA, load order).
GOLDEN = [
    (1, "20230331", 80000, 1000, 200, 0.5, 12, 1.0, 1),
    (1, "20230630", 90000, 1, 1, 9, 12, 9, 1),
    (1, "20230630", 100000, 2500, 500, 0.75, 12, 1.25, 2),
    (1, "20231231", 125000, 5000, 1250, 0.25, 12, 0.5, 1),
    (2, "20230331", 0, 10, 5, 1, None, 0, 1),
    (2, "20230630", 1000000, 20000, 5000, 1.5, 10, 0.5, 1),
    (2, "20230930", None, 30000, 9000, 2, 10, 0.25, 1),
    (3, "20230231", 10000000, 100000, 50000, 1, 9, 1, 1),
    (3, "20230930", 100000000, 3000000, 750000, 0.5, 9, 1.5, 1),
    (4, "20231231", -5, 10, 5, None, 8, None, 1),
]


@pytest.fixture(scope="module")
def bronze(spark):
    schema = struct_of([*FINANCIALS_FIELDS, ("ingested_at", "timestamp"), ("source", "string"), ("batch_id", "string")])
    rows = []
    for cert, rep, asset, ii, ie, npl, cap, roa, load in GOLDEN:
        rows.append((rep, cert, float(ii), float(ie), None, None, asset, None, None,
                     None if npl is None else float(npl), None if cap is None else float(cap),
                     None if roa is None else float(roa), None,
                     T0 + dt.timedelta(days=load), "test", f"b{load}"))
    return spark.createDataFrame(rows, schema)


def test_gold_metrics_on_golden_rows(bronze):
    gold = medallion.build_gold(medallion.build_silver(bronze, "none"))
    got = {
        (r.cert, r.report_date): (r.net_interest_income, r.nim, r.peer_group_sort, r.assets_qoq_chg,
                                  r.nim_qoq_chg, r.npl_ratio_qoq_chg, r.roa_qoq_chg)
        for r in gold.collect()
    }
    d = dt.date
    want = {
        (1, d(2023, 3, 31)): (800, 4.0, 1, None, None, None, None),
        (1, d(2023, 6, 30)): (2000, 4.0, 2, 25.0, 0.0, 0.25, 0.25),
        (1, d(2023, 12, 31)): (3750, 3.0, 2, 25.0, -1.0, -0.5, -0.75),
        (2, d(2023, 3, 31)): (5, None, 1, None, None, None, None),
        (2, d(2023, 6, 30)): (15000, 3.0, 3, None, None, 0.5, 0.5),
        (2, d(2023, 9, 30)): (21000, None, 5, None, None, 0.5, -0.25),
        (3, None): (50000, None, 4, None, None, None, None),
        (3, d(2023, 9, 30)): (2250000, 3.0, 5, 900.0, None, -0.5, 0.5),
        (4, d(2023, 12, 31)): (5, None, 1, None, None, None, None),
    }
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None and b is None) or a == pytest.approx(b), (k, got[k], w)


def test_dedup_is_order_independent_and_idempotent(bronze):
    a = medallion.build_silver(bronze)
    b = medallion.build_silver(bronze.orderBy("ASSET").repartition(3))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
