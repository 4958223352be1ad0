"""Averages as known at each ingest time, and differences between two feeds."""

import datetime as dt

from quarterdeck.operators.compare import compare_tables
from quarterdeck.operators.revisions import average_revisions
from quarterdeck.plans import analysis
from quarterdeck.schemas import FINANCIALS_FIELDS, struct_of

RAW = struct_of([*FINANCIALS_FIELDS, ("ingested_at", "timestamp"), ("source", "string"), ("batch_id", "string")])


def test_a_restatement_takes_back_the_old_figures(spark):
    # Made-up filings for the test: bank 1 restates, then withdraws its income; bank 2 files late.
    def row(day, cert, income, assets=100):
        known = {"REPDTE": "20231231", "CERT": cert, "INTINC": income, "EINTEXP": 0.0, "ASSET": assets, "ROA": income,
                 "ingested_at": dt.datetime(2024, 1, day), "source": "s", "batch_id": str(day)}
        return tuple(known.get(f.name) for f in RAW.fields)

    rows = [row(1, 1, 0.1), row(2, 1, 0.2), row(2, 1, 0.1), row(3, 2, 0.4), row(4, 1, None), row(5, 2, 0.4), row(6, 2, 1.0, 0)]
    got = average_revisions(spark.createDataFrame(rows, RAW)).orderBy("as_of").collect()
    assert [(r.as_of.day, r.bank_count, r.avg_nim, r.avg_npl_ratio, r.avg_roa) for r in got] == [
        (1, 1, 0.1, None, 0.1), (2, 1, 0.2, None, 0.2), (3, 2, 0.3, None, 0.3),
        (4, 1, 0.4, None, 0.4), (5, 1, 0.4, None, 0.4), (6, 0, None, None, None),
    ]


def test_tables_differ_by_row_and_column(spark):
    a = spark.createDataFrame([(1, "x", 1.0, 5), (None, "x", 1.0, None), (2, None, 1.0, 5), (3, "x", 1.0, 5)], "k int, l string, p double, q int")
    b = spark.createDataFrame([(1, "x", 1.0, 5), (None, "x", 1.5, 7), (2, None, None, 5), (4, "x", 1.0, 5)], "k int, l string, p double, q int")
    got = compare_tables(a, b, ["k", "l"], ["p", "q"], ("old", "new")).collect()
    assert {(r.k, r.l): (r.status, r.different_columns) for r in got} == {
        (1, "x"): ("equal", []), (None, "x"): ("different", ["p", "q"]), (2, None): ("different", ["p"]),
        (3, "x"): ("old_only", []), (4, "x"): ("new_only", []),
    }


def test_feeds_are_compared_on_every_key(spark, sf0001):
    got = analysis.feed_comparison(spark, sf0001)
    counts = {r.status: r["count"] for r in got.groupBy("status").count().collect()}
    assert sum(counts.values()) == got.select("cert", "report_date").distinct().count()
    assert counts["filings_only"] and got.filter("(status = 'different') <> (size(different_columns) > 0)").count() == 0
