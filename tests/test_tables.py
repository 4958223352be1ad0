"""Stored layers: round trips, whole-table replacement, schema modes, views."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterdeck.plans.medallion import run_store


def _rows(spark, dates):
    # Made-up rows for the test.
    return spark.createDataFrame(
        [(i, d, float(i)) for i, d in enumerate(dates)], "cert int, report_date date, x double"
    )


def test_partitioned_replace_keeps_types_and_drops_old_partitions(spark):
    store = run_store(spark, "test_tables")
    d1, d2, d3 = dt.date(2023, 3, 31), dt.date(2023, 6, 30), dt.date(2023, 9, 30)
    first = _rows(spark, [d1, d2, d3, None])
    assert store.write(first, "t", partition_by=["report_date"]) == 4
    back = store.read("t", ["cert", "report_date", "x"])
    assert dict(back.dtypes)["report_date"] == "date"
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    store.write(_rows(spark, [d1]), "t", partition_by=["report_date"])
    assert [r.report_date for r in store.read("t").collect()] == [d1]


def test_schema_modes(spark):
    store = run_store(spark, "test_schema_modes")
    store.write(spark.createDataFrame([(1, "a")], "k int, a string"), "t")
    store.write(spark.createDataFrame([(2, 5)], "k int, b int"), "t", schema_mode="merge")
    t = store.read("t")
    assert t.columns == ["k", "a", "b"] and [tuple(r) for r in t.collect()] == [(2, None, 5)]
    with pytest.raises(TypeError):
        store.write(spark.createDataFrame([("x",)], "k string"), "t", schema_mode="merge")
    store.write(spark.createDataFrame([(3,)], "z int"), "t", schema_mode="replace")
    assert store.read("t").columns == ["z"]


def test_view_reflects_appended_rows(spark):
    store = run_store(spark, "test_view")
    store.write(spark.createDataFrame([(1,)], "k int"), "base")
    view = store.publish_view(store.read("base").select((F.col("k") * 10).alias("k10")), "v")
    assert [r.k10 for r in spark.table(view).collect()] == [10]
    store.append(spark.createDataFrame([(2,)], "k int"), "base")
    assert sorted(r.k10 for r in spark.table(view).collect()) == [10, 20]


def test_properties_and_comment(spark):
    store = run_store(spark, "test_props")
    store.write(spark.createDataFrame([(1,)], "k int"), "t", comment="A table", properties={"quality": "gold"})
    assert store.properties("t")["quality"] == "gold"
    assert store.comment("t") == "A table"


def test_partitions_are_replaced_from_themselves_in_one_write(spark):
    store = run_store(spark, "test_replace")
    store.write(spark.range(6).selectExpr("id", "id % 3 AS part"), "t", ["part"])
    doubled = store.read("t").filter("part < 2").selectExpr("id * 10 AS id", "part")
    store.overwrite_partitions(doubled, "t", count=False)
    assert sorted((r.part, r.id) for r in store.read("t").collect()) == [(0, 0), (0, 30), (1, 10), (1, 40), (2, 2), (2, 5)]
    assert not list(Path(store.root.removeprefix("file:")).glob("t/_staged*"))
    assert store.overwrite_partitions(doubled, "t") == 4
