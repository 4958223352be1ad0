"""Resharding of a stored dataset, on small files that the tests write."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from quarterdeck.llm.sharding import min_cost_flow, reshard, transfers

COLUMNS = "doc_id long, text string, Shard string"


def size():
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 8


def test_flow_is_as_cheap_as_the_best_of_all_assignments():
    rng = random.Random(3)
    for _ in range(30):
        supply, costs = [rng.randint(0, 2) for _ in range(3)], [[rng.randint(0, 4) for _ in range(3)] for _ in range(3)]
        arcs = [("s", i, n, 0) for i, n in enumerate(supply)] + [(10 + j, "t", 2, 0) for j in range(3)]
        middle = [(i, 10 + j, 9, costs[i][j]) for i in range(3) for j in range(3)]
        flow = min_cost_flow(arcs + middle, "s", "t")
        assert sum(flow[:3]) == sum(supply)
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        choices = (c for c in product(range(3), repeat=len(units)) if max(map(c.count, range(3))) <= 2)
        assert sum(n * cost for n, (*_, cost) in zip(flow[6:], middle)) == min(sum(costs[i][j] for i, j in zip(units, c)) for c in choices)


def test_transfers_move_only_what_does_not_fit():
    dealt = transfers([70, 10, 20], [40, 30, 30], {0: 0, 1: 1, 2: 2})
    assert [sum(n for _, n in parts) for parts in dealt] == [70, 10, 20]
    assert sum(n for i, parts in enumerate(dealt) for j, n in parts if i != j) == 30


def stored(spark, path, *files):
    """Each list of texts becomes one file; ids repeat over files."""
    for texts in files:
        spark.createDataFrame(list(zip(range(len(texts)), texts, ["x"] * len(texts))), COLUMNS).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(COLUMNS).parquet(path)


def test_every_row_gets_one_slot_and_shards_are_equal(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "é" * 4000, *["again" * 50] * 300, *["b" * rng.randint(1, 900) for _ in range(900)]]
    docs = stored(spark, str(tmp_path / "old"), texts[:1000], texts[1000:], ["c" * 40_000])
    got = reshard(docs, size(), [1, 1, 1, 2], str(tmp_path / "new"))
    assert [c.lower() for c in got.columns] == ["doc_id", "text", "shard", "slot"]
    rows = got.withColumn("size", size()).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    total = sum(r["size"] for r in rows)
    for shard, share in enumerate([1, 1, 1, 2]):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert sum(r["size"] for r in mine) == pytest.approx(total * share / 5, rel=0.03)


def test_untouched_files_are_read_where_they_are(spark, tmp_path):
    docs = stored(spark, str(tmp_path / "old"), ["a" * 92] * 100, ["b" * 92] * 300)
    got = reshard(docs, size(), [1, 1], str(tmp_path / "new"))
    counts = {(r.text[0], r.shard): r["count"] for r in got.groupBy("text", "shard").count().collect()}
    assert sorted(counts.values()) == [100, 100, 200]
    written = spark.read.parquet(str(tmp_path / "new"))
    assert {r.text[0] for r in written.select("text").distinct().collect()} == {"b"}


def test_few_or_no_rows(spark, tmp_path):
    few = reshard(stored(spark, str(tmp_path / "few"), ["a", None]), size(), [1] * 5, str(tmp_path / "a")).collect()
    assert len(few) == 2 and {r.slot for r in few} == {0}
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "none"))
    assert reshard(spark.read.parquet(str(tmp_path / "none")), size(), [1, 1], str(tmp_path / "b")).count() == 0
