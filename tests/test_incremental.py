from pyspark.sql import functions as F

from quarterdeck.plans import incremental as I
from quarterdeck.plans import medallion as M
from tests.support import assert_same


def test_incremental_silver_and_gold_equal_full_rebuild(spark, sf0001):
    raw = M.filings(spark, sf0001)
    layers = I.IncrementalLayers(M.run_store(spark, "test_incremental"), with_gold=True)
    order = I.batch_order(raw)
    # Merge the first half, then resume in a fresh handle on the same store.
    for b in order[: len(order) // 2]:
        layers.merge(raw.filter(F.col("batch_id") == b), [b])
    resumed = I.IncrementalLayers(layers.store, with_gold=True)
    assert resumed.merged() == set(order[: len(order) // 2])
    I.apply_batches(resumed, raw)
    assert_same(resumed.silver(), M.build_silver(raw))
    assert_same(resumed.gold(), M.build_gold(M.build_silver(raw, "none")))
    # Re-merging an already merged batch changes nothing.
    resumed.merge(raw.filter(F.col("batch_id") == order[0]), [order[0]])
    assert_same(resumed.silver(), M.build_silver(raw))


def test_a_long_backlog_is_merged_whole_and_in_few_steps(spark):
    class Steps(list):
        def merged(self):
            return {"b0000"}

        def merge(self, rows, ids):
            self.append((ids, rows))

    raw = spark.range(500).selectExpr("format_string('b%04d', id) AS batch_id", "timestamp_seconds(id) AS ingested_at")
    steps = Steps()
    I.apply_batches(steps, raw)
    assert [b for ids, _ in steps for b in ids] == [f"b{i:04d}" for i in range(1, 500)]
    assert len(steps) <= 6
    ids, rows = steps[-1]
    assert {r.batch_id for r in rows.collect()} == set(ids)
