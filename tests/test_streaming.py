"""Exactly-once file streams on made-up landed files."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from quarterdeck.plans.incremental import _raw_schema
from quarterdeck.plans.medallion import run_store
from quarterdeck.session import new_run_dir
from quarterdeck.streaming import files, filings, pages, sinks


def _land(root: Path, rel: str, lines):
    p = root / rel
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_text("".join(line + "\n" for line in lines))


def test_ndjson_stream_loads_each_file_once(spark):
    run = new_run_dir(spark, "test_stream")
    root = Path(run) / "landing" / "ndjson"
    # Made-up landed records for the test, one truncated line among them.
    _land(root, "failures/failures_20240101T000000Z.json",
          [json.dumps({"data": {"CERT": 1}}), "", json.dumps({"CERT": 2, "NAME": None})])
    _land(root, "history/history_20240101T000000Z.json", [json.dumps({"cert": 3}), '{"cert": 4'])

    def run_once():
        files.load_ndjson_incremental(spark, str(root), f"{run}/out", f"{run}/ck").awaitTermination()
        recs = spark.read.parquet(f"{run}/out/records")
        bad = spark.read.parquet(f"{run}/out/quarantine")
        return recs, bad

    recs, bad = run_once()
    assert sorted((r.dataset, r.line_no, r.record) for r in recs.collect()) == [
        ("failures", 1, '{"CERT":1}'), ("failures", 3, '{"CERT":2,"NAME":null}'), ("history", 1, '{"cert":3}'),
    ]
    assert [(r.dataset, r.line_no) for r in bad.collect()] == [("history", 2)]
    assert recs.filter(~F.col("file_path").startswith("landing/ndjson/")).count() == 0
    recs, _ = run_once()
    assert recs.count() == 3
    # The same content landed under a new name loads again.
    _land(root, "failures/failures_20240102T000000Z.json", [json.dumps({"data": {"CERT": 1}})])
    recs, _ = run_once()
    assert recs.count() == 4


def test_bank_counts_keep_their_state_on_disk(spark):
    run = new_run_dir(spark, "test_counts")
    # Made-up filings for the test.
    raw = spark.createDataFrame([("20230331", 1), ("20230331", 1), ("20230331", 2)], "REPDTE string, CERT long")
    raw = spark.createDataFrame([], _raw_schema()).unionByName(raw, allowMissingColumns=True)
    raw.write.parquet(f"{run}/in")
    store = run_store(spark, "test_counts")
    started = filings.bank_counts(spark.readStream.schema(raw.schema).parquet(f"{run}/in"), store, f"{run}/ck")
    for query in started:
        query.awaitTermination()
        assert all("rocksdbGetCount" in s["customMetrics"] for s in query.recentProgress[0]["stateOperators"])
    assert [(r.rows, r.banks) for r in filings.current_bank_counts(store).collect()] == [(3, 2)]
    assert spark.conf.get(filings.STATE_STORE, None) in (None, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")


def test_responses_are_read_twice_at_most(spark):
    run = new_run_dir(spark, "test_pages")
    # Made-up responses for the test: the second attempt at a page replaces the first.
    rows = [(i, "r", "history", 0, 2, 200, i, json.dumps({"data": [{"data": {"ID": i}}]})) for i in (1, 2)]
    columns = "request_id long, run_id string, endpoint string, page_offset long, page_limit int, status int, attempt int, body string"
    responses = spark.createDataFrame(rows, columns).withColumn("fetched_at", F.timestamp_seconds("request_id"))
    responses.write.parquet(f"{run}/in")
    store = run_store(spark, "test_pages")
    query = pages.ingest_pages(spark.readStream.schema(responses.schema).parquet(f"{run}/in"), store, f"{run}/ck")
    query.awaitTermination()
    assert [r.record for r in pages.current_page_records(store).collect()] == ['{"ID":2}']
    assert sum(p["numInputRows"] for p in query.recentProgress) <= 2 * len(rows)


def test_landed_files_are_read_three_times_at_most(spark):
    run = new_run_dir(spark, "test_documents")
    root = Path(run) / "landing" / "arrays"
    # Made-up landed files for the test, one with a truncated line.
    _land(root, "history/history_20240101T000000Z.json", ['[{"ID": 1}, {"ID": 2}]', " ", "[]", "[null]"])
    _land(root, "history/history_20240102T000000Z.json", ['[{"ID": 3}]', '[{"ID": 4'])
    store = run_store(spark, "test_documents")
    query = files.load_documents_stream(spark, str(root), store, f"{run}/ck")
    query.awaitTermination()
    got = sorted((r.source_file, r.line_no, r.item_no, r.raw_data) for r in files.loaded_documents(store).collect())
    name = "history_20240101T000000Z.json"
    assert got == [(name, 1, 0, '{"ID":1}'), (name, 1, 1, '{"ID":2}'), (name, 4, 0, "null")]
    rejected = sinks.read_epochs(store, "rejected_files").collect()
    assert [(r.file_path, r.bad_lines) for r in rejected] == [("landing/arrays/history/history_20240102T000000Z.json", 1)]
    assert sum(p["numInputRows"] for p in query.recentProgress) <= 3 * 6


def test_a_micro_batch_is_written_by_the_tasks_that_hold_it(spark):
    store = run_store(spark, "test_epochs")
    rows = spark.range(0, 40, 1, 4)
    sinks.ensure_epoch_table(store, "t", rows.schema)
    for _ in range(2):  # a repeated attempt replaces the first
        sinks.write_epoch(store, rows, "t", 7)
    assert sinks.read_epochs(store, "t").count() == 40
    assert len(store.read("t").inputFiles()) == 4
