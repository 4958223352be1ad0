import pytest
from pyspark.sql import functions as F

from quarterdeck.plans import ingest
from quarterdeck.session import new_run_dir
from quarterdeck.sources import landing, landing_writer


def _multiset(df):
    return sorted((r.dataset, r.record) for r in df.select("dataset", F.to_json(F.parse_json("record")).alias("record")).collect())


def test_ndjson_and_array_landings_round_trip(spark, sf0001):
    want = _multiset(ingest.latest_records(spark, sf0001))
    assert want
    assert _multiset(ingest.land_ndjson(spark, sf0001)) == want
    arrays = ingest.land_json_array(spark, sf0001)
    assert _multiset(arrays) == want
    assert arrays.filter(~F.col("file_name").endswith(".json.gz")).count() == 0


def test_landing_never_overwrites(spark):
    # Made-up records for the test.
    recs = spark.createDataFrame(
        [("failures", '{"CERT":1,"NAME":null}'), ("failures", '{"CERT":2,"NAME":"x"}')], "dataset string, record string"
    )
    root = f"{new_run_dir(spark, 'test_land')}/landing"
    landing_writer.land_records(recs, root, "ndjson", stamp="20240101T000000Z")
    back = landing_writer.read_ndjson_landing(spark, root).collect()
    assert sorted(r.record for r in back) == ['{"CERT":1,"NAME":null}', '{"CERT":2,"NAME":"x"}']
    with pytest.raises(FileExistsError):
        landing_writer.land_records(recs, root, "ndjson", stamp="20240101T000000Z")


def test_lines_are_numbered_over_splits(spark, tmp_path):
    # Made-up text for the test: files of several splits each, with blank lines and a carriage return.
    files = {"a.txt": ["x" * (i % 50) for i in range(3000)] + ["", "é\r"], "b.txt": ["only"], "c.txt": [str(i) for i in range(4000)]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n" * (name == "c.txt"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = landing.numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.file_path.rsplit("/", 1)[-1], r.line_no): r.line for r in got} == {
        (name, k + 1): line for name, lines in files.items() for k, line in enumerate(lines)
    }
