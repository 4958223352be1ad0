import datetime as dt

from quarterdeck.functions import compact_date, fiscal_quarter, safe_divide
from quarterdeck.functions.records import field, parse_json_value, unwrap
from quarterdeck.functions.sql import register_sql_functions


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame(
        [("20230930", 10.0, 4.0), ("20230231", 1.0, 0.0), (" 20230331", -3.0, None), (None, None, 2.0)],
        "s string, n double, d double",
    )
    df.createOrReplaceTempView("fn_input")
    via_sql = spark.sql(
        "SELECT compact_date(s) AS rd, fiscal_quarter(compact_date(s)) AS fq, safe_divide(n, d) AS q FROM fn_input"
    ).collect()
    via_cols = df.select(
        compact_date("s").alias("rd"), fiscal_quarter(compact_date("s")).alias("fq"),
        safe_divide("n", "d").alias("q"),
    ).collect()
    assert via_sql == via_cols
    assert [tuple(r) for r in via_cols] == [
        (dt.date(2023, 9, 30), "2023-Q3", 2.5), (None, None, None), (None, None, None), (None, None, None)
    ]


def test_json_fields_case_envelope_and_numeric_text(spark):
    # Made-up records for the test.
    df = spark.createDataFrame(
        [('{"data": {"CERT": "12", "ASSET": 12.7, "REPDTE": 20230331}}',),
         ('{"cert": 7, "asset": "-3.9", "repdte": "x"}',),
         ('{"CERT": null, "cert": 5, "ASSET": "abc"}',),
         ('{"CERT": 1} trailing',)],
        "s string",
    )
    v = unwrap(parse_json_value("s", kind="object"))
    rows = df.select(field(v, "CERT", "bigint"), field(v, "ASSET", "bigint"), field(v, "REPDTE", "string")).collect()
    assert [tuple(r) for r in rows] == [(12, 12, "20230331"), (7, -3, "x"), (5, None, None), (None, None, None)]


def test_stamps(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from quarterdeck.operators.conform import stamp_batch, stamp_file

    df = spark.createDataFrame([(1,)], "k int")
    at = F.lit(dt.datetime(2024, 5, 6, 7, 8, 9)).cast("timestamp")
    row = stamp_batch(df, "api/financials", at, prefix="_").first()
    assert (row._source, row._batch_id) == ("api/financials", "20240506_070809")
    path = tmp_path / "x.json"
    path.write_text('{"k": 1}\n')
    read = stamp_file(spark.read.json(str(path))).first()
    assert read._source_file == "x.json" and read._loaded_at is not None
