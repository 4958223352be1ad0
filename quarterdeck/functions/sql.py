"""The reusable expressions as SQL functions, for SQL-text users of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL bodies of the session functions; each mirrors the Column function of
# the same name in quarterdeck.functions.
SQL_FUNCTIONS = {
    "fiscal_quarter": (
        "d DATE", "STRING",
        "concat(lpad(CAST(year(d) AS STRING), 4, '0'), '-Q', CAST(quarter(d) AS STRING))",
    ),
    "safe_divide": ("numerator DOUBLE, denominator DOUBLE", "DOUBLE", "try_divide(numerator, denominator)"),
    "compact_date": (
        "s STRING", "DATE",
        "CASE WHEN s RLIKE '^[0-9]{8}$' AND length(s) = 8 THEN try_to_date(s, 'yyyyMMdd') END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the session's temporary SQL functions; return their names."""
    for name, (args, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
