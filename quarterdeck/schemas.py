"""Dataset schemas, column specs, size bands and quality rules.

Everything the bank-filing workload knows about its data lives here as plain
values, so the operators stay generic: they take column names, specs and
rules as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw source fields per dataset, upper case, with the types the typed scans
# declare. Field lookup also accepts the lower-case spelling of each name.
FINANCIALS_FIELDS: list[tuple[str, str]] = [
    ("REPDTE", "string"),
    ("CERT", "bigint"),
    ("INTINC", "double"),
    ("EINTEXP", "double"),
    ("NIEXP", "double"),
    ("NETINC", "double"),
    ("ASSET", "bigint"),
    ("DEP", "bigint"),
    ("LNLSNET", "bigint"),
    ("NPERFV", "double"),
    ("RBC1RWAJ", "double"),
    ("ROA", "double"),
    ("ROE", "double"),
]

INSTITUTIONS_FIELDS: list[tuple[str, str]] = [
    ("CERT", "bigint"),
    ("NAME", "string"),
    ("CITY", "string"),
    ("STNAME", "string"),
    ("ASSET", "bigint"),
    ("DEP", "bigint"),
    ("NETINC", "double"),
    ("REPDTE", "string"),
    ("ACTIVE", "int"),
]

HISTORY_FIELDS: list[tuple[str, str]] = [
    ("CERT", "bigint"),
    ("INSTNAME", "string"),
    ("CLASS", "string"),
    ("PCITY", "string"),
    ("PSTALP", "string"),
    ("PROCDATE", "string"),
    ("ACTION", "string"),
]

FAILURES_FIELDS: list[tuple[str, str]] = [
    ("CERT", "bigint"),
    ("NAME", "string"),
    ("FAILDATE", "string"),
    ("SAVR", "string"),
    ("RESTYPE", "string"),
    ("COST", "double"),
    ("QBFDEP", "bigint"),
    ("ASSET", "bigint"),
]

SUMMARY_FIELDS: list[tuple[str, str]] = [
    ("REPDTE", "string"),
    ("ASSET", "bigint"),
    ("DEP", "bigint"),
    ("INTINC", "double"),
    ("NONII", "double"),
    ("NETINC", "double"),
    ("LNLSNET", "bigint"),
]

DATASET_FIELDS: dict[str, list[tuple[str, str]]] = {
    "financials": FINANCIALS_FIELDS,
    "institutions": INSTITUTIONS_FIELDS,
    "history": HISTORY_FIELDS,
    "failures": FAILURES_FIELDS,
    "summary": SUMMARY_FIELDS,
}

# Audit columns that bronze ingest adds to the raw financial fields.
BRONZE_AUDIT = [("ingested_at", "timestamp"), ("source", "string"), ("batch_id", "string")]


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def spark_type(ddl: str) -> T.DataType:
    """The Spark type of a simple DDL type name used in the specs."""
    return _SIMPLE_TYPES[ddl]


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, ddl type) pairs."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


@dataclass(frozen=True)
class ColumnSpec:
    """One silver column: the raw field it comes from, its name and type."""

    raw: str
    name: str
    dtype: str


# Raw financial field -> silver column, in silver column order. REPDTE is the
# compact yyyyMMdd report date; amounts are in thousands of dollars.
SILVER_SPEC: list[ColumnSpec] = [
    ColumnSpec("REPDTE", "report_date", "date"),
    ColumnSpec("CERT", "cert", "int"),
    ColumnSpec("ASSET", "total_assets", "bigint"),
    ColumnSpec("DEP", "total_deposits", "bigint"),
    ColumnSpec("LNLSNET", "net_loans", "bigint"),
    ColumnSpec("INTINC", "interest_income", "double"),
    ColumnSpec("EINTEXP", "interest_expense", "double"),
    ColumnSpec("NETINC", "net_income", "double"),
    ColumnSpec("NPERFV", "nonperforming_assets", "double"),
    ColumnSpec("RBC1RWAJ", "tier1_capital_ratio", "double"),
    ColumnSpec("ROA", "roa", "double"),
    ColumnSpec("ROE", "roe", "double"),
]

SILVER_KEYS = ["cert", "report_date"]
SILVER_MEASURES = [c.name for c in SILVER_SPEC[2:]]
SILVER_AUDIT = ["ingested_at", "source", "batch_id"]
SILVER_COLUMNS = [c.name for c in SILVER_SPEC] + SILVER_AUDIT

# Columns gold appends to silver, in order.
GOLD_ADDED = [
    "net_interest_income",
    "nim",
    "npl_ratio",
    "peer_group",
    "peer_group_sort",
    "assets_qoq_chg",
    "nim_qoq_chg",
    "npl_ratio_qoq_chg",
    "roa_qoq_chg",
]
GOLD_COLUMNS = SILVER_COLUMNS + GOLD_ADDED

# Asset-size peer groups on total_assets (thousands of dollars): upper bounds,
# exclusive, first match wins; anything else, NULL included, is the last band.
PEER_GROUP_BOUNDS = [100_000, 1_000_000, 10_000_000, 100_000_000]
PEER_GROUP_LABELS = [
    "Community (<$100M)",
    "Mid-Size ($100M-$1B)",
    "Regional ($1B-$10B)",
    "Large ($10B-$100B)",
    "Mega (>$100B)",
]

# Row-level quality flags on silver: flag column -> (kind, column). "missing"
# is an IS NULL test, "negative" a `< 0` test that stays NULL on NULL input.
QUALITY_FLAGS = {
    "dq_missing_assets": ("missing", "total_assets"),
    "dq_negative_assets": ("negative", "total_assets"),
    "dq_missing_capital_ratio": ("missing", "tier1_capital_ratio"),
    "dq_missing_report_date": ("missing", "report_date"),
}

# Tracked expectations on silver: rule name -> SQL predicate. They are
# measured and recorded, never enforced; a NULL predicate counts as failed.
SILVER_EXPECTATIONS = {
    "non_null_assets": "total_assets IS NOT NULL",
    "positive_assets": "total_assets > 0",
    "non_null_report_date": "report_date IS NOT NULL",
    "non_null_capital_ratio": "tier1_capital_ratio IS NOT NULL",
}

# Not-null assertions on the published silver and gold models.
NOT_NULL_TESTS = [
    ("silver", "cert"),
    ("silver", "report_date"),
    ("silver", "total_assets"),
    ("gold", "cert"),
    ("gold", "report_date"),
]

# Reasons a raw financial row is routed to quarantine, in report order.
QUARANTINE_REASONS = [
    "missing_cert",
    "missing_report_date",
    "bad_report_date",
    "missing_assets",
    "negative_assets",
    "nan_income",
]
