"""Jobs over landed JSON files: inventory, drift, document and columnar loads,
document-built silver and the assertions on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.functions.dates import compact_date
from quarterdeck.functions.metrics import nan_to_null
from quarterdeck.functions.records import field, field_sql, fold_names, typed_fields, unwrap
from quarterdeck.operators.dedup import keep_latest
from quarterdeck.operators.panel import gold_metrics
from quarterdeck.operators.quality import not_null_checks
from quarterdeck.plans.medallion import run_store
from quarterdeck.schemas import DATASET_FIELDS, NOT_NULL_TESTS, SILVER_MEASURES, SILVER_SPEC, struct_of
from quarterdeck.sources import landing
from quarterdeck.sources.raw import read_raw
from quarterdeck.sources.tables import TableStore

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]
DATASETS = ["financials", "institutions", "history", "failures", "summary"]
VARIANT_SILVER_COLUMNS = [c.name for c in SILVER_SPEC] + ["ingested_at", "source"]


def landing_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The landed files, one row per line."""
    return read_raw(spark, raw_dir, "landing_lines")


# --- inventory and drift -----------------------------------------------------

def landing_file_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per landed file: lines, blank and bad lines, records and the file it copies."""
    return landing.file_inventory(landing_lines(spark, raw_dir))


def schema_drift_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per dataset and field: the file it first appeared in and how often it is set or null."""
    return landing.field_drift(landing_lines(spark, raw_dir))


def scan_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Industry summary records from landed files of both styles, typed; bad lines skipped."""
    recs = landing.records(landing.parsed_lines(landing_lines(spark, raw_dir)), datasets=["summary"])
    return recs.select("file_path", "line_no", "item_no", *typed_fields("rec", DATASET_FIELDS["summary"]))


# --- document tables ---------------------------------------------------------

DOCUMENT_DDL = (
    "dataset STRING, source_file STRING, line_no INT, item_no INT, raw_data STRING, "
    "loaded_at TIMESTAMP DEFAULT current_timestamp()"
)


def ensure_bronze_tables(store: TableStore, datasets: Sequence[str] = DATASETS) -> list[str]:
    """Create the store's database and one raw document table per dataset if absent.

    ``loaded_at`` defaults to the time of the insert.
    """
    for ds in datasets:
        store.ensure_ddl(f"raw_{ds}", DOCUMENT_DDL)
    return [f"raw_{ds}" for ds in datasets]


def document_store(spark: SparkSession, name: str) -> TableStore:
    """A store with one raw document table per dataset, created if absent."""
    store = run_store(spark, name)
    ensure_bronze_tables(store)
    return store


def load_documents(store: TableStore, lines: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Append each dataset's JSON-array files to its document table; return rejected files.

    A file with any line that is not a JSON array appends nothing and is
    reported. All good files of a dataset go in one append, which is the same
    end state as loading them one at a time in landing order; a copy landed
    under a new name loads again. Landed files are never deleted.
    """
    rejected_all = []
    for ds in datasets:
        mine = lines.filter(F.element_at(F.split("file_path", "/"), -2) == ds)
        docs, rejected = landing.documents(mine, style="arrays")
        store.append(docs.select(*DOCUMENT_COLUMNS), f"raw_{ds}")
        rejected_all.append(rejected.withColumn("dataset", F.lit(ds)))
    out = rejected_all[0]
    for r in rejected_all[1:]:
        out = out.unionByName(r)
    return out


def bronze_load_variant(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load landed JSON-array files of all five datasets as one document row per element."""
    store = document_store(spark, "bronze_load_variant")
    rejected = load_documents(store, landing_lines(spark, raw_dir))
    store.write(rejected, "load_rejections")
    out = store.read(f"raw_{DATASETS[0]}")
    for ds in DATASETS[1:]:
        out = out.unionByName(store.read(f"raw_{ds}"))
    return out.select(*DOCUMENT_COLUMNS)


def _present(v: Column, name: str) -> Column:
    hits = []
    for key in dict.fromkeys([name.upper(), name.lower()]):
        sub = F.try_variant_get(v, f"$['{key}']", "variant")
        hits.append(sub.isNotNull() & ~F.is_variant_null(sub))
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return F.coalesce(out, F.lit(False))


def silver_from_documents(docs: DataFrame) -> DataFrame:
    """Silver built from financial documents: keys required, fields by name, latest wins.

    Records without CERT or REPDTE (missing or JSON null) are dropped; an
    unparseable REPDTE stays as a NULL report date. Fields are looked up
    upper case first, numbers sent as strings read as numbers. One row per
    (cert, report_date): latest load time, ties to the greatest source file,
    then the greatest measures.
    """
    v = unwrap(F.try_parse_json("raw_data"))
    raw_types = {"REPDTE": "string", "CERT": "bigint"}
    cols = []
    for spec in SILVER_SPEC:
        src = field(v, spec.raw, raw_types.get(spec.raw, spec.dtype))
        if spec.dtype == "date":
            col = compact_date(src)
        elif spec.dtype == "int":
            col = src.try_cast("int")
        elif spec.dtype == "double":
            col = nan_to_null(src)
        else:
            col = src
        cols.append(col.alias(spec.name))
    typed = docs.filter(_present(v, "CERT") & _present(v, "REPDTE")).select(
        *cols, F.col("loaded_at").alias("ingested_at"), F.col("source_file").alias("source")
    )
    return keep_latest(typed, ["cert", "report_date"], ["ingested_at"], ["source", *SILVER_MEASURES])


def silver_view_sql(documents: str, tie_break: Sequence[str] = ("source_file",)) -> str:
    """``silver_from_documents`` as a query over the document table ``documents``, for a lasting view.

    Documents loaded at the same time compete by ``tie_break``, then by their measures.
    """
    raw_types = {"REPDTE": "string", "CERT": "bigint"}
    columns = {spec.name: field_sql("v", spec.raw, raw_types.get(spec.raw, spec.dtype)) for spec in SILVER_SPEC}
    date = columns["report_date"]
    columns["report_date"] = f"CASE WHEN {date} RLIKE '^[0-9]{{8}}$' AND length({date}) = 8 THEN try_to_date({date}, 'yyyyMMdd') END"
    columns["cert"] = f"try_cast({columns['cert']} AS int)"
    value = "nullif(to_json(try_variant_get(v, '$.{}', 'variant')), 'null')"
    held = " AND ".join(f"coalesce({value.format(name)}, {value.format(name.lower())}) IS NOT NULL" for name in ("CERT", "REPDTE"))
    typed = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("loaded_at", *tie_break, *SILVER_MEASURES))
    return f"""
WITH parsed AS (SELECT try_parse_json(raw_data) AS j, source_file, loaded_at FROM {documents}),
records AS (SELECT CASE WHEN try_variant_get(j, '$.data', 'map<string,variant>') IS NOT NULL
  THEN try_variant_get(j, '$.data', 'variant') ELSE j END AS v, source_file, loaded_at FROM parsed),
typed AS (SELECT {typed}, source_file, loaded_at FROM records WHERE {held}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cert, report_date ORDER BY {order}) AS place FROM typed)
SELECT {", ".join(columns)}, loaded_at AS ingested_at, source_file AS source FROM ranked WHERE place = 1"""


def _financial_documents(spark: SparkSession, raw_dir: str, name: str) -> TableStore:
    store = document_store(spark, name)
    load_documents(store, landing_lines(spark, raw_dir), ["financials"])
    return store


def silver_from_variant(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver from landed financial documents, published as a view over the document table."""
    store = _financial_documents(spark, raw_dir, "silver_from_variant")
    view = store.publish_view(silver_from_documents(store.read("raw_financials")), "silver_financials")
    return spark.table(view).select(*VARIANT_SILVER_COLUMNS)


def materialize_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Document-built silver as a catalog view: each read, in any session, deduplicates the current document table."""
    store = _financial_documents(spark, raw_dir, "materialize_view")
    query = silver_view_sql(store.qualified("raw_financials"))
    return store.create_view("silver_financials", query, "Latest landed financials per bank and report date").select(*VARIANT_SILVER_COLUMNS)


def not_null_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five not-null assertions on document-built silver and its gold."""
    store = _financial_documents(spark, raw_dir, "not_null_tests")
    silver = silver_from_documents(store.read("raw_financials"))
    gold = gold_metrics(silver)
    return not_null_checks({"silver": silver, "gold": gold}, NOT_NULL_TESTS)


# --- columnar loads with widening schemas -------------------------------------

def _load_type(dataset: str, name: str) -> str:
    declared = dict(DATASET_FIELDS.get(dataset, []))
    t = declared.get(name)
    if t is None:
        return "string"
    return "bigint" if t == "int" else t


def discovered_fields(recs: DataFrame, dataset: str) -> list[str]:
    """Upper-case field names seen in ``recs``: declared ones first, then new ones by first sighting."""
    keys = recs.select(
        "landed_at", "file_path",
        F.explode(F.map_keys(F.try_variant_get("rec", "$", "map<string,variant>"))).alias("k"),
    )
    seen = keys.groupBy(F.upper("k").alias("k")).agg(F.min(F.struct("landed_at", "file_path")).alias("f"))
    rows = seen.orderBy("f", "k").collect()
    names = [r.k for r in rows]
    declared = [n for n, _ in DATASET_FIELDS.get(dataset, [])]
    return [n for n in declared if n in names] + [n for n in names if n not in declared]


def columnar_records(recs: DataFrame, dataset: str, fields: Sequence[str]) -> DataFrame:
    """Typed columns for ``fields``, named in any case, plus ``_source_file`` and ``line_no``."""
    recs = recs.withColumn("rec", fold_names("rec"))
    typed = [field("rec", n, _load_type(dataset, n)).alias(n) for n in fields]
    return recs.select(*typed, F.col("file_name").alias("_source_file"), "line_no")


def load_ndjson_files(store: TableStore, lines: DataFrame, datasets: Sequence[str]) -> dict[str, int]:
    """Append not-yet-loaded ndjson files to ``bronze_<dataset>`` tables; rows added per dataset.

    A file is identified by its name; one already in the table is skipped, so
    a rerun adds nothing, and the file list lives in the same rows as the
    data, so a stopped load never leaves the two out of step. A file with a
    bad line loads nothing. New fields become new columns, NULL in older rows.
    """
    added = {}
    parsed = landing.parsed_lines(lines).filter(F.col("style") == "ndjson")
    for ds in datasets:
        table = f"bronze_{ds}"
        declared = [(n, _load_type(ds, n)) for n, _ in DATASET_FIELDS[ds]]
        audit = [("_source_file", "string"), ("line_no", "int"), ("_loaded_at", "timestamp")]
        store.ensure(table, struct_of(declared + audit))
        done = store.read(table).select(F.col("_source_file").alias("file_name")).distinct()
        mine = parsed.filter(F.col("dataset") == ds).join(done, "file_name", "left_anti")
        recs = landing.records(mine, whole_files_only=True)
        fields = discovered_fields(recs, ds)
        rows = columnar_records(recs, ds, fields).withColumn("_loaded_at", F.current_timestamp())
        added[ds] = store.append(rows, table, schema_mode="merge")
    return added


LOAD_FILE_DATASETS = ["institutions", "history", "failures", "summary"]
INSTITUTION_LOAD_COLUMNS = [
    "CERT", "NAME", "CITY", "STNAME", "ASSET", "DEP", "NETINC", "REPDTE", "ACTIVE", "ZIP",
]


def bronze_load_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load landed ndjson files of four datasets into widening bronze tables; show institutions.

    Running the load again over the same files adds nothing (see
    ``load_ndjson_files``).
    """
    store = run_store(spark, "bronze_load_files")
    load_ndjson_files(store, landing_lines(spark, raw_dir), LOAD_FILE_DATASETS)
    return institutions_view(store)


def institutions_view(store: TableStore) -> DataFrame:
    """The loaded institutions table in its published column order."""
    table = store.read("bronze_institutions")
    cols = [
        (F.col(c) if c in table.columns else F.lit(None).cast("string")).alias(c)
        for c in INSTITUTION_LOAD_COLUMNS
    ]
    return table.select(*cols, "_source_file", "line_no")


def write_merge_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace a bronze table's rows with a newer file's records, keeping old and new columns."""
    store = run_store(spark, "write_merge_schema")
    parsed = landing.parsed_lines(landing_lines(spark, raw_dir)).filter(
        (F.col("style") == "ndjson") & (F.col("dataset") == "institutions")
    )
    files = parsed.groupBy("file_path").agg(F.max("landed_at").alias("t")).orderBy("t", "file_path").collect()
    if not files:
        raise RuntimeError("no landed ndjson institutions file")
    for path in (files[0].file_path, files[-1].file_path):
        recs = landing.records(parsed.filter(F.col("file_path") == path))
        fields = discovered_fields(recs, "institutions")
        rows = columnar_records(recs, "institutions", fields).drop("_source_file")
        store.write(rows, "institutions", schema_mode="merge")
    table = store.read("institutions")
    cols = [
        (F.col(c) if c in table.columns else F.lit(None).cast("string")).alias(c)
        for c in INSTITUTION_LOAD_COLUMNS
    ]
    extra = [c for c in table.columns if c not in INSTITUTION_LOAD_COLUMNS and c != "line_no"]
    return table.select(*cols, *extra, "line_no")
