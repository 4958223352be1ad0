"""Stored layers: Parquet tables in the session catalog, written as versions.

Each write lands in a new version folder and then the catalog entry is
pointed at it. A failed write leaves the previous version readable, readers
of the old version are never disturbed, and a table is never overwritten by
a plan that reads it. Old versions stay on disk for the storage's own
retention rules to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Tables of one database whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string(self.root + '/_db')}"
        )

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a stored table by name, optionally in a given column order."""
        df = self.spark.table(self.qualified(name))
        return df.select(*columns) if columns else df

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        schema_mode: str = "replace",
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> int:
        """Replace table ``name`` with ``df``; return the number of rows written.

        ``schema_mode="replace"`` gives the table ``df``'s columns;
        ``"merge"`` keeps the union of old and new columns, old ones first,
        NULL where a side lacks a column, and fails on a type conflict.
        Partitioned writes ask AQE to rebalance by the partition columns, so
        each partition's files stay few and evenly sized. The row count comes
        from the stored files' footers.
        """
        if schema_mode == "merge" and self.exists(name):
            df = merge_schema(self.read(name).schema, df)
        elif schema_mode not in ("replace", "merge"):
            raise ValueError(f"unknown schema_mode {schema_mode!r}")
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        writer = df.write.format("parquet").mode("overwrite").option("path", path)
        if partition_by:
            # Stored with the table, so later partition overwrites (see
            # overwrite_partitions) replace only the partitions they write.
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        staged = f"{name}__staged_{uuid.uuid4().hex[:8]}"
        writer.saveAsTable(self.qualified(staged))
        # Swap the catalog entry only after the new version is fully written.
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.qualified(name))}")
        self.spark.sql(
            f"ALTER TABLE {_quote(self.qualified(staged))} RENAME TO {_quote(self.qualified(name))}"
        )
        props = dict(properties or {})
        if comment is not None:
            props["comment"] = comment
        if props:
            kv = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in props.items())
            self.spark.sql(f"ALTER TABLE {_quote(self.qualified(name))} SET TBLPROPERTIES ({kv})")
        return self.read(name).count()

    def ensure(self, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table ``name`` with ``schema`` unless it exists."""
        if self.exists(name):
            return
        empty = self.spark.createDataFrame([], schema)
        self.write(empty, name, partition_by)

    def ensure_ddl(self, name: str, columns: str) -> None:
        """Create table ``name`` from a SQL column list (defaults allowed) unless it exists.

        For example ``"raw_data STRING, loaded_at TIMESTAMP DEFAULT current_timestamp()"``:
        rows inserted without ``loaded_at`` get the insert time.
        """
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(self.qualified(name))} ({columns}) "
            f"USING parquet LOCATION {_sql_string(path)}"
        )

    def append(self, df: DataFrame, name: str, schema_mode: str = "strict", count: bool = True) -> int | None:
        """Append ``df`` to table ``name``; return the rows appended.

        Columns are matched by name; table columns missing from ``df`` are
        NULL. With ``schema_mode="merge"`` new columns are first added to the
        table (existing rows read them as NULL); a type conflict raises.
        """
        current = self.read(name).schema
        have = {f.name: f.dataType for f in current.fields}
        new = [f for f in df.schema.fields if f.name not in have]
        for f in df.schema.fields:
            if f.name in have and have[f.name] != f.dataType:
                raise TypeError(
                    f"column {f.name!r} is {have[f.name].simpleString()} in {name} "
                    f"but {f.dataType.simpleString()} in the new rows"
                )
        if new:
            if schema_mode != "merge":
                raise TypeError(f"new columns {[f.name for f in new]} for {name}")
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {_quote(self.qualified(name))} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(self.qualified(name))
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in self.read(name).schema.fields
            ]
        )
        if not count:
            aligned.write.mode("append").saveAsTable(self.qualified(name))
            self.spark.catalog.refreshTable(self.qualified(name))
            return None
        staged = self._stage(aligned, name)
        staged.write.mode("append").saveAsTable(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return staged.count()

    def overwrite_partitions(self, df: DataFrame, name: str, count: bool = True, rebalance: bool = True) -> int | None:
        """Replace only the partitions of ``name`` that ``df`` has rows for.

        Dynamic partition overwrite writes the new files aside and swaps each
        partition when the job commits, so ``df`` may be computed from the very
        partitions it replaces. To ``count`` its rows, ``df`` is first staged
        under the table's folder. Without ``rebalance`` each task writes its own
        rows where they are, which suits rows of a single partition.
        """
        if self.properties_of_storage(name).get("partitionOverwriteMode") != "dynamic":
            raise ValueError(f"{name} was not created for partition overwrites")
        cols = self.read(name).columns
        rows = staged = df.select(*cols)
        if count:
            rows = staged = self._stage(rows, name)
        if rebalance:
            # Few files per partition value, and several writers for a large one.
            rows = rows.hint("rebalance", *cols[-self._partition_count(name):])
        rows.write.mode("overwrite").insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return staged.count() if count else None

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the table's folder and return it read back.

        Later steps (the swap into the table, the row count) read these files
        instead of recomputing ``df``; Parquet counts come from file footers.
        """
        path = f"{self.root}/{name}/_staged-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _partition_count(self, name: str) -> int:
        cols = self.spark.catalog.listColumns(self.qualified(name))
        return sum(1 for c in cols if c.isPartition)

    def properties_of_storage(self, name: str) -> dict[str, str]:
        """Storage options recorded with the table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.qualified(name))}").collect()
        for r in rows:
            if r.col_name == "Storage Properties":
                body = r.data_type.strip("[]")
                return dict(kv.split("=", 1) for kv in body.split(", ") if "=" in kv)
        return {}

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.qualified(name))}").collect()
        return {r.key: r.value for r in rows}

    def comment(self, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.qualified(name))}").collect()
        for r in rows:
            if r.col_name == "Comment":
                return r.data_type
        return self.properties(name).get("comment")

    def publish_view(self, df: DataFrame, name: str) -> str:
        """Publish ``df`` as a session view so every read recomputes it from its inputs."""
        view = f"{self.database}__{name}"
        df.createOrReplaceTempView(view)
        return view

    def create_view(self, name: str, query: str, comment: str) -> DataFrame:
        """Publish a SQL query over the store's tables as a catalog view, which later sessions can read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(self.qualified(name))} COMMENT {_sql_string(comment)} AS {query}")
        return self.read(name)


def merge_schema(old: T.StructType, df: DataFrame) -> DataFrame:
    """``df`` widened to the union of ``old``'s columns and its own.

    Old columns come first in their order, then new ones. A column present
    on both sides with different types raises ``TypeError``.
    """
    new_types = {f.name: f.dataType for f in df.schema.fields}
    for f in old.fields:
        if f.name in new_types and new_types[f.name] != f.dataType:
            raise TypeError(
                f"column {f.name!r} is {f.dataType.simpleString()} in the table "
                f"but {new_types[f.name].simpleString()} in the new rows"
            )
    empty = df.sparkSession.createDataFrame([], old)
    return empty.unionByName(df, allowMissingColumns=True)


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: ``position`` from 1, ``column_name`` and ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
