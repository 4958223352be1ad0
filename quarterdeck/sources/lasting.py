"""Tables that outlast the session, changed together or not at all.

A table is a set of Parquet folders. A log of snapshots says which folders make
up each table; a change writes new folders first and then one new snapshot, so
readers see all of it or none, and a stopped change leaves only unused folders.
The log lies beside the tables: any session that can read the folder can carry on.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SNAPSHOT = "snapshot long, name string, folder string"


class LastingTables:
    """Tables under the folder ``root``, for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest snapshot (0 before the first) and each table's folders in it."""
        try:
            log = self.spark.read.schema(SNAPSHOT).parquet(f"{self.root}/snapshots")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        number = log.groupBy().max("snapshot").first()[0] or 0
        folders: dict[str, list[str]] = {}
        for row in log.where(log.snapshot == number).orderBy("folder").collect():
            folders.setdefault(row["name"], []).append(row.folder)
        return number, folders

    def folders(self, name: str) -> list[str]:
        """The folders whose files hold table ``name`` now."""
        return self._current()[1].get(name, [])

    def read(self, name: str, empty: str | None = None) -> DataFrame:
        """Table ``name`` as it is now; without one, no rows of schema ``empty`` if that is given."""
        folders = self.folders(name)
        if folders:
            return self.at(*folders)
        if empty is None:
            raise KeyError(name)
        return self.spark.createDataFrame([], empty)

    def at(self, *folders: str) -> DataFrame:
        """The rows in folders of one table."""
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def staged(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a new folder of table ``name``, not yet part of it, and return the folder."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, append: Mapping[str, str] | None = None, replace: Mapping[str, str] | None = None) -> None:
        """Add staged folders to tables, or let them take the tables' place, in one step."""
        number, folders = self._current()
        for name, folder in (append or {}).items():
            folders.setdefault(name, []).append(folder)
        for name, folder in (replace or {}).items():
            folders[name] = [folder]
        rows = [(number + 1, name, folder) for name, held in folders.items() for folder in held]
        # One file, which appears whole when Spark moves it into place.
        self.spark.createDataFrame(rows, SNAPSHOT).coalesce(1).write.mode("append").parquet(f"{self.root}/snapshots")
