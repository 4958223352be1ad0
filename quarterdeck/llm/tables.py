"""Results that several later steps read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.session import storage_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, which outlive a lost executor.
    """
    context = df.sparkSession.sparkContext
    root = storage_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def set_aside(df: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns that begin with an underscore, so an operator's own helper columns can't clash with them.

    Those in ``needed`` keep their names. Also returns what ``withColumnsRenamed`` needs to undo it.
    """
    names = {c: f"kept {c}" for c in df.columns if c.startswith("_") and c not in needed}
    return df.withColumnsRenamed(names), {new: old for old, new in names.items()}


def remainder(doc_id: str | Column, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``: the fold of a document."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")) % parts
