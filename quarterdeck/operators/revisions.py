"""How industry averages moved as filings arrived late or were restated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.metrics import annualized_margin, npl_ratio
from quarterdeck.operators.conform import conform
from quarterdeck.operators.dedup import keep_latest
from quarterdeck.schemas import SILVER_KEYS, SILVER_MEASURES

AVERAGES = (("nim", "avg_nim"), ("npl_ratio", "avg_npl_ratio"), ("roa", "avg_roa"))


def average_revisions(filings: DataFrame, averages: Sequence[tuple[str, str]] = AVERAGES) -> DataFrame:
    """Per report date and ingest time: reporting banks and mean metrics as known then.

    Nothing is recomputed per ingest time. Each version of a filing adds its
    share to its date's sums and takes back the share of the version before it,
    and running totals of these changes give every state. Shares are decimals,
    so what is taken back leaves no rounding error behind. Only versions with a
    margin have a share; a date without any has 0 banks and NULL means.
    """
    typed = conform(filings).filter(F.col("report_date").isNotNull())
    versions = keep_latest(typed, [*SILVER_KEYS, "ingested_at"], [], [*SILVER_MEASURES, "source", "batch_id"])
    nim = annualized_margin("interest_income", "interest_expense", "total_assets", "report_date")
    versions = versions.withColumns({"nim": nim, "npl_ratio": npl_ratio("nonperforming_assets")})

    counted = F.col("nim").isNotNull()
    parts = {"bank_count": F.when(counted & F.col("cert").isNotNull(), 1)}
    for metric, name in averages:
        parts[f"{name}_n"] = F.when(counted & F.col(metric).isNotNull(), 1)
        parts[f"{name}_sum"] = F.when(counted, F.col(metric).try_cast("decimal(28,14)"))
    before = Window.partitionBy(*SILVER_KEYS).orderBy("ingested_at")
    share = F.struct(*[F.coalesce(part, F.lit(0)).alias(name) for name, part in parts.items()])
    changes = versions.select(*SILVER_KEYS, "ingested_at", share.alias("new")).withColumn("old", F.lag("new").over(before))
    changes = changes.groupBy("report_date", F.col("ingested_at").alias("as_of")).agg(
        *[F.sum(F.col(f"new.{p}") - F.coalesce(F.col(f"old.{p}"), F.lit(0))).alias(p) for p in parts]
    )
    so_far = Window.partitionBy("report_date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select("report_date", "as_of", *[F.sum(p).over(so_far).alias(p) for p in parts])
    means = [F.try_divide(F.col(f"{n}_sum").cast("double"), F.col(f"{n}_n").cast("double")).alias(n) for _, n in averages]
    return known.select("report_date", "as_of", F.col("bank_count").cast("bigint"), *means)
