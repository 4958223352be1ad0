"""Mix sources to target weights along a time-varying curriculum.

Every source gets a share of the token budget by its weight, limited to a
number of repeats of its own tokens. Within a source the documents form one
token stream, read again from the start when it is used up. A source's weight
changes linearly over training time; the integral of that schedule says how
many of its tokens are consumed by time t, and its inverse gives each document
the time at which the stream reaches it. The result is sorted by that time.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.llm.tables import set_aside, settled
from quarterdeck.sources.raw import read_raw

#: Parts of a source's stream that are ordered apart, so a hot source spreads over many tasks.
SLICES = 1024


def word_count(text: str) -> Column:
    """Words between blanks and ASCII control breaks; null counts 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """One row per source: ``source, source_size, rank, target``.

    ``sizes`` has ``source, size``. Sources rank by code point, null last, and
    take ``weights`` in turn. The budget is ``share`` times all tokens. Sources
    reach their limit (``repeats`` times their size) in order of limit per
    weight; what they leave goes to the others by weight, which fixes one
    water level for all sources below their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    per_weight = F.array(*[F.lit(float(w)) for w in weights])
    all_sources = Window.partitionBy()
    filling = Window.orderBy("ratio", "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(per_weight, F.col("rank") % len(weights)))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(all_sources) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("water", F.min_by(F.when(F.col("ratio") > F.col("level"), F.col("level")), F.when(F.col("ratio") > F.col("level"), F.col("ratio"))).over(all_sources))
        .select("source", "source_size", "rank", F.least("limit", F.coalesce(F.col("water") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def reached_at(used: Column, ramp: Column) -> Column:
    """Time in [0, 1] by which a source has given the fraction ``used`` of its tokens.

    Its weight at time t is proportional to 1 + ramp * (2t - 1), so it has
    given ramp * t**2 + (1 - ramp) * t by then; this is the inverse.
    """
    flat = 1 - ramp
    return F.when(used <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * used / (flat + F.sqrt(flat * flat + 4 * ramp * used))))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: float = 2.0,
    ramps: Sequence[float] = (0.5, 0.0, -0.5),
) -> DataFrame:
    """Sort documents by training position and say how many tokens each gives.

    ``docs`` has ``doc_id, source, size`` (tokens, not null) and may have more
    columns, which are kept; columns named like the added ones are replaced.
    Added: ``source_size``, ``target`` (its source's tokens in the mix),
    ``taken`` (the document's, repeats counted) and ``positions``, the times in
    [0, 1] at which the stream reaches each of its repeats. ``ramps`` lists the
    sources' schedules in turn, in [-1, 1]: above 0 a source gains weight over
    time. The last document of a stream may be cut so that a source meets its
    target to the token. A document of no words, or one that is not reached,
    has ``taken`` 0 and no position and comes last. Repeated rows count apiece.
    The order within a source is a hash of id and size, the same on every run.
    """
    added = {"source_size", "target", "taken", "positions"}
    docs, names = set_aside(docs.drop(*[c for c in docs.columns if c.lower() in added]))
    key = F.xxhash64("doc_id", "size")
    totals = settled(docs.groupBy("source", F.pmod(key, F.lit(SLICES)).alias("_slice")).agg(F.sum("size").alias("size")))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("_source"), F.col("_slice").alias("_part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_start"))
    targets = source_targets(totals, weights, share, repeats).withColumnRenamed("source", "_source")
    plan = starts.join(targets.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")

    within = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("_tokens") / F.col("source_size"))).otherwise(0)
    rest = F.col("_tokens") - F.col("_passes") * F.col("source_size")
    ramp = F.get(F.array(*[F.lit(float(r)) for r in ramps]), F.col("rank") % len(ramps))
    offset = F.col("_start") + F.coalesce(F.col("_before"), F.lit(0))
    return (
        docs.withColumn("_key", key).withColumn("_slice", F.pmod("_key", F.lit(SLICES)))
        .withColumn("_before", F.sum("size").over(within))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part")))
        .withColumn("_at", offset).withColumn("_tokens", tokens).withColumn("_passes", passes).withColumn("_ramp", ramp)
        .withColumn("_part_of_last", F.greatest(F.lit(0), F.least(rest - F.col("_at"), F.col("size"))))
        .withColumn("taken", (F.col("_passes") * F.col("size") + F.col("_part_of_last")).cast("long"))
        .withColumn("_repeats", F.when(F.col("size") > 0, F.col("_passes") + F.when(F.col("_part_of_last") > 0, 1).otherwise(0)).otherwise(0))
        .withColumn("positions", F.transform(
            F.filter(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("_repeats") - 1).cast("int")), lambda k: k < F.col("_repeats")),
            lambda k: reached_at((k * F.col("source_size") + F.col("_at")) / F.col("_tokens"), F.col("_ramp"))))
        .select(*docs.columns, "source_size", "target", "taken", "positions")
        .withColumnsRenamed(names).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def corpus_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 1.5 times all words, none repeated over twice."""
    docs = read_raw(spark, raw_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(settled(docs)).select("doc_id", "size", "source_size", "target", "taken", "positions")
