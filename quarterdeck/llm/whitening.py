"""Whiten embedding vectors: project them on their principal components, each with variance 1.

Centred rows are dealt to the blocks of a distributed matrix. Its transpose times
itself is the scatter matrix, small enough for a local eigendecomposition, and
its product with the whitening matrix projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.tables import settled
from quarterdeck.sources.raw import read_raw

#: Rows of a matrix block, and blocks whose products are added up in one task.
BLOCK_ROWS, BLOCKS_PER_TASK = 1024, 64
#: Components with less than this part of the largest variance only hold rounding errors.
FLAT = 1e-12


def numbered(df: DataFrame) -> DataFrame:
    """``df`` stored once, with a dense row number ``row`` from 0."""
    df = settled(df.withColumn("row", F.monotonically_increasing_id()))
    part, place = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    counts = {r.part: r["count"] for r in df.groupBy(part.alias("part")).count().collect()}
    starts = np.cumsum([0, *(counts.get(i, 0) for i in range(max(counts, default=0) + 1))]).tolist()
    return df.withColumn("row", F.get(F.lit(starts), part) + place)


def block_matrix(rows: DataFrame, vector: Column, n_rows: int, n_columns: int) -> BlockMatrix:
    """Vectors (arrays of doubles) at their row numbers, as blocks of all columns."""
    place = F.floor(F.col("row") / BLOCK_ROWS).cast("int")
    blocks = rows.groupBy(place.alias("place")).agg(F.array_sort(F.collect_list(F.struct("row", vector.alias("vector")))).alias("rows"))
    blocks = blocks.select("place", F.flatten("rows.vector").alias("entries")).rdd
    dense = blocks.map(lambda b: ((b.place, 0), DenseMatrix(len(b.entries) // n_columns, n_columns, b.entries, True)))
    return BlockMatrix(dense, BLOCK_ROWS, n_columns, n_rows, n_columns)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. Groups of blocks are multiplied apart, then added up."""
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    """``matrix`` times a small local matrix."""
    context = SparkSession.getActiveSession().sparkContext
    local = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    return matrix.multiply(BlockMatrix(context.parallelize([((0, 0), local)], 1), *onto.shape))


def whiten(vectors: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """Add ``whitened`` (one double per component), ``explained``, ``n``, ``deviation`` and ``identity_error``.

    ``vectors`` has an array of whole numbers in column ``vector``; other
    columns stay, ones named like the added columns are replaced. Mean and
    covariance (divisor ``n``) count each distinct vector once, so copies don't
    weigh. Components are numbered by falling variance, and those without any
    are left out, so copies of one vector get none. ``explained`` holds each
    component's part of all variance; ``deviation`` is the exact sum of
    ``(n * x - sum)**2`` over a vector's entries; ``identity_error`` is the
    largest difference between the whitened vectors' covariance and the
    identity. Rows with a null or empty vector go, and so do vectors of another
    length than most have. An empty table gives no rows.
    """
    added = {"whitened": "array<double>", "explained": "array<double>", "n": "long", "deviation": "long", "identity_error": "double"}
    vectors = vectors.drop(*[c for c in vectors.columns if c.lower() in added and c != vector])
    columns = vectors.columns
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if not usual:
        return vectors.limit(0).withColumns({c: F.lit(None).cast(kind) for c, kind in added.items()})
    width = usual.length
    rows = numbered(vectors.where(F.size(vector) == width).select(F.struct(*columns).alias("kept"), F.col(vector).alias("x")))
    distinct = numbered(rows.select("x").distinct())
    sums = distinct.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    n, sums = sums[0], list(sums[1:])
    means = F.lit([s / n for s in sums])
    centred = F.zip_with("x", means, lambda x, mean: x - mean)

    fitted = block_matrix(distinct, centred, n, width)
    covariance = scatter(fitted) / n
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > FLAT * max(variance.max(), FLAT)]
    if order:
        onto = axes[:, order] / np.sqrt(variance[order])
        error = float(np.abs(scatter(projected(fitted, onto)) / n - np.eye(len(order))).max())
        total = rows.count()
        blocks = projected(block_matrix(rows, centred, total, width), onto).blocks
        white = blocks.flatMap(lambda b: [(b[0][0] * BLOCK_ROWS + i, row.tolist()) for i, row in enumerate(b[1].toArray())])
        rows = rows.join(white.toDF("row long, whitened array<double>"), "row")
    else:
        error = 0.0
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))
    explained = F.lit((variance[order] / np.trace(covariance)).tolist()) if order else F.array().cast("array<double>")

    @F.pandas_udf("long")
    def deviation(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series([sum((n * v - s) ** 2 for v, s in zip(row.tolist(), sums)) for row in x], dtype="int64")

    return rows.select("kept.*", "whitened", explained.alias("explained"), F.lit(n).cast("long").alias("n"), deviation("x").alias("deviation"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whitened components of all finite embeddings, one row per vector and component.

    Entries are taken in steps of 1/64 and moved up by a million, so that means
    are large against differences and centring has to come first.
    """
    usable = lambda v: F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = read_raw(spark, raw_dir, "embeddings").where(usable("embedding")).select("vec_id", steps.alias("steps"))
    one = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")
    return whiten(vectors, "steps").select("vec_id", "n", "deviation", "identity_error", one).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("one.whitened").alias("whitened"), F.col("one.explained").alias("explained"), "identity_error")
