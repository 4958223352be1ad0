"""Text quality from compression: which kind of known text helps to compress it?

One zstandard dictionary is built from good labelled texts and one from bad
ones. A text is compressed with either; the difference of the two sizes over
their sum is its evidence, and a logistic curve turns that into the
probability of a good label.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.tables import remainder
from quarterdeck.sources.raw import read_raw

#: Texts are compressed in pieces of this many bytes, so that the dictionary counts all along a long text.
PIECE = 500
DICTIONARY_BYTES = 32 << 10
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    bias: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)


def _evidence(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """(size with bad dictionary - size with good one) / their sum, for whole texts; null is empty."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.empty(len(texts))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        pieces = [data[k : k + PIECE] for k in range(0, len(data), PIECE)] or [b""]
        g = sum(len(by_good.compress(p)) for p in pieces)
        b = sum(len(by_bad.compress(p)) for p in pieces)
        out[i] = (b - g) / (b + g)
    return out


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a lightly damped logistic fit, by Newton steps."""
    scale = x.std() or 1.0
    rows, beta = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (weight * (y - p)) - 1e-3 * beta
        curvature = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
    return float(max(beta[0], 0.0) / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 1500) -> QualityModel:
    """Build the dictionaries and the curve.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (1 good, 0
    bad, others ignored). At most ``sample`` labelled documents of either kind,
    chosen by a hash of the id, come to the driver: half of them for the
    dictionaries, half for the curve, which is weighted to the share of good
    labels among all. Without both kinds of label every text scores that share.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    kinds = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    chosen = reduce(DataFrame.unionByName, kinds).dropDuplicates()
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id, r.text))
    texts = {q: [r.text for r in rows if r.quality == q] for q in (0, 1)}
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if min(map(len, texts.values())) < 8:
        return QualityModel(b"", b"", 0.0, float(np.log(prior / (1 - prior))))
    built = {}
    for q, own in texts.items():
        pieces = [d[k : k + 1000] for t in own[::2] if (d := t.encode()) for k in range(0, len(d), 1000)]
        pieces *= 1 + 100 // max(1, len(pieces))
        built[q] = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, sum(map(len, pieces)) // 8)), pieces).as_bytes()
    rest = {q: own[1::2] for q, own in texts.items()}
    x = _evidence(rest[0] + rest[1], built[1], built[0])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weight = np.where(y == 1, prior / len(rest[1]), (1 - prior) / len(rest[0])) * len(y)
    return QualityModel(built[1], built[0], *_logistic(x, y, weight))


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Probability that a whole text is labelled good. Null and empty texts score alike."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = _evidence(texts.to_pylist(), model.good, model.bad) if model.good else np.zeros(len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.bias, -30, 30))))

    return score(text)


def document_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score every document, learning from the labels of three of four folds; 0.7 or more predicts a good label."""
    docs, labels = read_raw(spark, raw_dir, "documents"), read_raw(spark, raw_dir, "labels")
    model = fit_quality(docs, labels.where(remainder("doc_id", 4) != 2))
    return (
        docs.select("doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), quality_score(model, "text").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
    )
