"""Turn raw documents into a training mix, stage by stage.

Each stage takes all documents that the one before it kept and returns them in
the same columns; the last adds each document's share of the mix and its place
in training. Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm.decontaminate import find_benchmark, is_contaminated
from quarterdeck.llm.mixing import mix_sources, word_count
from quarterdeck.llm.ngram_join import near_duplicates
from quarterdeck.llm.passages import cut_repeated_words
from quarterdeck.llm.quality import fit_quality, quality_score
from quarterdeck.llm.tables import remainder
from quarterdeck.session import new_run_dir
from quarterdeck.sources.raw import read_raw


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are good with a probability of 0.7 or more, judged by labelled ones."""
    model = fit_quality(docs, read_raw(spark, sf_dir, "labels").where(remainder("doc_id", 4) != 2))
    return docs.where(quality_score(model, "text") >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; of repeated rows, one."""
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    groups = near_duplicates(keyed.select(F.struct("doc_id", "_hash").alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id._hash").alias("_same"))
    return (
        keyed.join(kept, (F.col("_hash") == F.col("_same")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .dropDuplicates(["doc_id", "_hash"]).drop("_hash")
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of over 50 words that occur more than once; a document may end up empty, but stays."""
    cut = cut_repeated_words(docs, 51, as_name="_cut")
    changed = F.col("_cut.n_spans") > 0
    return (
        cut.withColumn("text", F.when(changed, F.col("_cut.kept")).otherwise(F.col("text")))
        .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
        .select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a twentieth of their words or more with the benchmark."""
    found = find_benchmark(docs, read_raw(spark, sf_dir, "benchmark"), as_name="_found")
    return found.where(~is_contaminated("_found")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, in training order, with the words taken and the times they are reached."""
    return mix_sources(docs.withColumn("size", word_count("text"))).where("taken > 0")


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
