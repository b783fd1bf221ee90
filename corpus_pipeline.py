"""Turn raw documents into a training mix, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder
of the other tables (``labels``, ``benchmark``), and returns documents again.  ``run``
writes what each stage keeps to the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import benchmark_leaks, fuzzy_lines, jobs, quality, simhash, source_mix
from shelfwise.llm.staging import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = quality.scorer(spark, jobs.quality_model(spark, folder, docs))
    return docs.where(score("text") >= jobs.MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand elsewhere.  A document that loses all its lines stays, with an empty text."""
    return fuzzy_lines.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = benchmark_leaks.leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix takes; ``mix_words`` says how many words, repetitions counted."""
    mix = source_mix.mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MAX_EPOCHS)
    mix = mix.where("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("taken").alias("mix_words"))
    return docs.drop("mix_words").join(mix, F.col("doc_id").eqNullSafe(F.col("taken_id"))).drop("taken_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
