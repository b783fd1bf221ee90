"""Jobs over a folder of text, page, vector and chat tables.

Each takes the session and the folder that holds ``documents.parquet``,
``benchmark.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    benchmark_leaks,
    fuzzy_lines,
    page_text,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    source_divergence,
    source_mix,
    vantage_trees,
    whitening,
)
from shelfwise.plans.storage import new_run_folder

#: Texts that score less are rejected.
MIN_QUALITY = 0.3
#: One labelled text in so many is held out to measure the classifier.
FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
#: One vector in so many is a query.
QUERY_STEP = 20
#: Findings of these kinds are the base of the secret report.
BASE_KINDS = ("assign", "access", "hex")
SHARDS = 40
#: Bytes that a document takes in a shard beside its text.
HEADER_BYTES = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier, as a digest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark_leaks.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return page_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.QualityModel:
    """The quality classifier, fitted without the held-out labels."""
    return quality.fit_quality(docs, _table(spark, folder, "labels").where(~_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, and whether it is good enough."""
    docs = _table(spark, folder, "documents")
    score = quality.scorer(spark, quality_model(spark, folder, docs))
    scores = docs.select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that stand elsewhere, also with small changes."""
    return fuzzy_lines.remove_repeated_lines(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return source_mix.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = _table(spark, folder, "embeddings")
    return vantage_trees.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), k=20)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: numbers by kind, a digest of the base findings, and all places."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))


def divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words lie from those of the others in its language, and which terms set it apart."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents shuffled and written in shards, whose sizes differ by one document at most; returns the place of each."""
    path = f"{new_run_folder(spark, 'document-shards')}/shards"
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents"), SHARDS)
    sharding.write_shards(placed, path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of each vector, one to a row."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
