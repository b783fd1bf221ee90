"""Mix sources to target weights without repeating any source too often.

Capped water-filling: every source gets words in proportion to its weight; a
source whose share is above ``max_epochs`` times its size stops there, and the
excess goes to the others by weight, until no source is above its limit.

A source is then taken in whole repetitions and a last fractional one.  The
fractional one takes documents in a seeded random order, and just the first words
of the document where the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the weights in turn for the distinct sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), place).cast("double").alias("weight")
    )


def _targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``; ``rate`` is the number of words for a weight of one."""
    limit, rate = F.col("source_size") * max_epochs, 0.0
    while True:
        full = F.col("weight") * rate > limit
        sums = sources.select(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        taken, open_weight = sums[0] or 0.0, sums[1] or 0.0
        higher = (total - taken) / open_weight if open_weight else rate
        if higher <= rate:
            return sources.withColumn("target", F.least(F.col("weight") * rate, limit))
        rate = higher


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    max_epochs: float,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words the mix takes of each document.

    The sources share ``share`` times all words.  Returns a row for each input row: the
    id, ``size`` (its words), ``source_size``, ``target`` (its source's words in the mix)
    and ``taken`` (its own, repetitions counted, ``max_epochs`` times its size at most).  Null is a source
    like any other, null texts have no words, and other columns are left out.
    """
    sized = staged(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weight = cycled_weights(sources, weights).withColumnRenamed("source", "name")
    sources = staged(sources.join(weight, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "sources")
    total = sources.select(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (
        _targets(sources, total * share, max_epochs)
        .withColumn("epochs", epochs)
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .withColumn("parts", F.ceil(F.sqrt("documents")))
        .withColumnRenamed("source", "name")
    )
    # The running sum over a source goes by parts of the random order, so no task holds a whole source.
    chance = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    placed = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("chance", F.shiftrightunsigned(chance, 11))
        .withColumn("part", F.floor(F.col("chance") / F.lit(float(1 << 53)) * F.col("parts")))
    )
    parts = placed.groupBy("name", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("name").alias("part_name"),
        F.col("part").alias("part_number"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before_part"),
    )
    within = Window.partitionBy("name", "part").orderBy("chance", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_part") + F.coalesce(F.sum("size").over(within), F.lit(0))
    same_part = F.col("name").eqNullSafe(F.col("part_name")) & (F.col("part") == F.col("part_number"))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return placed.join(parts, same_part).select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).alias("taken")
    )
