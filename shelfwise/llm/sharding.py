"""Shuffle a table that fits no memory, and deal it out to shards of equal size.

Two passes: seeded hashes scatter the rows over buckets small enough for memory, then each bucket
is shuffled as a whole (Fisher-Yates).  Bucket after bucket, the rows stand in
one random order, and are dealt to the shards in turn.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import partitions, staged

BUCKET_BYTES = 16 << 20
#: Bytes that a row takes beside its values.
ROW_BYTES = 64
#: Rows that are equal more often than this are scattered by their place, too.
MAX_COPIES = 10_000


def _bytes(columns: list[str]) -> Column:
    """About how much memory a row takes: the length of its values as text."""
    return reduce(add, (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in columns), F.lit(ROW_BYTES))


def _scattered(docs: DataFrame, seed: int, bucket_bytes: int) -> DataFrame:
    """``docs`` as ``row``, with a ``bucket`` of about ``bucket_bytes``."""
    content = F.xxhash64(F.lit(seed), *docs.columns)
    seen = staged(
        docs.select(content.alias("content"), _bytes(docs.columns).cast("long").alias("bytes"))
        .groupBy("content")
        .agg(F.count("*").alias("copies"), F.sum("bytes").alias("bytes")),
        "row-hashes",
    )
    buckets = max(1, math.ceil((seen.select(F.sum("bytes")).first()[0] or 0) / bucket_bytes))
    # One in MAX_COPIES rows at most.
    crowded = seen.where(F.col("copies") > MAX_COPIES).select(F.col("content").alias("crowded"))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), content.alias("content"), F.monotonically_increasing_id().alias("place")
    ).join(F.broadcast(crowded), F.col("content") == F.col("crowded"), "left")
    salt = F.when(F.col("crowded").isNull(), F.lit(0)).otherwise(F.col("place"))
    return rows.select("row", F.pmod(F.xxhash64(F.lit(seed), "content", salt), F.lit(buckets)).alias("bucket"))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` in random order, dealt to ``shards`` shards.

    Adds ``shard`` (from 0) and ``slot``, the place in it (from 0, without gaps); columns with these names are
    replaced.  The numbers of rows in two shards differ by one at most.  Null values, empty and repeated rows
    are rows like any other; an empty table gives no rows.  Columns of maps are not supported.

    The same table, seed and number of shuffle partitions give the same order.  ``docs`` should be a
    written table: it is read once to count the rows of each bucket and again to move them, in the same order.
    """
    docs = docs.drop("shard", "slot")
    scattered = _scattered(docs, seed, bucket_bytes)
    counts = staged(scattered.groupBy("bucket").count(), "bucket-sizes")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row for each bucket
    starts = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    buckets = (
        scattered.repartition(partitions(docs), "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.shuffle("rows", seed).alias("rows"))
    )
    shuffled = buckets.join(F.broadcast(starts), "bucket").select("start", F.posexplode("rows").alias("place", "row"))
    order = F.col("start") + F.col("place")
    return shuffled.select(
        "row.*", (order % shards).cast("int").alias("shard"), F.floor(order / shards).cast("long").alias("slot")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write a folder ``shard=<n>`` for each shard; its files, by name, hold the rows in slot order."""
    ordered = placed.repartitionByRange(partitions(placed), "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.option("compression", "zstd").partitionBy("shard").parquet(path)
