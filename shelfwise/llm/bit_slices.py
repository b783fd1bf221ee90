"""Find fingerprints that differ in few bits, by bit-sliced comparison.

Fingerprints that differ in at most ``radius`` bits agree in at least one of
``radius + 1`` blocks of bits.  Rows are dealt out by block value, sorted, and
those whose value is not theirs alone are compared in tiles.  A tile stores its fingerprints vertically: one machine word
holds the same bit of 64 of them.  Distances of 64 fingerprints then grow
together in carry-save counters, and a word is left as soon as all 64 are
beyond the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import partitions, staged

BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints in a tile, where blocks with few of them share one.
TILE = 512
#: A block value with more fingerprints is compared slice by slice, in several tasks.
SLICE = 1_024
#: Fingerprints compared with a tile at a time.
QUERIES = 512
#: After so many bits, words that are beyond the radius are left.
STEP = 8

Pairs = tuple[np.ndarray, np.ndarray]


def close_pairs(values: np.ndarray, radius: int) -> Iterator[Pairs]:
    """Positions (i, j), i < j, of all ``values`` (uint64) that differ in at most ``radius`` bits."""
    lanes = -(-len(values) // 64) * 64
    bits = np.zeros((lanes, BITS), np.uint8)
    bits[: len(values)] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    masks = np.where(bits.T != 0, ALL, np.uint64(0))
    counters = int(radius).bit_length()
    ahead = (1 << counters) - 1 - radius  # a counter that starts here overflows beyond the radius
    for first in range(0, len(values), QUERIES):
        queries = np.arange(first, min(first + QUERIES, len(values)))
        words = np.arange(first // 64, lanes // 64)
        query, word = (x.ravel() for x in np.meshgrid(queries, words, indexing="ij"))
        count = [np.full(len(query), ALL if ahead >> c & 1 else 0, np.uint64) for c in range(counters)]
        beyond = np.zeros(len(query), np.uint64)
        for bit in range(BITS):
            carry = planes[bit][word] ^ masks[bit][query]
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            beyond |= carry
            if bit % STEP == STEP - 1:
                open_ = beyond != ALL
                if not open_.all():
                    query, word, beyond = query[open_], word[open_], beyond[open_]
                    count = [c[open_] for c in count]
                if not len(query):
                    break
        near = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, lane = np.nonzero(near)
        i, j = query[cell], word[cell] * 64 + lane
        right = (i < j) & (j < len(values))
        yield i[right], j[right]


def bit_blocks(radius: int) -> list[Column]:
    """The values of ``radius + 1`` blocks that hold all bits of ``print``."""
    ends = [BITS * b // (radius + 1) for b in range(radius + 2)]
    return [F.shiftrightunsigned("print", start).bitwiseAND((1 << end - start) - 1) for start, end in pairwise(ends)]


def meet_first(same: np.ndarray, block: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Which pairs stand in the first block where they agree; each pair does so in one block alone.

    ``same`` tells for each pair (row) and block (column) whether both have the same value there.
    """
    i, j = pairs
    first = np.where(same.any(axis=1), same.argmax(axis=1), -1)
    return (block[i] == first) & (block[j] == first)


def meet_once(tile: pd.DataFrame, pairs: Pairs) -> np.ndarray:
    """Which pairs of a tile stand in the one meeting of their slices where they are to be compared."""
    i, j = pairs
    own, low, high = (tile[c].to_numpy() for c in ("own", "low", "high"))
    return (low[i] == low[j]) & (high[i] == high[j]) & ((own[i] != own[j]) | (low[i] == high[i]))


def joined(labels: np.ndarray, pairs: Pairs) -> None:
    """Give both ends of each pair, and all that had their labels, the smaller label."""
    i, j = pairs
    while len(i):
        a, b = labels[i], labels[j]
        differ = a != b
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted rows into tiles; the rows of one group stay together."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        group = rows[["block", "value", "low", "high"]].to_numpy()
        ends = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1  # the last group may go on
        start = 0
        for end in ends:
            if end - start >= TILE:
                yield rows.iloc[start:end]
                start = end
        rest = rows.iloc[start:]
    if rest is not None and len(rest):
        yield rest


def compare_in_tiles(
    prints: DataFrame, blocks: Sequence[Column], compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``compare`` to tiles of ``prints``, with the columns ``block``, ``value``, ``low``, ``high`` and ``own`` added.

    Each two rows that have the same value in one of the ``blocks`` meet in at least one tile.
    Null values meet none.  Rows of a frequent value meet several times; ``meet_once`` tells where to compare them.
    """
    values = [F.struct(F.lit(b).alias("block"), value.cast("long").alias("value")) for b, value in enumerate(blocks)]
    dealt = prints.select("*", F.explode(F.array(*values)).alias("at")).select(*prints.columns, "at.block", "at.value")
    dealt = dealt.where("value is not null")
    crowded = dealt.groupBy("block", "value").count().where(F.col("count") > SLICE)
    crowded = staged(crowded.select("block", "value", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")), "crowded")
    own = F.pmod(F.xxhash64("print"), "slices").cast("int")
    group = ["block", "value", "low", "high"]
    dealt = (
        dealt.join(crowded, ["block", "value"], "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("slices", "other")
        .repartition(partitions(prints), *group)
        .withColumn("meeting", F.count("*").over(Window.partitionBy(*group)))
        .where(F.col("meeting") > 1)
        .drop("meeting")
        .sortWithinPartitions(*group)
    )
    return dealt.mapInPandas(lambda batches: map(compare, _tiles(batches)), schema)
