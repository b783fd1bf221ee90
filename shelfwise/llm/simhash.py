"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bit_slices import bit_blocks, close_pairs, compare_in_tiles, joined
from shelfwise.llm.components import components
from shelfwise.llm.staging import staged

HASH_SEED = 42


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of ``hashes`` (uint64)."""
    if not len(hashes):
        return 0
    count = np.zeros(64, np.int64)
    for part in np.array_split(hashes.astype("<u8"), -(-len(hashes) // 4_096)):
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the runs of ``shingle_words`` words, ASCII letters in lower case; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(line[a:b], HASH_SEED) for a, b in spans], np.uint64))


def _fingerprints(batches: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
        yield pd.DataFrame({"id": batch["id"], "print": prints.view(np.int64)})


def _links(tile: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Tie each fingerprint of a tile to the smallest document id of its group there."""
    tile = tile.drop_duplicates("first").sort_values("first", ignore_index=True)
    labels = np.arange(len(tile))
    for pairs in close_pairs(tile["print"].to_numpy().view(np.uint64), radius):
        joined(labels, pairs)
    first = tile["first"].to_numpy()
    tied = labels != np.arange(len(tile))
    return pd.DataFrame({"a": first[tied], "b": first[labels[tied]]})


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id that links reach.  Null, empty and blank texts have
    fingerprint zero, which links like any other.  Rows with a null id get a
    fingerprint and the component of documents with the same one, or null if
    there are none.  Other columns of ``docs`` are left out.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = staged(
        docs.mapInPandas(partial(_fingerprints, shingle_words=shingle_words), "id long, print long"), "fingerprints"
    )
    firsts = staged(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprints")
    links = compare_in_tiles(
        firsts.where("first is not null"), bit_blocks(max_distance), partial(_links, radius=max_distance), "a long, b long"
    )
    groups = components(links).withColumnRenamed("node", "first")
    groups = staged(
        firsts.join(groups, "first", "left").select("print", F.coalesce("component", "first").alias("component_id")),
        "groups",
    )
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
