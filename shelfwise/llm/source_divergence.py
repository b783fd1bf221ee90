"""How far the word use of each source lies from that of others in its language.

The counts form a matrix of groups (sources) by terms, mostly zeros.  It is cut into tiles of
terms, and each tile becomes a K-squared tree with K = 2: a node holds four quadrants, and all-zero ones are
left out.  Two groups are compared by going down the tree for both at once.  Where both are zero,
every term costs the same, so the whole quadrant is priced without visiting it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

#: Letters of terms: ASCII ones turn to lower case, other ASCII characters part terms.
TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
#: Different terms held by a task before they are passed on.
FLUSH = 500_000
#: Terms of a language in a tile.
TILE_TERMS = 4_096
#: Pairs of groups that go down a tree at a time.
PAIRS = 512
BILLION = 1_000_000_000


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source, added up within the task."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pd.DataFrame]:
        for (lang, source), (times, docs) in uses.items():
            if times:
                terms, found = [t.decode() for t in times], [docs[t] for t in times]
                columns = {"lang": lang, "source": source, "term": terms, "times": list(times.values()), "docs": found}
                yield pd.DataFrame(columns)
        uses.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            terms = text.encode().translate(TERM_BYTES).split()
            times, docs = uses.setdefault((lang, source), (Counter(), Counter()))
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in uses.values()) > FLUSH:
            yield from flush()
    yield from flush()


def price(times: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in a group, in billionths, rounded down, plus one."""
    numerator = (times + 2).cast("decimal(27,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", numerator, (total + 2 * terms).cast("decimal(27,0)")).cast("long") + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def quadtree(rows: np.ndarray, columns: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each level, from the root: the nodes' 2 x 2 children, as places in the next level (-1: all zero).

    The children of the last level are the places of the given nonzero cells.
    """
    levels = []
    for _ in range(depth):
        node, at = np.unique(rows >> 1 << depth | columns >> 1, return_inverse=True)
        children = np.full((max(1, len(node)), 2, 2), -1)
        children[at, rows & 1, columns & 1] = np.arange(len(rows))
        levels.append(children)
        rows, columns = node >> depth, node & (1 << depth) - 1
    return levels[::-1]


def compare_groups(
    a: np.ndarray, b: np.ndarray, tree: list[np.ndarray], cells: np.ndarray, zero: np.ndarray, terms: int
) -> np.ndarray:
    """Sum of ``divergence`` over all terms for the groups ``a[i]`` and ``b[i]``.

    ``cells`` are the prices of the nonzero cells, ``zero`` those of a zero in each group.
    """
    total = np.zeros(len(a), np.int64)
    pair = np.arange(len(a))
    at_a = at_b = np.zeros(len(a), np.int64)
    column = np.zeros(len(a), np.int64)
    for level, children in enumerate(tree):
        shift = len(tree) - 1 - level
        half = np.tile([0, 1], len(pair))
        pair, at_a, at_b, column = (np.repeat(x, 2) for x in (pair, at_a, at_b, column))
        column = 2 * column + half
        at_a = np.where(at_a < 0, -1, children[at_a, a[pair] >> shift & 1, half])
        at_b = np.where(at_b < 0, -1, children[at_b, b[pair] >> shift & 1, half])
        width = np.clip(terms - (column << shift), 0, 1 << shift)
        empty = (at_a < 0) & (at_b < 0)
        here = pair[empty]
        np.add.at(total, here, width[empty] * divergence(zero[a[here]], zero[b[here]]))
        pair, at_a, at_b, column = (x[~empty] for x in (pair, at_a, at_b, column))
    p = np.where(at_a < 0, zero[a[pair]], cells[at_a])
    q = np.where(at_b < 0, zero[b[pair]], cells[at_b])
    np.add.at(total, pair, divergence(p, q))
    return total


def _tile_pairs(groups: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """Divergence of all pairs of groups over the terms of a tile."""
    groups = groups.sort_values("source", ignore_index=True)
    names = groups["source"].to_numpy()
    a, b = np.triu_indices(len(names), 1)
    value = np.zeros(len(a), np.int64)
    if len(cells):
        row = pd.Index(names).get_indexer(cells["source"])
        column, terms = pd.factorize(cells["term"])
        depth = max(1, (max(len(names), len(terms)) - 1).bit_length())
        tree = quadtree(row, column, depth)
        prices, zero = cells["price"].to_numpy(np.int64), groups["zero"].to_numpy(np.int64)
        for first in range(0, len(a), PAIRS):
            part = slice(first, first + PAIRS)
            value[part] = compare_groups(a[part], b[part], tree, prices, zero, len(terms))
    lang = groups["lang"].iloc[0] if len(groups) else None
    return pd.DataFrame({"lang": lang, "source": names[a], "other": names[b], "value": value})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """The other sources of its language (part ``pair``), and the terms that set it apart (part ``term``), for each source.

    A language keeps the terms of at least ``min_documents`` documents.  The value of a pair is the sum of
    ``divergence`` over all of them, that of a term its divergence from the whole language, where the source
    uses it more.  ``rank`` counts from 1 by falling value, then by item; only the first ``top_terms`` terms are
    returned, but all pairs.  Null texts, languages and sources are empty strings.  Sources without kept terms are
    compared too; in languages without any, all values are 0.  Other columns are left out.
    """

    def text(column: str, name: str) -> Column:
        return F.coalesce(F.col(column), F.lit("")).alias(name)

    docs = docs.select(text(lang_column, "lang"), text(source_column, "source"), text(text_column, "text"))
    counted = docs.mapInPandas(_term_counts, "lang string, source string, term string, times long, docs long")
    counted = staged(
        counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")), "terms"
    )
    kept = counted.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("docs").alias("docs"))
    kept = staged(kept.where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    cells = staged(counted.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    totals = cells.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = staged(groups.fillna(0, ["total", "terms", "lang_total"]), "groups")

    size = F.greatest(F.lit(1), F.ceil(F.col("terms") / TILE_TERMS)).cast("int")
    own = price(F.col("times"), F.col("total"), F.col("terms"))
    priced = cells.join(groups, ["lang", "source"]).withColumn("price", own)
    tiled = priced.select("lang", F.pmod(F.xxhash64("term"), size).cast("int").alias("tile"), "source", "term", "price")
    zero = F.when(F.col("terms") > 0, price(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    everywhere = groups.select("lang", F.explode(F.sequence(F.lit(0), size - 1)).alias("tile"), "source", zero.alias("zero"))
    pairs = (
        everywhere.groupBy("lang", "tile")
        .cogroup(tiled.groupBy("lang", "tile"))
        .applyInPandas(_tile_pairs, "lang string, source string, other string, value long")
        .groupBy("lang", "source", "other")
        .agg(F.sum("value").alias("value"))
    )
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = staged(pairs, "pairs").select("lang", both.alias("ends"), "value").select("lang", "ends.*", "value")

    common = price(F.col("lang_times"), F.col("lang_total"), F.col("terms"))
    apart = priced.drop("lang_total").join(langs.select("lang", "lang_total"), "lang").withColumn("common", common)
    gap = F.col("price") - F.col("common")
    apart = apart.where(gap > 0).select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("price") + F.col("common")).alias("value")
    )
    return _ranked(pairs, "pair").union(_ranked(apart, "term").where(F.col("rank") <= top_terms))
