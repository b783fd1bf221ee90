"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

One more coordinate gives all vectors of a shard the same length; the largest
inner product is then the smallest distance, and the triangle inequality holds.
A tree splits its vectors by their distance to a vantage point, near half and far
half.  A half is passed over when ``factor`` times the least possible distance
to it is beyond the worst neighbour so far.  A factor of one makes the search exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
MIN_SHARDS = 16
SHARD_VECTORS = 50_000
QUERY_BLOCK = 20_000
#: Slack for rounding, relative to the size of the numbers.
SLACK = 1e-9


@dataclass
class _Node:
    rows: np.ndarray
    vantage: int = -1
    #: For each half: the node, and the least and largest distance to the vantage point.
    halves: tuple[tuple[_Node, float, float], ...] = ()


class VantageTree:
    """Finds the ``k`` vectors with the largest inner products, ties to smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors**2).sum(1)
        self.square = float(squares.max())
        self.lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(0, self.square - squares))])
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> _Node:
        if len(rows) <= LEAF:
            return _Node(rows)
        vantage = int(rows[len(rows) // 2])
        away = np.sqrt(((self.lifted[rows] - self.lifted[vantage]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        halves = []
        for part in (order[: len(rows) // 2], order[len(rows) // 2 :]):
            halves.append((self._node(rows[part]), float(away[part].min()), float(away[part].max())))
        return _Node(rows, vantage, tuple(halves))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the tree (-1: none) and scores of the neighbours of each query, best first."""
        self.query_ids, self.queries, self.factor = ids, queries, factor
        self.query_squares = (queries**2).sum(1)
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1)
        self.home: dict[int, np.ndarray] = {}
        everyone = np.arange(len(ids))
        self._descend(self.root, everyone)
        self._visit(self.root, everyone)
        return self.found, self.best

    def _away(self, node: _Node, who: np.ndarray) -> np.ndarray:
        product = self.queries[who] @ self.vectors[node.vantage]
        return np.sqrt(np.maximum(0, self.query_squares[who] + self.square - 2 * product))

    def _descend(self, node: _Node, who: np.ndarray) -> None:
        """Take each query to the leaf it lies in, for a first set of neighbours."""
        if not len(who):
            return
        if not node.halves:
            self.home[id(node)] = who
            self._compare(node, who)
            return
        near = self._away(node, who) <= node.halves[0][2]
        self._descend(node.halves[0][0], who[near])
        self._descend(node.halves[1][0], who[~near])

    def _visit(self, node: _Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if not node.halves:
            self._compare(node, np.setdiff1d(who, self.home.get(id(node), who[:0]), assume_unique=True))
            return
        away = self._away(node, who)
        for half, least, most in node.halves:
            bound = np.maximum(0, np.maximum(away - most, least - away)) * self.factor
            reach = self.query_squares[who] + self.square - 2 * self.best[who, -1]
            self._visit(half, who[bound**2 <= reach + SLACK * (self.query_squares[who] + self.square)])

    def _compare(self, leaf: _Node, who: np.ndarray) -> None:
        if not len(who):
            return
        rough = self.queries[who] @ self.vectors[leaf.rows].T
        slack = SLACK * np.sqrt(self.query_squares[who] * self.square)
        q, v = np.nonzero(rough >= (self.best[who, -1] - slack)[:, None])
        other = self.ids[leaf.rows[v]] != self.query_ids[who[q]]
        q, rows = who[q[other]], leaf.rows[v[other]]
        # Equal vectors must get equal scores, which a product of matrices does not promise.
        score = np.concatenate([(self.queries[a] * self.vectors[b]).sum(1) for a, b in _parts(q, rows)] or [rough[:0, 0]])
        touched = np.unique(q)
        k = self.best.shape[1]
        q = np.concatenate([q, np.repeat(touched, k)])
        rows = np.concatenate([rows, self.found[touched].ravel()])
        score = np.concatenate([score, self.best[touched].ravel()])
        order = np.lexsort((rows, -score, q))
        q, rows, score = q[order], rows[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        top = rank < k
        self.found[q[top], rank[top]], self.best[q[top], rank[top]] = rows[top], score[top]


def _parts(a: np.ndarray, b: np.ndarray, size: int = 50_000) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(a[i : i + size], b[i : i + size]) for i in range(0, len(a), size)]


def _neighbours(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    tree = VantageTree(vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(float))
    ids = queries["id"].to_numpy()
    found, best = tree.search(ids, np.stack(queries["vector"]).astype(float), k, factor)
    real = found >= 0
    return pd.DataFrame(
        {"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": tree.ids[found[real]], "score": best[real]}
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Every shard of the vectors meets every block of the queries.  A row is no neighbour of
    a query with its own id.  Rows with a null id, and vectors that are null, zero or hold null or non-finite
    components take no part; vectors are compared with those of their own length.  Other columns are left out.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        df = df.where("id is not null and vector is not null").where(~odd & F.exists("vector", lambda x: x != 0))
        return df.withColumn("length", F.size("vector"))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(MIN_SHARDS, -(-vectors.count() // SHARD_VECTORS))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    placed = placed.withColumn("query_block", all_of(query_blocks))
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    asked = asked.withColumn("shard", all_of(shards))
    keys = ["length", "shard", "query_block"]
    found = (
        asked.groupBy(*keys)
        .cogroup(placed.groupBy(*keys))
        .applyInPandas(lambda q, v: _neighbours(q, v, k, factor), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
