"""Whiten vectors with exact second moments.

Entries become whole numbers.  The bits of every dimension are packed across rows,
64 rows to a machine word, so a cross-product of two dimensions is a weighted sum of the bits
that two such planes have in common.  The sums stay exact up to the covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

#: An entry ``c`` is the whole number ``floor(SCALE * c) + OFFSET``.
SCALE = 1_024
OFFSET = 100_000
#: Larger entries are no embeddings; rows that hold one are left out.
MAX_ENTRY = float(1 << 30)
#: Rows whose planes are compared at a time.
ROWS = 4_096


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products for all pairs of columns of ``values`` (int64), as Python integers.

    Each column is shifted to begin at zero, which leaves it few bit planes; the shift is
    added back at the end.
    """
    rows, dims = values.shape
    low = values.min(0)
    shifted = values - low
    planes = max(1, int(shifted.max()).bit_length())
    bits = np.zeros((dims, planes, -(-rows // 64) * 64), np.uint8)
    bits[:, :, :rows] = shifted.T[:, None, :] >> np.arange(planes)[None, :, None] & 1
    words = np.packbits(bits, axis=2).view(np.uint64)
    worth = np.array([1 << plane for plane in range(planes)], object if planes > 24 else np.int64)
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        common = np.bitwise_count(words[i, :, None, None] & words[None, i:]).sum(-1, dtype=np.int64)
        products[i, i:] = products[i:, i] = ((common * worth).sum(-1) * worth[:, None]).sum(0)
    sums = (np.bitwise_count(words).sum(-1, dtype=np.int64) * worth).sum(-1).astype(object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products for vectors of each length; a last dimension of ones adds the plain sums and the count."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, rows in batch.groupby("length")["whole"]:
            for first in range(0, len(rows), ROWS):
                values = np.stack(rows.iloc[first : first + ROWS])
                found = cross_products(np.column_stack([values, np.ones(len(values), np.int64)]))
                totals[length] = totals.get(length, 0) + found
    for length, found in totals.items():
        i, j = np.triu_indices(length + 1)
        yield pd.DataFrame({"length": length, "i": i, "j": j, "total": [Decimal(t) for t in found[i, j]]})


@dataclass(frozen=True)
class Whitening:
    """The mean and the main axes of ``n`` vectors."""

    n: int
    #: Sum of each dimension, as Python integers.
    sums: np.ndarray
    #: One column for each component; ``variances`` and ``explained`` go with them.
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def of_moments(cls, moments: np.ndarray, components: int) -> Whitening:
        n, sums = moments[-1, -1], moments[-1, :-1]
        scatter = n * moments[:-1, :-1] - np.outer(sums, sums)  # n * n times the covariance
        covariance = (scatter / (n * n)).astype(float)
        variances, axes = np.linalg.eigh(covariance)
        order = np.argsort(-variances, kind="stable")[:components]
        variances = np.where(variances > 1e-12 * np.abs(variances).max(), variances, 0)
        trace = covariance.trace()
        explained = variances[order] / trace if trace else np.zeros(len(order))
        return cls(n, sums, axes[:, order], variances[order], explained)

    def apply(self, values: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The deviation of each row of ``values``, and its whitened components."""
        near = self.sums // self.n  # taken off first, so that the products below stay small
        gap = values - near.astype(np.int64)
        largest = self.n * (int(np.abs(gap).max()) + 1)
        if largest**2 * gap.shape[1] >= 1 << 63:
            gap = gap.astype(object)
        gap = self.n * gap - (self.sums % self.n).astype(gap.dtype)
        with np.errstate(divide="ignore", invalid="ignore"):
            whitened = (gap / self.n).astype(float) @ self.axes / np.sqrt(self.variances)
        whitened[:, self.variances == 0] = np.nan
        return (gap**2).sum(1).tolist(), whitened


def _whitened(batches: Iterator[pd.DataFrame], models: dict[int, Whitening]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for length, rows in batch.groupby("length"):
            model = models[length]
            deviation, whitened = model.apply(np.stack(rows["whole"]))
            yield pd.DataFrame(
                {
                    "id": rows["id"].to_numpy(),
                    "length": length,
                    "n": model.n,
                    "deviation": [Decimal(d) for d in deviation],
                    "whitened": [[None if x != x else x for x in row] for row in whitened.tolist()],
                    "explained": [model.explained] * len(rows),
                }
            )


def _identity_error(components: int) -> Column:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    gaps = []
    for i in range(components):
        for j in range(i, components):
            covariance = F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
            gaps.append(F.abs(covariance - int(i == j)))
    return F.greatest(*gaps, F.lit(None).cast("double"))


def whiten(
    vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector on the main axes of all vectors, scaled to variance one and no covariance.

    Returns a row for each usable vector: its id; ``n``, the number of vectors; ``deviation``, the exact squared
    distance of ``n`` times the whole-number vector from the sum of all; the lists ``whitened`` and ``explained``
    (share of the variance) with up to ``components`` entries; and ``identity_error``, the largest
    difference between the covariance of ``whitened`` and the identity.

    Null and empty vectors, and those with null, non-finite or huge entries (``MAX_ENTRY``) are left out.  Repeated rows count each,
    null ids stay null, and an empty table gives no rows.  Vectors of another length are whitened among
    themselves.  An axis without variance has no whitened value (null).  Only sums of
    products, one for each pair of dimensions, reach the driver.
    """
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c) <= MAX_ENTRY, F.lit(False)))
    rows = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(usable & (F.size("vector") > 0))
        .select(
            "id",
            F.size("vector").alias("length"),
            F.transform("vector", lambda c: F.floor(c * SCALE).cast("long") + OFFSET).alias("whole"),
        )
    )
    sums = rows.mapInPandas(_moments, "length int, i int, j int, total decimal(38,0)")
    moments: dict[int, np.ndarray] = {}
    for length, i, j, total in sums.groupBy("length", "i", "j").agg(F.sum("total")).collect():
        table = moments.setdefault(length, np.zeros((length + 1, length + 1), object))
        table[i, j] = table[j, i] = int(total)
    models = {length: Whitening.of_moments(table, components) for length, table in moments.items()}
    schema = "id long, length int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    white = staged(rows.mapInPandas(partial(_whitened, models=models), schema), "whitened")
    errors = white.groupBy("length").agg(_identity_error(components).alias("identity_error"))
    return white.join(errors, "length").select(
        F.col("id").alias(id_column), "n", "deviation", "whitened", "explained", "identity_error"
    )
