"""Small tables for the text operators; all texts are made up."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

#: Extra columns carry names that the operators use themselves.
CLASHING = "doc_id long, text string, source string, id long, doc long, print string, line int, block int, score double"


@pytest.fixture()
def docs(spark: SparkSession) -> Callable[[Sequence[tuple]], DataFrame]:
    """Documents from (id, text) or (id, text, source) rows, with columns of clashing names."""

    def build(rows: Sequence[tuple]) -> DataFrame:
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, 1, 2, "x", 3, 4, 0.5) for r in rows]
        return spark.createDataFrame(full, CLASHING)

    return build
