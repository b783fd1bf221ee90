"""Intermediate tables of the operators, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.storage import new_run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from the written files: they survive the loss of any
    executor, and the steps before are not computed again.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df``, marked for broadcast if it has ``max_rows`` rows at most; it should be a written table."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
