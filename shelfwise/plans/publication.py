"""Reports published by run date.

Each report has one table in a fixed place, partitioned by run date.  Publishing a date replaces that
date's rows and leaves all others, so dates may be published in any order, and again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans import storage


def publish(reports: Mapping[str, DataFrame], root: str, run_date: dt.date) -> None:
    """Write each report's rows for ``run_date`` to ``<root>/<report>``."""
    for name, report in reports.items():
        dated = report.withColumn("run_date", F.lit(run_date))
        storage.restate_days(dated, f"{root}/{name}", [run_date], "run_date")


def read_report(like: DataFrame, root: str, name: str) -> DataFrame:
    """The published table of a report for all run dates; ``like`` has the report's columns."""
    spark = like.sparkSession
    empty = like.withColumn("run_date", F.lit(None).cast("date")).limit(0)
    if not storage.table_exists(spark, f"{root}/{name}"):
        return empty
    return spark.read.schema(empty.schema).parquet(f"{root}/{name}").select(*empty.columns)


def publication_totals(
    reports: Mapping[str, DataFrame], controls: Mapping[str, str], root: str, run_dates: Iterable[dt.date]
) -> DataFrame:
    """Rows and control total of each published report and run date, also where nothing was published.

    ``controls`` names the column that each report's control total sums.
    """
    wanted = [(day, name) for day in run_dates for name in reports]
    totals = None
    for name, like in reports.items():
        rows = read_report(like, root, name).groupBy("run_date").agg(
            F.count("*").alias("row_count"), F.sum(F.col(controls[name]).cast("decimal(38,2)")).alias("control_total")
        )
        rows = rows.withColumn("report", F.lit(name))
        totals = rows if totals is None else totals.unionByName(rows)
    grid = totals.sparkSession.createDataFrame(wanted, "run_date date, report string")
    return grid.join(totals, ["run_date", "report"], "left").select(
        "run_date",
        "report",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("control_total", F.lit(0)).cast("decimal(38,2)").alias("control_total"),
    )
