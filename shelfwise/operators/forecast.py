"""Forecast of store sales for targets and rosters.

A store's level is its own, but its week looks like that of the chain: single store days
vary too much to learn seven weekdays from one store.  Both parts are sums over the stored
store fact, at most one row for each store and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_TYPE
from shelfwise.sources import conform as cf
from shelfwise.sources.conform import DateLike

#: Whole weeks that the weekday shares of the chain and the level of a store come from.
SHARE_WEEKS = 26
LEVEL_WEEKS = 16


def store_sales_forecast(
    store_fact: DataFrame, cutoff: DateLike, days: int = 30, active_days: int = 56
) -> DataFrame:
    """Expected net sales per store for each of the ``days`` after ``cutoff``, beside the actual ones.

    Covers the stores with a row in ``store_fact`` on the last ``active_days`` up to the cutoff.  Only days up to the cutoff
    are learned from.  Days without a row count as zero, but not those before a store's first sale
    in that time; forecasts are never negative.
    """
    last = cf.as_date(cutoff)

    def back(n: int) -> dt.date:
        return last - dt.timedelta(days=n - 1)

    net = store_fact.groupBy("sale_date", "store_id").agg(F.sum("net").alias("net"))
    past = net.filter(F.col("sale_date").between(F.lit(back(7 * SHARE_WEEKS)), F.lit(last)))
    weekly = past.groupBy(F.dayofweek("sale_date").alias("weekday")).agg(F.sum("net").cast("double").alias("weekday_net"))
    chain = past.agg(F.sum("net").cast("double").alias("chain_net"))
    share = F.when(F.col("chain_net") > 0, F.greatest(F.lit(0.0), 7 * F.col("weekday_net") / F.col("chain_net"))).otherwise(1.0)
    shares = cf.with_totals(weekly, chain).select("weekday", share.alias("share"))
    in_level = F.col("sale_date") >= F.lit(back(7 * LEVEL_WEEKS))
    open_days = F.least(F.lit(7 * LEVEL_WEEKS), F.datediff(F.lit(last), F.min("sale_date")) + 1)
    levels = (
        past.groupBy("store_id")
        .agg(
            (F.sum(F.when(in_level, F.col("net"))).cast("double") / open_days).alias("level"),
            F.max("sale_date").alias("latest"),
        )
        .filter(F.col("latest") >= F.lit(back(active_days)))
    )
    ahead = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days)))
    grid = levels.withColumn("day", F.explode(ahead)).withColumn("weekday", F.dayofweek("day"))
    actual = net.select(F.col("sale_date").alias("day"), "store_id", F.col("net").alias("actual"))
    out = grid.join(F.broadcast(shares), "weekday", "left").join(actual, ["day", "store_id"], "left")
    expected = F.greatest(F.lit(0.0), F.col("level") * F.coalesce("share", F.lit(0.0)))
    return out.select(
        "day", "store_id", expected.alias("forecast"), F.coalesce("actual", F.lit(0)).cast(MONEY_TYPE).alias("actual")
    )
