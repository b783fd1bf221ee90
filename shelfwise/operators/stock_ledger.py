"""Closing stocks against the movements between them.

Snapshots and movements become one long table of signed quantities and are summed once per day,
location and SKU, so the largest tables are reduced before they are shuffled and no
two of them are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions.columns import MONEY_TYPE
from shelfwise.operators.inventory import moves
from shelfwise.sources import conform as cf
from shelfwise.sources.conform import DateLike

MOVEMENTS = ("sold", "returned", "received", "sent")
MEASURES = ("opening", "closing", "cost", *MOVEMENTS)


def _entry(df: DataFrame, day: str | Column, store: str, **measures: str) -> DataFrame:
    """Rows of the long table: day, location, SKU and all measures, NULL where not given."""
    found = [F.col(measures[m]) if m in measures else F.lit(None) for m in MEASURES]
    day = F.col(day) if isinstance(day, str) else day
    return df.select(
        day.alias("day"), F.col(store).alias("store_id"), "sku", *(c.cast(MONEY_TYPE).alias(m) for c, m in zip(found, MEASURES, strict=True))
    )


def stock_reconciliation(
    sold: DataFrame, returned: DataFrame, stock_daily: DataFrame, stock_moves: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Expected and actual closing stock per day, location and SKU with snapshots on both sides of the day.

    ``sold`` and ``returned`` are the sale and completed return lines of the range.  Deliveries count on the day they
    arrive, transfers leave on the day they are made.  ``difference`` is what the movements don't explain.
    """
    first, last = cf.as_date(start), cf.as_date(end)
    snaps = cf.stock_snapshots(stock_daily, first, last + dt.timedelta(days=1))
    single = moves(stock_moves)
    arrived = single.filter(F.col("status") == cfg.MOVE_RECEIVED)
    left = single.filter((F.col("kind") == "transfer") & F.col("status").isin(cfg.MOVE_IN_TRANSIT, cfg.MOVE_RECEIVED))
    entries = (
        _entry(snaps, "snapshot_date", "store_id", opening="on_hand")
        .union(_entry(snaps, F.date_sub("snapshot_date", 1), "store_id", closing="on_hand", cost="cost"))
        .union(_entry(sold, "sale_date", "store_id", sold="quantity"))
        .union(_entry(returned, "return_date", "store_id", returned="quantity"))
        .union(_entry(arrived, F.to_date("received_at"), "to_store_id", received="quantity"))
        .union(_entry(left, F.to_date("created_at"), "from_store_id", sent="quantity"))
    )
    entries = entries.filter(F.col("day").between(F.lit(first), F.lit(last)))
    summed = entries.groupBy("day", "store_id", "sku").agg(*(F.sum(m).cast(MONEY_TYPE).alias(m) for m in MEASURES))
    both = summed.filter("opening is not null and closing is not null").fillna(0, list(MOVEMENTS))
    expected = F.col("opening") + F.col("received") + F.col("returned") - F.col("sold") - F.col("sent")
    difference = F.col("closing") - expected
    return both.select(
        "day",
        "store_id",
        "sku",
        "opening",
        *MOVEMENTS,
        expected.cast(MONEY_TYPE).alias("expected"),
        "closing",
        difference.cast(MONEY_TYPE).alias("difference"),
        F.round(difference * F.col("cost"), 2).cast(MONEY_TYPE).alias("difference_value"),
    )
