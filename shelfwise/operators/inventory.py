"""Stock position, trend, stock-out days, lots and the monthly supply KPIs.

Stock snapshots are the largest table after the sales lines (location x SKU
x day).  Every job here filters snapshots by date first, which the Parquet
reader turns into row-group skipping, and aggregates before joining.  Sales
come from the product fact, also reduced to the job's grain first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions.columns import MONEY_TYPE, ddmmyyyy_date, dmy_date, norm_code
from shelfwise.sources import conform as cf
from shelfwise.sources.conform import DateLike

D = dt.timedelta


def _not_in_categories(df: DataFrame, products: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Rows whose SKU is not a product of the given categories (unknown SKUs stay)."""
    banned = cf.products_by_sku(products).filter(F.col("category").isin(*categories)).select("sku")
    return df.join(banned, "sku", "left_anti")


def stock_sales_position(
    fact: DataFrame,
    stock_daily: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    as_of: DateLike,
    lookback_days: int = 91,
) -> DataFrame:
    """Today's stock rows with the last ``lookback_days`` of sales, valued at DC cost."""
    d = cf.as_date(as_of)
    snap = cf.stock_snapshots(stock_daily, d, d)
    snap = cf.without_locations(snap, stores, cfg.HOLDING)
    snap = _not_in_categories(snap, products, cfg.STOCK_POSITION_EXCLUDED_CATEGORIES)
    sales = (
        fact.filter((F.col("sale_date") >= F.lit(d - D(days=lookback_days))) & (F.col("sale_date") <= F.lit(d - D(days=1))))
        .groupBy("store_id", "sku")
        .agg(F.sum("quantity").alias("qty"), F.sum("net").alias("net"))
    )
    dc = cf.dc_snapshot(stock_daily, stores, d).select("sku", "dc_cost")
    j = snap.select("store_id", "sku", "on_hand").join(sales, ["store_id", "sku"], "left").join(dc, "sku", "left")
    zero = F.lit(0).cast(MONEY_TYPE)
    qty = F.coalesce("qty", zero)
    net = F.coalesce("net", zero)
    cos = qty * F.col("dc_cost")
    return j.select(
        "store_id",
        "sku",
        "on_hand",
        qty.cast(MONEY_TYPE).alias("qty"),
        net.cast(MONEY_TYPE).alias("net"),
        "dc_cost",
        cos.cast(MONEY_TYPE).alias("cost_of_sales"),
        (F.col("on_hand") * F.col("dc_cost")).cast(MONEY_TYPE).alias("stock_value"),
        (net - cos).cast(MONEY_TYPE).alias("profit"),
    )


def inventory_trend(stock_daily: DataFrame, products: DataFrame, as_of: DateLike, days: int = 91) -> DataFrame:
    """Closing units and value per location, SKU and closing day."""
    d = cf.as_date(as_of)
    snap = cf.stock_snapshots(stock_daily, d - D(days=days), d - D(days=1))
    snap = _not_in_categories(snap, products, cfg.TREND_EXCLUDED_CATEGORIES)
    day = F.date_sub("snapshot_date", 1)
    return snap.select(
        day.alias("stock_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        "store_id",
        "sku",
        F.round("on_hand", 0).cast("decimal(18,0)").alias("units"),
        F.round(F.col("on_hand") * F.col("cost"), 0).cast("decimal(18,0)").alias("value"),
    )


def moves(stock_moves: DataFrame) -> DataFrame:
    """Stock moves, one row per move_id, sku normalised."""
    return stock_moves.dropDuplicates(["move_id"]).withColumn("sku", norm_code("sku"))


def first_receipts(stock_moves: DataFrame) -> DataFrame:
    """Date of the first received transfer per destination store and SKU."""
    m = moves(stock_moves).filter((F.col("kind") == "transfer") & (F.col("status") == cfg.MOVE_RECEIVED))
    return m.groupBy(F.col("to_store_id").alias("store_id"), "sku").agg(
        F.min(F.to_date("received_at")).alias("first_receipt")
    ).filter(F.col("first_receipt").isNotNull())


def stockout_days(
    stock_daily: DataFrame,
    stock_moves: DataFrame,
    stores: DataFrame,
    as_of: DateLike,
    gate: str = "first_receipt",
    days: int = 90,
) -> DataFrame:
    """Distinct closing days with zero stock per selling store and SKU."""
    if gate not in ("first_receipt", "none"):
        raise ValueError("gate must be 'first_receipt' or 'none'")
    d = cf.as_date(as_of)
    snap = cf.stock_snapshots(stock_daily, d - D(days=days - 1), d)
    snap = cf.only_locations(snap, stores, cfg.STORE, cfg.ONLINE)
    zero = snap.filter(F.col("on_hand") == 0).select("store_id", "sku", F.date_sub("snapshot_date", 1).alias("c"))
    receipts = first_receipts(stock_moves)
    if gate == "first_receipt":
        zero = zero.join(receipts, ["store_id", "sku"]).filter(F.col("c") >= F.col("first_receipt"))
    else:
        zero = zero.join(receipts, ["store_id", "sku"], "left")
    return zero.groupBy("store_id", "sku").agg(
        F.min("first_receipt").alias("first_receipt"), F.count_distinct("c").cast("int").alias("stockout_days")
    )


def lot_dates(lots: DataFrame) -> DataFrame:
    """Lots (one per lot_id and snapshot) with receipt and expiry dates parsed."""
    l = lots.dropDuplicates(["lot_id", "snapshot_date"]).withColumn("sku", norm_code("sku"))
    receipt = ddmmyyyy_date(F.regexp_replace(F.col("lot_name"), "/", ""))
    # the text after the first hyphen, trimmed; NULL when there is none
    after = F.when(
        F.instr("lot_label", "-") > 0, F.trim(F.expr("substring(lot_label, instr(lot_label, '-') + 1)"))
    )
    return l.withColumn("receipt_date", receipt).withColumn("expiry_date", dmy_date(after))


def lot_register(lots: DataFrame, stores: DataFrame, as_of: DateLike) -> DataFrame:
    """The DC's non-empty lots of the snapshot dated ``as_of``, ranked for FEFO picking."""
    d = cf.as_date(as_of)
    l = lot_dates(lots.filter(F.col("snapshot_date") == F.lit(d)))
    l = cf.only_locations(l, stores, cfg.DC).filter(F.col("on_hand") != 0)
    w = Window.partitionBy("sku").orderBy(
        F.col("expiry_date").asc_nulls_first(), F.col("receipt_date").asc_nulls_first(), F.col("lot_id")
    )
    return l.select(
        "lot_id",
        "sku",
        "on_hand",
        "receipt_date",
        "expiry_date",
        F.row_number().over(w).cast("int").alias("pick_rank"),
    )


def expiry_warnings(
    lots: DataFrame,
    as_of: DateLike,
    policy: DataFrame | None = None,
    default_warn_days: int = 30,
) -> DataFrame:
    """Lots at any location expiring within the SKU's window (or already expired).

    ``policy`` has columns sku, warn_days; SKUs without a row use
    ``default_warn_days``.
    """
    d = cf.as_date(as_of)
    l = lot_dates(lots.filter(F.col("snapshot_date") == F.lit(d))).filter(
        (F.col("on_hand") > 0) & F.col("expiry_date").isNotNull()
    )
    if policy is None:
        l = l.withColumn("_warn", F.lit(None).cast("int"))
    else:
        pol = policy.select(norm_code("sku").alias("sku"), F.col("warn_days").cast("int").alias("_warn"))
        l = l.join(pol.dropDuplicates(["sku"]), "sku", "left")
    warn = F.coalesce(F.col("_warn"), F.lit(default_warn_days))
    days_left = F.datediff("expiry_date", F.lit(d))
    out = l.select(
        "lot_id",
        "store_id",
        "sku",
        "on_hand",
        "expiry_date",
        days_left.cast("int").alias("days_left"),
        warn.cast("int").alias("warn_days"),
        F.col("_warn").isNotNull().alias("has_policy"),
    )
    return out.filter(F.col("days_left") <= F.col("warn_days"))


def expiry_loss_forecast(
    fact: DataFrame, lots: DataFrame, stock_daily: DataFrame, stores: DataFrame, as_of: DateLike, lookback_days: int = 91
) -> DataFrame:
    """Units of each non-empty lot that will sell before it expires, and those that won't, with their cost.

    A location sells a SKU at the rate of the last ``lookback_days`` (the DC at that of all locations) and
    takes the lot that expires first.  Until a lot expires, ``reach`` units of the SKU sell; what earlier lots took of them is gone.
    ``reach`` never falls from lot to lot, so the units used up to a lot are its running stock, less the most
    by which that ever went beyond ``reach``: a running minimum, no loop.
    """
    d = cf.as_date(as_of)
    sold = fact.filter(F.col("sale_date").between(F.lit(d - D(days=lookback_days)), F.lit(d - D(days=1))))
    per_store = sold.groupBy("store_id", "sku").agg(F.sum("quantity").alias("store_demand"))
    chain = sold.groupBy("sku").agg(F.sum("quantity").alias("chain_demand"))
    dc = cf.locations(stores, cfg.DC).withColumn("is_dc", F.lit(True))
    cost = cf.stock_snapshots(stock_daily, d, d).select("store_id", "sku", "cost")
    l = lot_dates(lots.filter(F.col("snapshot_date") == F.lit(d))).filter("on_hand > 0 and expiry_date is not null")
    l = l.join(dc, "store_id", "left").join(per_store, ["store_id", "sku"], "left").join(chain, "sku", "left")
    l = l.join(cost, ["store_id", "sku"], "left").withColumn("days_left", F.datediff("expiry_date", F.lit(d)))
    demand = F.coalesce(F.when(F.col("is_dc"), F.col("chain_demand")).otherwise(F.col("store_demand")), F.lit(0))
    l = l.withColumn("demand", F.greatest(demand, F.lit(0)).cast(MONEY_TYPE))
    reach = F.call_function("div", F.col("demand") * F.greatest("days_left", F.lit(0)), F.lit(lookback_days - 1))
    order = Window.partitionBy("store_id", "sku").orderBy("expiry_date", F.col("receipt_date").asc_nulls_first(), "lot_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    l = l.withColumn("stock", F.sum("on_hand").over(upto)).withColumn("beyond", F.min(reach - F.col("stock")).over(upto))
    l = l.withColumn("used", F.col("stock") + F.least(F.lit(0), "beyond"))
    sells = F.col("used") - F.coalesce(F.lag("used").over(order), F.lit(0))
    l = l.withColumn("sold", sells.cast(MONEY_TYPE)).withColumn("unsold", (F.col("on_hand") - F.col("sold")).cast(MONEY_TYPE))
    loss = F.round(F.col("unsold") * F.col("cost"), 2).cast(MONEY_TYPE).alias("loss")
    return l.select("lot_id", "store_id", "sku", "expiry_date", "days_left", "on_hand", "demand", "sold", "unsold", loss)


def buyer_margin_kpi(fact: DataFrame, products: DataFrame, month: DateLike) -> DataFrame:
    """Monthly quantity, revenue and margin per buyer and merchandise SKU."""
    first, last = cf.month_start(month), cf.month_end(month)
    f = fact.filter((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") <= F.lit(last)))
    items = cf.merchandise(cf.products_by_sku(products)).select("sku", "buyer", "division")
    j = f.join(items, "sku")
    per = j.groupBy("buyer", "sku", "division").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("net").alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).alias("profit"),
    )
    div = per.groupBy("division").agg(
        F.sum("revenue").alias("_dr"), F.sum("profit").alias("_dp")
    )
    div = div.select(
        "division",
        F.when(F.col("_dr") == 0, F.lit(0.0)).otherwise(F.col("_dp").cast("double") / F.col("_dr").cast("double")).alias("division_margin"),
    )
    out = per.join(div, "division", "left")
    margin = F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(
        F.col("profit").cast("double") / F.col("revenue").cast("double")
    )
    return out.select(
        "buyer",
        "sku",
        "division",
        F.col("quantity").cast(MONEY_TYPE).alias("quantity"),
        F.col("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.col("profit").cast(MONEY_TYPE).alias("profit"),
        F.coalesce(margin, F.lit(0.0)).alias("margin"),
        F.coalesce("division_margin", F.lit(0.0)).alias("division_margin"),
    )


def availability_kpi(
    fact: DataFrame,
    stock_daily: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    month: DateLike,
) -> DataFrame:
    """Dense day x merchandise SKU grid for the month with stock-outs and revenue."""
    first, last = cf.month_start(month), cf.month_end(month)
    items = cf.merchandise(cf.products_by_sku(products)).select("sku", "planner", "list_price")
    grid = items.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    snap = cf.stock_snapshots(stock_daily, first, last)
    zero = (
        cf.only_locations(snap, stores, cfg.STORE)
        .filter(F.col("on_hand") == 0)
        .groupBy(F.col("snapshot_date").alias("day"), "sku")
        .agg(F.count_distinct("store_id").alias("zero_stores"))
    )
    dc = (
        cf.only_locations(snap, stores, cfg.DC)
        .groupBy(F.col("snapshot_date").alias("day"), "sku")
        .agg(F.max("cost").alias("dc_cost"))
    )
    rev = (
        fact.filter((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") <= F.lit(last)))
        .groupBy(F.col("sale_date").alias("day"), "sku")
        .agg(F.sum("net").alias("revenue"))
    )
    out = grid.join(zero, ["day", "sku"], "left").join(rev, ["day", "sku"], "left").join(dc, ["day", "sku"], "left")
    return out.select(
        "day",
        "sku",
        "planner",
        F.coalesce("zero_stores", F.lit(0)).cast("int").alias("zero_stores"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        "dc_cost",
        "list_price",
    )
