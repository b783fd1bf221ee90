"""Sales, staff and board reports built on the two sales facts.

Most reports read the product fact for a month or two and reduce it to their
grain with one aggregate.  The buyer counts (distinct customers per SKU)
group sale lines by SKU; Spark's distinct aggregation first groups by SKU
and customer, so the hottest SKU is spread over as many tasks as it has
distinct buyers before the final count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions.columns import MONEY_TYPE, norm_code
from shelfwise.functions.rules import Rule, classify
from shelfwise.operators.targets import period_label, target_rows
from shelfwise.sources import conform as cf
from shelfwise.sources.conform import DateLike

CAMPAIGN_SCHEMA = "sku string, from_date date, to_date date, unit_bonus decimal(18,2)"
RATE_SCHEMA = "top_category string, rate decimal(9,6)"


def _between(df: DataFrame, col: str, a: dt.date, b: dt.date) -> DataFrame:
    return df.filter((F.col(col) >= F.lit(a)) & (F.col(col) <= F.lit(b)))


def labelled_merchandise(products: DataFrame, rules: Sequence[Rule] = cfg.DEFAULT_CATEGORY_RULES) -> DataFrame:
    """Merchandise SKUs (by category) with the rule-based top-category label."""
    p = cf.merchandise_by_category(cf.products_by_sku(products))
    return p.select("sku", classify(F.col("category"), rules, F.col("top_category")).alias("top_category"))


def category_sales(fact: DataFrame, products: DataFrame, month: DateLike) -> DataFrame:
    """Merchandise sales per SKU and store: daily in the month, monthly for the two before."""
    first, last = cf.month_start(month), cf.month_end(month)
    f = _between(fact, "sale_date", cf.add_months(first, -2), last).join(labelled_merchandise(products), "sku")
    daily = F.col("sale_date") >= F.lit(first)
    grain = F.when(daily, F.lit("day")).otherwise(F.lit("month"))
    period = F.when(daily, F.col("sale_date")).otherwise(F.trunc("sale_date", "month"))
    out = f.groupBy(grain.alias("grain"), period.alias("period_start"), "store_id", "sku", "top_category").agg(
        F.sum("quantity").cast(MONEY_TYPE).alias("quantity"), F.sum("net").cast(MONEY_TYPE).alias("revenue")
    )
    return out.select("grain", "period_start", "store_id", "sku", "top_category", "quantity", "revenue")


def category_mtd_comparison(fact: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Month-to-date merchandise sales per SKU and store beside last month's span."""
    f = fact.withColumn("period", period_label(F.col("sale_date"), as_of)).filter(F.col("period").isNotNull())
    f = f.join(labelled_merchandise(products), "sku")
    out = f.groupBy("store_id", "sku", "period", "top_category").agg(
        F.sum("quantity").cast(MONEY_TYPE).alias("quantity"), F.sum("net").cast(MONEY_TYPE).alias("revenue")
    )
    return out.select("store_id", "sku", "period", "top_category", "quantity", "revenue")


def _store_day_invoice_counts(invoices: DataFrame, first: dt.date, last: dt.date, include_cancelled: bool) -> DataFrame:
    cur = _between(cf.current_invoices(cf.invoices_of_days(invoices, first, last)), "sale_date", first, last)
    if not include_cancelled:
        cur = cur.filter(~F.col("cancelled"))
    return cur.groupBy("sale_date", "store_id").agg(F.count_distinct("invoice_id").alias("store_day_invoices"))


def category_only_baskets(
    lines: DataFrame,
    invoices: DataFrame,
    products: DataFrame,
    targets: DataFrame,
    month: DateLike,
    categories: Sequence[str] = cfg.DEFAULT_BASKET_CATEGORIES,
) -> DataFrame:
    """The month's sale ``lines`` of baskets made only of the chosen top categories."""
    first, last = cf.month_start(month), cf.month_end(month)
    chosen = cf.products_by_sku(products).filter(F.col("top_category").isin(*categories)).select(
        "sku", F.lit(True).alias("_ok")
    )
    l = lines.join(chosen, "sku", "left")
    ok = Window.partitionBy("invoice_id")
    l = l.withColumn("_all_ok", F.min(F.coalesce(F.col("_ok"), F.lit(False)).cast("int")).over(ok) == 1)
    keep = l.filter("_all_ok")
    counts = _store_day_invoice_counts(invoices, first, last, include_cancelled=True)
    mgr = target_rows(targets).filter(F.trunc("month", "month") == F.lit(first)).select("store_id", "manager_code")
    out = keep.join(counts, ["sale_date", "store_id"], "left").join(F.broadcast(mgr), "store_id", "left")
    return out.select(
        "line_id", "invoice_id", "sale_date", "store_id", "sku", "quantity", "subtotal", "seller_code",
        "manager_code", F.col("store_day_invoices").cast("bigint"),
    )


def staff_productivity(store_fact: DataFrame, stores: DataFrame, employees: DataFrame, as_of: DateLike) -> DataFrame:
    """Monthly invoices, basket SKUs, units and net per store and seller, last three full months."""
    d = cf.as_date(as_of)
    this_month = d.replace(day=1)
    first = cf.add_months(this_month, -3)
    last = this_month - dt.timedelta(days=1)
    f = cf.only_locations(_between(store_fact, "sale_date", first, last), stores, cfg.STORE)
    agg = f.groupBy(F.trunc("sale_date", "month").alias("month"), "store_id", "seller_code").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("basket_skus").cast("bigint").alias("basket_skus"),
        F.sum("quantity").cast(MONEY_TYPE).alias("quantity"),
        F.sum("net").cast(MONEY_TYPE).alias("net"),
    )
    emp = employees.select(norm_code("employee_code").alias("seller_code"), F.col("name").alias("seller_name"), "title")
    out = agg.join(emp, "seller_code", "left")
    return out.select("month", "store_id", "seller_code", "seller_name", "title", "invoices", "basket_skus", "quantity", "net")


def commission_months(as_of: DateLike) -> tuple[dt.date, dt.date]:
    """First day of the month before Y's month, and Y (= as_of - 1)."""
    y = cf.as_date(as_of) - dt.timedelta(days=1)
    return cf.add_months(y.replace(day=1), -1), y


def _commissionable(fact: DataFrame, as_of: DateLike) -> DataFrame:
    first, y = commission_months(as_of)
    f = _between(fact, "sale_date", first, cf.month_end(y))
    return f.filter(F.col("title").isNotNull() & (F.col("title") != cfg.STORE_MANAGER_TITLE))


def default_rates(spark: SparkSession) -> DataFrame:
    rows = [(c, Decimal(str(r))) for c, r in cfg.DEFAULT_COMMISSION_RATES]
    return spark.createDataFrame(rows, RATE_SCHEMA)


def default_campaigns(spark: SparkSession) -> DataFrame:
    rows = [(sku, a, b, Decimal(str(bonus))) for sku, a, b, bonus in cfg.DEFAULT_CAMPAIGNS]
    return spark.createDataFrame(rows, CAMPAIGN_SCHEMA)


def category_commission(fact: DataFrame, products: DataFrame, rates: DataFrame, as_of: DateLike) -> DataFrame:
    """Commission per day, seller, store and top category at the category's rate."""
    items = cf.merchandise_by_category(cf.products_by_sku(products)).select("sku", "top_category")
    f = _commissionable(fact, as_of).join(items, "sku")
    agg = f.groupBy("sale_date", "seller_code", "store_id", "top_category").agg(F.sum("net").alias("revenue"))
    r = rates.select("top_category", F.col("rate").cast("decimal(9,6)").alias("rate"))
    j = agg.join(F.broadcast(r), "top_category", "left")
    return j.select(
        "sale_date",
        "seller_code",
        "store_id",
        "top_category",
        F.col("revenue").cast(MONEY_TYPE).alias("revenue"),
        "rate",
        F.round(F.col("rate") * F.col("revenue"), 0).cast("decimal(18,0)").alias("commission"),
    )


def campaign_bonus(fact: DataFrame, campaigns: DataFrame, as_of: DateLike) -> DataFrame:
    """Per-unit campaign bonus per day, seller, store and SKU; campaigns stack."""
    f = _commissionable(fact, as_of).filter(F.col("net") != 0)
    c = campaigns.select(norm_code("sku").alias("sku"), "from_date", "to_date", F.col("unit_bonus").alias("_ub"))
    j = f.join(F.broadcast(c), (f["sku"] == c["sku"]) & f["sale_date"].between(c["from_date"], c["to_date"])).drop(c["sku"])
    per = j.groupBy("sale_date", "seller_code", "store_id", "sku").agg(
        F.first("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("_ub")).alias("bonus")
    )
    return per.select(
        "sale_date", "seller_code", "store_id", "sku",
        F.col("quantity").cast(MONEY_TYPE).alias("quantity"), F.col("bonus").cast(MONEY_TYPE).alias("bonus"),
    )


def seller_daily_feed(store_fact: DataFrame, commission: DataFrame, bonus: DataFrame, as_of: DateLike) -> DataFrame:
    """Per day and seller: invoices and net, commission and bonus, and the payout."""
    first, y = commission_months(as_of)
    last = cf.month_end(y)
    zero = F.lit(0).cast(MONEY_TYPE)
    s = _between(store_fact, "sale_date", first, last).select(
        "sale_date", "seller_code", F.col("invoices").cast("bigint").alias("invoices"), "net",
        zero.alias("commission"), zero.alias("bonus"),
    )
    c = _between(commission, "sale_date", first, last).select(
        "sale_date", "seller_code", F.lit(0).cast("bigint").alias("invoices"), zero.alias("net"),
        F.coalesce(F.col("commission").cast(MONEY_TYPE), zero).alias("commission"), zero.alias("bonus"),
    )
    b = _between(bonus, "sale_date", first, last).select(
        "sale_date", "seller_code", F.lit(0).cast("bigint").alias("invoices"), zero.alias("net"),
        zero.alias("commission"), F.col("bonus").cast(MONEY_TYPE).alias("bonus"),
    )
    agg = s.unionByName(c).unionByName(b).groupBy("sale_date", "seller_code").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.sum("commission").cast(MONEY_TYPE).alias("commission"),
        F.sum("bonus").cast(MONEY_TYPE).alias("bonus"),
    )
    return agg.withColumn("payout", (F.col("commission") + F.col("bonus")).cast(MONEY_TYPE))


def basket_line_detail(
    lines: DataFrame,
    invoices: DataFrame,
    products: DataFrame,
    stock_daily: DataFrame,
    stores: DataFrame,
    month: DateLike,
) -> DataFrame:
    """The month's sale ``lines`` of fully known baskets with basket units, price, DC cost and division."""
    first, last = cf.month_start(month), cf.month_end(month)
    items = cf.products_by_sku(products).select("sku", "list_price", "division", F.lit(True).alias("_known"))
    l = lines.join(items, "sku", "left")
    per_inv = Window.partitionBy("invoice_id")
    l = l.withColumn("basket_units", F.sum("quantity").over(per_inv)).withColumn(
        "_known_units", F.sum(F.when(F.col("_known"), F.col("quantity")).otherwise(F.lit(0))).over(per_inv)
    )
    kept = l.filter(F.col("_known_units") == F.col("basket_units"))
    dc_ids = cf.locations(stores, cfg.DC)
    dc_cost = (
        cf.stock_snapshots(stock_daily, first, last)
        .join(dc_ids, "store_id", "left_semi")
        .groupBy(F.col("snapshot_date").alias("sale_date"), "sku")
        .agg(F.max("cost").alias("dc_cost"))
    )
    rows = kept.join(dc_cost, ["sale_date", "sku"], "left").select(
        "sale_date", "store_id", "line_id", "invoice_id", "sku", "quantity",
        F.col("basket_units").cast(MONEY_TYPE).alias("basket_units"), "list_price", "dc_cost", "division", "seller_code",
    )
    counts = _store_day_invoice_counts(invoices, first, last, include_cancelled=False)
    empty_days = counts.join(rows.select("sale_date", "store_id").distinct(), ["sale_date", "store_id"], "left_anti")
    fill = empty_days.select(
        "sale_date", "store_id",
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("bigint").alias("invoice_id"),
        F.lit(None).cast("string").alias("sku"), F.lit(None).cast(MONEY_TYPE).alias("quantity"),
        F.lit(None).cast(MONEY_TYPE).alias("basket_units"), F.lit(None).cast(MONEY_TYPE).alias("list_price"),
        F.lit(None).cast(MONEY_TYPE).alias("dc_cost"), F.lit(None).cast("string").alias("division"),
        F.lit(None).cast("string").alias("seller_code"),
    )
    out = rows.unionByName(fill).join(counts, ["sale_date", "store_id"], "left")
    return out.select(
        "sale_date", "store_id", "line_id", "invoice_id", "sku", "quantity", "basket_units",
        "list_price", "dc_cost", "division", "seller_code", F.col("store_day_invoices").cast("bigint"),
    )


def _buyer_key_parts(lines: DataFrame) -> DataFrame:
    return lines.select(
        "sku",
        "subtotal",
        F.when(~F.col("is_anonymous"), F.col("customer_code")).alias("_member"),
        F.when(F.col("is_anonymous"), F.col("invoice_id")).alias("_anon_invoice"),
    )


def sku_customer_reach(lines: DataFrame) -> DataFrame:
    """Distinct buyers (each anonymous invoice its own) and gross revenue per SKU of the sale lines."""
    return _buyer_key_parts(lines).groupBy("sku").agg(
        (F.count_distinct("_member") + F.count_distinct("_anon_invoice")).cast("bigint").alias("buyers"),
        F.sum("subtotal").cast(MONEY_TYPE).alias("gross"),
    )


def approx_sku_customer_reach(lines: DataFrame, log_buckets: int = 14) -> DataFrame:
    """sku_customer_reach with estimates from sketches in place of exact distinct counts."""
    lines = _buyer_key_parts(lines)
    buyers = [F.hll_sketch_estimate(F.hll_sketch_agg(c, log_buckets)) for c in ("_member", "_anon_invoice")]
    return lines.groupBy("sku").agg(
        (buyers[0] + buyers[1]).cast("double").alias("buyers_est"),
        F.sum("subtotal").cast(MONEY_TYPE).alias("gross"),
    )


def sku_stock_vs_sales(
    fact: DataFrame,
    products: DataFrame,
    stock_daily: DataFrame,
    stores: DataFrame,
    reach_yesterday: DataFrame,
    as_of: DateLike,
    days: int = 31,
) -> DataFrame:
    """Per product: chain stock, list price and DC cost today beside the last ``days`` of sales."""
    d = cf.as_date(as_of)
    chain = cf.stock_snapshots(stock_daily, d, d).groupBy("sku").agg(F.sum("on_hand").alias("chain_stock"))
    dc = cf.dc_snapshot(stock_daily, stores, d).select("sku", "dc_cost")
    sales = _between(fact, "sale_date", d - dt.timedelta(days=days), d - dt.timedelta(days=1)).groupBy("sku").agg(
        F.sum("quantity").alias("qty_31"), F.sum("net").alias("net_31")
    )
    reach = reach_yesterday.select("sku", F.col("buyers").alias("_b"))
    p = products.select("sku", "list_price", norm_code("sku").alias("_k"))
    j = (
        p.join(chain.withColumnRenamed("sku", "_k"), "_k", "left")
        .join(dc.withColumnRenamed("sku", "_k"), "_k", "left")
        .join(sales.withColumnRenamed("sku", "_k"), "_k", "left")
        .join(reach.withColumnRenamed("sku", "_k"), "_k", "left")
    )
    return j.select(
        "sku",
        F.col("chain_stock").cast(MONEY_TYPE).alias("chain_stock"),
        "list_price",
        "dc_cost",
        F.col("qty_31").cast(MONEY_TYPE).alias("qty_31"),
        F.col("net_31").cast(MONEY_TYPE).alias("net_31"),
        F.coalesce("_b", F.lit(0)).cast("bigint").alias("buyers_y"),
    )


def profit_history_range(as_of: DateLike) -> tuple[dt.date, dt.date]:
    d = cf.as_date(as_of)
    return cf.add_months(d.replace(day=1), -6), d - dt.timedelta(days=1)


def product_profit_history(
    fact: DataFrame,
    lines: DataFrame,
    return_docs: DataFrame,
    return_lines: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Day x SKU x store quantity, revenue, profit and distinct buyers for [start, end].

    Buyers come from the invoice ``lines`` of that day, store and SKU (any invoice
    status), leaving out a line when a return linked to its invoice has a line
    of the same SKU and quantity; all anonymous buyers together count as one.
    """
    f = _between(fact, "sale_date", cf.as_date(start), cf.as_date(end)).groupBy("sale_date", "sku", "store_id").agg(
        F.sum("quantity").cast(MONEY_TYPE).alias("quantity"),
        F.sum("net").cast(MONEY_TYPE).alias("revenue"),
        F.sum("profit").cast(MONEY_TYPE).alias("profit"),
    )
    rdocs = return_docs.select(norm_code("return_code").alias("return_code"), "invoice_id").filter(
        F.col("invoice_id").isNotNull()
    ).dropDuplicates(["return_code"])
    rl = return_lines.dropDuplicates(["line_id"]).select(
        norm_code("return_code").alias("return_code"), norm_code("sku").alias("sku"), "quantity"
    )
    returned = rl.join(rdocs, "return_code").select("invoice_id", "sku", "quantity").distinct()
    kept = lines.join(returned, ["invoice_id", "sku", "quantity"], "left_anti")
    buyers = kept.groupBy("sale_date", "sku", "store_id").agg(
        F.count_distinct(F.coalesce(F.col("customer_code"), F.lit(""))).alias("buyers")
    )
    out = f.join(buyers, ["sale_date", "sku", "store_id"], "left")
    return out.select(
        "sale_date", "sku", "store_id", "quantity", "revenue", "profit",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
    )


def store_profit_ranking(fact: DataFrame, products: DataFrame, month: DateLike) -> DataFrame:
    """The month's product fact rows with their store's revenue, profit and dense ranks."""
    first, last = cf.month_start(month), cf.month_end(month)
    f = _between(fact, "sale_date", first, last)
    labels = cf.products_by_sku(products).select(
        "sku", classify(F.col("category"), cfg.DEFAULT_CATEGORY_RULES, F.col("top_category")).alias("top_category")
    )
    per_store = f.groupBy("store_id").agg(
        F.sum("net").cast(MONEY_TYPE).alias("store_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(MONEY_TYPE).alias("store_profit"),
    )
    # one row per store: a fixed, small table, ranked in one window and broadcast back
    ranked = per_store.select(
        "*",
        F.dense_rank().over(Window.orderBy(F.col("store_revenue").desc())).cast("int").alias("revenue_rank"),
        F.dense_rank().over(Window.orderBy(F.col("store_profit").desc())).cast("int").alias("profit_rank"),
    )
    out = f.join(labels, "sku", "left").join(F.broadcast(ranked), "store_id")
    return out.select(
        "sale_date", "store_id", "sku", "seller_code", "top_category", "net", "profit",
        "store_revenue", "store_profit", "revenue_rank", "profit_rank",
    )
