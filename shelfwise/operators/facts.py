"""The two core sales facts and their building blocks.

* ``daily_product_sales``: net sales, quantity, cost and profit per day,
  store, SKU and seller, returns included (valued against the original sale).
* ``daily_store_sales``: invoices, customers, basket SKUs, quantity, gross
  and net per day, store and seller, net of return reversals.

Both facts are computed for a whole day range in one pass: the date filter
is applied to the invoice headers (pushed into the Parquet scan), sale lines
are shuffled once by invoice, and the fact grain is reached through partial
(map-side) aggregation, so a hot SKU or a flagship store only adds rows to
the partial aggregates, never to a single task's input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions.columns import (
    MONEY_TYPE,
    epoch_utc_date,
    month_key,
    norm_code,
    ratio_round,
    seller_code,
    year_key,
)
from shelfwise.functions.rules import Rule, classify, first_rule_index, label_of_index
from shelfwise.sources import conform as cf
from shelfwise.sources.conform import DateLike
from shelfwise.sources.tables import Sources


#: Kinds of ledger lines.
SALE, CANCELLED, RETURN = "sale", "cancelled", "return"


def _m(c: Column) -> Column:
    return c.cast(MONEY_TYPE)


# --------------------------------------------------------------------------
# Line-level building blocks
# --------------------------------------------------------------------------


def prorated_line_net(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sale lines of all days with the invoice discount prorated onto them."""
    lines = cf.sale_lines(invoice_lines, invoices)
    return lines.select(
        "line_id", "invoice_id", "store_id", "sale_date", "sku", "quantity", "subtotal", "net"
    )


def seller_attribution(invoice_lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Seller code of each line (one per line_id) and the matching employee."""
    lines = invoice_lines.select("line_id", "seller_label").dropDuplicates(["line_id"])
    lines = lines.withColumn("seller_code", seller_code("seller_label"))
    emp = employees.select(
        norm_code("employee_code").alias("seller_code"),
        F.col("name").alias("seller_name"),
        "title",
        F.lit(True).alias("matched"),
    )
    out = lines.join(emp, "seller_code", "left")
    return out.select(
        "line_id",
        "seller_label",
        "seller_code",
        "seller_name",
        "title",
        F.coalesce("matched", F.lit(False)).alias("matched"),
    )


def with_employee_status(df: DataFrame, employees: DataFrame, day_col: str = "sale_date") -> DataFrame:
    """Add seller_name, title, seller_status and terminated_date on the row's day.

    ``terminated`` when the employee is flagged and the termination date (UTC
    date of the epoch, none when 0) is on or before the day; ``active`` for
    other known employees; NULL for 'Undefined' and unknown codes.
    """
    emp = employees.select(
        norm_code("employee_code").alias("seller_code"),
        F.col("name").alias("seller_name"),
        "title",
        "is_terminated",
        epoch_utc_date("terminated_epoch").alias("terminated_date"),
        F.lit(True).alias("_known"),
    )
    out = df.join(emp, "seller_code", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit(None).cast("string"))
        .when(
            F.col("is_terminated") & (F.col("terminated_date") <= F.col(day_col)),
            F.lit("terminated"),
        )
        .otherwise(F.lit("active"))
    )
    return out.withColumn("seller_status", status).drop("_known", "is_terminated")


def seller_status_on_sale_day(
    invoice_lines: DataFrame, invoices: DataFrame, employees: DataFrame
) -> DataFrame:
    """Each (sale day, seller) of the sale lines with the employee's status that day."""
    pairs = cf.sale_lines(invoice_lines, invoices).select("sale_date", "seller_code").distinct()
    out = with_employee_status(pairs, employees)
    return out.select(
        "sale_date", "seller_code", "seller_name", "title", "seller_status", "terminated_date"
    )


def category_rule_labels(
    products: DataFrame,
    rules: tuple[Rule, ...] = cfg.DEFAULT_CATEGORY_RULES,
    keep_existing: bool = True,
) -> DataFrame:
    """Top-category label per product by ordered rules on its category."""
    idx = first_rule_index(F.col("category"), rules)
    keep = F.col("top_category").isNotNull() & (F.trim("top_category") != "")
    if keep_existing:
        index = F.when(keep, F.lit(None).cast("int")).otherwise(idx)
        label = F.when(keep, F.col("top_category")).otherwise(label_of_index(idx, rules))
    else:
        index = idx
        label = label_of_index(idx, rules)
    return products.select("product_id", "sku", "category", label.alias("label"), index.alias("rule_index"))


def top_category_labels(products: DataFrame, rules: tuple[Rule, ...] = cfg.DEFAULT_CATEGORY_RULES) -> DataFrame:
    """sku (normalised) -> top_category by the rules, an existing label first."""
    p = cf.products_by_sku(products)
    return p.select("sku", classify(F.col("category"), rules, F.col("top_category")).alias("top_category"))


# --------------------------------------------------------------------------
# Returns
# --------------------------------------------------------------------------


def valued_return_lines(
    return_docs: DataFrame,
    return_lines: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Completed return lines valued as negative sales on the return's day.

    Unlinked: value = -quantity * price.  Linked: the original invoice's
    prorated net N and quantity Q for that SKU (all its lines, whatever the
    invoice's status), value = -round(N * quantity / Q, 2).  A linked line
    whose invoice has no line of the SKU is dropped.

    Only the invoices that were returned against are re-priced: their ids
    are semi-joined into the line scan first.
    """
    rl = cf.completed_return_lines(return_docs, return_lines, start, end)
    returned_ids = rl.filter(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
    inv = invoices.join(returned_ids, "invoice_id", "left_semi")
    lines = invoice_lines.join(returned_ids, "invoice_id", "left_semi")
    valued = value_returns(rl, cf.invoice_lines_of(lines, inv, include_cancelled=True))
    return valued.filter("invoice_id is null or sold").select(
        "line_id",
        "return_code",
        "return_date",
        "store_id",
        "sku",
        "seller_code",
        F.col("invoice_id").isNotNull().alias("linked"),
        _m(-F.col("quantity")).alias("qty"),
        "value",
    )


def value_returns(returned: DataFrame, priced: DataFrame) -> DataFrame:
    """Add ``value`` to return lines, what they take off sales, and ``sold``, whether the linked invoice has the SKU.

    ``value`` is NULL where it has not.  ``priced`` holds the lines of (at least) the linked invoices, of any status, with their prorated net.
    """
    per_sku = priced.groupBy("invoice_id", "sku").agg(
        F.sum("net").alias("orig_net"), F.sum("quantity").alias("orig_qty"), F.lit(True).alias("sold")
    )
    original = -ratio_round(F.col("orig_net") * F.col("quantity"), F.col("orig_qty"), 2)
    value = F.when(F.col("invoice_id").isNull(), -(F.col("quantity") * F.col("price"))).otherwise(original)
    return returned.join(per_sku, ["invoice_id", "sku"], "left").withColumn("value", _m(value)).drop("orig_net", "orig_qty")


def returns_with_invoice(
    return_docs: DataFrame,
    return_lines: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Completed return lines with ``invoice_known`` (a linked invoice that is not cancelled) and its number of SKUs."""
    rl = cf.completed_return_lines(return_docs, return_lines, start, end)
    ids = rl.filter(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
    linked = invoices.join(ids, "invoice_id", "left_semi")
    sold = cf.sale_lines(invoice_lines.join(ids, "invoice_id", "left_semi"), linked)
    return with_invoice(rl, cf.current_invoices(linked), sold)


def with_invoice(returned: DataFrame, current: DataFrame, sold: DataFrame) -> DataFrame:
    """Add ``invoice_known`` and ``invoice_skus`` from current invoices and sale lines, at least the linked ones."""
    known = current.filter(~F.col("cancelled")).select("invoice_id", F.lit(True).alias("invoice_known"))
    skus = sold.groupBy("invoice_id").agg(F.count_distinct("sku").cast("int").alias("invoice_skus"))
    return returned.join(known.join(skus, "invoice_id", "left"), "invoice_id", "left")


def return_reversals(
    return_docs: DataFrame,
    return_lines: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    known_invoices_only: bool = False,
) -> DataFrame:
    """Per completed return, the counts and value the store fact subtracts.

    skus = -(distinct SKUs returned), quantity = -sum(quantity),
    value = -sum(quantity * price).  invoices and customers are -1 when the
    return is unlinked, or when it returns as many distinct SKUs as its
    (non-cancelled) invoice sold; else 0.  With ``known_invoices_only`` a
    linked return whose invoice is missing or cancelled is left out
    entirely (the intraday rule).
    """
    lines = returns_with_invoice(return_docs, return_lines, invoices, invoice_lines, start, end)
    return reversals_of_lines(lines, known_invoices_only)


def reversals_of_lines(lines: DataFrame, known_invoices_only: bool = False) -> DataFrame:
    """``return_reversals`` from the lines of ``returns_with_invoice``."""
    per_ret = lines.groupBy("return_code", "invoice_id", "store_id", "return_date").agg(
        F.count_distinct("sku").alias("n_sku"),
        F.sum("quantity").alias("q"),
        F.sum(F.col("quantity") * F.col("price")).alias("v"),
        F.min_by("seller_code", "line_id").alias("seller_code"),
        F.max("invoice_skus").alias("inv_skus"),
        F.max("invoice_known").alias("known"),
    )
    if known_invoices_only:
        per_ret = per_ret.filter(F.col("invoice_id").isNull() | F.col("known"))
    full = F.col("invoice_id").isNull() | (F.col("inv_skus") == F.col("n_sku"))
    whole = F.when(full, F.lit(-1)).otherwise(F.lit(0))
    return per_ret.select(
        "return_code",
        "return_date",
        "store_id",
        "seller_code",
        whole.alias("invoices"),
        whole.alias("customers"),
        (-F.col("n_sku")).cast("int").alias("skus"),
        _m(-F.col("q")).alias("quantity"),
        _m(-F.col("v")).alias("value"),
    )


# --------------------------------------------------------------------------
# Lines of a range of days, from the stored ledger where there is one
# --------------------------------------------------------------------------


def _days(df: DataFrame, start: DateLike | None, end: DateLike | None, column: str = "sale_date") -> DataFrame:
    return df.filter(cf.days_between(F.col(column), start, end))


def sold_lines(
    src: Sources, start: DateLike | None = None, end: DateLike | None = None, include_cancelled: bool = False
) -> DataFrame:
    """Sale lines of the days (all without a range) with their prorated net; with ``include_cancelled`` also those of cancelled invoices."""
    columns = [
        "line_id", "invoice_id", "store_id", "sale_date", "customer_code", F.col("customer_code").isNull().alias("is_anonymous"),
        "sku", "quantity", "price", "subtotal", "seller_code", "net",
    ]
    if src.stored is None:
        return cf.invoice_lines_of(src.invoice_lines, src.invoices, include_cancelled, start, end).select(*columns)
    kinds = [SALE, CANCELLED] if include_cancelled else [SALE]
    rows = _days(src.stored.ledger, start, end, "day").filter(F.col("kind").isin(kinds))
    return rows.withColumnsRenamed({"day": "sale_date", "gross": "subtotal"}).select(*columns)


def returned_lines(src: Sources, start: DateLike, end: DateLike) -> DataFrame:
    """Completed return lines of the days, with what ``returns_with_invoice`` adds."""
    if src.stored is None:
        return returns_with_invoice(src.return_docs, src.return_lines, src.invoices, src.invoice_lines, start, end)
    return lines_of_returns(_days(src.stored.ledger, start, end, "day"))


def lines_of_returns(ledger: DataFrame) -> DataFrame:
    """The return lines of a ledger with quantities as returned, not negated."""
    rows = ledger.filter(F.col("kind") == RETURN).withColumnsRenamed({"document": "return_code", "day": "return_date"})
    return rows.withColumn("quantity", _m(-F.col("quantity")))


# --------------------------------------------------------------------------
# Product fact
# --------------------------------------------------------------------------


def product_sales_core(src: Sources, start: DateLike, end: DateLike) -> DataFrame:
    """The product fact's grain and measures only: sale_date, store_id, sku,
    seller_code, quantity, net (no dimension lookups)."""
    if src.stored is not None:
        rows = _days(src.stored.product_sales, start, end)
        return cf.without_locations(rows, src.stores, *cfg.BACK_OFFICE).select(*rows.columns)
    sales = cf.sale_lines(src.invoice_lines, src.invoices, start, end).select(
        "sale_date", "store_id", "sku", "seller_code", "quantity", "net"
    )
    rets = valued_return_lines(
        src.return_docs, src.return_lines, src.invoices, src.invoice_lines, start, end
    ).select(
        F.col("return_date").alias("sale_date"),
        "store_id",
        "sku",
        "seller_code",
        F.col("qty").alias("quantity"),
        F.col("value").alias("net"),
    )
    return _sum_product_rows(cf.without_locations(sales.unionByName(rets), src.stores, *cfg.BACK_OFFICE))


def _sum_product_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date", "store_id", "sku", "seller_code").agg(
        _m(F.sum("quantity")).alias("quantity"), _m(F.sum("net")).alias("net")
    )


def product_sales_of_ledger(ledger: DataFrame) -> DataFrame:
    """The product fact's grain and measures from ledger lines, for all locations."""
    counts = (F.col("kind") == SALE) | ((F.col("kind") == RETURN) & F.col("net").isNotNull())
    return _sum_product_rows(ledger.filter(counts).withColumnRenamed("day", "sale_date"))


def daily_product_sales(src: Sources, start: DateLike, end: DateLike) -> DataFrame:
    """Flagship fact per day x store x SKU x seller for [start, end].

    Sale lines count on their invoice's sale day with the prorated net;
    completed returns count on the return's day at their valued amount.
    Back-office locations are left out.  Adds month and year keys, region,
    product name and category, the seller's status that day, the unit cost
    in that day's snapshot and profit = net - cost * quantity.
    """
    return enrich_product_fact(product_sales_core(src, start, end), src, start, end)


def enrich_product_fact(fact: DataFrame, src: Sources, start: DateLike | None, end: DateLike | None) -> DataFrame:
    stores = src.stores.select("store_id", "region")
    prods = cf.products_by_sku(src.products).select(
        "sku", F.col("name").alias("product_name"), "category"
    )
    stock = cf.stock_snapshots(src.stock_daily, start, end).select(
        F.col("snapshot_date").alias("sale_date"), "store_id", "sku", "cost"
    )
    out = (
        fact.join(stores, "store_id", "left")
        .join(prods, "sku", "left")
        .join(stock, ["sale_date", "store_id", "sku"], "left")
    )
    out = with_employee_status(out, src.employees)
    return out.select(
        "sale_date",
        month_key("sale_date").alias("month"),
        year_key("sale_date").alias("year"),
        "region",
        "store_id",
        "sku",
        "product_name",
        "category",
        "seller_code",
        "seller_name",
        "title",
        "seller_status",
        "quantity",
        "net",
        "cost",
        _m(F.col("net") - F.col("cost") * F.col("quantity")).alias("profit"),
    )


def missing_fact_dates(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    as_of: DateLike,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Sale days before ``as_of`` with sale lines but no row in ``fact``."""
    day = cf.as_date(as_of)
    lines = cf.sale_lines(invoice_lines, invoices).filter(F.col("sale_date") < F.lit(day))
    per_day = lines.groupBy("sale_date").agg(F.count("*").alias("sale_lines"))
    if fact is not None:
        per_day = per_day.join(fact.select("sale_date").distinct(), "sale_date", "left_anti")
    return per_day.select("sale_date", "sale_lines")


# --------------------------------------------------------------------------
# Store fact
# --------------------------------------------------------------------------

STORE_MEASURES = ("invoices", "customers", "basket_skus", "quantity", "gross", "net")


def store_sales_from_lines(lines: DataFrame) -> DataFrame:
    """Sales half of the store fact from sale lines, per day x store x seller.

    First per invoice and seller (its distinct SKUs and sums: the lines are
    already partitioned by invoice, so this needs no shuffle), then per day,
    store and seller.  customers = distinct known codes + anonymous invoices.
    """
    per_inv = lines.groupBy(
        "sale_date", "store_id", "seller_code", "invoice_id", "customer_code", "is_anonymous"
    ).agg(
        F.count_distinct("sku").alias("n_sku"),
        F.sum("quantity").alias("quantity"),
        F.sum("subtotal").alias("gross"),
        F.sum("net").alias("net"),
    )
    return per_inv.groupBy("sale_date", "store_id", "seller_code").agg(
        F.count("*").alias("invoices"),
        (F.count_distinct("customer_code") + F.sum(F.col("is_anonymous").cast("long"))).alias("customers"),
        F.sum("n_sku").alias("basket_skus"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
    )


def _reversal_rows(rev: DataFrame) -> DataFrame:
    return rev.select(
        F.col("return_date").alias("sale_date"),
        "store_id",
        "seller_code",
        F.col("invoices").cast("long").alias("invoices"),
        F.col("customers").cast("long").alias("customers"),
        F.col("skus").cast("long").alias("basket_skus"),
        "quantity",
        F.col("value").alias("gross"),
        F.col("value").alias("net"),
    )


def _sum_store_rows(rows: DataFrame) -> DataFrame:
    out = rows.groupBy("sale_date", "store_id", "seller_code").agg(
        F.sum("invoices").cast("long").alias("invoices"),
        F.sum("customers").cast("long").alias("customers"),
        F.sum("basket_skus").cast("long").alias("basket_skus"),
        _m(F.sum("quantity")).alias("quantity"),
        _m(F.sum("gross")).alias("gross"),
        _m(F.sum("net")).alias("net"),
    )
    return out.select(
        "sale_date",
        month_key("sale_date").alias("month"),
        year_key("sale_date").alias("year"),
        "store_id",
        "seller_code",
        *STORE_MEASURES,
    )


def daily_store_sales(
    src: Sources, start: DateLike, end: DateLike, known_invoices_only: bool = False
) -> DataFrame:
    """Second core fact per day x store x seller for [start, end], net of returns."""
    if src.stored is not None and not known_invoices_only:
        rows = _days(src.stored.store_sales, start, end)
    else:
        sales = store_sales_from_lines(sold_lines(src, start, end))
        rows = sales.unionByName(_reversal_rows(reversals_of_lines(returned_lines(src, start, end), known_invoices_only)))
    return _sum_store_rows(cf.without_locations(rows, src.stores, *cfg.BACK_OFFICE))


def store_sales_of_ledger(ledger: DataFrame) -> DataFrame:
    """The store fact from ledger lines, for all locations.

    Every count is within a day and store, so the lines are shuffled once by these.
    """
    ledger = ledger.repartition("day", "store_id")
    sales = ledger.filter(F.col("kind") == SALE).withColumnsRenamed({"day": "sale_date", "gross": "subtotal"})
    sales = store_sales_from_lines(sales.withColumn("is_anonymous", F.col("customer_code").isNull()))
    return _sum_store_rows(sales.unionByName(_reversal_rows(reversals_of_lines(lines_of_returns(ledger))))).drop("month", "year")


def intraday_store_sales(src: Sources, today: DateLike) -> DataFrame:
    """The store fact for ``today``; a linked return counts only when its
    non-cancelled invoice is known (in ``src.invoices``, which holds history
    and today's feed)."""
    out = daily_store_sales(src, today, today, known_invoices_only=True)
    return out.drop("month", "year")


def live_month_sales(src: Sources, today: DateLike, store_fact: DataFrame | None = None) -> DataFrame:
    """Month-to-date per store and seller: closed days plus today, re-summed.

    ``store_fact`` is the written store fact; when omitted, the closed days
    are computed from the sources.
    """
    day = cf.as_date(today)
    first = day.replace(day=1)
    if store_fact is None:
        closed = (
            daily_store_sales(src, first, day - dt.timedelta(days=1))
            if day > first
            else None
        )
    else:
        closed = store_fact.filter((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") < F.lit(day)))
    cols = ["store_id", "seller_code", *STORE_MEASURES]
    rows = intraday_store_sales(src, day).select(*cols)
    if closed is not None:
        rows = closed.select(*cols).unionByName(rows)
    out = rows.groupBy("store_id", "seller_code").agg(
        *[
            (F.sum(m).cast("long") if m in ("invoices", "customers", "basket_skus") else _m(F.sum(m))).alias(m)
            for m in STORE_MEASURES
        ]
    )
    return out.select(F.lit(day.strftime("%Y-%m")).alias("month"), *cols)


def daily_product_sales_sql() -> str:
    """The product fact for 2026-11-24 .. 2026-11-30 as plain warehouse SQL.

    Written independently of the DataFrame code above and run by the tests
    (on DuckDB over the same Parquet tables) as a check of it.
    """
    from pathlib import Path

    return (Path(__file__).with_name("daily_product_sales.sql")).read_text()
