"""Conformed views shared by every job.

The raw exports repeat rows, keep several versions of an invoice, pad codes
with spaces and mix upper and lower case.  These functions reduce them once
to the typed, de-duplicated rows the business rules talk about:

* the current row of each invoice (latest ``updated_at``),
* sale lines (one per ``line_id``, of a non-cancelled current invoice) with
  the invoice discount prorated onto them,
* completed returns and their lines,
* de-duplicated stock snapshots,
* location sets by type.

Scale notes: sale lines are joined to invoices on ``invoice_id``; the
de-duplication on (invoice_id, line_id) and the proration window both reuse
that hash partitioning, so lines are shuffled once.  Location lookups use
the ``stores`` table, whose size is fixed by the business, as a broadcast.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import config as cfg
from shelfwise.functions.columns import (
    MONEY_TYPE,
    clean_code,
    lit_date,
    norm_code,
    ratio_round,
    seller_code,
)

DateLike = dt.date | str


def days_between(c: Column, start: DateLike | None, end: DateLike | None) -> Column:
    """Whether a date lies in the range; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= lit_date(start))
    if end is not None:
        cond = cond & (c <= lit_date(end))
    return cond


def created_between(df: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Rows created on the days of the range; the filter reaches the Parquet scan."""
    if start is not None:
        df = df.filter(F.col("created_at") >= F.lit(as_date(start)))
    if end is not None:
        df = df.filter(F.col("created_at") < F.lit(as_date(end) + dt.timedelta(days=1)))
    return df


def invoices_of_days(invoices: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """All versions of the invoices that have a version created in the range.

    The current version can be another one, so callers still filter its sale day.
    """
    if start is None and end is None:
        return invoices
    ids = created_between(invoices, start, end).select("invoice_id").distinct()
    return invoices.join(ids, "invoice_id", "left_semi")


def _payments_of(method: str) -> Column:
    """Sum of the payment amounts of one method (0 when none)."""
    picked = F.filter("payments", lambda p: p["method"] == F.lit(method))
    total = F.aggregate(
        picked,
        F.lit(0).cast(MONEY_TYPE),
        lambda acc, p: (acc + F.coalesce(p["amount"], F.lit(0).cast(MONEY_TYPE))).cast(MONEY_TYPE),
    )
    return F.coalesce(total, F.lit(0).cast(MONEY_TYPE))


def current_invoices(
    invoices: DataFrame,
    with_payments: bool = False,
    with_points: bool = False,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per invoice_id: the version with the latest ``updated_at``.

    Adds the cleaned customer code (trimmed, upper case, blank is NULL),
    ``is_anonymous``, ``cancelled``, ``sale_date`` (date of ``created_at``)
    and ``version_count`` (distinct ``updated_at`` values).  With
    ``with_points`` the ``points_paid`` amount is added, with
    ``with_payments`` both ``points_paid`` and ``voucher_paid``; without
    either the payments column is not read at all.  ``extra`` names further
    columns, as expressions over the raw row.
    Exact repeats and input order do not change the result.
    """
    row = [
        "invoice_code",
        "store_id",
        "customer_code",
        "status",
        "total",
        "created_at",
        "updated_at",
    ]
    names = _names(with_payments, with_points)
    added = [_payments_of("points").alias("points_paid")] if names else []
    if with_payments:
        added.append(_payments_of("voucher").alias("voucher_paid"))
    added += [column.alias(name) for name, column in (extra or {}).items()]
    names = names + list(extra or {})
    slim = invoices.select("invoice_id", *row, *added)
    carried = row + names
    latest = slim.groupBy("invoice_id").agg(
        F.max_by(F.struct(*carried), F.col("updated_at")).alias("cur"),
        F.count_distinct("updated_at").cast("int").alias("version_count"),
    )
    cur = latest.select("invoice_id", "cur.*", "version_count")
    code = clean_code("customer_code")
    return cur.select(
        "invoice_id",
        "invoice_code",
        "store_id",
        code.alias("customer_code"),
        code.isNull().alias("is_anonymous"),
        "status",
        (F.col("status") == cfg.CANCELLED_INVOICE).alias("cancelled"),
        "total",
        *names,
        F.to_date("created_at").alias("sale_date"),
        "created_at",
        "updated_at",
        "version_count",
    )


def _names(with_payments: bool, with_points: bool) -> list[str]:
    if with_payments:
        return ["points_paid", "voucher_paid"]
    return ["points_paid"] if with_points else []


def prorate(lines: DataFrame) -> DataFrame:
    """Add ``net``: the invoice discount spread over the given lines.

    S is the sum of subtotal over the invoice's lines in ``lines`` and
    d = S - total.  If d > 0 and S != 0, net = round(subtotal * total / S)
    (the same as subtotal - d * subtotal / S) to whole units, halves away
    from zero; otherwise net = subtotal.  The rounding remainder is not
    redistributed.  ``lines`` must carry invoice_id, subtotal and total.
    """
    # A column of its own: the sum is needed many times below, and each use would be a window function.
    summed = lines.withColumn("_s", F.sum("subtotal").over(Window.partitionBy("invoice_id")))
    s = F.col("_s")
    discounted = (s - F.col("total") > 0) & (s != 0)
    net = F.when(discounted, ratio_round(F.col("subtotal") * F.col("total"), s)).otherwise(F.col("subtotal"))
    return summed.withColumn("net", net.cast(MONEY_TYPE)).drop("_s")


def invoice_lines_of(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    include_cancelled: bool = False,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Lines joined to their invoice's current row, one per line_id, prorated.

    Without ``include_cancelled`` these are the *sale lines*: lines of an
    invoice whose current row is not cancelled.  ``start``/``end`` restrict
    the invoice's sale day.  Lines without an invoice row are dropped.
    Columns: line_id, invoice_id, invoice_code, store_id, sale_date,
    customer_code, is_anonymous, cancelled, sku (trimmed, upper case),
    raw_sku, quantity, price, subtotal, total, seller_label, seller_code, net.
    """
    cur = current_invoices(invoices_of_days(invoices, start, end))
    if not include_cancelled:
        cur = cur.filter(~F.col("cancelled"))
    if start is not None or end is not None:
        cur = cur.filter(days_between(F.col("sale_date"), start, end))
    heads = cur.select(
        "invoice_id",
        "invoice_code",
        "store_id",
        "sale_date",
        "customer_code",
        "is_anonymous",
        "cancelled",
        "total",
    )
    lines = invoice_lines.select(
        "line_id",
        "invoice_id",
        norm_code("sku").alias("sku"),
        F.col("sku").alias("raw_sku"),
        "quantity",
        "price",
        "subtotal",
        "seller_label",
    )
    joined = lines.join(heads, "invoice_id").dropDuplicates(["invoice_id", "line_id"])
    return prorate(joined).withColumn("seller_code", seller_code("seller_label"))


def sale_lines(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Sale lines (current invoice not cancelled), optionally for a day range."""
    return invoice_lines_of(invoice_lines, invoices, False, start, end)


def completed_returns(return_docs: DataFrame) -> DataFrame:
    """One row per completed return (status 1): code, invoice link, store, day, customer."""
    docs = return_docs.select(
        norm_code("return_code").alias("return_code"),
        "invoice_id",
        "store_id",
        clean_code("customer_code").alias("customer_code"),
        "status",
        F.to_date("created_at").alias("return_date"),
        "created_at",
    ).dropDuplicates(["return_code"])
    return docs.filter(F.col("status") == cfg.COMPLETED_RETURN).drop("status")


def completed_return_lines(
    return_docs: DataFrame,
    return_lines: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Lines (one per line_id) of completed returns, with the return's header.

    ``start``/``end`` restrict the return's day.
    """
    docs = completed_returns(created_between(return_docs, start, end))
    lines = return_lines.select(
        "line_id",
        norm_code("return_code").alias("return_code"),
        norm_code("sku").alias("sku"),
        "quantity",
        "price",
        "seller_label",
        seller_code("seller_label").alias("seller_code"),
    ).dropDuplicates(["line_id"])
    return lines.join(docs, "return_code")


def stock_snapshots(
    stock_daily: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Stock rows, exact repeats once, sku normalised; optional snapshot-date range."""
    s = stock_daily
    if start is not None or end is not None:
        s = s.filter(days_between(F.col("snapshot_date"), start, end))
    return s.select(
        "snapshot_date", "store_id", norm_code("sku").alias("sku"), "on_hand", "cost"
    ).dropDuplicates(["snapshot_date", "store_id", "sku"])


def locations(stores: DataFrame, *types: str) -> DataFrame:
    """store_id of the locations of the given types (a bounded, broadcastable table)."""
    return F.broadcast(stores.filter(F.col("store_type").isin(*types)).select("store_id"))


def without_locations(df: DataFrame, stores: DataFrame, *types: str, key: str = "store_id") -> DataFrame:
    """Rows whose location is not of the given types (unknown locations are kept)."""
    banned = locations(stores, *types).withColumnRenamed("store_id", key)
    return df.join(banned, key, "left_anti")


def only_locations(df: DataFrame, stores: DataFrame, *types: str, key: str = "store_id") -> DataFrame:
    keep = locations(stores, *types).withColumnRenamed("store_id", key)
    return df.join(keep, key, "left_semi")


def dc_snapshot(stock_daily: DataFrame, stores: DataFrame, day: DateLike) -> DataFrame:
    """The DC's stock per SKU in the snapshot dated ``day``: sku, dc_on_hand, dc_cost."""
    snap = only_locations(stock_snapshots(stock_daily, day, day), stores, cfg.DC)
    return snap.groupBy("sku").agg(
        F.sum("on_hand").cast(MONEY_TYPE).alias("dc_on_hand"),
        F.max("cost").alias("dc_cost"),
    )


def products_by_sku(products: DataFrame) -> DataFrame:
    """One product per normalised sku (lowest product_id when a code repeats).

    ``sku`` is the normalised code used for joins, ``product_sku`` the code
    as stored.
    """
    p = products.withColumnRenamed("sku", "product_sku").withColumn("sku", norm_code("product_sku"))
    rest = [c for c in p.columns if c != "sku"]
    one = p.groupBy("sku").agg(F.min_by(F.struct(*rest), F.col("product_id")).alias("p"))
    return one.select("sku", "p.*")


def merchandise(products: DataFrame) -> DataFrame:
    """Products whose item type is merchandise."""
    return products.filter(
        F.col("item_type").isNull() | ~F.col("item_type").isin(*cfg.NON_MERCHANDISE_ITEM_TYPES)
    )


def merchandise_by_category(products: DataFrame) -> DataFrame:
    return products.filter(
        F.col("category").isNull() | ~F.col("category").isin(*cfg.NON_MERCHANDISE_CATEGORIES)
    )


def month_start(month: DateLike) -> dt.date:
    """First day of a month given as a date, 'yyyy-MM' or 'yyyy-MM-dd'."""
    if isinstance(month, str):
        month = dt.date.fromisoformat(month + "-01" if len(month) == 7 else month)
    return month.replace(day=1)


def month_end(month: DateLike) -> dt.date:
    first = month_start(month)
    nxt = add_months(first, 1)
    return nxt - dt.timedelta(days=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic; the day is clipped to the target month's length."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(d.day, last))


def as_date(d: DateLike) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (grand totals) to every row.

    ``totals`` must come from a global ``agg`` and so has exactly one row; it
    is joined on a constant key as a broadcast, which is a hash join with a
    one-row build side.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)
