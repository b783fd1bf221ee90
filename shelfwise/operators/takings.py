"""Payments taken against invoice totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_TYPE
from shelfwise.sources import conform as cf


def _amount(payments: Column) -> Column:
    """Sum of payment amounts; missing lists, entries and amounts are 0."""
    zero = F.lit(0).cast(MONEY_TYPE)
    total = F.aggregate(payments, zero, lambda sum_, p: (sum_ + F.coalesce(p["amount"], zero)).cast(MONEY_TYPE))
    return F.coalesce(total, zero)


def invoice_takings(invoices: DataFrame) -> DataFrame:
    """Current non-cancelled invoices with their total, the amount paid, the part in cash and ``balanced``."""
    cash = F.filter("payments", lambda p: F.lower(F.trim(p["method"])) == "cash")
    amounts = {"paid": _amount(F.col("payments")), "cash": _amount(cash)}
    current = cf.current_invoices(invoices, extra=amounts).filter(~F.col("cancelled"))
    balanced = F.coalesce(F.col("paid") == F.col("total"), F.lit(False))
    return current.select("invoice_id", "invoice_code", "sale_date", "store_id", "total", "paid", "cash", balanced.alias("balanced"))


def takings_reconciliation(takings: DataFrame) -> DataFrame:
    """``invoice_takings`` summed per sale day and store.

    ``difference`` covers the invoices that have a total; ``unbalanced`` counts those without one, too.
    """

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE).alias(name)

    return takings.groupBy("sale_date", "store_id").agg(
        F.count("*").alias("invoices"),
        total(F.col("total"), "invoiced"),
        total(F.col("paid"), "paid"),
        total(F.col("cash"), "cash"),
        total(F.col("paid") - F.col("total"), "difference"),
        F.count_if(~F.col("balanced")).alias("unbalanced"),
    )
