"""Reports over a date range read that range, and days outside it change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.sources import conform as cf
from shelfwise.sources.tables import read_sources

START, END = dt.date(2026, 6, 3), dt.date(2026, 11, 9)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranges_equal_the_filtered_history(spark, small_dir):
    src = read_sources(spark, small_dir)
    for part, whole, day in (
        (
            cf.sale_lines(src.invoice_lines, src.invoices, START, END),
            cf.sale_lines(src.invoice_lines, src.invoices),
            "sale_date",
        ),
        (
            cf.completed_return_lines(src.return_docs, src.return_lines, START, END),
            cf.completed_return_lines(src.return_docs, src.return_lines),
            "return_date",
        ),
    ):
        rows = [part, whole.filter(F.col(day).between(F.lit(START), F.lit(END)))]
        got, expected = (sorted(map(str, df.select("line_id", day, "sku", "quantity").collect())) for df in rows)
        assert got == expected and got


def test_the_range_reaches_the_scans(spark, small_dir):
    src = read_sources(spark, small_dir)
    for df in (
        cf.sale_lines(src.invoice_lines, src.invoices, START, END),
        cf.completed_return_lines(src.return_docs, src.return_lines, START, END),
    ):
        assert "GreaterThanOrEqual(created_at" in _plan(df) and "LessThan(created_at" in _plan(df)
