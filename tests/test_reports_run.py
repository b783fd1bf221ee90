"""Every named report runs over the odd export (nulls, repeated rows, repeated keys).

Each report must plan, run to completion and give uniquely named columns;
reports keyed by a grain must not repeat a key.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import DataFrame

from shelfwise.plans import catalog

REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_")
    and fn.__module__ == catalog.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)

# Reports with one row per key.
GRAINS = {
    "conform_invoices": ["invoice_id"],
    "daily_store_sales": ["sale_date", "store_id", "seller_code"],
    "clean_members": ["customer_code"],
    "enriched_item_master": ["sku"],
    "assortment_scores": ["sku"],
}


def test_reports_found():
    assert len(REPORTS) >= 50


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    assert isinstance(df, DataFrame)
    assert len(set(df.columns)) == len(df.columns)
    n = df.count()
    assert n >= 0
    keys = [k for k in GRAINS.get(name, []) if k in df.columns]
    if keys and n:
        assert df.select(*keys).distinct().count() == n
