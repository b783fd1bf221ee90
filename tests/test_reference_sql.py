"""Reports against plain SQL statements of the same, run on DuckDB over exports with repeats, nulls and odd codes."""

from __future__ import annotations

import glob
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

import shelfwise.operators
from shelfwise.operators import facts
from shelfwise.plans import catalog, sales_store

STATEMENTS = Path(shelfwise.operators.__file__).parent / "sql"
NAMES = sorted(path.stem for path in STATEMENTS.glob("*.sql") if path.stem != "views")


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(odd_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {Path(path).stem} AS SELECT * FROM read_parquet('{path}')")
    con.execute((STATEMENTS / "views.sql").read_text())
    # The two facts have statements of their own; reports are checked on top of them.
    src = sales_store.sources_with_sales(spark, odd_dir)
    days = catalog.HISTORY_START, catalog.HISTORY_END
    for name, fact in (("product_fact", facts.product_sales_core(src, *days)), ("store_fact", facts.daily_store_sales(src, *days))):
        con.register(f"_{name}", fact.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}")
    return con


def _plain(value):
    if isinstance(value, (float, Decimal, int)) and not isinstance(value, bool):
        return f"{float(value):.6g}" if isinstance(value, float) and value % 1 else f"{Decimal(value).quantize(Decimal('0.01'))}"
    return str(value)


@pytest.mark.parametrize("name", NAMES)
def test_report_equals_its_statement(spark, odd_dir, tables, name):
    found = tables.execute((STATEMENTS / f"{name}.sql").read_text())
    columns = [c[0] for c in found.description]
    expected = sorted(tuple(map(_plain, row)) for row in found.fetchall())
    report = getattr(catalog, name)(spark, odd_dir).select(*columns)
    got = sorted(tuple(map(_plain, row)) for row in report.collect())
    assert expected and got == expected
