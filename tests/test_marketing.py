"""Marketing actuals and the promotion calendar on a few invented sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.operators import facts
from shelfwise.sources.schemas import RAW_SCHEMAS
from shelfwise.sources.tables import read_sources


def _table(spark, name, *rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _sales(spark, folder):
    """Made-up sales: two invoices on 3 November, one with points and a markdown, and one on 5 November."""
    day = dt.datetime(2026, 11, 3, 10)
    later = day + dt.timedelta(days=2)
    points = [{"method": "points", "amount": Decimal(30)}]
    invoices = [
        {"invoice_id": i, "store_id": 1, "status": 1, "total": Decimal(90), "payments": p, "created_at": t, "updated_at": t}
        for i, p, t in ((1, points, day), (2, None, day), (3, [], later))
    ]
    lines = [
        {"line_id": i, "invoice_id": i, "sku": "A", "quantity": Decimal(1), "price": price, "subtotal": Decimal(90), "created_at": t}
        for i, price, t in ((1, Decimal(100), day), (2, Decimal(90), day), (3, Decimal(90), later))
    ]
    return read_sources(spark, folder).with_tables(
        invoices=_table(spark, "invoices", *invoices),
        invoice_lines=_table(spark, "invoice_lines", *lines),
        products=_table(spark, "products", {"product_id": 1, "sku": "A", "item_type": "HH"}),
    )


def test_intraday_return_needs_only_the_invoice_itself(spark, small_dir):
    """Made-up returns: of an invoice whose lines were never exported, and of an unknown invoice."""
    s = _sales(spark, small_dir)
    at = dt.datetime(2026, 11, 5, 12)
    docs = [
        {"return_code": code, "invoice_id": invoice, "store_id": 1, "status": 1, "created_at": at}
        for code, invoice in (("R1", 1), ("R2", 99))
    ]
    lines = [
        {"line_id": i, "return_code": f"R{i}", "sku": "A", "quantity": Decimal(1), "price": Decimal(90), "created_at": at}
        for i in (1, 2)
    ]
    got = facts.return_reversals(
        _table(spark, "return_docs", *docs),
        _table(spark, "return_lines", *lines),
        s.invoices,
        s.invoice_lines.limit(0),
        known_invoices_only=True,
    )
    assert [r["return_code"] for r in got.collect()] == ["R1"]
