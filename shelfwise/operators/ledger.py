"""The sales ledger: every sale and return line, valued and attributed.

One pass over the documents prices all lines, so that facts and reports need not
go back to them.  Lines of cancelled invoices are kept apart as a kind of their own,
for reports that count them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_TYPE
from shelfwise.operators import facts
from shelfwise.plans.storage import staged
from shelfwise.sources import conform as cf
from shelfwise.sources.tables import Sources

LEDGER_SCHEMA = (
    "kind string, line_id long, day date, store_id long, document string, customer_code string, seller_code string, "
    "sku string, quantity decimal(18,2), gross decimal(18,2), net decimal(18,2), "
    "invoice_id long, price decimal(18,2), invoice_known boolean, invoice_skus int"
)
#: What the ledger says of a line; the columns after these serve the store fact.
LINE_COLUMNS = (
    "kind", "line_id", "day", "store_id", "document", "customer_code", "seller_code", "sku", "quantity", "gross", "net",
)


def ledger_sales(src: Sources) -> DataFrame:
    """Lines of all invoices on their invoice's day, with the invoice's discount spread over them."""
    lines = cf.invoice_lines_of(src.invoice_lines, src.invoices, include_cancelled=True)
    return lines.select(
        F.when(F.col("cancelled"), F.lit(facts.CANCELLED)).otherwise(F.lit(facts.SALE)).alias("kind"),
        "line_id",
        F.col("sale_date").alias("day"),
        "store_id",
        F.col("invoice_id").cast("string").alias("document"),
        "customer_code",
        "seller_code",
        "sku",
        "quantity",
        F.col("subtotal").alias("gross"),
        "net",
        "invoice_id",
        "price",
        F.lit(None).cast("boolean").alias("invoice_known"),
        F.lit(None).cast("int").alias("invoice_skus"),
    )


def ledger_returns(src: Sources, sales: DataFrame) -> DataFrame:
    """Completed return lines on their own day as negative amounts, valued by the ledger's ``sales``.

    ``net`` is NULL where the linked invoice has no line of the SKU.
    """
    returned = cf.completed_return_lines(src.return_docs, src.return_lines)
    # Written first: their true size is known then, and few ids are sent to the sales instead of shuffling all sales.
    ids = staged(returned.filter(F.col("invoice_id").isNotNull()).select("invoice_id").distinct(), "returned-invoices")
    sales = sales.join(ids, "invoice_id", "left_semi")
    current = cf.current_invoices(src.invoices.join(ids, "invoice_id", "left_semi"))
    returned = facts.with_invoice(facts.value_returns(returned, sales), current, sales.filter(F.col("kind") == facts.SALE))
    return returned.select(
        F.lit(facts.RETURN).alias("kind"),
        "line_id",
        F.col("return_date").alias("day"),
        "store_id",
        F.col("return_code").alias("document"),
        "customer_code",
        "seller_code",
        "sku",
        (-F.col("quantity")).cast(MONEY_TYPE).alias("quantity"),
        (-F.col("quantity") * F.col("price")).cast(MONEY_TYPE).alias("gross"),
        F.col("value").alias("net"),
        "invoice_id",
        "price",
        "invoice_known",
        "invoice_skus",
    )
