"""Declared schemas of the raw exports.

Reading with a declared schema (instead of inferring one) keeps the jobs
stable when a file is missing a column or a writer changes a type, and lets
the Parquet reader prune columns and push filters from the first scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORES = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("store_type", StringType()),
    ("region", StringType()),
    ("opened_date", DateType()),
)

EMPLOYEES = _schema(
    ("employee_code", StringType()),
    ("name", StringType()),
    ("title", StringType()),
    ("store_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("is_terminated", BooleanType()),
    ("terminated_epoch", LongType()),
)

TARGETS = _schema(
    ("month", DateType()),
    ("store_id", LongType()),
    ("manager_code", StringType()),
    ("target", MONEY),
    ("order_value_goal", MONEY),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("top_category", StringType()),
    ("item_type", StringType()),
    ("division", StringType()),
    ("peer_group", StringType()),
    ("supplier_code", StringType()),
    ("list_price", MONEY),
    ("display_days", IntegerType()),
    ("moq_po", IntegerType()),
    ("moq_to", IntegerType()),
    ("planner", StringType()),
    ("buyer", StringType()),
    ("created_at", TimestampNTZType()),
)

MEMBERS = _schema(
    ("customer_code", StringType()),
    ("name", StringType()),
    ("birth_date", DateType()),
    ("phone", StringType()),
    ("store_id", LongType()),
    ("address", StringType()),
    ("ward", StringType()),
    ("location", StringType()),
    ("points", MONEY),
    ("gender", StringType()),
    ("email", StringType()),
    ("created_at", TimestampNTZType()),
    ("modified_at", TimestampNTZType()),
)

PAYMENT = StructType(
    [StructField("method", StringType(), True), StructField("amount", MONEY, True)]
)

INVOICES = _schema(
    ("invoice_id", LongType()),
    ("invoice_code", StringType()),
    ("store_id", LongType()),
    ("customer_code", StringType()),
    ("status", IntegerType()),
    ("total", MONEY),
    ("payments", ArrayType(PAYMENT, True)),
    ("created_at", TimestampNTZType()),
    ("purchased_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

INVOICE_LINES = _schema(
    ("line_id", LongType()),
    ("invoice_id", LongType()),
    ("sku", StringType()),
    ("product_name", StringType()),
    ("quantity", MONEY),
    ("price", MONEY),
    ("subtotal", MONEY),
    ("seller_label", StringType()),
    ("created_at", TimestampNTZType()),
)

RETURN_DOCS = _schema(
    ("return_code", StringType()),
    ("invoice_id", LongType()),
    ("store_id", LongType()),
    ("customer_code", StringType()),
    ("status", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("returned_at", TimestampNTZType()),
)

RETURN_LINES = _schema(
    ("line_id", LongType()),
    ("return_code", StringType()),
    ("sku", StringType()),
    ("quantity", MONEY),
    ("price", MONEY),
    ("seller_label", StringType()),
    ("created_at", TimestampNTZType()),
)

STOCK_DAILY = _schema(
    ("snapshot_date", DateType()),
    ("store_id", LongType()),
    ("sku", StringType()),
    ("on_hand", MONEY),
    ("cost", MONEY),
)

LOTS = _schema(
    ("lot_id", LongType()),
    ("store_id", LongType()),
    ("sku", StringType()),
    ("lot_name", StringType()),
    ("lot_label", StringType()),
    ("on_hand", MONEY),
    ("snapshot_date", DateType()),
)

STOCK_MOVES = _schema(
    ("move_id", LongType()),
    ("kind", StringType()),
    ("sku", StringType()),
    ("from_store_id", LongType()),
    ("to_store_id", LongType()),
    ("supplier_code", StringType()),
    ("quantity", MONEY),
    ("status", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "stores": STORES,
    "employees": EMPLOYEES,
    "targets": TARGETS,
    "products": PRODUCTS,
    "members": MEMBERS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "return_docs": RETURN_DOCS,
    "return_lines": RETURN_LINES,
    "stock_daily": STOCK_DAILY,
    "lots": LOTS,
    "stock_moves": STOCK_MOVES,
}

# Tables whose size is fixed by the business (a few dozen locations, a few
# hundred staff, one target per store and month); they may be broadcast.
BOUNDED_TABLES = ("stores", "employees", "targets")
