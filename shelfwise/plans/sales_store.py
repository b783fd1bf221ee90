"""The sales ledger and both sales facts, kept by day for all later jobs.

The documents are read once, when they have changed.  Each day has a digest of its ledger lines;
only days whose digest changed are written again, in the ledger and in both facts.
The digests are replaced last, so a run that stops half-way is made good by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import facts, ledger
from shelfwise.plans import storage
from shelfwise.sources.tables import Sources, StoredSales, read_once, read_sources, table_path

DOCUMENTS = ("invoices", "invoice_lines", "return_docs", "return_lines")
PRODUCT_SALES_SCHEMA = "sale_date date, store_id long, sku string, seller_code string, quantity decimal(18,2), net decimal(18,2)"
STORE_SALES_SCHEMA = (
    "sale_date date, store_id long, seller_code string, invoices long, customers long, basket_skus long, "
    "quantity decimal(18,2), gross decimal(18,2), net decimal(18,2)"
)


def _digests(lines: DataFrame) -> DataFrame:
    # The sum of 64-bit hashes, by halves: sums of longs cost much less than those of decimals.
    hashed = lines.select("day", F.xxhash64(*lines.columns).alias("_hash"))
    halves = hashed.groupBy("day").agg(
        F.count("*").alias("lines"),
        F.sum(F.shiftright("_hash", 32)).cast("decimal(20,0)").alias("_high"),
        F.sum(F.col("_hash").bitwiseAND(F.lit((1 << 32) - 1))).cast("decimal(20,0)").alias("_low"),
    )
    whole = F.col("_high") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("_low")
    return halves.select("day", "lines", whole.cast("decimal(38,0)").alias("digest"))


def refresh_sales(src: Sources, root: str) -> list[dt.date]:
    """Bring the tables under ``root`` in line with the documents of ``src``; returns the days written."""
    spark = src.spark
    sales = storage.staged(ledger.ledger_sales(src), "ledger-sales")
    returns = storage.staged(ledger.ledger_returns(src, sales), "ledger-returns")
    lines = sales.union(returns).filter("day is not null")
    fresh = storage.staged(_digests(lines), "ledger-days")
    known = storage.read_table_or_none(spark, f"{root}/days")
    known = fresh.limit(0) if known is None else known
    same = ["day", "lines", "digest"]
    changed = fresh.join(known, same, "left_anti").union(known.join(fresh, same, "left_anti"))
    # One row per changed calendar day: bounded by the length of the history.
    days = sorted({r["day"] for r in changed.select("day").collect()})
    if days:
        lines = lines.join(F.broadcast(spark.createDataFrame([(d,) for d in days], "day date")), "day", "left_semi")
        products, stores = facts.product_sales_of_ledger(lines), facts.store_sales_of_ledger(lines)
        counts = {r["day"]: r["lines"] for r in fresh.collect()}
        storage.replace_days(lines, f"{root}/ledger", days, "day", {d: counts[d] for d in days if d in counts})
        storage.replace_days(storage.staged(products, "product-sales"), f"{root}/product_sales", days)
        storage.replace_days(storage.staged(stores, "store-sales"), f"{root}/store_sales", days)
        storage.overwrite_table(fresh, f"{root}/days")
    return days


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema)
    with storage.listing_on_driver(spark):
        return spark.read.schema(columns).parquet(path).select(*columns.names)


def stored_sales(spark: SparkSession, root: str) -> StoredSales | None:
    """The tables under ``root``; None where no sale was ever stored."""
    if not storage.table_exists(spark, f"{root}/ledger"):
        return None
    return StoredSales(
        ledger=_table(spark, f"{root}/ledger", ledger.LEDGER_SCHEMA),
        product_sales=_table(spark, f"{root}/product_sales", PRODUCT_SALES_SCHEMA),
        store_sales=_table(spark, f"{root}/store_sales", STORE_SALES_SCHEMA),
    )


@read_once
def sources_with_sales(spark: SparkSession, folder: str) -> Sources:
    """The tables of an export with its stored sales, refreshed first if the documents' files have changed."""
    src = read_sources(spark, folder)
    root = storage.output_folder(spark, folder, "sales")
    state = storage.source_state(spark, *(table_path(folder, name) for name in DOCUMENTS))
    if storage.read_note(spark, f"{root}/_documents") != state:
        refresh_sales(src, root)
        storage.write_note(spark, f"{root}/_documents", state)
    return Sources(**{**vars(src), "stored": stored_sales(spark, root)})
