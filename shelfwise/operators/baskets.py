"""SKUs that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources import conform as cf


def basket_affinity(lines: DataFrame, products: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Pairs of merchandise SKUs found together in at least ``min_baskets`` baskets, with confidence and lift.

    A basket is the set of merchandise SKUs on an invoice's sale ``lines``.  Both SKUs of a pair
    must themselves be in that many baskets, so rarer ones are dropped before pairs are made.  Pairs are made
    within a basket and counted before the shuffle; a SKU in every tenth basket is no hot key.
    """
    merchandise = cf.merchandise(cf.products_by_sku(products)).select("sku")
    bought = lines.select("invoice_id", "sku").distinct().join(merchandise, "sku", "left_semi")
    counts = bought.groupBy("sku").agg(F.count("*").alias("baskets"))
    frequent = counts.filter(F.col("baskets") >= min_baskets)
    baskets = bought.agg(F.count_distinct("invoice_id").alias("all_baskets"))
    sets = (
        bought.join(frequent, "sku", "left_semi")
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_list("sku")).alias("skus"))
        .filter(F.size("skus") > 1)
    )
    firsts = sets.select(F.posexplode("skus").alias("place", "sku_a"), "skus")
    pairs = firsts.select("sku_a", F.explode(F.expr("slice(skus, place + 2, size(skus))")).alias("sku_b"))
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("together")).filter(F.col("together") >= min_baskets)
    for side in "ab":
        together = together.join(frequent.select(F.col("sku").alias(f"sku_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"sku_{side}")
    a, b, both = F.col("baskets_a"), F.col("baskets_b"), F.col("together").cast("double")
    return cf.with_totals(together, baskets).select(
        "sku_a",
        "sku_b",
        "together",
        "baskets_a",
        "baskets_b",
        (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"),
        (both * F.col("all_baskets") / (a.cast("double") * b)).alias("lift"),
    )
