"""Members that belong together, and what their households buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_TYPE, clean_code
from shelfwise.plans.storage import staged
from shelfwise.sources import conform as cf

MIN_DIGITS = 9


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach (``smallest``), for all nodes in ``links`` (a, b).

    Each round every node takes the smallest label around it, then that label's own label, so the
    rounds grow with the logarithm of the longest chain.  Labels are written
    to the shared folder in each round; only whether any changed comes back.  The joins are merge joins:
    a broadcast would bring the labels of all members to the driver in every round.
    """
    both = staged(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("smallest")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").select(F.col("a").alias("node"), "smallest")
        lower = staged(labels.union(around).groupBy("node").agg(F.min("smallest").alias("smallest")), "labels")
        onward = lower.select(F.col("node").alias("smallest"), F.col("smallest").alias("onward"))
        after = staged(lower.join(onward.hint("merge"), "smallest").select("node", F.col("onward").alias("smallest")), "labels")
        if after.exceptAll(labels).isEmpty():
            return after
        labels = after


def phone_numbers(members: DataFrame) -> DataFrame:
    """``customer_code`` and each ``number`` in the member's phone field: parts with enough digits, digits only."""
    parts = F.transform(F.split("phone", "[,;/]"), lambda part: F.regexp_replace(part, "[^0-9]", ""))
    numbers = F.array_distinct(F.filter(parts, lambda number: F.length(number) >= MIN_DIGITS))
    return members.select("customer_code", F.explode(numbers).alias("number"))


def member_households(members: DataFrame, invoices: DataFrame) -> DataFrame:
    """The household of each member (members linked by shared phone numbers), its size and its purchases.

    Everyone with a number is linked to the first member who has it, so a number that very many share
    makes as many links as it has members.
    """
    numbers = phone_numbers(members)
    firsts = numbers.groupBy("number").agg(F.min("customer_code").alias("first"), F.count("*").alias("sharing"))
    shared = numbers.join(firsts.filter(F.col("sharing") > 1).hint("merge"), "number")
    groups = connected_groups(shared.select(F.col("customer_code").alias("a"), F.col("first").alias("b")))
    homes = members.select("customer_code").join(groups.hint("merge"), F.col("customer_code") == F.col("node"), "left")
    homes = staged(homes.select("customer_code", F.coalesce("smallest", "customer_code").alias("household_id")), "households")
    bought = cf.current_invoices(invoices).filter("not cancelled and not is_anonymous")
    bought = bought.groupBy(F.col("customer_code").alias("buyer")).agg(F.count("*").alias("invoices"), F.sum("total").alias("total"))
    buyers = homes.select(clean_code("customer_code").alias("buyer"), "household_id").distinct()
    spent = buyers.join(bought.hint("merge"), "buyer").groupBy("household_id").agg(F.sum("invoices").alias("invoices"), F.sum("total").alias("total"))
    sizes = homes.groupBy("household_id").agg(F.count("*").alias("household_size"))
    return homes.join(sizes.join(spent.hint("merge"), "household_id", "left").hint("merge"), "household_id").select(
        "customer_code",
        "household_id",
        "household_size",
        F.coalesce("invoices", F.lit(0)).cast("long").alias("household_invoices"),
        F.coalesce("total", F.lit(0)).cast(MONEY_TYPE).alias("household_total"),
    )
