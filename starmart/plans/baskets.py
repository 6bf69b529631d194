"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SKUs of an order that are paired within one group; larger orders are divided.
GROUP_SKUS = 500


def pairs_within(members: DataFrame, group: str, item: str, group_items: int = GROUP_SKUS) -> DataFrame:
    """``item_a, item_b`` for every two items of a group, the lesser first, once
    for each group that has both.

    ``members`` holds each item of a group once.  The items of a large group are
    dealt to blocks of about ``group_items``, and every two blocks meet in a group
    of their own, so the pairs of one order are made by many tasks.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > group_items).select(group, F.ceil(F.col("size") / group_items).alias("blocks"))
    dealt = members.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    # A few items make very many pairs, so tasks must not be merged for being small: hence the stated number.
    spread = met.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), group, "low", "high")
    cells = spread.groupBy(group, "low", "high").agg(F.collect_list(F.struct(F.col(item).alias("item"), "block")).alias("items"))
    firsts = cells.where(F.size("items") > 1).select("low", "high", "items", F.explode("items").alias("a"))
    apart = (F.col("low") == F.col("high")) | (F.col("a.block") != F.col("b.block"))
    pairs = firsts.select("low", "high", "a", F.explode("items").alias("b")).where((F.col("a.item") < F.col("b.item")) & apart)
    return pairs.select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))


def skus_bought_together(lines: DataFrame, group_skus: int = GROUP_SKUS) -> DataFrame:
    """Every two SKUs that occur in one order: the orders with both, the orders
    with each, and how much more often they meet than by chance (``lift``)."""
    bought = lines.where("order_id IS NOT NULL AND sku IS NOT NULL").select("order_id", "sku").distinct()
    pairs = pairs_within(bought, "order_id", "sku", group_skus).groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
    single = bought.groupBy("sku").agg(F.count("*").alias("orders"))
    n_orders = bought.agg(F.count_distinct("order_id")).scalar()
    counted = pairs.join(single.toDF("item_a", "orders_a"), "item_a").join(single.toDF("item_b", "orders_b"), "item_b")
    return counted.select(
        F.col("item_a").alias("sku_a"),
        F.col("item_b").alias("sku_b"),
        "orders",
        "orders_a",
        "orders_b",
        (F.col("orders") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
