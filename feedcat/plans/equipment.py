"""Pieces of equipment that cars have together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.plans.catalogue import pivot_recognised_attributes
from feedcat.session import materialise


def quoted_items(text: str) -> Column:
    """The different non-empty texts in double quotes; quotes pair up from the left."""
    found = F.regexp_extract_all(F.col(text), F.lit('"([^"]*)"'), F.lit(1))
    return F.array_distinct(F.filter(found, lambda item: item != ""))


def frequent_sets(lists: DataFrame, share: float = 0.1, least: int = 10) -> DataFrame:
    """Sets of two or more items that many rows of ``lists`` (column ``items``,
    without repeats) hold together: at least ``share`` of them, and ``least``.

    ``products`` counts the rows with the whole set. ``lift`` compares their
    share with what independent items would give: above 1, the items attract
    each other. Frequent sets are grown from prefix trees that Spark deals over
    tasks by item. At most ``average length / share`` single items are frequent,
    so their shares are small enough to broadcast.
    """
    total = lists.count()
    needed = max(math.ceil(round(share * total, 6)), least)
    # Half a row less, so that rounding leaves out no set.
    support = min((needed - 0.5) / max(total, 1), 1.0)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(lists).freqItemsets.where(F.col("freq") >= needed)
    sets = materialise(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("products")), "frequent-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("products") / total).alias("share"))
    larger = sets.where(F.size("items") > 1).withColumn("item", F.explode("items"))
    expected = larger.join(F.broadcast(single), "item").groupBy("items", "products").agg(F.product("share").alias("expected"))
    return expected.select("items", "products", (F.col("products") / total / F.col("expected")).alias("lift"))


def equipment_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of equipment that at least a tenth of the equipped products have together."""
    items = pivot_recognised_attributes(spark, folder).select(quoted_items("Properties").alias("items"))
    return frequent_sets(materialise(items.where(F.size("items") > 0), "equipment"))
