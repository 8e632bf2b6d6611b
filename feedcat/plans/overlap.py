"""Products that suppliers have in common, from small stored summaries.

Every delivery leaves one theta sketch of its product ids. Sketches add up to
those of a supplier, and two of them give the size of their union and
intersection, so old lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.session import scratch_path
from feedcat.sources import tables

# Sketches keep 2^16 hashes (half a megabyte): a standard error of 0.4 % of the union.
LOG_ENTRIES = 16


def summarise_deliveries(feed: DataFrame, deliveries: DataFrame, path: str) -> None:
    """Adds a summary to the table at ``path`` for each of ``deliveries``.

    ``deliveries`` should be the new ones; one that is summarised twice changes
    no estimate.
    """
    known = deliveries.select("delivery_id", "supplier").distinct()
    ids = feed.where("id is not null").select("delivery_id", "id").join(known, "delivery_id")
    sketch = F.theta_sketch_agg("id", LOG_ENTRIES).alias("products")
    ids.groupBy("delivery_id", "supplier").agg(sketch).write.mode("append").parquet(path)


def supplier_overlap(summaries: DataFrame) -> DataFrame:
    """For every two suppliers, about how many products either and both have."""
    suppliers = summaries.groupBy("supplier").agg(F.theta_union_agg("products", LOG_ENTRIES).alias("products"))
    a, b = (suppliers.select(F.col("supplier").alias(f"supplier_{s}"), F.col("products").alias(s)) for s in "ab")
    # The result itself has a row for every two suppliers.
    return a.join(b, F.col("supplier_a") < F.col("supplier_b")).select(
        "supplier_a",
        "supplier_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", LOG_ENTRIES)).cast("double").alias("products_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("products_both"),
    )


def supplier_overlap_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of products that any two suppliers both deliver."""
    path = scratch_path(spark, "delivery-summaries")
    summarise_deliveries(tables.feed_lines(spark, folder), tables.deliveries(spark, folder), path)
    return supplier_overlap(spark.read.parquet(path))
