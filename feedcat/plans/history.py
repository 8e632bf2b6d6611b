"""Questions about what was in force, or under way, at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.functions.text import strict_double
from feedcat.operators.timelines import as_of_join, overlapping_pairs, shared_members
from feedcat.plans.job_queries import PARSE_FEED_JSON_SQL, parse_feed_json
from feedcat.session import materialise
from feedcat.sources import tables

DAY = 86_400


def mileage_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered mileages below the one in force in the catalogue when they were
    exported: the odometer was turned back, or the supplier's data is old.

    In force is the product's newest change up to the export, or its catalogue
    row if it had none. If that has no mileage, earlier ones are not consulted.
    """
    number = strict_double("attribute_value")
    stated = (
        tables.feed_lines(spark, folder)
        .where("id is not null and attribute_name = 'Km'")
        .select("seq", "id", "delivery_id", "exported_at", number.alias("stated_mileage"))
        .where("stated_mileage is not null")
        .distinct()
    )
    changes = tables.catalogue_updates(spark, folder).select("id", "changed_at", "update_seq", "mileage").distinct()
    judged = as_of_join(materialise(stated, "stated-mileages"), changes, "id", "exported_at", "changed_at", "update_seq")
    before = tables.catalogue(spark, folder).select("id", F.col("mileage").alias("first_mileage"))
    in_force = F.when(F.col("state").isNotNull(), F.col("state.mileage")).otherwise(F.col("first_mileage"))
    return (
        judged.join(before, "id", "left")
        .withColumn("catalogue_mileage", F.nanvl(in_force, F.lit(None).cast("double")))
        .where("stated_mileage < catalogue_mileage")
        .select("seq", "id", "delivery_id", "exported_at", "stated_mileage", "catalogue_mileage", F.col("state.update_seq").alias("update_seq"))
    )


MILEAGE_ROLLBACKS_SQL = r"""
WITH stated AS (
  SELECT DISTINCT seq, id, delivery_id, exported_at,
         TRY_CAST(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS stated_mileage
  FROM feed_lines
  WHERE id IS NOT NULL AND attribute_name = 'Km'
    AND regexp_full_match(regexp_replace(attribute_value, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')),
changes AS (SELECT DISTINCT id, changed_at, update_seq, mileage FROM catalogue_updates),
ranked AS (
  SELECT s.*, c.update_seq, c.mileage,
         row_number() OVER (PARTITION BY s.seq ORDER BY c.changed_at DESC NULLS LAST, c.update_seq DESC NULLS LAST) AS place
  FROM stated s LEFT JOIN changes c ON c.id = s.id AND c.changed_at <= s.exported_at),
judged AS (
  SELECT r.*, CASE WHEN r.update_seq IS NULL THEN k.mileage ELSE r.mileage END AS catalogue_mileage
  FROM ranked r LEFT JOIN catalogue k ON k.id = r.id WHERE r.place = 1)
SELECT seq, id, delivery_id, exported_at, stated_mileage, catalogue_mileage, update_seq FROM judged
WHERE stated_mileage < catalogue_mileage AND NOT isnan(catalogue_mileage)
"""


def deliveries_in_transit_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two deliveries that were under way at the same time, for how long,
    and how many products are in both. For these products it depends on the
    order of arrival which values are the latest."""
    pairs = overlapping_pairs(tables.deliveries(spark, folder), "delivery_id", "exported_at", "received_at", DAY)
    pairs = materialise(pairs, "deliveries-in-transit")
    lines = tables.feed_lines(spark, folder).select("delivery_id", "id")
    delivered = lines.unionByName(parse_feed_json(spark, folder).select("delivery_id", "id"))
    common = F.floor((F.unix_micros("end") - F.unix_micros("start")) / 1_000_000)
    return shared_members(pairs, delivered, "delivery_id", "id").select(
        F.col("a").alias("delivery_a"), F.col("b").alias("delivery_b"), common.alias("overlap_seconds"), F.col("shared").alias("shared_products")
    )


DELIVERIES_IN_TRANSIT_TOGETHER_SQL = f"""
WITH d AS (SELECT delivery_id, exported_at, received_at FROM deliveries WHERE exported_at < received_at),
p AS (SELECT a.delivery_id AS a, b.delivery_id AS b,
             epoch_us(least(a.received_at, b.received_at)) - epoch_us(greatest(a.exported_at, b.exported_at)) AS us
      FROM d a JOIN d b ON a.delivery_id < b.delivery_id AND a.exported_at < b.received_at AND b.exported_at < a.received_at),
j AS MATERIALIZED ({PARSE_FEED_JSON_SQL}),
m AS (SELECT delivery_id, id FROM feed_lines WHERE id IS NOT NULL UNION SELECT delivery_id, id FROM j WHERE id IS NOT NULL),
s AS (SELECT p.a, p.b, count(*) AS n FROM p JOIN m x ON x.delivery_id = p.a JOIN m y ON y.delivery_id = p.b AND y.id = x.id GROUP BY ALL)
SELECT p.a AS delivery_a, p.b AS delivery_b, us // 1000000 AS overlap_seconds, coalesce(s.n, 0) AS shared_products
FROM p LEFT JOIN s ON s.a = p.a AND s.b = p.b
"""
