"""Nightly upkeep of the catalogue: merging complete deliveries only, and
bringing products up to date after the vocabulary was corrected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.functions.vocabulary import COLOR
from feedcat.operators import merge, versions
from feedcat.plans import catalogue, deliveries, stages
from feedcat.plans.catalogue_merge import KEYED_COLUMNS, merge_feed_into_catalogue_sql
from feedcat.session import materialise, scratch_path
from feedcat.sources import tables
from feedcat.spec import CAR_FEED

INCOMPLETE = ("short", "over")

# Colour labels the vocabulary lacks or translates wrongly, with their catalogue text.
COLOR_CORRECTIONS = {
    "rot mét.": "red met.",
    "anthrazit": "anthracite",
    "anthrazit mét.": "anthracite met.",
    "violett": "violet",
}


def merge_complete_deliveries_sql() -> str:
    columns = ", ".join(KEYED_COLUMNS)
    complete = (
        f"{deliveries.both_channels_lines_sql()} WHERE u.delivery_id NOT IN (SELECT delivery_id FROM "
        f"({deliveries.VALIDATE_DELIVERY_LINE_COUNTS_SQL}) WHERE status IN {INCOMPLETE})"
    )
    return (
        f"WITH inc AS (SELECT * FROM ({deliveries.keyed_sql_over(complete)}) WHERE id IS NOT NULL) "
        f"SELECT {columns} FROM catalogue WHERE id NOT IN (SELECT id FROM inc) UNION ALL SELECT {columns} FROM inc"
    )


def merge_complete_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merges all deliveries but those whose line count is wrong.

    Held deliveries and malformed JSON lines go to tables of their own beside
    the versions of the catalogue.
    """
    root = scratch_path(spark, "nightly-merge")
    judged = deliveries.validate_delivery_line_counts(spark, folder)
    judged.where(F.col("status").isin(*INCOMPLETE)).distinct().write.parquet(f"{root}/held-deliveries")
    held = spark.read.parquet(f"{root}/held-deliveries").select("delivery_id")
    feed = deliveries.both_channels_feed(spark, folder, f"{root}/malformed-lines").join(held, "delivery_id", "left_anti")
    rows = stages.catalogue_rows(feed, tables.vocab_entries(spark, folder), CAR_FEED, keep_key=True, order="arrival")
    incoming = materialise(merge.reject_null_keys(rows), "complete-deliveries")  # read twice by the upsert
    versions.adopt_version(spark, f"{root}/catalogue", tables.table_path(folder, "catalogue"))
    known = tables.catalogue(spark, folder).select(*KEYED_COLUMNS)
    versions.write_version(merge.upsert_products(known, incoming), f"{root}/catalogue")
    return versions.read_version(spark, f"{root}/catalogue")


def corrected_vocabulary(vocab: DataFrame, corrections: Mapping[str, str], vocabulary: str = COLOR) -> DataFrame:
    """``vocab`` with these entries of one vocabulary replaced or added."""
    replaced = F.col("vocabulary").eqNullSafe(vocabulary) & F.coalesce(F.col("source_text").isin(*corrections), F.lit(False))
    entries = [(0, vocabulary, source, target) for source, target in corrections.items()]
    added = vocab.sparkSession.createDataFrame(entries, "entry_id int, vocabulary string, source_text string, target_text string")
    return vocab.where(~replaced).select(*added.columns).unionByName(added)


def apply_color_corrections_sql() -> str:
    sources = ", ".join(f"'{s}'" for s in COLOR_CORRECTIONS)
    added = ", ".join(f"(0, '{COLOR}', '{s}', '{t}')" for s, t in COLOR_CORRECTIONS.items())
    before = merge_feed_into_catalogue_sql()
    return f"""
WITH corrected AS (
  SELECT entry_id, vocabulary, source_text, target_text FROM vocab_entries
  WHERE NOT (vocabulary = '{COLOR}' AND source_text IN ({sources})) UNION ALL VALUES {added})
SELECT b.id, p.BodyColorText AS source_text, b.color AS old_color, a.color AS new_color
FROM ({before}) b JOIN ({before.replace("vocab_entries", "corrected")}) a ON a.id = b.id
LEFT JOIN ({catalogue.preprocessed_feed_sql()}) p ON p.id = b.id
WHERE a.color IS DISTINCT FROM b.color
"""


def apply_color_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The products whose colour changes with the corrected vocabulary.

    The catalogue before and after the correction is written as a version each.
    The feed is pivoted once for both.
    """
    root = scratch_path(spark, "corrected-colors")
    versions.adopt_version(spark, root, tables.table_path(folder, "catalogue"))
    known, vocab = tables.catalogue(spark, folder).select(*KEYED_COLUMNS), tables.vocab_entries(spark, folder)
    pivoted = materialise(merge.reject_null_keys(stages.preprocess(tables.feed_lines(spark, folder))), "pivoted-feed")
    colors = pivoted.select("id", F.col("BodyColorText").alias("source_text"))
    for name, entries in (("old_color", vocab), ("new_color", corrected_vocabulary(vocab, COLOR_CORRECTIONS))):
        rows = stages.integrate(stages.extract(stages.normalise(pivoted, entries)), keep_key=True)
        incoming = materialise(rows.select(*KEYED_COLUMNS), "incoming-products")
        versions.write_version(merge.upsert_products(known, incoming), root)
        colors = colors.join(incoming.select("id", F.col("color").alias(name)), "id")
    return colors.where(~F.col("old_color").eqNullSafe(F.col("new_color")))
