"""Questions about where catalogue rows come from: a second supplier, re-keyed
products, a delivery that has to go, and the source of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.functions.vocabulary import COLOR, TRANSMISSION, translate
from feedcat.operators import merge, versions
from feedcat.operators.graph import connected_components, star_edges
from feedcat.plans import stages
from feedcat.session import materialise, scratch_path
from feedcat.sources import tables
from feedcat.sources.csv import write_csv
from feedcat.spec import CAR_FEED, CATALOGUE_NAMES, FeedSpec

UNIT = "unit"


# --- a second supplier --------------------------------------------------------


def recognised_lines(lines: DataFrame, terms: DataFrame, spec: FeedSpec = CAR_FEED) -> DataFrame:
    """``lines`` with the supplier's attribute names replaced by the recognised
    ones; lines under other names keep only their headers."""
    names = terms.where("vocabulary = 'attribute'").select(
        F.col("source_text").alias(spec.name_col), F.col("target_text").alias("_name")
    )
    return lines.join(names, spec.name_col, "left").drop(spec.name_col).withColumnRenamed("_name", spec.name_col)


def supplier_terms(terms: DataFrame) -> DataFrame:
    """A supplier's names and labels as a vocabulary; of several terms for one
    text, the first entered counts."""
    first = F.min_by("target_text", "term_id").alias("target_text")
    return terms.groupBy(F.col("kind").alias("vocabulary"), "source_text").agg(first)


def onboard_second_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue after a second supplier's feed, described by data alone.

    Its attribute names, labels and units come from ``partner_terms``. The four
    stages are saved as one CSV file each, the result as a new version.
    """
    root = scratch_path(spark, "second-supplier")
    terms = supplier_terms(tables.read_table(spark, folder, "partner_terms"))
    lines = recognised_lines(tables.read_table(spark, folder, "partner_lines"), terms)
    pivoted = materialise(stages.preprocess(lines), "second-supplier-pivot")
    normalised = stages.normalise(pivoted, terms.where(F.col("vocabulary").isin(COLOR, TRANSMISSION)))
    extracted = stages.extract(normalised)
    with_unit = extracted.withColumn("_unit", F.col(f"`{stages.unit_column(CAR_FEED)}`"))
    rows = stages.integrate(with_unit, keep_key=True, carry=("_unit",)).drop("fuel_consumption_unit")
    rows = translate(rows, "_unit", terms, UNIT, "fuel_consumption_unit", default=None).select("id", *CATALOGUE_NAMES)
    results = {
        "preprocessed": pivoted,
        "normalised": normalised,
        "extracted": extracted,
        "integrated": rows.select(*CATALOGUE_NAMES),
    }
    for stage, result in results.items():
        write_csv(result, f"{root}/{stage}", single_file=True)
    catalogue = f"{root}/catalogue"
    versions.adopt_version(spark, catalogue, tables.table_path(folder, "catalogue"))
    known = tables.catalogue(spark, folder).select("id", *CATALOGUE_NAMES)
    versions.write_version(merge.upsert_products(known, merge.reject_null_keys(rows)), catalogue)
    return versions.read_version(spark, catalogue)


# --- re-keyed products ----------------------------------------------------------


def catalogue_of_unified_products(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed catalogue with every re-keyed product as one entry.

    Keys that share an entity id, directly or through others, are one product
    under its smallest key. A table of all keys and the key now in use is
    written beside it.
    """
    feed = tables.feed_lines(spark, folder)
    groups = connected_components(star_edges(feed, "entity_id", "id")).withColumnRenamed("node", "id")
    keys = feed.select("id").distinct().join(groups, "id", "left")
    in_use = materialise(keys.select("id", F.coalesce("component", "id").alias("product")), "keys-in-use")
    replaced = in_use.where("id != product").select("id", "product")
    lines = feed.join(replaced, "id", "left").withColumn("id", F.coalesce("product", "id")).drop("product")
    counts = in_use.groupBy("product").agg(F.count("id").alias("source_ids"))
    rows = stages.catalogue_rows(lines, tables.vocab_entries(spark, folder))
    return rows.join(counts, rows["id"].eqNullSafe(counts["product"])).select("id", "source_ids", *CATALOGUE_NAMES)


# --- taking a delivery back -----------------------------------------------------


def undo_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The changes that take the latest tabular delivery back.

    Only products of that delivery are computed anew, from their other lines
    or, without any, their row in the old catalogue. The catalogue without the
    delivery becomes a new version; earlier ones stay.
    """
    feed, vocab = tables.feed_lines(spark, folder), tables.vocab_entries(spark, folder)
    arrived = tables.deliveries(spark, folder).where("channel = 'lines'")
    latest = arrived.agg(F.max_by("delivery_id", F.struct("received_at", "delivery_id"))).first()[0]
    taken_back = F.col("delivery_id").eqNullSafe(F.lit(latest).cast("long"))
    touched = materialise(merge.reject_null_keys(feed.where(taken_back)).select("id").distinct(), "touched-products")

    root = scratch_path(spark, "catalogue-versions")
    known = tables.catalogue(spark, folder).select("id", *CATALOGUE_NAMES)
    versions.adopt_version(spark, root, tables.table_path(folder, "catalogue"))
    incoming = materialise(merge.reject_null_keys(stages.catalogue_rows(feed, vocab)), "incoming-rows")
    versions.write_version(merge.upsert_products(known, incoming), root)
    before = versions.read_version(spark, root)

    other_lines = feed.where(~taken_back).join(touched, "id", "left_semi")
    remaining = materialise(stages.catalogue_rows(other_lines, vocab), "remaining-rows")
    restored = merge.upsert_products(known.join(touched, "id", "left_semi"), remaining)
    restored = materialise(restored, "restored-products")
    versions.write_version(before.join(touched, "id", "left_anti").unionByName(restored), root)

    now = restored.withColumn("_kept", F.lit(True)).alias("after")
    both = before.join(touched, "id", "left_semi").alias("before").join(now, F.col("before.id") == F.col("after.id"), "left")
    change = F.when(F.col("after._kept").isNull(), "delete").when(
        merge.rows_differ("before", "after", CATALOGUE_NAMES), "update"
    )
    return both.select(
        change.alias("change_type"), F.col("before.id").alias("id"), *[F.col(f"after.{c}").alias(c) for c in CATALOGUE_NAMES]
    ).where("change_type is not null")


# --- the source of every value ----------------------------------------------------

# Catalogue columns filled from a header, and from an attribute.
FROM_HEADERS = {"make": "make_text", "model": "model_text", "model_variant": "type_name"}
FROM_ATTRIBUTES = {
    "carType": "BodyTypeText",
    "color": "BodyColorText",
    "city": "City",
    "mileage": "Km",
    "fuel_consumption_unit": "ConsumptionTotalText",
}


def trace_catalogue_values(spark: SparkSession, folder: str) -> DataFrame:
    """For every product and column filled from the feed: the line and raw text
    the value came from, and the value. One pass over the feed."""
    spec = CAR_FEED

    def line(text: str):
        return F.struct("seq", "delivery_id", F.col(text).alias("text"))

    found = [F.min_by(line(h), "seq").alias(c) for c, h in FROM_HEADERS.items()]
    found += [
        F.max_by(line(spec.value_col), F.when(F.col(spec.name_col) == a, F.col("seq"))).alias(c)
        for c, a in FROM_ATTRIBUTES.items()
    ]
    sources = [*FROM_HEADERS, *FROM_ATTRIBUTES]
    traced = tables.feed_lines(spark, folder).groupBy("id").agg(*found).select("id", F.struct(*sources).alias("_from"))
    column_of = {source: c for c, source in (FROM_HEADERS | FROM_ATTRIBUTES).items()}

    def raw(source: str | None):
        return F.col(f"_from.{column_of[source]}.text") if source in column_of else F.lit(None).cast("string")

    wide = traced.select(
        "id", "_from", *[raw(h).alias(h) for h in spec.headers], *[raw(a).alias(out) for out, a in spec.attributes]
    )
    normalised = stages.normalise(wide, tables.vocab_entries(spark, folder), spec)
    rows = stages.integrate(stages.extract(normalised, spec), spec, keep_key=True, carry=("_from",))

    def entry(c: str):
        number = c == "mileage"
        return F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_from.{c}.seq").alias("seq"),
            F.col(f"_from.{c}.delivery_id").alias("delivery_id"),
            F.col(f"_from.{c}.text").alias("source_text"),
            (F.lit(None).cast("string") if number else F.col(c)).alias("text_value"),
            (F.col(c) if number else F.lit(None).cast("double")).alias("number_value"),
        )

    return rows.select("id", F.explode(F.array(*map(entry, sources))).alias("_entry")).select("id", "_entry.*")
