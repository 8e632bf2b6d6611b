"""Analytics over the catalogue built from the feed.

Most of these group the keyed catalogue rows (one per product, so already
free of the feed's hot key) by a low-cardinality column. Distinct counts and
quantiles over large groups use mergeable sketches (HyperLogLog++ and
Greenwald-Khanna) so partial results, not rows, cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcat.functions.text import piece, strict_double, whole_number
from feedcat.plans import catalogue as stage_queries
from feedcat.sources import tables
from feedcat.spec import RECOGNISED_ATTRIBUTES

def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return stage_queries.integrate_keyed_catalogue(spark, folder)


PRODUCTS_PER_MAKE_SQL = """
SELECT make, count(*) AS products, count(mileage) AS with_mileage, avg(mileage) AS avg_mileage,
       min(mileage) AS min_mileage, max(mileage) AS max_mileage
FROM ({keyed}) GROUP BY make
"""


def products_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products per make with mileage statistics."""
    return _keyed(spark, folder).groupBy("make").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("mileage").alias("with_mileage"),
        F.avg("mileage").alias("avg_mileage"),
        F.min("mileage").alias("min_mileage"),
        F.max("mileage").alias("max_mileage"),
    )


TOP_MODELS_PER_MAKE_SQL = """
WITH c AS (SELECT make, model, count(*) AS products FROM ({keyed})
           WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY make, model),
r AS (SELECT *, row_number() OVER (PARTITION BY make ORDER BY products DESC, model) AS rank FROM c)
SELECT make, CAST(rank AS INTEGER) AS rank, model, products FROM r WHERE rank <= 3
"""


def top_models_per_make(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The most listed models of every make (ties by model text)."""
    counts = (
        _keyed(spark, folder)
        .filter(F.col("make").isNotNull() & F.col("model").isNotNull())
        .groupBy("make", "model")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    order = Window.partitionBy("make").orderBy(F.col("products").desc(), F.col("model").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("make", "rank", "model", "products")


MAKE_MODEL_ROLLUP_SQL = """
SELECT CASE grouping(make, model) WHEN 0 THEN 'model' WHEN 1 THEN 'make' ELSE 'all' END AS level,
       make, model, count(*) AS products
FROM ({keyed}) GROUP BY ROLLUP (make, model)
"""


def make_model_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Product counts at model, make and whole-catalogue level."""
    rolled = _keyed(spark, folder).rollup("make", "model").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("products")
    )
    level = F.when(F.col("_g") == 0, "model").when(F.col("_g") == 1, "make").otherwise("all")
    return rolled.select(level.alias("level"), "make", "model", "products")


MILEAGE_BAND_BY_BODY_TYPE_SQL = """
SELECT carType, CAST(floor(mileage / 25000) * 25000 AS BIGINT) AS band_start, count(*) AS products
FROM ({keyed}) GROUP BY ALL
"""


def mileage_band_by_body_type(spark: SparkSession, folder: str, band: int = 25000) -> DataFrame:
    """Products per body type over fixed-width mileage bands."""
    start = F.try_multiply(F.floor(F.col("mileage") / band), F.lit(band)).cast("bigint")  # absurd mileages: NULL
    return _keyed(spark, folder).groupBy("carType", start.alias("band_start")).agg(F.count(F.lit(1)).alias("products"))


FUEL_CONSUMPTION_BY_MAKE_SQL = """
WITH e AS ({ext}), v AS (
  SELECT make, regexp_replace("extracted-value-ConsumptionTotalText", '^\\s+|\\s+$', '', 'g') AS t
  FROM e WHERE "extracted-unit-ConsumptionTotalText" = 'l/100km')
SELECT make, count(*) AS products, avg(CAST(t AS DOUBLE)) AS avg_l_per_100km
FROM v WHERE regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY make
"""


def fuel_consumption_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stated consumption in litres per 100 km for each make."""
    ext = stage_queries.extract_consumption(spark, folder)
    value = strict_double(F.col("`extracted-value-ConsumptionTotalText`"))
    usable = ext.filter(F.col("`extracted-unit-ConsumptionTotalText`") == "l/100km").select("make", value.alias("v"))
    return (
        usable.filter(F.col("v").isNotNull())
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("products"), F.avg("v").alias("avg_l_per_100km"))
    )


CO2_BY_FUEL_TYPE_SQL = """
WITH p AS ({pre}), s AS (
  SELECT FuelTypeText, string_split(Co2EmissionText, ' ') AS parts FROM p),
v AS (SELECT FuelTypeText,
             CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND parts[2] = 'g/km'
                  THEN CAST(parts[1] AS BIGINT) END AS co2 FROM s)
SELECT FuelTypeText AS fuel_type, count(*) AS products, count(co2) AS with_co2, avg(co2) AS avg_co2_g_per_km
FROM v GROUP BY FuelTypeText
"""


def co2_by_fuel_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stated CO2 emission per fuel type, from an attribute the catalogue drops."""
    pre = stage_queries.preprocess_feed(spark, folder)
    parts = F.split(F.col("Co2EmissionText"), " ")
    ok = (F.size(parts) == 2) & piece("Co2EmissionText", 0).rlike(r"^[+-]?[0-9]+$") & (piece("Co2EmissionText", 1) == "g/km")
    co2 = F.when(ok, piece("Co2EmissionText", 0).try_cast("bigint"))
    return (
        pre.select(F.col("FuelTypeText").alias("fuel_type"), co2.alias("co2"))
        .groupBy("fuel_type")
        .agg(F.count(F.lit(1)).alias("products"), F.count("co2").alias("with_co2"), F.avg("co2").alias("avg_co2_g_per_km"))
    )


REGISTRATION_YEAR_DISTRIBUTION_SQL = """
WITH p AS ({pre}), k AS ({keyed}),
j AS (SELECT CASE WHEN regexp_full_match(regexp_replace(p.FirstRegYear, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
                  THEN TRY_CAST(regexp_replace(p.FirstRegYear, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS reg_year,
             k.mileage
      FROM p JOIN k ON p.id = k.id)
SELECT reg_year, count(*) AS products, avg(mileage) AS avg_mileage FROM j GROUP BY reg_year
"""


def registration_year_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products per first-registration year with their mean mileage.

    Registration year and mileage both come from the same pivoted product,
    so no join is needed; products are matched by key, which leaves out the
    product whose key is NULL.
    """
    pre = stage_queries.preprocess_feed(spark, folder).filter(F.col("id").isNotNull())
    rows = pre.select(whole_number("FirstRegYear").alias("reg_year"), strict_double("Km").alias("mileage"))
    return rows.groupBy("reg_year").agg(F.count(F.lit(1)).alias("products"), F.avg("mileage").alias("avg_mileage"))


LISTING_FINGERPRINT_DUPLICATES_SQL = """
SELECT make, model, model_variant, mileage, count(DISTINCT id) AS products, list(DISTINCT id ORDER BY id) AS ids
FROM ({keyed})
WHERE id IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND model_variant IS NOT NULL
  AND mileage IS NOT NULL
GROUP BY make, model, model_variant, mileage HAVING count(DISTINCT id) >= 2
"""


def listing_fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product keys that describe the same listing."""
    keys = ["make", "model", "model_variant", "mileage"]
    rows = _keyed(spark, folder).filter(F.col("id").isNotNull())
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.col("products") >= 2)
    )


def approx_mileage_quantiles_by_make(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile mileage per make.

    Values are taken from the data; the rank error is at most ``n/accuracy``.
    """
    rows = _keyed(spark, folder).filter(F.col("mileage").isNotNull())
    q = F.percentile_approx("mileage", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("make").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("make", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_products_per_make(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per raw make spelling, in one pass over the feed."""
    feed = tables.feed_lines(spark, folder)
    return feed.groupBy("make_text").agg(F.approx_count_distinct("id", rsd).cast("double").alias("est_products"))


def approx_distinct_values_per_attribute(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of each recognised attribute over the whole feed."""
    feed = tables.feed_lines(spark, folder).filter(F.col("attribute_name").isin(*RECOGNISED_ATTRIBUTES))
    est = feed.groupBy("attribute_name").agg(F.approx_count_distinct("attribute_value", rsd).alias("n"))
    names = spark.createDataFrame([(a,) for a in RECOGNISED_ATTRIBUTES], "attribute_name string")
    return names.join(F.broadcast(est), "attribute_name", "left").select(
        "attribute_name", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("est_values")
    )


def frequent_values(values: DataFrame, column: str, support: float) -> DataFrame:
    """Values making up at least ``support`` of all rows, with their counts.

    Counts are combined map-side, so only one partial count per distinct
    value and partition crosses the shuffle; the total is a one-row
    aggregate joined back by broadcast.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    joined = counts.join(F.broadcast(total), how="inner", on=F.lit(True))
    return joined.filter(F.col(column).isNotNull() & (F.col("_n") >= F.lit(support) * F.col("_total"))).select(
        column, "_n"
    )


def approx_frequent_colors(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Raw body colour texts on at least one percent of colour lines."""
    lines = (
        tables.feed_lines(spark, folder)
        .filter(F.col("attribute_name") == "BodyColorText")
        .groupBy("seq")
        .agg(F.any_value("attribute_value").alias("source_text"))
    )
    freq = frequent_values(lines, "source_text", support)
    return freq.select("source_text", F.col("_n").cast("double").alias("est_lines"))


def sample_products_for_review(spark: SparkSession, folder: str, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of about ``fraction`` of products, stratified by make.

    Each product is drawn independently by a hash of (seed, key), so the
    same seed gives the same sample on any partitioning; a make that draws
    nothing contributes its product with the smallest draw instead.
    """
    rows = _keyed(spark, folder).filter(F.col("id").isNotNull())
    scale = float(2**53)
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(2**53)).cast("double") / F.lit(scale)).alias("_u")
    drawn = rows.withColumn("_u", draw)
    per_make = drawn.groupBy("make").agg(
        F.count_if(F.col("_u") < fraction).alias("_k"), F.min_by("id", "_u").alias("_fallback")
    )
    fallbacks = per_make.filter(F.col("_k") == 0).select(F.col("_fallback").alias("id"), F.lit(True).alias("_fb"))
    chosen = drawn.join(fallbacks, "id", "left").filter((F.col("_u") < fraction) | F.col("_fb").isNotNull())
    return chosen.select(*rows.columns)


def _fmt(sql: str, **parts: str) -> str:
    return sql.format(**parts)


def products_per_make_sql() -> str:
    return _fmt(PRODUCTS_PER_MAKE_SQL, keyed=stage_queries.keyed_catalogue_sql())


def top_models_per_make_sql() -> str:
    return _fmt(TOP_MODELS_PER_MAKE_SQL, keyed=stage_queries.keyed_catalogue_sql())


def make_model_rollup_sql() -> str:
    return _fmt(MAKE_MODEL_ROLLUP_SQL, keyed=stage_queries.keyed_catalogue_sql())


def mileage_band_by_body_type_sql() -> str:
    return _fmt(MILEAGE_BAND_BY_BODY_TYPE_SQL, keyed=stage_queries.keyed_catalogue_sql())


def fuel_consumption_by_make_sql() -> str:
    return _fmt(FUEL_CONSUMPTION_BY_MAKE_SQL, ext=stage_queries.extracted_consumption_sql())


def co2_by_fuel_type_sql() -> str:
    return _fmt(CO2_BY_FUEL_TYPE_SQL, pre=stage_queries.preprocessed_feed_sql())


def registration_year_distribution_sql() -> str:
    return _fmt(
        REGISTRATION_YEAR_DISTRIBUTION_SQL,
        pre=stage_queries.preprocessed_feed_sql(),
        keyed=stage_queries.keyed_catalogue_sql(),
    )


def listing_fingerprint_duplicates_sql() -> str:
    return _fmt(LISTING_FINGERPRINT_DUPLICATES_SQL, keyed=stage_queries.keyed_catalogue_sql())
