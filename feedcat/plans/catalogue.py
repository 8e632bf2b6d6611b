"""Stage queries over a data folder: each stage of the catalogue job alone.

Every function takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables, and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcat.plans import stages
from feedcat.sources import tables
from feedcat.spec import CAR_FEED, CAR_FEED_PLAIN

# Stage 1 in SQL over the feed table, for cross-checking the DataFrame job.
PREPROCESSED_FEED_SQL = """
SELECT id,
       arg_min_null(make_text, seq) AS make_text,
       arg_min_null(type_name, seq) AS type_name,
       arg_min_null(type_name_full, seq) AS type_name_full,
       arg_min_null(model_text, seq) AS model_text,
       arg_min_null(model_type_text, seq) AS model_type_text,
{attrs}
FROM feed_lines
GROUP BY id
"""


def _attribute_sql(pairs) -> str:
    out = []
    for col, src in pairs:
        if src is None:
            out.append(f"       CAST(NULL AS VARCHAR) AS \"{col}\"")
        else:
            out.append(
                f"       arg_max_null(attribute_value, CASE WHEN attribute_name = '{src}' THEN seq END)"
                f" FILTER (WHERE attribute_name = '{src}') AS \"{col}\""
            )
    return ",\n".join(out)


def preprocessed_feed_sql(plain: bool = False) -> str:
    spec = CAR_FEED_PLAIN if plain else CAR_FEED
    return PREPROCESSED_FEED_SQL.format(attrs=_attribute_sql(spec.attributes))


def preprocess_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1: one wide row per supplier product key (shifted last columns)."""
    return stages.preprocess(tables.feed_lines(spark, folder), CAR_FEED)


def pivot_recognised_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Plain pivot: id and the 19 recognised attributes, each in its own column."""
    plain = stages.preprocess(tables.feed_lines(spark, folder), CAR_FEED_PLAIN)
    return plain.drop(*CAR_FEED_PLAIN.headers)


def normalise_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2: translated colour and transmission, re-cased make."""
    pre = preprocess_feed(spark, folder)
    return stages.normalise(pre, tables.vocab_entries(spark, folder), CAR_FEED)


def extract_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3: consumption text split into value and unit."""
    return stages.extract(normalise_products(spark, folder), CAR_FEED)


def integrate_keyed_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 4 with the key kept: id and the 18 catalogue columns."""
    return stages.integrate(extract_consumption(spark, folder), CAR_FEED, keep_key=True)


def catalogue_without_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 4 as the target layout: the 18 catalogue columns only."""
    return stages.integrate(extract_consumption(spark, folder), CAR_FEED, keep_key=False)


_PASS_THROUGH = (
    "id, type_name, type_name_full, model_text, model_type_text, Properties, InteriorColorText, "
    "ConsumptionRatingText, Km, TransmissionTypeText, Seats, DriveTypeText, City, Ccm, FirstRegMonth, "
    "FirstRegYear, FuelTypeText"
)

# Stage 2 in SQL over stage 1, for cross-checking.
NORMALISED_PRODUCTS_SQL = """
WITH pre AS ({pre}),
colors AS (SELECT source_text, min(target_text) AS target_text FROM vocab_entries
           WHERE vocabulary = 'color' GROUP BY source_text),
gears AS (SELECT source_text, min(target_text) AS target_text FROM vocab_entries
          WHERE vocabulary = 'transmission' GROUP BY source_text)
SELECT {passthrough}, ConsumptionTotalText, Co2EmissionText, Hp, Doors, BodyTypeText, ConditionTypeText,
       coalesce(c.target_text, 'null') AS color,
       coalesce(g.target_text, 'null') AS transmissionType,
       substring(make_text, 1, 1) || lower(substring(make_text, 2)) AS make
FROM pre
LEFT JOIN colors c ON pre.BodyColorText = c.source_text
LEFT JOIN gears g ON pre.TransmissionTypeText = g.source_text
"""

# Stage 3 in SQL over stage 2.
EXTRACTED_CONSUMPTION_SQL = """
WITH norm AS ({norm})
SELECT {passthrough}, Co2EmissionText, Hp, Doors, BodyTypeText, ConditionTypeText,
       color, transmissionType, make,
       string_split(ConsumptionTotalText, ' ')[1] AS "extracted-value-ConsumptionTotalText",
       string_split(ConsumptionTotalText, ' ')[2] AS "extracted-unit-ConsumptionTotalText"
FROM norm
"""

# Stage 4 with the key, in SQL over stage 3.
KEYED_CATALOGUE_SQL = """
WITH ext AS ({ext}),
t AS (SELECT *, regexp_replace(Km, '^\\s+|\\s+$', '', 'g') AS km_trim FROM ext)
SELECT id, ConditionTypeText AS carType, color,
       CAST(NULL AS VARCHAR) AS condition, CAST(NULL AS VARCHAR) AS currency,
       CAST(NULL AS VARCHAR) AS drive, City AS city, CAST(NULL AS VARCHAR) AS country,
       make, CAST(NULL AS VARCHAR) AS manufacture_year,
       CASE WHEN regexp_full_match(km_trim, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(km_trim AS DOUBLE) END AS mileage,
       'kilometer' AS mileage_unit,
       substring(model_text, 1, 1) || lower(substring(model_text, 2)) AS model,
       type_name AS model_variant, 'false' AS price_on_request, 'car' AS type,
       CAST(NULL AS VARCHAR) AS zip, CAST(NULL AS VARCHAR) AS manufacture_month,
       CASE WHEN "extracted-unit-ConsumptionTotalText" = 'l/100km' THEN 'l_km_consumption' END
           AS fuel_consumption_unit
FROM t
"""

PLAIN_PIVOT_SQL = """
SELECT id, Properties, InteriorColorText, ConsumptionRatingText, Km, BodyColorText, TransmissionTypeText,
       Seats, DriveTypeText, City, Ccm, FirstRegMonth, FirstRegYear, FuelTypeText, ConsumptionTotalText,
       Co2EmissionText, Hp, Doors, BodyTypeText, ConditionTypeText
FROM ({pre})
"""


def normalised_products_sql() -> str:
    return NORMALISED_PRODUCTS_SQL.format(pre=preprocessed_feed_sql(), passthrough=_PASS_THROUGH)


def extracted_consumption_sql() -> str:
    return EXTRACTED_CONSUMPTION_SQL.format(norm=normalised_products_sql(), passthrough=_PASS_THROUGH)


def keyed_catalogue_sql() -> str:
    return KEYED_CATALOGUE_SQL.format(ext=extracted_consumption_sql())


def catalogue_sql() -> str:
    """Stage 4 without the key."""
    return f"SELECT * EXCLUDE (id) FROM ({keyed_catalogue_sql()})"


def plain_pivot_sql() -> str:
    return PLAIN_PIVOT_SQL.format(pre=preprocessed_feed_sql(plain=True))
