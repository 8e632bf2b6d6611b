"""Reports over the long feed: what suppliers send and how the job reads it.

They explain the catalogue: which attributes are present, which are dropped,
where lines disagree and which value the pivot keeps, how labels translate.
Each report aggregates with partial (map-side) aggregation, so the hot
product key costs one partial row per partition. Counts of "lines" count
distinct ``seq`` values, because rows sharing a ``seq`` are copies of one
delivered line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.functions.text import piece, recode_unit, sentence_case, strict_double
from feedcat.functions.unicode import loose_key
from feedcat.functions.vocabulary import (
    COLOR,
    TRANSMISSION,
    register_vocabulary_functions,
    translate,
    vocabulary_map,
)
from feedcat.operators.joins import small_side
from feedcat.operators.reshape import first_values
from feedcat.plans import catalogue as stage_queries
from feedcat.sources import tables
from feedcat.spec import HEADERS, RECOGNISED_ATTRIBUTES

RECOGNISED_SQL_LIST = ", ".join(f"'{a}'" for a in RECOGNISED_ATTRIBUTES)


def _is_recognised(c) -> F.Column:
    return F.coalesce(c.isin(*RECOGNISED_ATTRIBUTES), F.lit(False))


def _null_aware_distinct(c) -> F.Column:
    """Distinct values of ``c`` with NULL counted as one value of its own."""
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


# --- headers ------------------------------------------------------------------

FIRST_HEADER_VALUES_SQL = """
SELECT id, min(seq) AS first_seq,
       arg_min_null(make_text, seq) AS make_text, arg_min_null(type_name, seq) AS type_name,
       arg_min_null(type_name_full, seq) AS type_name_full, arg_min_null(model_text, seq) AS model_text,
       arg_min_null(model_type_text, seq) AS model_type_text
FROM feed_lines GROUP BY id
"""


def first_headers(feed: DataFrame) -> DataFrame:
    return (
        feed.groupBy("id")
        .agg(F.min("seq").alias("first_seq"), first_values(HEADERS, "seq").alias("_h"))
        .select("id", "first_seq", *[F.col(f"_h.{h}").alias(h) for h in HEADERS])
    )


def first_header_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the headers of its first ingested line (NULLs kept)."""
    return first_headers(tables.feed_lines(spark, folder))


HEADER_CONFLICTS_SQL = """
WITH h AS (
  SELECT id, seq, 'make_text' AS header, make_text AS v FROM feed_lines UNION ALL
  SELECT id, seq, 'type_name', type_name FROM feed_lines UNION ALL
  SELECT id, seq, 'type_name_full', type_name_full FROM feed_lines UNION ALL
  SELECT id, seq, 'model_text', model_text FROM feed_lines UNION ALL
  SELECT id, seq, 'model_type_text', model_type_text FROM feed_lines)
SELECT id, header, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       arg_min_null(v, seq) AS first_value
FROM h GROUP BY id, header
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) >= 2
"""


def header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose lines disagree on a header, with the value kept (first line's)."""
    long = tables.feed_lines(spark, folder).unpivot(["id", "seq"], list(HEADERS), "header", "value")
    return (
        long.groupBy("id", "header")
        .agg(
            _null_aware_distinct(F.col("value")).alias("distinct_values"),
            F.min_by("value", "seq").alias("first_value"),
        )
        .filter(F.col("distinct_values") >= 2)
    )


# --- attributes ---------------------------------------------------------------

COLLECTED_ATTRIBUTES_SQL = """
WITH d AS (SELECT DISTINCT id, seq, attribute_name, attribute_value, entity_id FROM feed_lines)
SELECT id, list({'seq': seq, 'attribute_name': attribute_name, 'attribute_value': attribute_value,
                 'entity_id': entity_id} ORDER BY seq) AS attributes
FROM d GROUP BY id
"""


def collect_product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's attribute lines as one list in ingestion order."""
    from feedcat.operators.reshape import collect_attributes

    feed = tables.feed_lines(spark, folder)
    return collect_attributes(feed, "id", ["attribute_name", "attribute_value", "entity_id"], "seq")


ATTRIBUTE_COVERAGE_SQL = f"""
WITH p AS (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS total FROM feed_lines),
names AS (SELECT unnest([{RECOGNISED_SQL_LIST}]) AS attribute_name),
w AS (SELECT attribute_name, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS n
      FROM feed_lines WHERE attribute_name IN ({RECOGNISED_SQL_LIST}) GROUP BY attribute_name)
SELECT names.attribute_name, coalesce(w.n, 0) AS products_with, p.total AS products_total,
       coalesce(w.n, 0) / p.total AS share
FROM names CROSS JOIN p LEFT JOIN w ON names.attribute_name = w.attribute_name
"""


def attribute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each recognised attribute, how many products carry it at all."""
    feed = tables.feed_lines(spark, folder)
    flags = [F.max((F.col("attribute_name") == F.lit(a)).cast("int")).alias(a) for a in RECOGNISED_ATTRIBUTES]
    per_product = feed.groupBy("id").agg(*flags)
    totals = per_product.agg(
        F.count(F.lit(1)).alias("products_total"),
        *[F.coalesce(F.sum(a), F.lit(0)).cast("bigint").alias(a) for a in RECOGNISED_ATTRIBUTES],
    )
    return totals.unpivot(["products_total"], list(RECOGNISED_ATTRIBUTES), "attribute_name", "products_with").select(
        "attribute_name",
        "products_with",
        "products_total",
        (F.col("products_with") / F.col("products_total")).cast("double").alias("share"),
    )


UNKNOWN_ATTRIBUTE_NAMES_SQL = f"""
SELECT attribute_name, count(DISTINCT seq) AS lines, count(DISTINCT id) AS products
FROM feed_lines
WHERE attribute_name IS NULL OR attribute_name NOT IN ({RECOGNISED_SQL_LIST})
GROUP BY attribute_name
"""


def unknown_attribute_names(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute names the catalogue job ignores, with line and product counts."""
    feed = tables.feed_lines(spark, folder)
    return (
        feed.filter(~_is_recognised(F.col("attribute_name")))
        .groupBy("attribute_name")
        .agg(F.count_distinct("seq").alias("lines"), F.count_distinct("id").alias("products"))
    )


ATTRIBUTE_NAME_DRIFT_SQL = f"""
SELECT attribute_name,
       coalesce(attribute_name IN ({RECOGNISED_SQL_LIST}), false) AS recognised,
       count(DISTINCT seq) AS lines, count(DISTINCT delivery_id) AS deliveries,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM feed_lines GROUP BY attribute_name
"""


def attribute_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """When each attribute name first and last appeared, to spot schema drift."""
    feed = tables.feed_lines(spark, folder)
    drift = feed.groupBy("attribute_name").agg(
        F.count_distinct("seq").alias("lines"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return drift.select(
        "attribute_name",
        _is_recognised(F.col("attribute_name")).alias("recognised"),
        "lines",
        "deliveries",
        "first_exported_at",
        "last_exported_at",
    )


REPEATED_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT id, attribute_name, count(DISTINCT seq) AS lines,
       count(DISTINCT attribute_value) + max(CASE WHEN attribute_value IS NULL THEN 1 ELSE 0 END)
           AS distinct_values,
       arg_min_null(attribute_value, seq) AS first_value,
       arg_max_null(attribute_value, seq) AS last_value
FROM feed_lines WHERE attribute_name IN ({RECOGNISED_SQL_LIST})
GROUP BY id, attribute_name
HAVING count(DISTINCT attribute_value) + max(CASE WHEN attribute_value IS NULL THEN 1 ELSE 0 END) >= 2
"""


def repeated_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Recognised attributes stated several times with differing values."""
    feed = tables.feed_lines(spark, folder).filter(_is_recognised(F.col("attribute_name")))
    return (
        feed.groupBy("id", "attribute_name")
        .agg(
            F.count_distinct("seq").alias("lines"),
            _null_aware_distinct(F.col("attribute_value")).alias("distinct_values"),
            F.min_by("attribute_value", "seq").alias("first_value"),
            F.max_by("attribute_value", "seq").alias("last_value"),
        )
        .filter(F.col("distinct_values") >= 2)
    )


ENTITY_ID_COLLISIONS_SQL = """
SELECT entity_id, count(DISTINCT id) AS products, list(DISTINCT id ORDER BY id) AS ids
FROM feed_lines WHERE entity_id IS NOT NULL AND id IS NOT NULL
GROUP BY entity_id HAVING count(DISTINCT id) >= 2
"""


def entity_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Entity ids found under several product keys: a sign of re-keying."""
    feed = tables.feed_lines(spark, folder).filter(F.col("entity_id").isNotNull() & F.col("id").isNotNull())
    pairs = feed.select("entity_id", "id").distinct()
    return (
        pairs.groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.col("products") >= 2)
    )


# --- lines and deliveries -------------------------------------------------------

EXACT_DUPLICATE_LINES_SQL = """
SELECT seq, any_value(delivery_id) AS delivery_id, any_value(line_no) AS line_no, count(*) AS copies
FROM feed_lines GROUP BY seq HAVING count(*) > 1
"""


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines loaded more than once (several rows with one seq)."""
    feed = tables.feed_lines(spark, folder)
    return (
        feed.groupBy("seq")
        .agg(
            F.any_value("delivery_id").alias("delivery_id"),
            F.any_value("line_no").alias("line_no"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


FEED_PROFILE_PER_DELIVERY_SQL = f"""
SELECT delivery_id, count(DISTINCT seq) AS lines, count(*) - count(DISTINCT seq) AS repeated_rows,
       count(DISTINCT id) AS products,
       count(DISTINCT CASE WHEN id IS NULL THEN seq END) AS null_key_lines,
       count(DISTINCT CASE WHEN attribute_name IS NULL OR attribute_name NOT IN ({RECOGNISED_SQL_LIST})
                           THEN seq END) AS unknown_name_lines,
       count(DISTINCT CASE WHEN id = '100000' THEN seq END) AS hot_lines
FROM feed_lines GROUP BY delivery_id
"""


def feed_profile(feed: DataFrame, hot_key: str = "100000") -> DataFrame:
    """Per delivery: lines, repeated rows, products, keyless, unrecognised and hot-key lines."""
    lines = feed.groupBy("seq").agg(
        F.any_value("delivery_id").alias("delivery_id"),
        F.any_value("id").alias("id"),
        F.any_value("attribute_name").alias("attribute_name"),
        F.count(F.lit(1)).alias("copies"),
    )
    return lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct("id").alias("products"),
        F.count_if(F.col("id").isNull()).alias("null_key_lines"),
        F.count_if(~_is_recognised(F.col("attribute_name"))).alias("unknown_name_lines"),
        F.count_if(F.col("id") == F.lit(hot_key)).alias("hot_lines"),
    )


def feed_profile_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each tabular delivery, including lines of the known hot product."""
    return feed_profile(tables.feed_lines(spark, folder))


HEAVIEST_PRODUCTS_SQL = """
WITH p AS (SELECT id, count(DISTINCT seq) AS lines, count(DISTINCT delivery_id) AS deliveries
           FROM feed_lines WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, id) AS INTEGER) AS rank, id, lines, deliveries
FROM p ORDER BY lines DESC, id LIMIT 10
"""


def heaviest_products(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The product keys with the most feed lines, which expose skew."""
    from pyspark.sql import Window

    feed = tables.feed_lines(spark, folder).filter(F.col("id").isNotNull())
    per_id = feed.groupBy("id").agg(
        F.count_distinct("seq").alias("lines"), F.count_distinct("delivery_id").alias("deliveries")
    )
    ranked = per_id.orderBy(F.col("lines").desc(), F.col("id").asc()).limit(top)
    order = Window.orderBy(F.col("lines").desc(), F.col("id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "id", "lines", "deliveries")


# --- vocabulary and text --------------------------------------------------------

COLOR_TRANSLATION_COUNTS_SQL = """
WITH pre AS ({pre}),
v AS (SELECT source_text, min(target_text) AS t FROM vocab_entries WHERE vocabulary = '{vocabulary}'
      GROUP BY source_text)
SELECT {column} AS source_text, coalesce(min(v.t), 'null') AS {output}, count(*) AS products
FROM pre LEFT JOIN v ON pre.{column} = v.source_text GROUP BY {column}
"""


def _translation_counts(spark, folder, column, vocabulary, output) -> DataFrame:
    pre = stage_queries.preprocess_feed(spark, folder)
    counts = pre.groupBy(F.col(column).alias("source_text")).agg(F.count(F.lit(1)).alias("products"))
    translated = translate(counts, "source_text", tables.vocab_entries(spark, folder), vocabulary, output)
    return translated.select("source_text", output, "products")


def color_translation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How every raw body colour translates, with its number of products."""
    return _translation_counts(spark, folder, "BodyColorText", COLOR, "color")


def transmission_translation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How every raw transmission label translates, with its number of products."""
    return _translation_counts(spark, folder, "TransmissionTypeText", TRANSMISSION, "transmission_type")


def color_translation_counts_sql() -> str:
    return COLOR_TRANSLATION_COUNTS_SQL.format(
        pre=stage_queries.preprocessed_feed_sql(), vocabulary="color", column="BodyColorText", output="color"
    )


def transmission_translation_counts_sql() -> str:
    return COLOR_TRANSLATION_COUNTS_SQL.format(
        pre=stage_queries.preprocessed_feed_sql(),
        vocabulary="transmission",
        column="TransmissionTypeText",
        output="transmission_type",
    )


UNTRANSLATED_SQL = """
WITH pre AS ({pre}),
v AS (SELECT DISTINCT source_text FROM vocab_entries WHERE vocabulary = '{vocabulary}'),
miss AS (SELECT {column} AS source_text, count(*) AS products FROM pre
         WHERE {column} IS NULL OR {column} NOT IN (SELECT source_text FROM v) GROUP BY {column}),
k AS (SELECT source_text, lower(nfc_normalize(regexp_replace(source_text, '^\\s+|\\s+$', '', 'g'))) AS key FROM v)
SELECT miss.source_text, miss.products, min(k.source_text) AS near_match
FROM miss LEFT JOIN k
  ON lower(nfc_normalize(regexp_replace(miss.source_text, '^\\s+|\\s+$', '', 'g'))) = k.key
GROUP BY miss.source_text, miss.products
"""


def _untranslated(spark, folder, column, vocabulary) -> DataFrame:
    pre = stage_queries.preprocess_feed(spark, folder)
    known = vocabulary_map(tables.vocab_entries(spark, folder), vocabulary).select("source_text")
    counts = pre.groupBy(F.col(column).alias("source_text")).agg(F.count(F.lit(1)).alias("products"))
    missing = counts.join(small_side(known), "source_text", "left_anti")
    keyed = small_side(known.select(F.col("source_text").alias("near_match"), loose_key(F.col("source_text")).alias("_k")))
    near = (
        missing.withColumn("_k", loose_key(F.col("source_text")))
        .join(keyed, "_k", "left")
        .groupBy("source_text", "products")
        .agg(F.min("near_match").alias("near_match"))
    )
    return near.select("source_text", "products", "near_match")


def untranslated_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw colours missing from the vocabulary, with a likely intended entry."""
    return _untranslated(spark, folder, "BodyColorText", COLOR)


def untranslated_transmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transmission labels missing from the vocabulary, with a likely entry."""
    return _untranslated(spark, folder, "TransmissionTypeText", TRANSMISSION)


def untranslated_colors_sql() -> str:
    return UNTRANSLATED_SQL.format(pre=stage_queries.preprocessed_feed_sql(), vocabulary="color", column="BodyColorText")


def untranslated_transmissions_sql() -> str:
    return UNTRANSLATED_SQL.format(
        pre=stage_queries.preprocessed_feed_sql(), vocabulary="transmission", column="TransmissionTypeText"
    )


SQL_VOCABULARY_FUNCTIONS_SQL = """
WITH labels AS (
  SELECT DISTINCT CASE attribute_name WHEN 'BodyColorText' THEN 'color' ELSE 'transmission' END AS vocabulary,
         attribute_value AS source_text
  FROM feed_lines WHERE attribute_name IN ('BodyColorText', 'TransmissionTypeText')),
v AS (SELECT vocabulary, source_text, min(target_text) AS t FROM vocab_entries GROUP BY vocabulary, source_text)
SELECT labels.vocabulary, labels.source_text, coalesce(v.t, 'null') AS target_text
FROM labels LEFT JOIN v ON labels.vocabulary = v.vocabulary AND labels.source_text = v.source_text
"""

# Feed attribute whose labels each vocabulary translates.
VOCABULARY_SOURCES = {COLOR: "BodyColorText", TRANSMISSION: "TransmissionTypeText"}


def sql_vocabulary_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the translations as SQL functions and applies them to every raw label."""
    import uuid

    names = register_vocabulary_functions(spark, tables.vocab_entries(spark, folder))
    feed = tables.feed_lines(spark, folder)
    which = F.lit(None).cast("string")
    for vocabulary, attribute in VOCABULARY_SOURCES.items():
        which = F.when(F.col("attribute_name") == F.lit(attribute), F.lit(vocabulary)).otherwise(which)
    labels = (
        feed.filter(F.col("attribute_name").isin(*VOCABULARY_SOURCES.values()))
        .select(which.alias("vocabulary"), F.col("attribute_value").alias("source_text"))
        .distinct()
    )
    view = f"feed_labels_{uuid.uuid4().hex[:8]}"
    labels.createOrReplaceTempView(view)
    cases = " ".join(f"WHEN '{v}' THEN {fn}(source_text)" for v, fn in names.items())
    return spark.sql(f"SELECT vocabulary, source_text, CASE vocabulary {cases} END AS target_text FROM {view}")


SENTENCE_CASE_MAKES_SQL = """
WITH f AS ({first})
SELECT make_text, substring(make_text, 1, 1) || lower(substring(make_text, 2)) AS make, count(*) AS products
FROM f GROUP BY make_text
"""


def sentence_case_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw make spelling re-cased as in the catalogue, with product counts."""
    first = first_headers(tables.feed_lines(spark, folder))
    counts = first.groupBy("make_text").agg(F.count(F.lit(1)).alias("products"))
    return counts.select("make_text", sentence_case("make_text").alias("make"), "products")


def sentence_case_makes_sql() -> str:
    return SENTENCE_CASE_MAKES_SQL.format(first=FIRST_HEADER_VALUES_SQL)


MAKE_SPELLING_VARIANTS_SQL = """
WITH f AS ({first}),
m AS (SELECT substring(make_text, 1, 1) || lower(substring(make_text, 2)) AS make, make_text
      FROM f WHERE make_text IS NOT NULL)
SELECT make, list(DISTINCT make_text ORDER BY make_text) AS spellings, count(*) AS products
FROM m GROUP BY make HAVING count(DISTINCT make_text) >= 2
"""


def make_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Makes that suppliers spell in several ways that re-case alike."""
    first = first_headers(tables.feed_lines(spark, folder)).filter(F.col("make_text").isNotNull())
    per_spelling = first.groupBy("make_text").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(sentence_case("make_text").alias("make"))
        .agg(F.sort_array(F.collect_list("make_text")).alias("spellings"), F.sum("n").alias("products"))
        .filter(F.size("spellings") >= 2)
    )


def make_spelling_variants_sql() -> str:
    return MAKE_SPELLING_VARIANTS_SQL.format(first=FIRST_HEADER_VALUES_SQL)


SPLIT_CONSUMPTION_TEXT_SQL = """
WITH pre AS ({pre})
SELECT ConsumptionTotalText AS source_text,
       string_split(ConsumptionTotalText, ' ')[1] AS value,
       string_split(ConsumptionTotalText, ' ')[2] AS unit, count(*) AS products
FROM pre GROUP BY ConsumptionTotalText
"""


def split_consumption_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct consumption text split into value and unit."""
    pre = stage_queries.preprocess_feed(spark, folder)
    counts = pre.groupBy(F.col("ConsumptionTotalText").alias("source_text")).agg(F.count(F.lit(1)).alias("products"))
    return counts.select(
        "source_text", piece("source_text", 0).alias("value"), piece("source_text", 1).alias("unit"), "products"
    )


def split_consumption_text_sql() -> str:
    return SPLIT_CONSUMPTION_TEXT_SQL.format(pre=stage_queries.preprocessed_feed_sql())


CONSUMPTION_UNIT_RECODE_COUNTS_SQL = """
WITH ext AS ({ext})
SELECT "extracted-unit-ConsumptionTotalText" AS unit,
       CASE WHEN "extracted-unit-ConsumptionTotalText" = 'l/100km' THEN 'l_km_consumption' END
           AS fuel_consumption_unit,
       count(*) AS products
FROM ext GROUP BY "extracted-unit-ConsumptionTotalText"
"""


def consumption_unit_recode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted consumption units with their catalogue unit code and product counts."""
    ext = stage_queries.extract_consumption(spark, folder)
    counts = ext.groupBy(F.col("`extracted-unit-ConsumptionTotalText`").alias("unit")).agg(
        F.count(F.lit(1)).alias("products")
    )
    return counts.select("unit", recode_unit("unit").alias("fuel_consumption_unit"), "products")


def consumption_unit_recode_counts_sql() -> str:
    return CONSUMPTION_UNIT_RECODE_COUNTS_SQL.format(ext=stage_queries.extracted_consumption_sql())


PARSE_MILEAGE_SQL = """
WITH pre AS ({pre}), t AS (SELECT id, Km, regexp_replace(Km, '^\\s+|\\s+$', '', 'g') AS k FROM pre)
SELECT id, Km AS km_text,
       CASE WHEN regexp_full_match(k, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(k AS DOUBLE) END AS mileage
FROM t
"""


def parse_mileage(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's mileage text and its value as a number (NULL if not plain)."""
    pre = stage_queries.preprocess_feed(spark, folder)
    return pre.select("id", F.col("Km").alias("km_text"), strict_double("Km").alias("mileage"))


def parse_mileage_sql() -> str:
    return PARSE_MILEAGE_SQL.format(pre=stage_queries.preprocessed_feed_sql())


REKEYED_PRODUCT_CLUSTERS_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT entity_id, id FROM feed_lines WHERE entity_id IS NOT NULL AND id IS NOT NULL),
hub AS (SELECT entity_id, min(id) AS h FROM pairs GROUP BY entity_id),
e AS (SELECT p.id AS a, hub.h AS b FROM pairs p JOIN hub USING (entity_id) WHERE p.id <> hub.h),
edges AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, label) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT edges.b, reach.label FROM reach JOIN edges ON reach.node = edges.a),
comp AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY node)
SELECT node AS id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""


def rekeyed_product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys linked through shared entity ids, followed transitively."""
    from feedcat.operators.graph import connected_components, star_edges

    edges = star_edges(tables.feed_lines(spark, folder), "entity_id", "id")
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .filter(F.col("cluster_size") >= 2)
        .select(F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size")
    )
