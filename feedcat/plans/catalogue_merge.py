"""Catalogue maintenance: matching, merging, history and exports.

"Incoming" rows are the received catalogue changes without NULL keys,
reduced to the newest row per key by arrival order (``update_seq``); the
supplier's change time can lag arrival, so it never decides. Merge results
are written as new immutable versions, never over the catalogue being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.operators import merge, versions
from feedcat.operators.sequence import keyed_neighbours
from feedcat.plans import catalogue as stage_queries
from feedcat.session import materialise, scratch_path
from feedcat.sources import tables
from feedcat.sources.csv import read_csv, write_csv
from feedcat.spec import CATALOGUE_COLUMNS, CATALOGUE_NAMES, KEYED_CATALOGUE_SCHEMA

KEYED_COLUMNS = ["id", *CATALOGUE_NAMES]
_COLS_SQL = ", ".join(CATALOGUE_NAMES)
_KEYED_SQL = "id, " + _COLS_SQL


def incoming_updates(updates: DataFrame) -> DataFrame:
    """Newest received row per non-NULL key, all update columns kept."""
    return merge.latest_per_key(updates, "id", "update_seq")


LATEST_UPDATE_PER_PRODUCT_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_seq DESC) AS rn
  FROM catalogue_updates WHERE id IS NOT NULL) WHERE rn = 1
"""
LATEST_UPDATE_PER_PRODUCT_SQL = f"SELECT * EXCLUDE (rn) FROM ({LATEST_UPDATE_PER_PRODUCT_SQL})"

INCOMING_SQL = f"SELECT {_KEYED_SQL} FROM ({LATEST_UPDATE_PER_PRODUCT_SQL})"


def latest_update_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The change stream reduced to the latest valid state of each product."""
    return incoming_updates(tables.catalogue_updates(spark, folder))


def _incoming(spark: SparkSession, folder: str) -> DataFrame:
    return incoming_updates(tables.catalogue_updates(spark, folder)).select(*KEYED_COLUMNS)


MATCH_PRODUCTS_SQL = """
WITH inc AS (SELECT id, count(DISTINCT update_seq) AS n FROM catalogue_updates WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(c.id, inc.id) AS id,
       CASE WHEN c.id IS NOT NULL AND inc.id IS NOT NULL THEN 'matched'
            WHEN inc.id IS NOT NULL THEN 'new' ELSE 'existing_only' END AS match_status,
       coalesce(inc.n, 0) AS incoming_rows
FROM catalogue c FULL OUTER JOIN inc ON c.id = inc.id
"""


def match_products(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies every key of the catalogue and of the incoming changes."""
    updates = merge.reject_null_keys(tables.catalogue_updates(spark, folder))
    received = updates.groupBy("id").agg(F.count_distinct("update_seq").alias("incoming_rows"))
    matched = merge.match_products(tables.catalogue(spark, folder), received)
    return matched.select("id", "match_status", F.coalesce("incoming_rows", F.lit(0)).alias("incoming_rows"))


ADD_NEW_PRODUCTS_SQL = f"""
SELECT {_KEYED_SQL} FROM catalogue
UNION ALL
SELECT {_KEYED_SQL} FROM ({INCOMING_SQL}) i WHERE i.id NOT IN (SELECT id FROM catalogue)
"""


def add_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Adds unknown products; known products keep their catalogue row."""
    return merge.add_new_products(tables.catalogue(spark, folder).select(*KEYED_COLUMNS), _incoming(spark, folder))


UPSERT_CATALOGUE_SQL = f"""
SELECT {_KEYED_SQL} FROM catalogue WHERE id NOT IN (SELECT id FROM ({INCOMING_SQL}))
UNION ALL
SELECT {_KEYED_SQL} FROM ({INCOMING_SQL})
"""


def upserted_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    incoming = materialise(_incoming(spark, folder), "incoming-rows")  # read by both sides of the upsert
    return merge.upsert_products(tables.catalogue(spark, folder).select(*KEYED_COLUMNS), incoming)


def upsert_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of the incoming changes, written to a new location and read back."""
    root = scratch_path(spark, "catalogue-upsert")
    versions.adopt_version(spark, root, tables.table_path(folder, "catalogue"))
    versions.write_version(upserted_catalogue(spark, folder), root)
    return versions.read_version(spark, root)


INCREMENTAL_CHANGES_SQL = f"""
WITH inc AS ({INCOMING_SQL})
SELECT CASE WHEN c.id IS NULL THEN 'insert' ELSE 'update' END AS change_type, inc.*
FROM inc LEFT JOIN catalogue c ON inc.id = c.id
WHERE c.id IS NULL OR {" OR ".join(f"inc.{n} IS DISTINCT FROM c.{n}" for n in CATALOGUE_NAMES)}
"""


def incremental_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and real updates only; unchanged incoming rows give nothing."""
    return merge.incremental_changes(tables.catalogue(spark, folder).select(*KEYED_COLUMNS), _incoming(spark, folder))


CATALOGUE_CHANGE_SUMMARY_SQL = (
    "WITH inc AS ("
    + INCOMING_SQL
    + "), m AS (SELECT * FROM inc JOIN catalogue c ON inc.id = c.id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, count(*) AS matched, "
        f"count(*) FILTER (WHERE inc.{n} IS DISTINCT FROM c.{n}) AS changed "
        f"FROM inc JOIN catalogue c ON inc.id = c.id"
        for n in CATALOGUE_NAMES
    )
)


def catalogue_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue column, how many matched products an upsert would change."""
    return merge.changed_column_counts(
        tables.catalogue(spark, folder).select(*KEYED_COLUMNS), _incoming(spark, folder), CATALOGUE_NAMES
    )


def product_history(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Every distinct state of each product with its validity range.

    States in order: the catalogue row (if any), then each received update
    by ``update_seq``. Because an update equal to the current state adds no
    version, comparing each state with the one just before it decides. The
    neighbour lookups are block-wise (see :func:`keyed_neighbours`), so a
    product with very many changes is not handled by a single task.
    """
    first_order = F.lit(-(2**63)).cast("bigint")
    base = existing.select("id", F.lit(None).cast("bigint").alias("from_seq"), *CATALOGUE_NAMES)
    received = merge.reject_null_keys(updates).dropDuplicates(["update_seq"])
    states = base.unionByName(received.select("id", F.col("update_seq").alias("from_seq"), *CATALOGUE_NAMES))
    states = states.withColumn("_ord", F.coalesce(F.col("from_seq"), first_order))
    marked = keyed_neighbours(states, "id", "_ord", CATALOGUE_NAMES)
    changed = F.col("_prev").isNull()
    for c in CATALOGUE_NAMES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    # The second pass reads its input several times.
    kept = materialise(marked.filter(changed).select("id", "from_seq", "_ord", *CATALOGUE_NAMES), "product-states")
    numbered = keyed_neighbours(kept, "id", "_ord")
    return numbered.select(
        "id",
        F.col("_rank").cast("int").alias("version"),
        "from_seq",
        F.col("_next_order").alias("to_seq"),
        F.col("_next_order").isNull().alias("is_current"),
        *CATALOGUE_NAMES,
    )


def catalogue_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history (type 2) of every product's catalogue state."""
    return product_history(tables.catalogue(spark, folder), tables.catalogue_updates(spark, folder))


def write_catalogue_version(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as version 1, the upsert as version 2, then the newest read back."""
    root = scratch_path(spark, "catalogue-versions")
    versions.adopt_version(spark, root, tables.table_path(folder, "catalogue"))
    version = versions.write_version(upserted_catalogue(spark, folder), root)
    newest = versions.read_version(spark, root)
    return newest.select(F.lit(version).cast("int").alias("version"), *KEYED_COLUMNS)


def feed_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed catalogue rows built from the supplier feed, NULL key rejected."""
    return merge.reject_null_keys(stage_queries.integrate_keyed_catalogue(spark, folder))


MERGE_FEED_INTO_CATALOGUE_SQL = """
WITH inc AS (SELECT * FROM ({keyed}) WHERE id IS NOT NULL)
SELECT {cols} FROM catalogue WHERE id NOT IN (SELECT id FROM inc)
UNION ALL SELECT {cols} FROM inc
"""


def merge_feed_into_catalogue_sql() -> str:
    return MERGE_FEED_INTO_CATALOGUE_SQL.format(keyed=stage_queries.keyed_catalogue_sql(), cols=_KEYED_SQL)


def merge_feed_into_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 5: upsert the feed's catalogue rows into the catalogue as a new version."""
    root = scratch_path(spark, "catalogue-versions")
    versions.adopt_version(spark, root, tables.table_path(folder, "catalogue"))
    incoming = materialise(feed_incoming(spark, folder), "incoming-products")  # read twice by the upsert
    merged = merge.upsert_products(tables.catalogue(spark, folder).select(*KEYED_COLUMNS), incoming)
    versions.write_version(merged, root)
    return versions.read_version(spark, root)


RECONCILE_CATALOGUE_WITH_FEED_SQL = """
WITH f AS (SELECT DISTINCT id FROM feed_lines WHERE id IS NOT NULL)
SELECT coalesce(c.id, f.id) AS id, CASE WHEN f.id IS NULL THEN 'catalogue_only' ELSE 'feed_only' END AS side
FROM catalogue c FULL OUTER JOIN f ON c.id = f.id
WHERE c.id IS NULL OR f.id IS NULL
"""


def reconcile_catalogue_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Products only in the catalogue, or only in the feed."""
    feed_keys = merge.reject_null_keys(tables.feed_lines(spark, folder)).groupBy("id").agg(F.lit(True).alias("_f"))
    cat_keys = tables.catalogue(spark, folder).select("id", F.lit(True).alias("_c"))
    both = cat_keys.join(feed_keys, "id", "full")
    side = F.when(F.col("_f").isNull(), F.lit("catalogue_only")).when(F.col("_c").isNull(), F.lit("feed_only"))
    return both.select("id", side.alias("side")).filter(F.col("side").isNotNull())


CATALOGUE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE {n} = 'null') AS null_text, count(*) FILTER (WHERE {n} = '') AS empty, "
        if t == "string"
        else "0 AS null_text, 0 AS empty, "
    )
    + f"count(DISTINCT {n}) AS distinct_values FROM catalogue"
    for n, t in CATALOGUE_COLUMNS
)


def column_profile(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Per column: NULLs, the text 'null', empty strings and distinct values.

    The table is unpivoted to (column, value) and aggregated per value
    first, so every column's distinct values are counted in one shuffle.
    """
    text_cols = {n for n, t in columns if t == "string"}
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("string").alias("value"))
                    for n, _ in columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_text & (F.col("value") == "null"), F.col("n"))), F.lit(0)).alias("null_text"),
        F.coalesce(F.sum(F.when(is_text & (F.col("value") == ""), F.col("n"))), F.lit(0)).alias("empty"),
        F.count("value").alias("distinct_values"),
    )


def catalogue_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and placeholder values in every catalogue column."""
    return column_profile(tables.catalogue(spark, folder), list(CATALOGUE_COLUMNS))


def export_catalogue_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the catalogue as a CSV folder and returns the rows read back."""
    path = scratch_path(spark, "catalogue-csv")
    write_csv(tables.catalogue(spark, folder).select(*KEYED_COLUMNS), path)
    return read_csv(spark, path, KEYED_CATALOGUE_SCHEMA)


WRITE_CATALOGUE_VERSION_SQL = f"SELECT CAST(2 AS INTEGER) AS version, * FROM ({UPSERT_CATALOGUE_SQL})"

EXPORT_CATALOGUE_CSV_SQL = f"SELECT {_KEYED_SQL} FROM catalogue"

CATALOGUE_SCD2_HISTORY_SQL = f"""
WITH states AS (
  SELECT id, CAST(NULL AS BIGINT) AS from_seq, {_COLS_SQL} FROM catalogue
  UNION ALL
  SELECT DISTINCT id, update_seq, {_COLS_SQL} FROM catalogue_updates WHERE id IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w AS rn,
         {" OR ".join(f"{n} IS DISTINCT FROM lag({n}) OVER w" for n in CATALOGUE_NAMES)} AS changed
  FROM states WINDOW w AS (PARTITION BY id ORDER BY from_seq NULLS FIRST)),
kept AS (SELECT * FROM marked WHERE rn = 1 OR changed)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, from_seq, lead(from_seq) OVER w AS to_seq,
       lead(from_seq) OVER w IS NULL AS is_current, {_COLS_SQL}
FROM kept WINDOW w AS (PARTITION BY id ORDER BY from_seq NULLS FIRST)
"""
