"""The catalogue job and the JSON feed, as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.plans import job
from feedcat.session import scratch_path
from feedcat.sources import tables
from feedcat.sources.feed import parsed_feed, quarantined_lines


def feed_to_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the job on the feed table into a fresh root; the integrated rows read back."""
    root = scratch_path(spark, "catalogue-job")
    folders = job.run(spark, tables.table_path(folder, "feed_lines"), root, vocab=tables.vocab_entries(spark, folder))
    return job.integrated_rows(spark, folders)


def write_stage_csv_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the four stage folders, then reports rows and header width of each."""
    root = scratch_path(spark, "catalogue-job")
    folders = job.run(spark, tables.table_path(folder, "feed_lines"), root, vocab=tables.vocab_entries(spark, folder))
    reports = []
    for stage in job.STAGE_FOLDERS:
        back = job.read_stage(spark, folders[stage])
        reports.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(stage).alias("stage"), "rows", F.lit(len(back.columns)).cast("int").alias("columns")
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


PARSE_KEEP = ["delivery_id", "line_no"]


def parse_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON deliveries parsed into the nine-field text feed."""
    return parsed_feed(tables.feed_json(spark, folder), PARSE_KEEP)


def quarantine_bad_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that are not exactly one JSON object, set aside unchanged."""
    return quarantined_lines(tables.feed_json(spark, folder), PARSE_KEEP)


# JSON feed parsing in SQL, for cross-checking; it handles the key spellings
# ``id`` and ``ID`` only.
PARSE_FEED_JSON_SQL = """
SELECT delivery_id, line_no,
       coalesce(json_extract_string(line, '$.id'), json_extract_string(line, '$.ID')) AS id,
       json_extract_string(line, '$.MakeText') AS make_text,
       json_extract_string(line, '$.TypeName') AS type_name,
       json_extract_string(line, '$.TypeNameFull') AS type_name_full,
       json_extract_string(line, '$.ModelText') AS model_text,
       json_extract_string(line, '$.ModelTypeText') AS model_type_text,
       json_extract_string(line, '$."Attribute Names"') AS attribute_name,
       json_extract_string(line, '$."Attribute Values"') AS attribute_value,
       json_extract_string(line, '$.entity_id') AS entity_id
FROM feed_json
WHERE trim(line) <> '' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""

QUARANTINE_BAD_FEED_LINES_SQL = """
SELECT delivery_id, line_no, line FROM feed_json
WHERE trim(line) <> '' AND NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""
