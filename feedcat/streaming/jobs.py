"""The streaming jobs run over a data folder until they have caught up.

Each call streams a table of the folder from a fresh checkpoint under the
session's shared checkpoint folder, waits until every available file is
processed, and returns the resulting table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcat.session import scratch_path
from feedcat.sources import tables
from feedcat.streaming import feed_streams as fs


def stream_dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines streamed through a dedupe: each seq exactly once."""
    root = scratch_path(spark, "stream-dedupe")
    fs.dedupe_lines(fs.table_stream(spark, folder, "feed_lines"), f"{root}/lines", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/lines")


def stream_parse_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON deliveries parsed as they land; malformed lines quarantined apart."""
    root = scratch_path(spark, "stream-json")
    fs.parse_json_deliveries(
        fs.table_stream(spark, folder, "feed_json"), f"{root}/parsed", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    return fs.read_batches(spark, f"{root}/parsed").drop("batch")


def stream_feed_to_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed catalogue maintained while feed lines stream in."""
    root = scratch_path(spark, "stream-catalogue")
    fs.maintain_catalogue(
        fs.table_stream(spark, folder, "feed_lines"),
        tables.vocab_entries(spark, folder),
        f"{root}/changes",
        f"{root}/_checkpoint",
    )
    return fs.maintained_catalogue(spark, f"{root}/changes")


def stream_catalogue_updates_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue changes applied continuously to the catalogue."""
    root = scratch_path(spark, "stream-updates")
    fs.apply_catalogue_updates(fs.table_stream(spark, folder, "catalogue_updates"), f"{root}/changes", f"{root}/_checkpoint")
    return fs.catalogue_with_updates(spark, tables.catalogue(spark, folder), f"{root}/changes")


def _hourly_run(spark: SparkSession, folder: str) -> str:
    root = scratch_path(spark, "stream-hourly")
    fs.count_lines_per_hour(fs.table_stream(spark, folder, "feed_lines"), root, f"{root}/_checkpoint")
    return root


def stream_hourly_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines per event-time hour, lines over six hours late left out."""
    return fs.hourly_counts(spark, _hourly_run(spark, folder))


def stream_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The feed lines that arrived too late to be counted per hour."""
    return fs.late_lines(spark, _hourly_run(spark, folder))


STREAM_DEDUPE_LINES_SQL = """
SELECT DISTINCT seq, delivery_id, line_no, exported_at, id, make_text, type_name, type_name_full, model_text,
       model_type_text, attribute_name, attribute_value, entity_id FROM feed_lines
"""

_LATENESS_SQL = """
WITH d AS (SELECT seq, any_value(delivery_id) AS delivery_id, any_value(exported_at) AS exported_at
           FROM feed_lines GROUP BY seq),
a AS (SELECT *, max(exported_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM d),
m AS (SELECT *, coalesce(epoch_us(ahead) - epoch_us(exported_at) > 21600000000, false) AS late FROM a)
"""

STREAM_HOURLY_LINE_COUNTS_SQL = _LATENESS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, exported_at) AS window_start, count(*) AS lines
FROM m WHERE NOT late GROUP BY 1
"""

STREAM_LATE_LINES_SQL = _LATENESS_SQL + """
SELECT seq, delivery_id, exported_at,
       CAST(floor((epoch_us(ahead) - epoch_us(exported_at)) / 1000000) AS BIGINT) AS behind_seconds
FROM m WHERE late
"""


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines of each event-time hour, written once when no line can join
    it any more; open hours are not in the table."""
    return fs.hourly_counts(spark, _hourly_run(spark, folder), closed_only=True)


STREAM_CLOSED_HOURS_SQL = f"""
SELECT window_start, lines FROM ({STREAM_HOURLY_LINE_COUNTS_SQL})
WHERE window_start <= (SELECT max(exported_at) FROM feed_lines) - INTERVAL 7 HOUR
"""
