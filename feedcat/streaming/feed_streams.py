"""Structured Streaming jobs over arriving feed lines, JSON deliveries and
catalogue changes.

Every job runs from a checkpoint, so a stopped job resumes where it left
off. Sinks written from ``foreachBatch`` write each micro-batch into its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it (exactly-once output).
Readers of those tables see the union of all batches.

Keyed state is kept by Spark's state store with one bounded row per product
key (the same partial aggregates as the batch pivot), so however late or
often a line arrives, the maintained rows equal the batch job's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedcat.operators.merge import latest_per_key, reject_null_keys, upsert_products
from feedcat.operators.sequence import prior_max
from feedcat.plans import stages
from feedcat.sources.feed import malformed_lines, parse_json_lines, valid_lines
from feedcat.sources.tables import table_path
from feedcat.spec import CAR_FEED, CATALOGUE_NAMES, FeedSpec

# Lines more than this far behind the newest earlier line are late.
LATENESS = dt.timedelta(hours=6)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table in ``folder``, whether it is a single
    Parquet file or a folder of part files."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs of a ``foreachBatch`` table, with ``batch``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema + ", batch int")


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- dedupe -----------------------------------------------------------------


def dedupe_lines(lines: DataFrame, output: str, checkpoint: str) -> None:
    """Passes each ``seq`` once, however far apart its copies arrive."""
    query = (
        lines.dropDuplicates(["seq"])
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


# --- JSON deliveries -------------------------------------------------------------


def parse_json_deliveries(raw: DataFrame, parsed_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Parses arriving JSON lines; malformed lines go to their own table."""
    keep = ["delivery_id", "line_no"]

    def write(df: DataFrame, batch_id: int) -> None:
        parsed = parse_json_lines(df).persist()
        try:
            valid_lines(parsed, keep).write.mode("overwrite").parquet(f"{parsed_path}/batch={batch_id}")
            malformed_lines(parsed, keep).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            parsed.unpersist()

    query = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up(query)


# --- keyed catalogue -------------------------------------------------------------


def _wide_state(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Streaming pivot: one updatable row per product key."""
    order = F.col(spec.order_col)
    sources = list(dict.fromkeys(s for _, s in spec.attributes if s is not None))
    aggs = [F.min_by(F.col(h), order).alias(h) for h in spec.headers]
    aggs += [F.max_by(F.col(spec.value_col), F.when(F.col(spec.name_col) == s, order)).alias(f"_a{i}") for i, s in enumerate(sources)]
    return lines.groupBy(spec.key).agg(*aggs), {s: f"_a{i}" for i, s in enumerate(sources)}


def maintain_catalogue(lines: DataFrame, vocab: DataFrame, changes_path: str, checkpoint: str, spec: FeedSpec = CAR_FEED) -> None:
    """Keeps the keyed catalogue up to date while feed lines stream in.

    Each micro-batch emits the new catalogue rows of the products it
    touched; :func:`maintained_catalogue` reads the newest row per key.
    """
    state, slots = _wide_state(lines, spec)

    def write(updated: DataFrame, batch_id: int) -> None:
        pre = updated.select(
            spec.key,
            *spec.headers,
            *[(F.col(slots[s]) if s is not None else F.lit(None).cast("string")).alias(out) for out, s in spec.attributes],
        )
        rows = stages.integrate(stages.extract(stages.normalise(pre, vocab, spec), spec), spec, keep_key=True)
        rows.write.mode("overwrite").parquet(f"{changes_path}/batch={batch_id}")

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def maintained_catalogue(spark: SparkSession, changes_path: str) -> DataFrame:
    """The maintained table: the newest emitted row of every product key.

    The NULL key is a product of its own here, so the reduction keeps it.
    """
    changes = read_batches(spark, changes_path)
    cols = ["id", *CATALOGUE_NAMES]
    packed = F.max_by(F.struct(*[F.col(f"`{c}`") for c in CATALOGUE_NAMES]), F.col("batch")).alias("_row")
    return changes.groupBy("id").agg(packed).select("id", *[F.col(f"_row.`{c}`").alias(c) for c in cols[1:]])


# --- catalogue changes -----------------------------------------------------------


def apply_catalogue_updates(updates: DataFrame, changes_path: str, checkpoint: str) -> None:
    """Keeps the newest received row per key while changes stream in.

    NULL keys are rejected; the row with the largest ``update_seq`` wins even
    when it arrives before an older one, and replayed rows change nothing.
    """
    cols = [c for c in updates.columns if c != "id"]
    packed = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("update_seq")).alias("_row")
    latest = reject_null_keys(updates).groupBy("id").agg(packed).select("id", *[F.col(f"_row.`{c}`").alias(c) for c in cols])
    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(changes_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def catalogue_with_updates(spark: SparkSession, catalogue: DataFrame, changes_path: str) -> DataFrame:
    """The starting catalogue with every streamed change applied."""
    changes = read_batches(spark, changes_path).drop("batch")
    newest = latest_per_key(changes, "id", "update_seq").select("id", *CATALOGUE_NAMES)
    return upsert_products(catalogue.select("id", *CATALOGUE_NAMES), newest)


# --- event-time counts with late lines ----------------------------------------------

LATE_SCHEMA = "seq bigint, delivery_id bigint, exported_at timestamp, behind_seconds bigint"
HOURS_SCHEMA = "window_start timestamp, lines bigint"


def count_lines_per_hour(lines: DataFrame, root: str, checkpoint: str, lateness: dt.timedelta = LATENESS) -> None:
    """Counts arriving lines per event-time hour and writes each hour once.

    Lines arrive in ascending ``seq``; repeats of a ``seq`` are dropped by
    keyed state. A line is late when its export time is more than ``lateness``
    before the newest export time among lines with a smaller ``seq``: that of
    earlier batches or of earlier lines of its batch (a distributed running
    maximum).

    Under ``root``, every batch writes its part of four tables: ``late`` lines
    with how far behind they were; ``hours``, the final counts of hours that no
    further line can join; ``open``, the counts so far of all other hours; and
    ``progress``, the newest export time in microseconds. A batch reads only the last two, and
    only those of the batch before it.
    """
    spark = lines.sparkSession
    lag_us = int(lateness / dt.timedelta(microseconds=1))

    def write(batch: DataFrame, batch_id: int) -> None:
        newest_before, counts = None, None
        if batch_id:
            newest_before = spark.read.parquet(f"{root}/progress/batch={batch_id - 1}").first()["newest_us"]
            counts = spark.read.schema(HOURS_SCHEMA).parquet(f"{root}/open/batch={batch_id - 1}")
        fresh = batch.select("seq", "delivery_id", "exported_at").persist()
        try:
            ahead = F.greatest(F.unix_micros("_ahead"), F.lit(newest_before).cast("long"))
            behind = ahead - F.unix_micros("exported_at")
            marked = prior_max(fresh, ["seq"], "exported_at", "_ahead").withColumn("_behind", behind).persist()
            is_late = F.coalesce(F.col("_behind") > lag_us, F.lit(False))
            marked.filter(is_late).select(
                "seq", "delivery_id", "exported_at", F.floor(F.col("_behind") / 1_000_000).cast("bigint").alias("behind_seconds")
            ).write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
            newest = fresh.select(F.greatest(F.unix_micros(F.max("exported_at")), F.lit(newest_before).cast("long"))).first()[0]
            added = marked.filter(~is_late).select(
                F.window("exported_at", "1 hour").start.alias("window_start"), F.lit(1).cast("bigint").alias("lines")
            )
            both = added if counts is None else added.unionByName(counts)
            hours = both.groupBy("window_start").agg(F.sum("lines").alias("lines"))
            end = F.unix_micros("window_start") + F.lit(3_600_000_000 + lag_us)
            closed = F.coalesce(end <= F.lit(newest).cast("long"), F.lit(False))
            hours.filter(closed).write.mode("overwrite").parquet(f"{root}/hours/batch={batch_id}")
            hours.filter(~closed).write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")
            latest = spark.range(1).select(F.lit(newest).cast("long").alias("newest_us"))
            latest.write.mode("overwrite").parquet(f"{root}/progress/batch={batch_id}")
            marked.unpersist()
        finally:
            fresh.unpersist()

    query = (
        lines.dropDuplicates(["seq"])
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def hourly_counts(spark: SparkSession, root: str, closed_only: bool = False) -> DataFrame:
    """Counted lines per event-time hour: the hours written as final and,
    unless ``closed_only``, those still open after the last batch."""
    closed = read_batches(spark, f"{root}/hours", HOURS_SCHEMA).drop("batch")
    if closed_only:
        return closed
    newest = read_batches(spark, f"{root}/progress", "newest_us bigint").agg(F.max("batch")).first()[0]
    still_open = read_batches(spark, f"{root}/open", HOURS_SCHEMA).where(F.col("batch") == newest).drop("batch")
    return closed.unionByName(still_open)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/late", LATE_SCHEMA).drop("batch")
