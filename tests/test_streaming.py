"""Streaming jobs over several arriving files, stopped and resumed."""

import os
import tempfile

from pyspark.sql import functions as F

from feedcat.plans import stages
from feedcat.sources import tables
from feedcat.streaming import feed_streams as fs
from tests.helpers import spark_rows


def _split_into_files(df, base, name, parts, order):
    """Stages ``df`` as ``parts`` Parquet files named like the table, in
    ``order``; returns (staged file, arrival path under ``base/in``) pairs."""
    from pyspark.sql import Window

    folder = os.path.join(base, "staged")
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        out = os.path.join(folder, f"_stage-{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append((os.path.join(out, src), os.path.join(base, "in", f"part{p}", f"{name}.parquet")))
    return paths


def _arrive(paths):
    for src, dst in paths:
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.link(src, dst)


def test_catalogue_stream_resumes_and_equals_the_batch_job(spark, small_folder):
    feed = tables.feed_lines(spark, small_folder)
    vocab = tables.vocab_entries(spark, small_folder)
    base = tempfile.mkdtemp(prefix="feedcat-stream-")
    incoming = os.path.join(base, "in")
    # Arrival order is deliberately not seq order; a repeat batch replays rows.
    paths = _split_into_files(feed.union(feed.limit(500)), base, "feed_lines", 4, F.rand(1))
    _arrive(paths[:2])
    schema = feed.schema

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(incoming)

    fs.maintain_catalogue(stream(), vocab, os.path.join(base, "changes"), os.path.join(base, "ck"))
    _arrive(paths[2:])
    fs.maintain_catalogue(stream(), vocab, os.path.join(base, "changes"), os.path.join(base, "ck"))
    got = fs.maintained_catalogue(spark, os.path.join(base, "changes"))
    want = stages.catalogue_rows(feed, vocab, keep_key=True)
    assert spark_rows(got) == spark_rows(want)


def test_update_stream_keeps_the_newest_row_whatever_the_arrival(spark, small_folder):
    updates = tables.catalogue_updates(spark, small_folder)
    base = tempfile.mkdtemp(prefix="feedcat-updates-")
    incoming = os.path.join(base, "in")
    # Newest rows arrive first.
    paths = _split_into_files(updates, base, "catalogue_updates", 3, F.desc("update_seq"))
    _arrive(paths)
    stream = spark.readStream.schema(updates.schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1
    ).parquet(incoming)
    fs.apply_catalogue_updates(stream, os.path.join(base, "changes"), os.path.join(base, "ck"))
    got = fs.catalogue_with_updates(spark, tables.catalogue(spark, small_folder), os.path.join(base, "changes"))
    from feedcat.plans.catalogue_merge import upserted_catalogue

    assert spark_rows(got) == spark_rows(upserted_catalogue(spark, small_folder))


def test_dedupe_across_batches(spark, small_folder):
    feed = tables.feed_lines(spark, small_folder)
    base = tempfile.mkdtemp(prefix="feedcat-dedupe-")
    incoming = os.path.join(base, "in")
    paths = _split_into_files(feed.union(feed), base, "feed_lines", 3, F.rand(2))
    _arrive(paths)
    stream = spark.readStream.schema(feed.schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1
    ).parquet(incoming)
    fs.dedupe_lines(stream, os.path.join(base, "out"), os.path.join(base, "ck"))
    out = spark.read.parquet(os.path.join(base, "out"))
    assert out.count() == feed.select("seq").distinct().count() == out.select("seq").distinct().count()


def test_hourly_counts_and_late_lines_over_several_batches(spark):
    from feedcat.streaming import jobs
    from tests.helpers import duck, scale_folder, sql_rows

    # The larger scale has late lines; the smaller has none.
    small_folder = scale_folder("sf0.1")
    feed = tables.feed_lines(spark, small_folder)
    base = tempfile.mkdtemp(prefix="feedcat-hourly-")
    paths = _split_into_files(feed, base, "feed_lines", 3, F.col("seq"))
    root = os.path.join(base, "out")
    for arriving in (paths[:2], paths[2:]):  # stopped after two files, then resumed
        _arrive(arriving)
        stream = spark.readStream.schema(feed.schema).option("recursiveFileLookup", "true").option(
            "maxFilesPerTrigger", 1
        ).parquet(os.path.join(base, "in"))
        fs.count_lines_per_hour(stream, root, os.path.join(base, "ck"))
    con = duck(small_folder)
    closed = fs.hourly_counts(spark, root, closed_only=True)
    assert closed.count() == closed.select("window_start").distinct().count() > 0
    assert not spark_rows(closed) - spark_rows(fs.hourly_counts(spark, root))
    assert fs.late_lines(spark, root).count() > 0
    assert spark_rows(fs.hourly_counts(spark, root)) == sql_rows(con, jobs.STREAM_HOURLY_LINE_COUNTS_SQL)
    assert spark_rows(fs.late_lines(spark, root)) == sql_rows(con, jobs.STREAM_LATE_LINES_SQL)


def test_a_table_streams_alike_as_one_file_and_as_a_folder(spark, small_folder):
    base = tempfile.mkdtemp(prefix="feedcat-parts-")
    updates = tables.catalogue_updates(spark, small_folder)
    updates.repartition(3).write.parquet(os.path.join(base, "catalogue_updates.parquet"))
    seen = []
    for n, folder in enumerate((small_folder, base)):
        out = os.path.join(base, f"out-{n}")
        fs.apply_catalogue_updates(fs.table_stream(spark, folder, "catalogue_updates"), out, f"{out}-checkpoint")
        seen.append(spark_rows(fs.read_batches(spark, out).drop("batch")))
    assert seen[0] and seen[0] == seen[1]
