"""Delivery-by-delivery merge: stopping, resuming and intermediate versions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from feedcat.operators import versions
from feedcat.operators.merge import reject_null_keys, upsert_products
from feedcat.plans import incremental, stages
from feedcat.sources import tables
from feedcat.spec import CATALOGUE_NAMES
from tests.helpers import spark_rows


def _expected(spark, folder, delivery_ids):
    feed = tables.feed_lines(spark, folder).filter(F.col("delivery_id").isin(delivery_ids))
    rows = reject_null_keys(stages.catalogue_rows(feed, tables.vocab_entries(spark, folder)))
    cat = tables.catalogue(spark, folder).select("id", *CATALOGUE_NAMES)
    return upsert_products(cat, rows)


def _applied(spark, root):
    return [r.delivery_id for r in incremental.applied_deliveries(spark, root).orderBy("version").collect()]


def test_stop_and_resume_apply_each_delivery_once(spark, small_folder):
    root = tempfile.mkdtemp(prefix="feedcat-deliveries-")
    args = (
        tables.feed_lines(spark, small_folder),
        tables.deliveries(spark, small_folder),
        tables.vocab_entries(spark, small_folder),
        tables.table_path(small_folder, "catalogue"),
        root,
    )
    order = [r.delivery_id for r in incremental.delivery_positions(tables.deliveries(spark, small_folder)).orderBy("pos").collect()]
    assert incremental.merge_deliveries(spark, *args, limit=1) == 2
    assert _applied(spark, root) == order[:1]
    first = versions.read_version(spark, f"{root}/catalogue").select("id", *CATALOGUE_NAMES)
    assert spark_rows(first) == spark_rows(_expected(spark, small_folder, order[:1]))
    final = incremental.merge_deliveries(spark, *args, compact_share=0)
    # One delta per delivery, then a full version with the same rows.
    assert final == 1 + len(order) + 1
    middle = versions.read_version(spark, f"{root}/catalogue", 3).select("id", *CATALOGUE_NAMES)
    assert spark_rows(middle) == spark_rows(_expected(spark, small_folder, order[:2]))
    assert _applied(spark, root) == order
    assert incremental.merge_deliveries(spark, *args, compact_share=0) == final
    last = versions.read_version(spark, f"{root}/catalogue").select("id", *CATALOGUE_NAMES)
    assert spark_rows(last) == spark_rows(_expected(spark, small_folder, order))
    assert spark_rows(versions.read_version(spark, f"{root}/catalogue", 1)) == spark_rows(
        tables.catalogue(spark, small_folder)
    )


def test_a_delivery_registered_late_adds_to_all_that_came_earlier(spark, small_folder):
    root = tempfile.mkdtemp(prefix="feedcat-late-delivery-")
    feed, deliveries = tables.feed_lines(spark, small_folder), tables.deliveries(spark, small_folder)
    rest = tables.vocab_entries(spark, small_folder), tables.table_path(small_folder, "catalogue"), root
    order = [r.delivery_id for r in incremental.delivery_positions(deliveries).orderBy("pos").collect()]
    incremental.merge_deliveries(spark, feed, deliveries.where(F.col("delivery_id") != order[0]), *rest)
    incremental.merge_deliveries(spark, feed, deliveries, *rest)
    assert _applied(spark, root) == [*order[1:], order[0]]
    last = versions.read_version(spark, f"{root}/catalogue").select("id", *CATALOGUE_NAMES)
    assert spark_rows(last) == spark_rows(_expected(spark, small_folder, order))


def test_a_run_that_stops_before_its_commit_is_repeated(spark, small_folder, monkeypatch):
    root = tempfile.mkdtemp(prefix="feedcat-stopped-")
    args = (
        tables.feed_lines(spark, small_folder),
        tables.deliveries(spark, small_folder),
        tables.vocab_entries(spark, small_folder),
        tables.table_path(small_folder, "catalogue"),
        root,
    )

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "commit_deltas", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.merge_deliveries(spark, *args)
    assert _applied(spark, root) == []
    incremental.merge_deliveries(spark, *args)
    order = [r.delivery_id for r in incremental.delivery_positions(args[1]).orderBy("pos").collect()]
    assert _applied(spark, root) == order
    last = versions.read_version(spark, f"{root}/catalogue").select("id", *CATALOGUE_NAMES)
    assert spark_rows(last) == spark_rows(_expected(spark, small_folder, order))


def test_jobs_do_not_grow_with_the_deliveries(spark, small_folder):
    feed, deliveries = tables.feed_lines(spark, small_folder), tables.deliveries(spark, small_folder)
    rest = tables.vocab_entries(spark, small_folder), tables.table_path(small_folder, "catalogue")
    order = [r.delivery_id for r in incremental.delivery_positions(deliveries).orderBy("pos").collect()]
    lines = feed.where(F.col("delivery_id").isin(order)).limit(2000)
    jobs = []
    for n in (2, 60):
        # Made up: the same lines, dealt out over n deliveries.
        dealt = lines.withColumn("delivery_id", F.col("seq") % n)
        manifest = spark.range(n).select(
            F.col("id").alias("delivery_id"), F.lit("lines").alias("channel"), F.timestamp_seconds("id").alias("received_at")
        )
        group, root = f"deliveries-{n}", tempfile.mkdtemp(prefix="feedcat-jobs-")
        spark.sparkContext.setJobGroup(group, group)
        assert incremental.merge_deliveries(spark, dealt, manifest, *rest, root, compact_share=9) == n + 1
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 3  # adaptive plans may differ in a few stages
