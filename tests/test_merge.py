"""Merge laws and immutable versions on small made-up catalogues."""

import os
import tempfile

from pyspark.sql import functions as F

from feedcat.operators import merge, versions
from feedcat.plans import catalogue_merge
from feedcat.plans.catalogue_merge import product_history

SCHEMA = "id string, city string, mileage double"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_whole_rows_and_keeps_the_rest(spark):
    existing = spark.createDataFrame([("1", "Basel", 10.0), ("2", "Bern", 20.0)], SCHEMA)
    incoming = spark.createDataFrame([("2", None, None), ("3", "Chur", 30.0)], SCHEMA)
    out = merge.upsert_products(existing, incoming)
    assert _rows(out) == [("1", "Basel", 10.0), ("2", None, None), ("3", "Chur", 30.0)]
    assert _rows(merge.upsert_products(out, incoming)) == _rows(out)


def test_incremental_changes_applied_equal_the_upsert(spark):
    existing = spark.createDataFrame([("1", "Basel", 10.0), ("2", "Bern", None), ("4", "Zug", 1.0)], SCHEMA)
    incoming = spark.createDataFrame([("1", "Basel", 10.0), ("2", "Bern", 5.0), ("3", None, None)], SCHEMA)
    changes = merge.incremental_changes(existing, incoming)
    assert {(r.change_type, r.id) for r in changes.collect()} == {("update", "2"), ("insert", "3")}
    applied = merge.upsert_products(existing, changes.drop("change_type"))
    assert _rows(applied) == _rows(merge.upsert_products(existing, incoming))


def test_latest_per_key_rejects_null_keys(spark):
    updates = spark.createDataFrame(
        [(1, "1", "a"), (3, "1", "c"), (2, "1", "b"), (4, None, "z")], "update_seq bigint, id string, city string"
    )
    out = merge.latest_per_key(updates, "id", "update_seq")
    assert _rows(out) == [(3, "1", "c")]


def test_history_skips_updates_equal_to_the_current_state(spark):
    cat = spark.createDataFrame([("1", "Basel", 1.0)], SCHEMA).select(
        "id", *[F.lit(None).cast("string").alias(c) for c in ("carType", "color", "condition", "currency", "drive")],
        "city", *[F.lit(None).cast("string").alias(c) for c in ("country", "make", "manufacture_year")], "mileage",
        *[F.lit(None).cast("string").alias(c) for c in ("mileage_unit", "model", "model_variant", "price_on_request",
                                                         "type", "zip", "manufacture_month", "fuel_consumption_unit")],
    )
    upd = cat.select(F.lit(5).cast("bigint").alias("update_seq"), "*").union(
        cat.select(F.lit(7).cast("bigint").alias("update_seq"), *[F.col(c) if c != "city" else F.lit("Bern").alias(c)
                                                                   for c in cat.columns])
    )
    hist = product_history(cat, upd).orderBy("version").collect()
    assert [(r.version, r.from_seq, r.to_seq, r.is_current, r.city) for r in hist] == [
        (1, None, 7, False, "Basel"), (2, 7, None, True, "Bern")
    ]


def test_versions_are_immutable_and_failed_attempts_invisible(spark):
    root = tempfile.mkdtemp(prefix="feedcat-versions-")
    v1 = spark.createDataFrame([("1", "Basel", 1.0)], SCHEMA)
    v2 = spark.createDataFrame([("1", "Bern", 1.0)], SCHEMA)
    assert versions.write_version(v1, root) == 1
    # A stopped attempt leaves a data folder with no commit record.
    v2.write.parquet(os.path.join(root, "v000002-stopped"))
    assert versions.latest_version(spark, root) == 1
    assert versions.write_version(v2, root) == 2
    assert _rows(versions.read_version(spark, root)) == [("1", "Bern", 1.0)]
    assert _rows(versions.read_version(spark, root, 1)) == [("1", "Basel", 1.0)]


def test_an_upsert_reads_the_incoming_changes_once(spark, small_folder):
    plan = catalogue_merge.upserted_catalogue(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "catalogue.parquet" in plan and "catalogue_updates" not in plan  # they were reduced and written before
