"""Sketch-based and sampling queries within their stated error bounds."""

import math

from pyspark.sql import functions as F

from feedcat.plans import analytics, catalogue
from feedcat.sources import tables
from feedcat.spec import RECOGNISED_ATTRIBUTES


def test_distinct_products_per_make(spark, small_folder):
    est = {r.make_text: r.est_products for r in analytics.approx_distinct_products_per_make(spark, small_folder).collect()}
    feed = tables.feed_lines(spark, small_folder)
    exact = {r.make_text: r.n for r in feed.groupBy("make_text").agg(F.count_distinct("id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_distinct_values_per_attribute(spark, small_folder):
    est = {r.attribute_name: r.est_values for r in analytics.approx_distinct_values_per_attribute(spark, small_folder).collect()}
    assert set(est) == set(RECOGNISED_ATTRIBUTES)
    feed = tables.feed_lines(spark, small_folder)
    exact = feed.groupBy("attribute_name").agg(F.count_distinct("attribute_value").alias("n"))
    for r in exact.collect():
        if r.attribute_name in est:
            assert abs(est[r.attribute_name] - r.n) <= 0.05 * r.n


def test_frequent_colors(spark, small_folder):
    got = {r.source_text: r.est_lines for r in analytics.approx_frequent_colors(spark, small_folder).collect()}
    lines = (
        tables.feed_lines(spark, small_folder)
        .filter(F.col("attribute_name") == "BodyColorText")
        .groupBy("seq")
        .agg(F.any_value("attribute_value").alias("v"))
    )
    n = lines.count()
    exact = {r.v: r["count"] for r in lines.groupBy("v").count().collect() if r.v is not None}
    for text, c in exact.items():
        if c >= 0.01 * n:
            assert text in got and abs(got[text] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert text not in got


def test_mileage_quantiles_rank_error(spark, small_folder):
    rows = catalogue.integrate_keyed_catalogue(spark, small_folder).filter(F.col("mileage").isNotNull())
    by_make = {}
    for r in rows.select("make", "mileage").collect():
        by_make.setdefault(r.make, []).append(r.mileage)
    for r in analytics.approx_mileage_quantiles_by_make(spark, small_folder).collect():
        values = sorted(by_make[r.make])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_stratified(spark, small_folder):
    a = analytics.sample_products_for_review(spark, small_folder, seed=3)
    b = analytics.sample_products_for_review(spark, small_folder, seed=3)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    keyed = catalogue.integrate_keyed_catalogue(spark, small_folder).filter(F.col("id").isNotNull())
    sizes = {r.make: r["count"] for r in keyed.groupBy("make").count().collect()}
    drawn = {r.make: r["count"] for r in a.groupBy("make").count().collect()}
    for make, n in sizes.items():
        k = drawn.get(make, 0)
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
