"""Equipment that cars have together, and products that suppliers share."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedcat.plans import equipment, overlap
from feedcat.plans.catalogue import pivot_recognised_attributes
from feedcat.sources import tables
from tests.helpers import duck

EXACT_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT d.supplier, f.id FROM feed_lines f JOIN deliveries d USING (delivery_id) WHERE f.id IS NOT NULL),
n AS (SELECT supplier, count(*) AS n FROM p GROUP BY supplier)
SELECT a.supplier, b.supplier, a.n, b.n,
       (SELECT count(*) FROM p x JOIN p y ON x.id = y.id WHERE x.supplier = a.supplier AND y.supplier = b.supplier)
FROM n a JOIN n b ON a.supplier < b.supplier
"""


def plain_sets(lists, share=0.1, least=10):
    """Frequent sets, grown by one item at a time."""
    total, found = len(lists), {}
    level = {frozenset([i]) for own in lists for i in own}
    while level:
        counts = {s: n for s in level if (n := sum(s <= own for own in lists)) >= least and n >= round(share * total, 6)}
        found |= counts
        level = {a | b for a, b in combinations(counts, 2) if len(a | b) == len(a) + 1}
    out = {}
    for s, n in found.items():
        if len(s) > 1:
            expected = 1.0
            for i in s:
                expected *= found[frozenset([i])] / total
            out[tuple(sorted(s))] = (n, pytest.approx(n / total / expected))
    return out


def test_equipment_bundles(spark, small_folder):
    texts = [r.Properties or "" for r in pivot_recognised_attributes(spark, small_folder).collect()]
    lists = [own for t in texts if (own := set(re.findall(r'"([^"]*)"', t)) - {""})]
    found = {tuple(r["items"]): (r.products, r.lift) for r in equipment.equipment_bundles(spark, small_folder).collect()}
    assert found == plain_sets(lists)


def test_frequent_sets_of_random_lists(spark):
    rng = random.Random(3)
    lists = [{x for x in "abcdefgh" if rng.random() < 0.5} | {"é"} for _ in range(100)]
    df = spark.createDataFrame([(sorted(own),) for own in lists], "items array<string>")
    found = {tuple(r["items"]): (r.products, r.lift) for r in equipment.frequent_sets(df).collect()}
    assert found == plain_sets(lists) and len(found) > 20
    assert equipment.frequent_sets(df.limit(9)).count() == 0
    assert equipment.frequent_sets(df.limit(0)).count() == 0


def test_quoted_items(spark):
    df = spark.createDataFrame([('"Isofix", "Keyless Go", "", "Isofix" x "open',), (None,)], "p string")
    assert [r[0] for r in df.select(equipment.quoted_items("p")).collect()] == [["Isofix", "Keyless Go"], None]


def test_supplier_overlap(spark, small_folder, tmp_path):
    exact = {(a, b): (n + m - both, both) for a, b, n, m, both in duck(small_folder).execute(EXACT_OVERLAP_SQL).fetchall()}
    feed, deliveries = tables.feed_lines(spark, small_folder), tables.deliveries(spark, small_folder)
    path = str(tmp_path / "summaries")
    for part in (0, 1, 1):  # the second half is added twice
        overlap.summarise_deliveries(feed, deliveries.where(F.col("delivery_id") % 2 == part), path)
    for df in (overlap.supplier_overlap(spark.read.parquet(path)), overlap.supplier_overlap_estimate(spark, small_folder)):
        found = {(r.supplier_a, r.supplier_b): (r.products_either, r.products_both) for r in df.collect()}
        assert found.keys() == exact.keys() and found
        for pair, (either, both) in found.items():
            assert abs(either - exact[pair][0]) <= 0.02 * exact[pair][0]
            assert abs(both - exact[pair][1]) <= 0.02 * exact[pair][0]
