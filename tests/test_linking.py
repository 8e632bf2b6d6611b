"""Linking products of two suppliers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcat.plans import linking
from feedcat.plans.suppliers import recognised_lines, supplier_terms
from feedcat.sources import tables
from tests.helpers import scale_folder


def test_learned_weights_recover_what_made_the_patterns():
    """Patterns drawn from known shares: 500 matching pairs among a million."""
    rng = np.random.default_rng(1)
    same, chance = np.array([0.95, 0.8, 0.9, 0.99, 0.7]), np.array([0.01, 0.05, 0.2, 0.02, 0.001])
    drawn = np.vstack([rng.random((500, 5)) < same, rng.random((999_500, 5)) < chance]).astype(float)
    patterns, counts = np.unique(drawn, axis=0, return_counts=True)
    names = list("abcde")
    weights = linking.learned_weights(patterns, counts, names, dict(zip(names, chance, strict=True)), 1e6)
    assert weights.matches == pytest.approx(500, rel=0.05)
    assert [weights.same[n] for n in names] == pytest.approx(same, abs=0.05)


def seller_notes(lines):
    """The distinct words of each product's newest notes."""
    notes = lines.where("attribute_name = 'SellerNotes' and id is not null").groupBy("id")
    words = F.split(F.lower(F.trim("text")), r"\s+")
    newest = notes.agg(F.max_by("attribute_value", "seq").alias("text")).where("text is not null")
    return {r.id: set(r.words) - {""} for r in newest.select("id", words.alias("words")).collect()}


def test_linked_cars_have_alike_notes(spark):
    """The notes are not compared, so they tell whether a link is right."""
    folder = scale_folder("sf0.1")
    ours, theirs = (seller_notes(tables.read_table(spark, folder, t)) for t in ("feed_lines", "partner_lines"))
    holding = {}
    for b, words in theirs.items():
        for w in words:
            holding.setdefault(w, set()).add(b)
    confirmed = set()
    for a, words in ours.items():
        near = {b for w in sorted(words, key=lambda w: len(holding.get(w, ())))[: len(words) // 2 + 1] for b in holding.get(w, ())}
        confirmed |= {(a, b) for b in near if 2 * len(words & theirs[b]) >= len(words | theirs[b])}
    found = linking.link_cars_across_suppliers(spark, folder).collect()
    pairs = {(r.feed_id, r.partner_id) for r in found}
    tested = {(a, b) for a, b in pairs if a in ours and b in theirs}
    assert len(pairs) == len(found) and all(0.5 <= r.probability <= 1 for r in found)
    assert len(confirmed) >= 10 and len(confirmed & pairs) >= 0.9 * len(confirmed)
    assert len(tested & confirmed) >= 0.9 * len(tested)


def test_links_of_odd_tables(spark, odd_folder):
    found = linking.link_cars_across_suppliers(spark, odd_folder)
    assert found.columns == ["feed_id", "partner_id", "probability"]
    assert found.count() == found.select("feed_id", "partner_id").distinct().count()
    terms = supplier_terms(tables.read_table(spark, odd_folder, "partner_terms"))
    nothing = recognised_lines(tables.read_table(spark, odd_folder, "partner_lines"), terms).where("seq < 0")
    empty = linking._products(nothing)
    assert linking.linked_products(empty, empty).count() == 0
