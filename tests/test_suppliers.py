"""Second supplier, unified products, undone deliveries and traced values."""

import pytest
from pyspark.sql import functions as F

from feedcat.operators import merge
from feedcat.plans import catalogue, catalogue_merge, stages, suppliers
from feedcat.session import materialise
from feedcat.sources import tables
from feedcat.spec import CATALOGUE_NAMES
from tests.helpers import duck, spark_rows


@pytest.fixture(params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_traced_values_are_the_catalogue(spark, folder):
    traced = suppliers.trace_catalogue_values(spark, folder).persist()
    columns = [*suppliers.FROM_HEADERS, *suppliers.FROM_ATTRIBUTES]
    value = F.coalesce("text_value", F.col("number_value").cast("string"))
    wide = traced.groupBy("id").pivot("column_name", columns).agg(F.first(value))
    want = catalogue.integrate_keyed_catalogue(spark, folder).select("id", *[F.col(c).cast("string") for c in columns])
    assert spark_rows(wide) == spark_rows(want)
    lines = tables.feed_lines(spark, folder).select("seq", "id", "delivery_id").distinct()
    named = traced.where("seq is not null")
    same = named["id"].eqNullSafe(lines["id"]) & (named["seq"] == lines["seq"]) & (named["delivery_id"] == lines["delivery_id"])
    assert named.join(lines, same, "left_anti").count() == 0


def test_undoing_the_latest_delivery(spark, folder):
    changes = materialise(suppliers.undo_latest_delivery(spark, folder), "changes")
    latest = duck(folder).execute(
        "SELECT delivery_id FROM deliveries WHERE channel = 'lines' ORDER BY received_at DESC, delivery_id DESC LIMIT 1"
    ).fetchone()[0]
    feed, vocab = tables.feed_lines(spark, folder), tables.vocab_entries(spark, folder)
    known = tables.catalogue(spark, folder).select("id", *CATALOGUE_NAMES)
    rest = merge.reject_null_keys(stages.catalogue_rows(feed.where(F.col("delivery_id") != latest), vocab))
    before = catalogue_merge.merge_feed_into_catalogue(spark, folder).select("id", *CATALOGUE_NAMES)
    kept = before.join(changes.where("change_type = 'delete'"), "id", "left_anti")
    after = merge.upsert_products(kept, changes.where("change_type = 'update'").drop("change_type"))
    assert spark_rows(after) == spark_rows(merge.upsert_products(known, rest))
    assert changes.join(before, ["id", *CATALOGUE_NAMES], "left_semi").count() == 0


def test_unified_products_cover_every_key(spark, folder):
    rows = suppliers.catalogue_of_unified_products(spark, folder).persist()
    ids = tables.feed_lines(spark, folder).where("id is not null").select("id").distinct().count()
    assert rows.agg(F.sum("source_ids")).first()[0] == ids
    assert rows.count() == rows.select("id").distinct().count()
    alone = rows.where("source_ids <= 1").drop("source_ids")
    assert not spark_rows(alone) - spark_rows(catalogue.integrate_keyed_catalogue(spark, folder))


def test_second_supplier_by_its_terms(spark, folder):
    rows = {r.id: r for r in suppliers.onboard_second_supplier(spark, folder).collect()}
    got = duck(folder).execute(
        """
        WITH t AS (SELECT kind, source_text, arg_min(target_text, term_id) AS target FROM partner_terms GROUP BY ALL),
        n AS (SELECT l.*, t.target AS name FROM partner_lines l
              LEFT JOIN t ON t.kind = 'attribute' AND t.source_text = l.attribute_name WHERE id IS NOT NULL),
        w AS (SELECT id, arg_min_null(make_text, seq) AS make,
                     arg_max_null(attribute_value, seq) FILTER (WHERE name = 'BodyColorText') AS color,
                     arg_max_null(attribute_value, seq) FILTER (WHERE name = 'City') AS city,
                     string_split(arg_max_null(attribute_value, seq) FILTER (WHERE name = 'ConsumptionTotalText'), ' ')[2] AS unit
              FROM n GROUP BY id)
        SELECT id, upper(make), city, coalesce(c.target, 'null'), u.target FROM w
        LEFT JOIN t c ON c.kind = 'color' AND c.source_text = w.color
        LEFT JOIN t u ON u.kind = 'unit' AND u.source_text = w.unit
        """
    ).fetchall()
    assert got
    for id_, make, city, color, unit in got:
        row = rows[id_]
        assert ((row.make or "").upper(), row.city, row.color, row.fuel_consumption_unit) == (make or "", city, color, unit)
    old = {r.id for r in tables.catalogue(spark, folder).select("id").collect()}
    assert set(rows) == old | {r[0] for r in got}
