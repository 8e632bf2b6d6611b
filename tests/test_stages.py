"""The four stages on a worked example and on awkward feed rows."""

from pyspark.sql import functions as F

from feedcat.plans import stages
from feedcat.spec import CAR_FEED, CAR_FEED_PLAIN, CATALOGUE_NAMES
from tests.feeds import FEED_SCHEMA, VOCAB_SCHEMA, golden_lines, vocab_rows

PRE_COLUMNS = [
    "id", "make_text", "type_name", "type_name_full", "model_text", "model_type_text", "Properties",
    "InteriorColorText", "ConsumptionRatingText", "Km", "BodyColorText", "TransmissionTypeText", "Seats",
    "DriveTypeText", "City", "Ccm", "FirstRegMonth", "FirstRegYear", "FuelTypeText", "ConsumptionTotalText",
    "Co2EmissionText", "Hp", "Doors", "BodyTypeText", "ConditionTypeText",
]


def _feed(spark, rows=None):
    return spark.createDataFrame(rows or golden_lines(), FEED_SCHEMA)


def _vocab(spark):
    return spark.createDataFrame(vocab_rows(), VOCAB_SCHEMA)


def test_stage_schemas(spark):
    pre = stages.preprocess(_feed(spark))
    assert pre.columns == PRE_COLUMNS
    norm = stages.normalise(pre, _vocab(spark))
    assert norm.columns == [c for c in PRE_COLUMNS if c not in ("make_text", "BodyColorText")] + [
        "color", "transmissionType", "make"
    ]
    ext = stages.extract(norm)
    assert ext.columns[-2:] == ["extracted-value-ConsumptionTotalText", "extracted-unit-ConsumptionTotalText"]
    assert len(ext.columns) == 27
    final = stages.integrate(ext)
    assert final.columns == list(CATALOGUE_NAMES)
    assert dict(final.dtypes)["mileage"] == "double"


def test_golden_catalogue(spark):
    rows = stages.catalogue_rows(_feed(spark), _vocab(spark), keep_key=True).orderBy("id").collect()
    got = [
        (r.id, r.carType, r.color, r.city, r.make, r.mileage, r.model, r.model_variant, r.fuel_consumption_unit)
        for r in rows
    ]
    assert got == [
        ("1", "Limousine", "red met", "Zürich", "Mercedes-benz", 31900.0, "E 320", "E 320 CDI", "l_km_consumption"),
        ("2", None, "null", None, "Alfa romeo", None, "Spider", "2.0 TS", None),
        ("3", None, "null", None, "smart", None, None, "pure", None),
    ]
    for r in rows:
        assert (r.mileage_unit, r.type, r.price_on_request) == ("kilometer", "car", "false")
        assert r.condition is None and r.zip is None and r.manufacture_year is None


def test_shifted_columns_keep_body_type_and_lose_condition(spark):
    pre = stages.preprocess(_feed(spark)).filter("id = '1'").first()
    assert pre.BodyTypeText is None and pre.ConditionTypeText == "Limousine"
    plain = stages.preprocess(_feed(spark), CAR_FEED_PLAIN).filter("id = '1'").first()
    assert plain.BodyTypeText == "Limousine" and plain.ConditionTypeText == "Occasion"


def test_pivot_rules_on_awkward_rows(spark):
    # Made-up lines: NULL first header, repeated attribute ending in NULL,
    # lower-case and NULL names, NULL keys and a key with a trailing blank.
    rows = [
        (1, 1, 1, "7", None, "t", "f", "m", "mt", "Km", "5", "a"),
        (2, 1, 2, "7", "LATER", "t2", "f", "m", "mt", "Km", None, "b"),
        (3, 1, 3, "7", "LATER", "t2", "f", "m", "mt", "km", "9", "c"),
        (4, 1, 4, "7", "LATER", "t2", "f", "m", "mt", None, "x", "d"),
        (5, 1, 5, None, "A", "t", "f", "m", "mt", "City", "Bern", "e"),
        (6, 1, 6, None, "B", "t", "f", "m", "mt", "City", "Basel", "f"),
        (7, 1, 7, "7 ", "C", "t", "f", "m", "mt", "City", "Chur", "g"),
    ]
    pre = {r.id: r for r in stages.preprocess(_feed(spark, rows), CAR_FEED).collect()}
    assert set(pre) == {"7", None, "7 "}
    assert pre["7"].make_text is None and pre["7"].type_name == "t"
    assert pre["7"].Km is None
    assert pre[None].make_text == "A" and pre[None].City == "Basel"


def test_result_does_not_depend_on_partitioning(spark):
    feed = _feed(spark)
    a = stages.catalogue_rows(feed, _vocab(spark)).collect()
    b = stages.catalogue_rows(feed.repartition(7, "seq"), _vocab(spark)).collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(a, key=key) == sorted(b, key=key)


def test_one_shuffle_and_no_python_in_the_catalogue_plan(spark):
    plan = stages.catalogue_rows(_feed(spark), _vocab(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    # The feed is shuffled once, on the product key; the other exchanges
    # only prepare the broadcast vocabulary.
    assert plan.count("hashpartitioning(id#") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sql_functions_translate_like_the_dataframe_path(spark):
    from feedcat.functions.vocabulary import COLOR, TRANSMISSION, register_vocabulary_functions, translate

    vocab = _vocab(spark)
    names = register_vocabulary_functions(spark, vocab)
    # Made-up labels: exact, case, blanks, decomposed accent, NULL.
    labels = ["rot", "rot mét.", "Schwarz", "rot ", "gru\u0308n", "Automat", "automat", "", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    for vocabulary in (COLOR, TRANSMISSION):
        by_df = {r.label: r.t for r in translate(df, "label", vocab, vocabulary, "t").collect()}
        by_sql = {r.label: r.t for r in df.select("label", F.call_function(names[vocabulary], F.col("label")).alias("t")).collect()}
        assert by_df == by_sql
