"""Text functions on hand-made values, including awkward ones."""

from pyspark.sql import functions as F

from feedcat.functions.text import piece, recode_unit, sentence_case, strict_double, whole_number


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_sentence_case(spark):
    values = ["MERCEDES-BENZ", "CITROËN", "iX3", "", None, "smart", "VORANO ", "eMOTO"]
    assert _one(spark, sentence_case, values) == [
        "Mercedes-benz", "Citroën", "ix3", "", None, "smart", "Vorano ", "emoto"
    ]


def test_sentence_case_is_idempotent(spark):
    values = ["ALFA ROMEO", "Alfa romeo", "ÉCLAIR", "x"]
    once = _one(spark, sentence_case, values)
    assert _one(spark, sentence_case, once) == once


def test_pieces_split_on_every_single_blank(spark):
    values = ["11.5 l/100km", "null", "7.1  l/100km", "5 l/100km extra", "", None]
    first = _one(spark, lambda c: piece(c, 0), values)
    second = _one(spark, lambda c: piece(c, 1), values)
    assert list(zip(first, second)) == [
        ("11.5", "l/100km"), ("null", None), ("7.1", ""), ("5", "l/100km"), ("", None), (None, None)
    ]


def test_recode_unit(spark):
    assert _one(spark, recode_unit, ["l/100km", "L/100km", "kWh/100km", "", None]) == [
        "l_km_consumption", None, None, None, None
    ]


def test_strict_double(spark):
    values = [" 12 ", "1e3", "1,5", "12 km", "12'500", "null", "", None, "-3.5", "+.5", "1.5e-1", "12d", "\t7\n"]
    assert _one(spark, strict_double, values) == [
        12.0, 1000.0, None, None, None, None, None, None, -3.5, 0.5, 0.15, None, 7.0
    ]


def test_whole_number(spark):
    assert _one(spark, whole_number, ["2019", " 2019 ", "20x9", "-1", "", None]) == [2019, 2019, None, None, None, None]
