"""Strict JSON line parsing and the lossless CSV round trip."""

import tempfile
from feedcat.sources.csv import read_csv, write_csv


def test_csv_round_trip_keeps_null_empty_and_null_text_apart(spark):
    # Made-up catalogue cells chosen to be awkward for CSV.
    rows = [("a", None, 1.5), ("b", "", None), ("c", "null", 0.1), ("d", ' x "q", y ', 1e300),
            ("e", "Zürich\nNeu", -0.0), (None, "", 2.0)]
    schema = "id string, s string, m double"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="feedcat-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)
