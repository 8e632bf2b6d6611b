"""The pivot on random feeds against a direct Python computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedcat.plans import stages
from feedcat.spec import CAR_FEED, CAR_FEED_PLAIN, HEADERS
from tests.feeds import FEED_SCHEMA, VOCAB_SCHEMA, vocab_rows

NAMES = [None, "Km", "km", "City", "BodyColorText", "BodyTypeText", "ConditionTypeText", "Warranty"]
VALUES = [None, "", "null", "rot", "grün", "100", " 12 ", "1e3"]
KEYS = [None, "1", "1 ", "2"]

line = st.tuples(st.sampled_from(KEYS), st.sampled_from(NAMES), st.sampled_from(VALUES), st.sampled_from([None, "A", "b"]))


def brute_force(rows, spec):
    out = {}
    for key in {r[3] for r in rows}:
        mine = sorted((r for r in rows if r[3] == key), key=lambda r: r[0])
        first = mine[0]
        wide = {h: first[4 + i] for i, h in enumerate(HEADERS)}
        for column, source in spec.attributes:
            named = [r for r in mine if r[9] == source] if source is not None else []
            wide[column] = named[-1][10] if named else None
        out[key] = wide
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_pivot_matches_a_direct_computation(spark, lines):
    # Made-up lines; each gets its own seq, and the first line is repeated.
    rows = [
        (i, 1, i, key, make, "t", "f", "m", "mt", name, value, f"e{i}")
        for i, (key, name, value, make) in enumerate(lines, start=1)
    ]
    rows.append(rows[0])
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    for spec in (CAR_FEED, CAR_FEED_PLAIN):
        got = {r["id"]: r.asDict() for r in stages.preprocess(feed, spec).collect()}
        want = brute_force(rows, spec)
        assert set(got) == set(want)
        for key, wide in want.items():
            assert {k: got[key][k] for k in wide} == wide
    vocab = spark.createDataFrame(vocab_rows() + vocab_rows(), VOCAB_SCHEMA)
    pre = stages.preprocess(feed)
    assert stages.catalogue_rows(feed, vocab).count() == pre.count() == len(want)
