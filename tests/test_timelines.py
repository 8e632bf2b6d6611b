"""Joins on time against plain lookups over all rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from feedcat.operators.timelines import as_of_join, overlapping_pairs, shared_members

START = dt.datetime(2026, 3, 2)


def minutes(n):
    return START + dt.timedelta(minutes=n)


@pytest.mark.parametrize("blocks", [1, 7])
def test_as_of_join_equals_a_lookup(spark, blocks):
    rng = random.Random(blocks)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    events = [(n, rng.choice(keys), minutes(rng.randrange(60))) for n in range(400)]
    states = [(n, rng.choice(keys), minutes(rng.randrange(60)), rng.choice([None, 1.0, 2.0])) for n in range(60)]
    found = as_of_join(
        spark.createDataFrame(events, "n int, id string, at timestamp"),
        spark.createDataFrame(states + states[:20], "tie int, id string, since timestamp, value double"),
        "id", "at", "since", "tie", blocks=blocks,
    ).collect()
    want = {}
    for n, key, at in events:
        before = [s for s in states if s[1] == key and key is not None and s[2] <= at]
        want[n] = max(before, key=lambda s: (s[2], s[0]), default=None)
    assert len(found) == len(events)
    assert {r.n: tuple(r.state) if r.state else None for r in found} == want


def test_overlapping_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [(n, minutes(a := rng.randrange(500)), minutes(a + rng.randrange(-3, 90))) for n in range(150)]
    rows += [(200, minutes(0), minutes(5000)), (201, minutes(5000), minutes(5001)), (202, minutes(10), minutes(10))]
    df = spark.createDataFrame(rows, "n long, a timestamp, b timestamp")
    found = [tuple(r) for r in overlapping_pairs(df, "n", "a", "b", 1800).collect()]
    want = [
        (x, y, max(xa, ya), min(xb, yb)) for x, xa, xb in rows for y, ya, yb in rows
        if x < y and max(xa, ya) < min(xb, yb) and xa < xb and ya < yb
    ]
    assert Counter(found) == Counter(want) and len(want) > 100


def test_shared_members(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    members = spark.createDataFrame([(1, "x"), (1, "x"), (1, None), (2, None), (2, "x"), (2, "y"), (3, "y")], "g long, m string")
    assert {tuple(r) for r in shared_members(pairs, members, "g", "m").collect()} == {(1, 2, 1), (1, 3, 0), (2, 3, 1)}
