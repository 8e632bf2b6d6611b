"""The block-wise running maximum against a direct computation."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedcat.operators.sequence import prior_max


def test_prior_max_matches_a_single_window(spark):
    rng = random.Random(3)
    rows = [(i * 7 + rng.randint(0, 6), rng.randint(0, 1000)) for i in range(3000)]
    rows = list({k: v for k, v in rows}.items())
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(5)
    got = {r.k: r.p for r in prior_max(df, ["k"], "v", "p", blocks=9).collect()}
    want_df = df.withColumn("p", F.max("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)))
    want = {r.k: r.p for r in want_df.collect()}
    assert got == want


def test_keyed_neighbours_match_plain_windows_with_a_hot_key(spark):
    from feedcat.operators.sequence import keyed_neighbours

    rng = random.Random(8)
    # A third of the rows belong to one key.
    rows = [(("hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}"), i * 3 + 1, rng.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o bigint, v int").repartition(4)
    got = {
        r.o: (r._prev.v if r._prev is not None else None, r._next_order, r._rank)
        for r in keyed_neighbours(df, "k", "o", ["v"], blocks=7).collect()
    }
    w = Window.partitionBy("k").orderBy("o")
    want_df = df.select("o", F.lag("v").over(w).alias("p"), F.lead("o").over(w).alias("n"), F.row_number().over(w).alias("r"))
    want = {r.o: (r.p, r.n, r.r) for r in want_df.collect()}
    assert got == want
