"""Joins on time: the state in force at a moment, and intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcat.operators.sequence import block_of


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, at: str, since: str, tie: str, output: str = "state", blocks: int | None = None
) -> DataFrame:
    """``events`` with ``output``: a struct of the columns of ``states`` from the
    key's row with the largest ``since`` not after ``at``, ties going to the
    largest ``tie``; null if there is none. Rows with a null key have none.

    Both sides are dealt to blocks of time, so a key with a large share of all
    rows is spread over many tasks. Each block looks up its own rows; what was
    in force when a block began comes from a table with one row per key and
    block that holds states.
    """
    n = blocks or max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    newest = F.struct(F.col(since).alias("_since"), F.col(tie).alias("_tie"), F.struct("*").alias("_row"))
    held = states.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), newest.alias("_state"))
    asked = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_event"))
    both = held.unionByName(asked, allowMissingColumns=True)
    both = both.withColumn("_block", block_of(both, "_at", n))

    # States come before events of the same time, the larger tie last.
    order = [F.col("_at"), F.col("_event").isNotNull(), F.col("_state._tie")]
    within = Window.partitionBy("_key", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = both.withColumn("_own", F.last("_state", ignorenulls=True).over(within)).where("_event is not null")

    last = both.where("_state is not null").groupBy("_key", "_block").agg(F.max_by("_state", F.struct("_state._since", "_state._tie")).alias("_last"))
    touched = own.select("_key", "_block").distinct().join(last, ["_key", "_block"], "full")
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begun = touched.select("_key", "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_begun")).where("_begun is not null")
    found = own.join(begun, ["_key", "_block"], "left")
    return found.select("_event.*", F.coalesce("_own", "_begun")["_row"].alias(output))


def overlapping_pairs(intervals: DataFrame, key: str, start: str, end: str, width_seconds: int) -> DataFrame:
    """``a, b, start, end``: every two rows whose times ``[start, end)`` overlap,
    once, with ``a < b`` by ``key`` (unique), and their common time.

    Rows meet in slots of ``width_seconds``: each is copied to every slot it
    touches, and a pair counts in the slot where its common time begins. A
    good width is about the usual length of an interval.
    """
    width = width_seconds * 1_000_000
    first = F.floor(F.unix_micros(start) / width)
    last = F.floor((F.unix_micros(end) - 1) / width)
    slotted = intervals.where(F.col(start) < F.col(end)).select(
        F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"), F.explode(F.sequence(first, last)).alias("slot")
    )
    begins, ends = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    meets = (F.col("a.slot") == F.col("b.slot")) & (F.col("a.key") < F.col("b.key")) & (begins < ends)
    return (
        slotted.alias("a")
        .join(slotted.alias("b"), meets & (F.floor(F.unix_micros(begins) / width) == F.col("a.slot")))
        .select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), begins.alias("start"), ends.alias("end"))
    )


def shared_members(pairs: DataFrame, members: DataFrame, group: str, member: str, columns: Sequence[str] = ("a", "b")) -> DataFrame:
    """``pairs`` with ``shared``: how many distinct non-null ``member`` values
    both groups of a pair have; 0 if none."""
    a, b = columns
    known = members.select(F.col(group).alias("_group"), F.col(member).alias("_member")).where("_member is not null").distinct()
    of_a = pairs.select(a, b).join(known, F.col(a) == F.col("_group")).drop("_group")
    both = of_a.join(known.select(F.col("_group").alias(b), F.col("_member").alias("_member")), [b, "_member"], "left_semi")
    counts = both.groupBy(a, b).agg(F.count("*").alias("shared"))
    return pairs.join(counts, [a, b], "left").na.fill(0, ["shared"])
