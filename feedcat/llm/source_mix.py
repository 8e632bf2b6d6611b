"""Mixes sources to target weights along a training schedule.

Each source has a weight for every phase of the training. Its weights over
time, integrated, give the source's share of all words taken; no source is
repeated more than ``max_repeats`` times, and what it can't fill goes to the
others by weight. Within a source, documents queue in a fixed pseudo-random
order, again and again up to its target. The words queued before a document
are a demand that the schedule reaches at a certain time; this time is the
document's training position. Documents sorted by position follow the
schedule.

Running sums are built from blocks of bounded size, so one source may hold
most of the rows. Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcat.session import materialise

# Documents whose words are summed in one task, about.
BLOCK_DOCUMENTS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), source_column: str = "source") -> DataFrame:
    """A schedule of one phase: sources in the order of their names (null
    last) weigh ``weights``, repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.select(F.col(source_column).alias("source")).distinct().withColumn("place", place)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1)
    return sources.select("source", F.lit(0).alias("phase"), weight.alias("weight"))


def mixing_plan(
    docs: DataFrame,
    schedule: DataFrame,
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, row, source, size, source_size, target,
    positions``.

    ``schedule`` has ``source, phase, weight``: phases 0, 1, ... of equal
    length, the same for all sources; a source without a weight is not taken.
    ``size`` counts words (null text: 0), ``target`` the words to take from the
    source, and ``positions`` lists when the document is taken, from 0 (start
    of training) to 1; it is empty if it never is. ``row`` identifies the row
    by id, text and source. Sources of null are one source. Reruns agree.
    """
    row = _row(id_column, text_column, source_column)
    sized = materialise(
        docs.select(
            F.col(id_column).alias("doc_id"),
            row.alias("row"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ),
        "sized-documents",
    )
    per_source = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks")
    )
    targets = materialise(_targets(per_source, schedule, max_repeats), "source-targets")

    queued = _with_source(sized, targets).withColumn("block", F.pmod("row", F.col("blocks")))
    block_sizes = queued.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = block_sizes.select("source", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("source", "block").orderBy("row", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = _with_source(queued, starts, "block").withColumn(
        "start", F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    )
    queue_starts = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.col("start") + k * F.col("source_size")
    )
    # A document is taken if its middle lies before the target.
    taken = F.filter(queue_starts, lambda u: (u + F.col("size") / 2 <= F.col("target")) & (F.col("target") > 0))
    return placed.select(
        "doc_id",
        "row",
        "source",
        "size",
        "source_size",
        "target",
        F.transform(taken, lambda u: _time_of(u / F.col("target"), F.col("reached"))).alias("positions"),
    )


def mixed_documents(docs: DataFrame, schedule: DataFrame, **options) -> DataFrame:
    """The columns of ``docs``, a row for each time a document is taken,
    range-sorted by training position: file by file, row by row. Rows equal in
    id, text and source are copies: one of them stands for each time that any
    of them is taken."""
    taken = mixing_plan(docs, schedule, **options).select("row", F.explode("positions").alias("position"))
    names = (("id_column", "doc_id"), ("text_column", "text"), ("source_column", "source"))
    row = _row(*(options.get(option, name) for option, name in names))
    return (
        docs.select(row.alias("row"), F.struct("*").alias("doc"))
        .dropDuplicates(["row"])
        .join(taken, "row")
        .repartitionByRange("position", "row")
        .sortWithinPartitions("position", "row")
        .select("doc.*")
    )


def _row(id_column: str, text_column: str, source_column: str) -> Column:
    return F.xxhash64(id_column, text_column, source_column, F.isnull(text_column))  # a hash passes over nulls


def _with_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Joins on ``source`` and ``keys``; a null source equals itself."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in ("source", *keys)})
    same = F.lit(True)
    for k in ("source", *keys):
        same = same & left[k].eqNullSafe(right[f"_{k}"])
    return left.join(right, same).drop(*(f"_{k}" for k in ("source", *keys)))


def _targets(per_source: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Per source: its target, and ``reached``, the part of its demand met by
    the end of each phase.

    Every source gets ``level * weight`` words or its most, whichever is less.
    In the order of most / weight, sources are at their most up to the first
    one whose share of the remaining words is below it; that one has the level.
    """
    phase = F.struct("phase", F.col("weight").cast("double").alias("weight"))
    weights = schedule.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight"), F.sort_array(F.collect_list(phase))["weight"].alias("phases")
    )
    weighed = _with_source(per_source, weights).where("weight > 0").withColumn("most", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = per_source.agg(F.sum("source_size").alias("all_words"))
    filled = (
        weighed.join(total)  # one row
        .withColumn("rest", F.col("all_words") - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("share", F.col("rest") / F.sum("weight").over(onward))
        .withColumn("open", F.col("share") * F.col("weight") < F.col("most"))
    )
    level = F.max(F.when(F.col("open"), F.col("share"))).over(Window.partitionBy())
    target = F.when(F.col("open"), level * F.col("weight")).otherwise(F.col("most").cast("double"))
    sums = F.transform(
        F.sequence(F.lit(0), F.size("phases")),
        lambda n: F.aggregate(F.slice("phases", 1, n), F.lit(0.0), lambda a, w: a + w) / F.col("weight"),
    )
    return filled.select("source", "source_size", "blocks", target.alias("target"), sums.alias("reached"))


def _time_of(demand: Column, reached: Column) -> Column:
    """When a demand (0 to 1 of the target) is met: within the phase that
    reaches it, time runs in proportion to demand."""
    phase = F.least(F.size(F.filter(reached, lambda r: r <= demand)), F.size(reached) - 1)
    low, high = F.element_at(reached, phase), F.element_at(reached, phase + 1)
    part = F.when(high > low, (demand - low) / (high - low)).otherwise(F.lit(0.0))
    return (phase - 1 + part) / (F.size(reached) - 1)
