"""Merging the feed into the catalogue one delivery at a time, resumably.

For every product the job keeps a *pivot state*: the seq and headers of its
first line, and per recognised attribute the value and seq of its last line
with that name. States of line sets combine exactly (smaller first seq wins
for headers, larger seq wins per attribute; combining a state with itself
changes nothing), so applying a delivery means aggregating only that
delivery's lines and combining them with the states of the earlier
deliveries of the products it touches; the product's catalogue row then
reflects all of its lines so far.

Pending deliveries are applied in order of arrival (then id), after those
applied before, so one that is registered late adds to all that came earlier.
Each becomes a new immutable catalogue version whose log entry names the
delivery. All pending ones are computed together and their log entries are
committed as one file, so the number of Spark jobs doesn't grow with the
deliveries. A run that stops before its commit leaves them all pending, and the
next one applies them: no delivery is applied twice or skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcat.functions.vocabulary import vocabulary_is_small
from feedcat.operators import versions
from feedcat.operators.merge import reject_null_keys
from feedcat.plans import stages
from feedcat.spec import CAR_FEED, CATALOGUE_NAMES, FeedSpec


def _sources(spec: FeedSpec) -> list[str]:
    return list(dict.fromkeys(s for _, s in spec.attributes if s is not None))


def pivot_state(lines: DataFrame, spec: FeedSpec = CAR_FEED, by: tuple[str, ...] = ()) -> DataFrame:
    """Combinable per-product state of a set of lines (NULL keys rejected),
    optionally per value of the ``by`` columns as well."""
    order = F.col(spec.order_col)
    aggs = [F.min(order).alias("first_seq")]
    aggs += [F.min_by(F.col(h), order).alias(h) for h in spec.headers]
    for i, src in enumerate(_sources(spec)):
        hit = F.when(F.col(spec.name_col) == src, order)
        aggs += [F.max_by(F.col(spec.value_col), hit).alias(f"v{i}"), F.max(hit).alias(f"s{i}")]
    return reject_null_keys(lines, spec.key).groupBy(*by, spec.key).agg(*aggs)


def delivery_positions(deliveries: DataFrame) -> DataFrame:
    """Tabular deliveries numbered 1, 2, ... in order of arrival, then id.

    The manifest has one row per delivered file, so this numbering of
    metadata runs in one partition.
    """
    order = Window.orderBy("received_at", "delivery_id")
    lines = deliveries.filter(F.col("channel") == "lines")
    return lines.select("delivery_id", F.row_number().over(order).alias("pos"))


def applied_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries applied under ``root``: ``delivery_id``, the catalogue
    ``version`` each gave, and the ``path`` of its run's changes."""
    log = versions.version_log(spark, f"{root}/catalogue").filter(F.col("note").isNotNull())
    return log.select(F.col("note").cast("bigint").alias("delivery_id"), "version", "path")


def merge_deliveries(
    spark: SparkSession,
    feed: DataFrame,
    deliveries: DataFrame,
    vocab: DataFrame,
    catalogue_path: str,
    root: str,
    spec: FeedSpec = CAR_FEED,
    limit: int | None = None,
    compact_share: float = 1.0,
) -> int:
    """Applies the pending tabular deliveries in arrival order.

    The catalogue under ``root/catalogue`` starts as the given catalogue
    (version 1); each delivery adds a delta version with the new rows of the
    products it touched. Partial states per product and delivery are computed
    in one pass over the pending lines, stored under ``root/partials``, and
    combined with those of earlier deliveries. Once the deltas hold over
    ``compact_share`` times the rows of the last full version, a full one is
    written (same rows, no delivery). ``limit`` applies at most that many
    deliveries. Returns the newest catalogue version.
    """
    cat_root = f"{root}/catalogue"
    last = versions.latest_version(spark, cat_root)
    if last is None:
        last = versions.adopt_version(spark, cat_root, catalogue_path)
    run = uuid.uuid4().hex
    changes = f"{cat_root}/deltas-{run}"
    applied = applied_deliveries(spark, root)
    waiting = delivery_positions(deliveries).join(applied, "delivery_id", "left_anti")
    numbered = waiting.select("delivery_id", (F.row_number().over(Window.orderBy("pos")) + last).alias("version"))
    if limit is not None:
        numbered = numbered.where(F.col("version") <= last + limit)
    # Written out, since the commit below changes what is pending.
    numbered.withColumn("path", F.lit(changes)).write.parquet(f"{root}/pending/run-{run}")
    pending = spark.read.parquet(f"{root}/pending/run-{run}")
    if pending.isEmpty():
        return last
    new_lines = feed.join(pending.select("delivery_id"), "delivery_id", "left_semi")
    states = pivot_state(new_lines, spec, by=("delivery_id",)).withColumn("path", F.lit(changes))
    states.write.parquet(f"{root}/partials/run-{run}")
    # States left by a run that stopped before its commit match no path.
    partials = spark.read.parquet(f"{root}/partials/run-*").join(applied.unionByName(pending), ["delivery_id", "path"])
    touched = partials.where(F.col("version") > last).select(spec.key).distinct()
    history = partials.join(touched, spec.key, "left_semi")
    so_far = Window.partitionBy(spec.key).orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = _sources(spec)
    running = {h: F.min_by(F.col(h), F.col("first_seq")).over(so_far) for h in spec.headers}
    for i, _ in enumerate(sources):
        running[f"v{i}"] = F.max_by(F.col(f"v{i}"), F.col(f"s{i}")).over(so_far)
    after = history.withColumns(running).where(F.col("version") > last)
    slot = {src: f"v{i}" for i, src in enumerate(sources)}
    pre = after.select(
        spec.key,
        F.col("version").alias("_version"),
        *spec.headers,
        *[(F.col(slot[s]) if s is not None else F.lit(None).cast("string")).alias(out) for out, s in spec.attributes],
    )
    norm = stages.normalise(pre, vocab, spec, vocabulary_is_small(vocab))
    rows = stages.integrate(stages.extract(norm, spec), spec, keep_key=True, carry=("_version",))
    rows.write.parquet(changes)
    versions.commit_deltas(pending.withColumn("note", F.col("delivery_id").cast("string")), cat_root, changes, spec.key)
    return versions.compact(spark, cat_root, compact_share)


def incremental_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every tabular delivery of the folder in turn; the final catalogue."""
    from feedcat.session import scratch_path
    from feedcat.sources import tables

    root = scratch_path(spark, "delivery-merge")
    merge_deliveries(
        spark,
        tables.feed_lines(spark, folder),
        tables.deliveries(spark, folder),
        tables.vocab_entries(spark, folder),
        tables.table_path(folder, "catalogue"),
        root,
    )
    return versions.read_version(spark, f"{root}/catalogue").select("id", *CATALOGUE_NAMES)
