"""Merging incoming product rows into an existing keyed catalogue.

Keys are compared as exact text and must be non-NULL. Matches are detected
with presence flags rather than per-column ``coalesce``, so an incoming NULL
replaces an old value instead of bringing it back. Every merge is a handful
of key joins: anti and semi joins against key-only projections, which Spark
broadcasts when the key side is small and sort-merges otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reject_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL key: the row with the largest ``order``.

    A single aggregation with map-side partial results, so a key repeated
    across a large share of rows does not load one task.
    """
    columns = list(columns or [c for c in df.columns if c != key])
    packed = F.max_by(F.struct(*[F.col(f"`{c}`") for c in columns]), F.col(order)).alias("_row")
    latest = reject_null_keys(df, key).groupBy(key).agg(packed)
    return latest.select(*[F.col(f"_row.`{c}`").alias(c) if c != key else F.col(key) for c in df.columns])


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key)


def match_products(existing: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Full outer join of the key sets with a ``match_status`` per key:
    ``matched``, ``new`` (incoming only) or ``existing_only``."""
    left = _keys(existing, key).withColumn("_in_existing", F.lit(True))
    right = incoming.withColumn("_in_incoming", F.lit(True))
    both = left.join(right, key, "full")
    status = (
        F.when(F.col("_in_existing") & F.col("_in_incoming"), F.lit("matched"))
        .when(F.col("_in_incoming"), F.lit("new"))
        .otherwise(F.lit("existing_only"))
    )
    return both.withColumn("match_status", status).drop("_in_existing", "_in_incoming")


def add_new_products(existing: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Existing rows unchanged plus incoming rows whose key is unknown."""
    new = incoming.join(_keys(existing, key), key, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def upsert_products(existing: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Incoming rows replace matched rows entirely; new keys are added; the
    rest is kept. Absence from ``incoming`` never deletes."""
    kept = existing.join(_keys(incoming, key), key, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def rows_differ(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any column differs between two aliased sides (NULL equals NULL)."""
    checks = [~F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in columns]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def incremental_changes(existing: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Only the inserts and real updates a merge would apply.

    The catalogue is first narrowed to incoming keys (a semi join), then the
    incoming rows are left-joined to it; identical rows give nothing.
    Applying the result with :func:`upsert_products` gives the full upsert.
    """
    columns = [c for c in incoming.columns if c != key]
    touched = existing.join(_keys(incoming, key), key, "left_semi").withColumn("_present", F.lit(True))
    joined = incoming.alias("i").join(touched.alias("e"), F.col(f"i.{key}") == F.col(f"e.{key}"), "left")
    change = F.when(F.col("e._present").isNull(), F.lit("insert")).when(
        rows_differ("i", "e", columns), F.lit("update")
    )
    return joined.select(change.alias("change_type"), *[F.col(f"i.`{c}`").alias(c) for c in incoming.columns]).filter(
        F.col("change_type").isNotNull()
    )


def changed_column_counts(existing: DataFrame, incoming: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Per column: matched keys and how many of them an upsert would change."""
    joined = incoming.alias("i").join(existing.alias("e"), F.col(f"i.{key}") == F.col(f"e.{key}"), "inner")
    sums = joined.agg(
        F.count(F.lit(1)).alias("matched"),
        *[
            F.count_if(~F.col(f"i.`{c}`").eqNullSafe(F.col(f"e.`{c}`"))).alias(c)
            for c in columns
        ],
    )
    return sums.unpivot(["matched"], list(columns), "column_name", "changed").select("column_name", "matched", "changed")
