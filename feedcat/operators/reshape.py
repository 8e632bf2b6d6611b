"""Long-to-wide reshaping of an entity-attribute-value feed.

Every operator here is one ``groupBy(key).agg(...)``: Spark aggregates each
map partition first (so a hot key holding a large share of the lines costs one
partial row per partition, not one task) and shuffles once on the key.
"First" and "last" are defined by an explicit order column that is unique per
line, never by the physical order of rows, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_values(columns: Sequence[str], order: Column | str) -> Column:
    """Aggregate: the struct of ``columns`` on the line with the smallest order.

    NULLs on that line are kept even when later lines carry values.
    """
    return F.min_by(F.struct(*[F.col(c) for c in columns]), _col(order))


def last_value_where(value: Column | str, condition: Column, order: Column | str) -> Column:
    """Aggregate: ``value`` on the line with the largest order among those
    meeting ``condition``; NULL values are kept, NULL when no line qualifies."""
    return F.max_by(_col(value), F.when(condition, _col(order)))


def first_per_key(df: DataFrame, key: str, columns: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key with each column's value from the key's first line."""
    return (
        df.groupBy(key)
        .agg(first_values(columns, order).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])
    )


def pivot_attributes(
    df: DataFrame,
    key: str,
    name: str,
    value: str,
    attributes: Sequence[tuple[str, str | None]],
    order: Column | str,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Long to wide: one row per key, one column per declared attribute.

    ``attributes`` lists ``(output column, attribute name)`` pairs; a column
    holds the value of the key's last line with exactly that name (NULL value
    kept), or NULL when there is none. An attribute name of ``None`` gives an
    always-NULL string column. Unknown and NULL names are ignored. ``headers``
    are taken from the key's first line, NULLs included.
    """
    order = _col(order)
    # One aggregate per header (not one struct) so unused headers are pruned
    # from the scan.
    aggs: list[Column] = [F.min_by(F.col(h), order).alias(f"_h{i}") for i, h in enumerate(headers)]
    sources = list(dict.fromkeys(src for _, src in attributes if src is not None))
    slots = {src: f"_a{i}" for i, src in enumerate(sources)}
    for src, slot in slots.items():
        aggs.append(last_value_where(value, F.col(name) == F.lit(src), order).alias(slot))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    wide = df.groupBy(key).agg(*aggs)
    columns = [F.col(key)]
    columns += [F.col(f"_h{i}").alias(h) for i, h in enumerate(headers)]
    for out, src in attributes:
        columns.append(F.col(slots[src]).alias(out) if src is not None else F.lit(None).cast("string").alias(out))
    return wide.select(*columns)


def collect_attributes(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    order: str,
    output: str = "attributes",
) -> DataFrame:
    """One row per key with all its lines as an array ordered by ``order``.

    Lines sharing an order value are copies and appear once; duplicates of a
    name, NULL names and NULL values are kept. A set is collected (deduplicated
    map-side before the shuffle), then sorted by the order field.
    """
    element = F.struct(F.col(order).alias(order), *[F.col(f).alias(f) for f in fields])
    return df.groupBy(key).agg(F.sort_array(F.collect_set(element)).alias(output))
