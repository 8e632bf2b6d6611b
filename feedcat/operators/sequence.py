"""Order-dependent operators computed without a single global partition.

A running maximum over a total order is a scan. It is split into blocks of
consecutive rows: block boundaries are approximate quantiles of the leading
order column (a short list of numbers), and a row's block is the number of
boundaries at or below its key, a pure expression, so every recomputation
puts a row in the same block. Each block scans its own rows; the per-block
maxima (one row per block, a bounded and broadcast table) are scanned once;
each row combines its block's prefix with its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _numeric_key(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column)).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(column)).cast("double")
    return F.col(column).cast("double")


def block_of(df: DataFrame, column: str, blocks: int, relative_error: float = 0.001) -> Column:
    """Block number of each row: non-decreasing in ``column``, about equal sizes."""
    if blocks < 2:
        return F.lit(0)
    key = _numeric_key(df, column)
    probs = [i / blocks for i in range(1, blocks)]
    bounds = sorted({b for b in df.select(key.alias("_k")).approxQuantile("_k", probs, relative_error) if b is not None})
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= key))


def prior_max(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    output: str,
    blocks: int | None = None,
) -> DataFrame:
    """Adds ``output``: the largest ``value`` among rows strictly before each
    row in ``order`` (NULL for the first row). ``order`` must be unique and
    non-NULL; its first column decides the blocks."""
    spark = df.sparkSession
    n = blocks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keyed = df.withColumn("_block", block_of(df, order[0], n))
    within = Window.partitionBy("_block").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max(value).over(within))
    per_block = keyed.groupBy("_block").agg(F.max(value).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = per_block.select("_block", F.max("_block_max").over(before).alias("_block_prior"))
    joined = local.join(F.broadcast(block_prior), "_block", "left")
    return joined.withColumn(output, F.greatest("_local", "_block_prior")).drop("_block", "_local", "_block_prior")


def keyed_neighbours(
    df: DataFrame,
    key: str,
    order: str,
    carry: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Per row, its neighbours within its key in ``order`` (unique, non-NULL):

    ``_prev`` (struct of the ``carry`` columns of the previous row, NULL for
    the first), ``_next_order`` (order value of the next row, NULL for the
    last) and ``_rank`` (1-based position).

    Rows of a key are split into blocks of the order column, so a key with a
    large share of all rows is spread over many tasks. Windows run within
    (key, block); a per-(key, block) table of first, last and counts, with
    one row per block a key touches, links neighbouring blocks.
    """
    spark = df.sparkSession
    n = blocks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    blocked = df.withColumn("_blk", block_of(df, order, n))
    within = Window.partitionBy(key, "_blk").orderBy(order)
    local_cols = {"_lnext": F.lead(order).over(within), "_lrank": F.row_number().over(within)}
    if carry:
        local_cols["_lprev"] = F.lag(F.struct(*[F.col(c) for c in carry])).over(within)
    local = blocked.withColumns(local_cols)
    block_aggs = [F.min(order).alias("_bfirst"), F.count(F.lit(1)).alias("_bn")]
    if carry:
        block_aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(order)).alias("_blast"))
    per_block = blocked.groupBy(key, "_blk").agg(*block_aggs)
    across = Window.partitionBy(key).orderBy("_blk")
    edge_cols = [
        F.col(key),
        F.col("_blk"),
        F.lead("_bfirst").over(across).alias("_bnext"),
        F.coalesce(F.sum("_bn").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    ]
    if carry:
        edge_cols.append(F.lag("_blast").over(across).alias("_bprev"))
    edges = per_block.select(*edge_cols)
    out = local.join(edges, [key, "_blk"])
    new_cols = {
        "_next_order": F.coalesce(F.col("_lnext"), F.col("_bnext")),
        "_rank": F.col("_lrank") + F.col("_before"),
    }
    if carry:
        new_cols["_prev"] = F.when(F.col("_lrank") == 1, F.col("_bprev")).otherwise(F.col("_lprev"))
    dropped = ["_blk", "_lnext", "_lrank", "_bnext", "_before"] + (["_lprev", "_bprev"] if carry else [])
    return out.withColumns(new_cols).drop(*dropped)
