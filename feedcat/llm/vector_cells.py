"""Searches all vectors for every query vector, in cells of bounded size.

Vectors and queries are each dealt to parts of bounded size. A cell holds one
part of both; it is one group of a cogrouped Arrow function and returns the
best matches of its queries. More vectors make more cells, not larger ones.

Equal vectors are searched once. Of each, the smallest ids are kept, as many
as a query can need; ties go to the smaller id, so no other could be a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcat.session import materialise

VECTORS_PER_CELL = 1 << 14
QUERIES_PER_CELL = 1 << 12

# From the vectors and ids of a cell's queries and of its vectors, and the number of matches wanted: the
# position of a query, the position of a vector and the score, for each match.
Search = Callable[[pa.Table, pa.Table, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def best_matches(
    vectors: DataFrame, is_query: Column, k: int, search: Search, score: str, index: Callable[[Column], Column] | None = None
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each
    query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` selects the queries.
    Rows with a null id or a null or empty vector take no part. Rows that repeat
    an id count once, with the smallest of their vectors. Vectors are compared
    with queries of their own dimension. ``index`` may derive a column
    ``code`` from the vectors, computed once and given to ``search``.
    """
    wanted = k + 1  # one may be the query itself
    usable = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "vec_id is not null and size(vector) > 0"
    )
    rows = materialise(
        usable.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("digest", F.xxhash64("vector")),
        "vectors",
    )
    equal = Window.partitionBy("digest", "vector")
    least = rows.withColumn("place", F.row_number().over(equal.orderBy("vec_id"))).where(F.col("place") <= wanted)
    distinct = least.groupBy("digest", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asking = rows.where("asks").groupBy("digest", "vector").agg(F.lit(True).alias("asks"))
    keyed = distinct.join(asking, ["digest", "vector"], "left").select(
        F.col("ids")[0].alias("key"), "ids", "digest", "vector", F.size("vector").alias("dimension"), "asks"
    )
    held = materialise(keyed.withColumn("code", index(F.col("vector"))) if index else keyed, "distinct-vectors")

    sizes = held.groupBy("dimension").agg(
        F.ceil(F.count("*") / VECTORS_PER_CELL).alias("parts"), F.ceil(F.count("asks") / QUERIES_PER_CELL).alias("query_parts")
    )
    sized = held.join(sizes, "dimension").where("query_parts > 0")
    part, query_part = F.pmod("digest", "parts"), F.pmod("digest", "query_parts")
    columns = ["dimension", "part", "query_part", "key", "vector", *(["code"] if index else [])]
    all_vectors = sized.withColumns(
        {"part": part, "query_part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_parts") - 1))}
    ).select(columns)
    queries = (
        sized.where("asks")
        .withColumns({"query_part": query_part, "part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))})
        .select(*[F.col(c).alias(c) for c in columns])  # columns of its own, as both sides come from one table
    )
    cell = ["dimension", "part", "query_part"]
    found = (
        queries.groupBy(cell)
        .cogroup(all_vectors.groupBy(cell))
        .applyInArrow(_searched(search, wanted), f"query long, key long, score {score}")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted).drop("place")

    asked = rows.where("asks").join(held.select("digest", "vector", F.col("key").alias("query")), ["digest", "vector"])
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        top.join(held.select("key", "ids"), "key")
        .join(asked.select("query", F.col("vec_id").alias("query_id")), "query")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = table[column].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _searched(search: Search, wanted: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        # Ties within a cell go to the smaller key, as everywhere.
        queries, vectors = queries.sort_by("key"), vectors.sort_by("key")
        query, vector, score = search(queries, vectors, wanted)
        keys = [t["key"].to_numpy()[at] for t, at in ((queries, query), (vectors, vector))]
        return pa.table({"query": keys[0], "key": keys[1], "score": score})

    return run
