"""Exact search for the vectors with the highest inner products.

Vectors are searched in buckets of similar length, longest first. A query that
already has k results needs a cosine of at least (its k-th score) / (query
length * longest length) from a bucket. This local threshold prunes the bucket:

* above 1, no vector of the bucket can enter the results, and it is skipped;
* a low threshold says little about directions, so vectors are pruned by their
  length alone;
* from ``COORDINATE_COSINE`` on, they are pruned by coordinates: the product over
  the leading coordinates is computed, and the lengths of the remaining parts
  bound the rest. This works for vectors of equal length too.

What remains is verified by its inner product, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcat.llm.vector_cells import best_matches, matrix

# The longest vector of a bucket is at most so many times its shortest.
LENGTH_RATIO = 1.1
BUCKET_ROWS = 1024
# From this local threshold on, coordinates prune more than lengths.
COORDINATE_COSINE = 0.2
# The part of the coordinates whose products are computed before the rest is bounded.
LEADING = 0.75
LARGEST = 2.0**500
LONG = (1 << 63) - 1


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x), a whole number of type double; null
    if the vector is null or holds a component that is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    floored = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(floored, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other rows
    with the highest inner products, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` selects the queries. Rows with a null id or vector take no
    part. Repeated ids and copies are treated as in
    :mod:`feedcat.llm.vector_cells`. Scores beyond 64 bits count as the largest
    (or smallest) number of 64 bits.
    """
    numbers = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    return best_matches(numbers, F.col("asks"), k, search, "long")


def buckets(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the vectors by bucket, longest first."""
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        shortest = lengths[order[start]] / LENGTH_RATIO
        stop = int(np.searchsorted(-lengths[order], -shortest, "right"))
        stop = max(start + 1, min(stop, start + BUCKET_ROWS))
        yield order[start:stop]
        start = stop


def to_verify(asked: np.ndarray, held: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each query (row) and vector of a bucket, whether their product may
    reach the query's limit (-inf: none yet)."""
    query_lengths, lengths = np.linalg.norm(asked, axis=1), np.linalg.norm(held, axis=1)
    highest = query_lengths[:, None] * lengths * (1 + 1e-9)  # a little more, for rounding
    may = highest >= limits[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = limits / (query_lengths * lengths.max())
    by_coordinate = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + 1e-9))
    lead = int(np.ceil(held.shape[1] * LEADING))
    if len(by_coordinate) and lead < held.shape[1]:
        some = asked[by_coordinate]
        rest = np.linalg.norm(some[:, lead:], axis=1)[:, None] * np.linalg.norm(held[:, lead:], axis=1)
        reach = some[:, :lead] @ held[:, :lead].T + rest + 1e-9 * highest[by_coordinate]
        may[by_coordinate] &= reach >= limits[by_coordinate, None]
    return may


def search(queries: pa.Table, vectors: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    asked, held = matrix(queries), matrix(vectors)
    leading = np.argsort(-np.abs(held).mean(axis=0), kind="stable")  # coordinates that say most come first
    asked, held = asked[:, leading], held[:, leading]
    near = [np.empty(0, np.int64)] * len(asked)
    scores = [np.empty(0, np.int64)] * len(asked)
    limits = np.full(len(asked), -np.inf)
    for bucket in buckets(np.linalg.norm(held, axis=1)):
        part = held[bucket]
        may, largest = to_verify(asked, part, limits), np.abs(part).max() * held.shape[1]
        for q in np.flatnonzero(may.any(axis=1)):
            chosen = np.flatnonzero(may[q])
            at = np.append(near[q], bucket[chosen])
            score = np.append(scores[q], products(part[chosen], asked[q], largest))
            best = np.lexsort((at, -score))[:k]
            near[q], scores[q] = at[best], score[best]
            if len(best) == k:
                limits[q] = score[best[-1]]
    return np.repeat(np.arange(len(asked)), [len(n) for n in near]), np.concatenate(near), np.concatenate(scores)


def products(vectors: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers; doubles hold every sum below 2**53."""
    if largest * np.abs(query).max() < 2.0**53:
        return (vectors @ query).astype(np.int64)
    own = [int(x) for x in query]
    exact = [sum(int(a) * b for a, b in zip(v, own, strict=True)) for v in vectors]
    return np.array([max(-LONG, min(LONG, s)) for s in exact], np.int64)
