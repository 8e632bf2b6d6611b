"""Approximate nearest neighbours by cosine, from one-bit codes.

A vector is scaled to length one and turned by a random rotation that all
vectors share. Its code holds the signs of the turned components, one bit each,
and a correction: the cosine between the turned vector and its signs. The
product of a turned query with the signs, divided by the correction, estimates
the cosine of query and vector without bias, and the correction also bounds
the error. Only vectors whose estimate plus error bound reaches the k-th best
cosine so far are reranked by their exact cosines.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcat.llm.vector_cells import best_matches, matrix

# Standard deviations of an estimate's error that its bound covers.
ERROR_BOUND = 2.5
SEED = 7
CHUNK = 4096  # vectors estimated together


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, error_bound: float = ERROR_BOUND) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query about the ``k`` other
    rows with the largest cosine, in double precision, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector`` (array of float or double);
    ``is_query`` selects the queries. Every vector has a code. A neighbour is
    missed only if its estimate is off by more than ``error_bound`` standard
    deviations. Null and zero vectors, and those with a null or non-finite
    component, take no part. Repeated ids and copies are treated as in
    :mod:`feedcat.llm.vector_cells`.
    """
    values = F.transform("vector", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = finite & F.exists(values, lambda x: x != 0)
    known = vectors.select("vec_id", F.when(usable, values).alias("vector"), is_query.alias("asks"))
    return best_matches(known, F.col("asks"), k, _search(error_bound), "double", index=one_bit_codes)


@cache
def rotation(dimension: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    turned, scale = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dimension, dimension)))
    return turned * np.sign(np.diag(scale))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares may overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def one_bit_codes(vector: Column) -> Column:
    """A struct of ``bits`` (binary) and ``correction`` per vector."""

    def codes(vectors: pa.Array) -> pa.Array:
        bits, corrections = [], np.empty(len(vectors))
        for n, v in enumerate(vectors):
            turned = unit(v.values.to_numpy()[None])[0] @ rotation(len(v))
            bits.append(np.packbits(turned > 0).tobytes())
            corrections[n] = np.abs(turned).sum() / np.sqrt(len(turned))
        return pa.StructArray.from_arrays([pa.array(bits, pa.binary()), pa.array(corrections)], ["bits", "correction"])

    return F.arrow_udf(codes, "bits binary, correction double")(vector)


def estimates(turned: np.ndarray, bits: np.ndarray, correction: np.ndarray) -> np.ndarray:
    """Estimated cosines of turned queries (rows) with coded vectors."""
    dimension = turned.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dimension).astype(np.float32) * 2 - 1
    return (turned.astype(np.float32) @ signs.T) / (correction * np.sqrt(dimension)).astype(np.float32)


def _search(error_bound: float):
    def search(queries: pa.Table, vectors: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        asked, held = unit(matrix(queries)), unit(matrix(vectors))
        dimension = asked.shape[1]
        codes = vectors["code"].combine_chunks()
        bits = np.frombuffer(b"".join(codes.field("bits").to_pylist()), np.uint8).reshape(len(held), -1)
        correction = codes.field("correction").to_numpy()
        spread = np.sqrt(np.maximum(1 - correction**2, 0) / max(dimension - 1, 1)) / correction
        turned = asked @ rotation(dimension)
        near = [np.empty(0, np.int64)] * len(asked)
        cosines = [np.empty(0)] * len(asked)
        for lo in range(0, len(held), CHUNK):
            part = slice(lo, lo + CHUNK)
            likely = estimates(turned, bits[part], correction[part])
            highest = likely + (error_bound * spread[part] + 1e-5).astype(np.float32)
            for q, query in enumerate(asked):
                if len(near[q]) < k:  # the best estimates give a first limit
                    first = np.argsort(-likely[q], kind="stable")[:k]
                    limit = (held[lo + first] @ query).min() if len(first) == k else -np.inf
                else:
                    limit = cosines[q].min()
                chosen = lo + np.flatnonzero(highest[q] >= limit)
                at = np.append(near[q], chosen)
                exact = np.append(cosines[q], np.clip(held[chosen] @ query, -1, 1))
                best = np.lexsort((at, -exact))[:k]
                near[q], cosines[q] = at[best], exact[best]
        return np.repeat(np.arange(len(asked)), [len(n) for n in near]), np.concatenate(near), np.concatenate(cosines)

    return search
