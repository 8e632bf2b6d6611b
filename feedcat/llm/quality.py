"""Scores text quality with a regularised quadratic discriminant.

A document is described by a few statistics of its whole text, transformed so
that they spread evenly. For each class a normal distribution is fitted to
them, whose covariance is shrunk towards its diagonal. The score is the
probability of the good class: the difference of the two log densities, from
Mahalanobis distances over Cholesky factors computed once, plus the log odds
of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcat.llm.words import WHITESPACE, chunks, mixed, text_bytes, word_hashes, word_spans

STATISTICS = (
    "words",
    "word_length",
    "line_words",
    "symbols",
    "capitals",
    "digits",
    "stops",
    "single_characters",
    "repeats_in_a_row",
    "different_words",
)


@dataclass
class QualityModel:
    """For classes 0 and 1: mean, inverse Cholesky factor of the covariance,
    and log density at the mean plus log share of the class."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    peaks: list[float]


def text_statistics(text: Column) -> Column:
    """The statistics of ``STATISTICS``, transformed, as an array of doubles.
    Null and empty texts have zeros."""

    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [_statistics(part) for (part,) in chunks(batch, text=0)]
            rows = np.concatenate(found) if found else np.empty((0, len(STATISTICS)))
            yield pa.ListArray.from_arrays(
                np.arange(0, rows.size + 1, len(STATISTICS), dtype=np.int32), pa.array(rows.ravel())
            )

    return F.arrow_udf(statistics, "array<double>")(text)


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Learns from columns ``statistics`` and ``label`` (0 or 1; others and
    nulls are left out). All rows count; only sums reach the driver. A class
    without rows takes the other's distribution and a share near zero."""
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    products = [F.sum(x[i] * x[j]) for i in range(n) for j in range(i, n)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *map(F.sum, x), *products).collect()
    counts = {row[0]: row[1] for row in sums}
    model: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for row in sums:
        mean = np.array(row[2 : 2 + n]) / row[1]
        spread = np.zeros((n, n))
        spread[np.triu_indices(n)] = np.array(row[2 + n :]) / row[1]
        spread = spread + np.triu(spread, 1).T - np.outer(mean, mean)
        variances = np.diag(np.maximum(np.diag(spread), 1e-4))
        covariance = (1 - shrinkage) * spread + shrinkage * variances + 1e-4 * np.eye(n)
        model[row[0]] = mean, np.linalg.cholesky(covariance)
    if not model:
        model[0] = np.zeros(n), np.eye(n)
    parts = [model.get(k) or model[1 - k] for k in (0, 1)]
    total = sum(counts.values()) + 2
    peaks = [
        float(np.log((counts.get(k, 0) + 1) / total) - np.log(np.diag(factor)).sum())
        for k, (_, factor) in enumerate(parts)
    ]
    return QualityModel([m for m, _ in parts], [np.linalg.inv(f) for _, f in parts], peaks)


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a document with these statistics is good."""
    means, factors, peaks = model.means, model.factors, model.peaks

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            if not len(x):
                yield pa.array([], pa.float64())
                continue
            bad, good = (
                p - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, p in zip(means, factors, peaks, strict=True)
            )
            yield pa.array(1 / (1 + np.exp(np.clip(bad - good, -700, 700))))

    return F.arrow_udf(scores, "double")(statistics)


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(data, offsets)
    text_no = np.repeat(np.arange(len(words)), words)
    hashes = word_hashes(data, starts, ends)
    size = np.diff(offsets)

    def per_text(characters: bytes) -> np.ndarray:
        wanted = np.zeros(256, bool)
        wanted[list(characters)] = True
        return np.diff(np.concatenate([[0], np.cumsum(wanted[data])])[offsets])

    def of_words(which: np.ndarray) -> np.ndarray:
        return np.bincount(text_no[which], minlength=len(words))

    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_no[1:] == text_no[:-1])
    _, first = np.unique(mixed(hashes ^ text_no.astype(np.uint64) << np.uint64(32)), return_index=True)
    stops = b".,;:'?-\""
    symbols = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in stops)
    visible = np.maximum(size - per_text(WHITESPACE), 1)
    some = np.maximum(words, 1)
    return np.column_stack(
        [
            np.log1p(words),
            np.log1p((visible * (words > 0)) / some),
            np.log1p(words / (1 + per_text(b"\n"))),
            np.sqrt(per_text(symbols) / visible),
            np.sqrt(per_text(bytes(range(65, 91))) / visible),
            np.sqrt(per_text(b"0123456789") / visible),
            np.sqrt(per_text(stops) / visible),
            np.sqrt(of_words(ends - starts == 1) / some),
            np.sqrt(of_words(again) / some),
            np.log1p(of_words(first)) / np.log1p(some),
        ]
    ).astype(np.float64)
