"""Identifies the language of texts by their nearest centroid.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed into
a fixed number of dimensions. Every language is described by several centroids
(clusters of its labelled texts), so it may cover different kinds of text. A
text gets the language of the centroid with the highest cosine similarity, or
none if even that one is too distant: further than labelled texts of the
language are from their centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1 << 13
# Labelled texts per language from which centroids are clustered, at most.
SAMPLE_PER_LANGUAGE = 1000
# A text is too distant from a language if its similarity is below this part of what all but one in a hundred
# labelled texts reach.
TOLERANCE = 0.8
# Fewer trigrams say too little about a text to call it distant.
FEW_TRIGRAMS = 100
# A smaller part of a language's sampled texts is taken for wrongly labelled and gets no centroid.
LEAST_SHARE = 0.05
PIECE = 1 << 20  # characters looked at together
TEXTS_AT_ONCE = 256


@dataclass
class LanguageModel:
    """``languages[i]`` is the language of row ``i`` of ``centroids``, and
    ``least[i]`` the similarity that its texts have at least."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def fit_languages(
    docs: DataFrame,
    clusters: int = 4,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Learns from all rows with a text and a language.

    Document frequencies come from every such row; the centroids from a
    reproducible sample of at most ``sample_per_language`` different texts of
    each language. Without any such row, the model knows no language.
    """
    known = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        "text is not null and lang is not null"
    )
    frequency, total = np.zeros(DIMENSIONS), 0
    counted = known.select("text").mapInArrow(_document_frequencies, "feature int, texts long")
    for feature, texts in counted.groupBy("feature").agg(F.sum("texts")).collect():
        if feature < 0:
            total = texts
        else:
            frequency[feature] = texts
    idf = (np.log((1 + total) / (1 + frequency)) + 1).astype(np.float32)

    draw = F.xxhash64("text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    # One row per language, as many as the model itself holds: small enough to broadcast.
    drawn = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(draw, F.lit(1 << 30)) * F.col("texts") < 2 * sample_per_language * (1 << 30)
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "vector"))
    vectors = drawn.select("lang", draw.alias("draw"), _vector(idf)(F.col("text")).alias("vector")).distinct()
    sample = vectors.withColumn("place", place).where(F.col("place") <= sample_per_language).select("lang", "vector")
    centroids = sample.groupBy("lang").applyInArrow(_cluster(clusters), "lang string, centroid binary, least double")
    found = sorted((r.lang, bytes(r.centroid), r.least) for r in centroids.collect())
    matrix = np.frombuffer(b"".join(c for _, c, _ in found), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(idf, matrix, [lang for lang, _, _ in found], np.array([least for _, _, least in found]))


def language(text: Column, model: LanguageModel, max_distance: float = 1.0, known_only: bool = False) -> Column:
    """A struct of ``lang`` and ``similarity`` (0 to 1) for a text column.

    ``lang`` is ``'und'`` for null texts, texts without a letter, and texts
    whose cosine distance to every centroid is above ``max_distance``; with
    ``known_only`` also for texts further from their nearest centroid than
    labelled texts of its language are, unless they are very short. Whole texts
    are read, however long.
    """
    idf, centroids, languages = model.idf, model.centroids, np.array([*model.languages, UNKNOWN], object)
    least = np.maximum(model.least, 1 - max_distance) if known_only else np.full(len(centroids), 1 - max_distance)

    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = _letters()
        for batch in batches:
            best, near = np.full(len(batch), len(languages) - 1), np.zeros(len(batch))
            for lo in range(0, len(batch) if len(centroids) else 0, TEXTS_AT_ONCE):
                counts = _counts(batch.slice(lo, TEXTS_AT_ONCE), letters)
                cosine = _vectors(counts, idf) @ centroids.T
                top = cosine.argmax(axis=1)
                value = np.clip(cosine[np.arange(len(top)), top], 0, 1)
                needed = np.where(counts.sum(axis=1) < FEW_TRIGRAMS, 1 - max_distance, least[top])
                accepted = counts.any(axis=1) & (value >= needed)
                best[lo : lo + len(top)] = np.where(accepted, top, len(languages) - 1)
                near[lo : lo + len(top)] = value
            yield pa.StructArray.from_arrays(
                [pa.array(languages[best], pa.string()), pa.array(near)], ["lang", "similarity"]
            )

    return F.arrow_udf(nearest, "lang string, similarity double")(text)


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _counts(texts: pa.Array, letters: np.ndarray) -> np.ndarray:
    """How often each text has each trigram with a letter in its middle."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(out, texts, strict=True):
        text = f" {(text.as_py() or '').lower()} "
        for start in range(0, len(text) - 2, PIECE):
            codes = np.frombuffer(text[start : start + PIECE + 2].encode("utf-32-le"), np.uint32)
            letter = letters[codes]
            codes = np.where(letter, codes, np.uint32(32))
            h = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:]
            h = (h * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
            row += np.bincount(h[letter[1:-1]], minlength=DIMENSIONS)
    return out


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: texts holding each feature, and all texts under feature -1."""
    letters, found, texts = _letters(), np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for lo in range(0, len(batch), TEXTS_AT_ONCE):
            found += (_counts(batch.column(0).slice(lo, TEXTS_AT_ONCE), letters) > 0).sum(axis=0)
        texts += len(batch)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, DIMENSIONS), pa.int32()), pa.array(np.append(texts, found))], ["feature", "texts"]
    )


def _vector(idf: np.ndarray):
    """A text's vector as bytes, much smaller than a long text."""

    def vectors(texts: pa.Array) -> pa.Array:
        letters, rows = _letters(), []
        for lo in range(0, len(texts), TEXTS_AT_ONCE):
            rows += [v.tobytes() for v in _vectors(_counts(texts.slice(lo, TEXTS_AT_ONCE), letters), idf)]
        return pa.array(rows, pa.binary())

    return F.arrow_udf(vectors, "binary")


def _cluster(clusters: int):
    """Spherical k-means of one language's sampled texts."""

    def run(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("vector")
        vectors = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        vectors = vectors[vectors.any(axis=1)]
        centres = vectors[:1]
        while len(centres) < min(clusters, len(vectors)):  # start far from each other
            far = (vectors @ centres.T).max(axis=1).argmin()
            centres = np.vstack([centres, vectors[far]])
        for _ in range(20):
            own = (vectors @ centres.T).argmax(axis=1)
            sums = [vectors[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]
            moved = np.array([s / max(np.linalg.norm(s), 1e-12) for s in sums], np.float32).reshape(-1, DIMENSIONS)
            if np.allclose(moved, centres, atol=1e-6):
                break
            centres = moved
        cosine, least = vectors @ centres.T, 0.0
        if len(vectors):
            own = cosine.argmax(axis=1)
            common = np.bincount(own, minlength=len(centres)) >= LEAST_SHARE * len(vectors)
            centres, least = centres[common], TOLERANCE * np.quantile(cosine.max(axis=1)[common[own]], 0.01)
        names = [sample["lang"][0].as_py()] * len(centres)
        rows = [c.astype(np.float32).tobytes() for c in centres]
        columns = {"lang": pa.array(names, pa.string()), "centroid": pa.array(rows, pa.binary())}
        return pa.table(columns | {"least": pa.array([float(least)] * len(centres), pa.float64())})

    return run
