"""Removes passages that an earlier document already holds.

A window of ``window`` consecutive words repeats if the same words also start
somewhere in a document with a smaller id; every word covered by such a window
is removed. Documents are judged as they came in, so removals do not cascade.

Repeats are found level by level. Windows of about half the length are looked
at first, and only those found in several documents are extended to twice
their length, up to ``window``; where nothing repeats, nothing is extended.

1. Each run of ``window`` words is represented by its half-length window with
   the smallest hash. Equal runs choose equal representatives, so the first
   level compares about a quarter of all half-length windows and misses none.
2. Full-length windows around repeated representatives are compared by hash,
   and the smallest document id owns each.
3. A document drops the words covered by windows owned by someone else.

Whole copies of a text are settled beforehand by their text hash, so a large
group of copies costs one document's windows. Texts move through one shuffle
that all steps share; hashes travel without their texts. A passage in very many
documents doesn't fill one task either: documents read together settle it among
themselves, and only the first of them is compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcat.llm.words import WORD_BASES, chunks, mixed, text_bytes, window_hashes, word_hashes, word_spans

# Stands for a missing document id: larger than any other.
NO_ID = (1 << 63) - 1


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` joins the remaining words with one blank. A null text is empty; a
    null id counts as larger than all others and comes back as null. Rows that
    share an id are judged separately and never remove each other's words.
    Other columns are ignored. A word hash collision (64 bits for a window,
    with 32 more bits for its owner) could remove a window wrongly.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    hashed = texts.select("doc", F.xxhash64("text").alias("whole"), F.hash("text").alias("more"))
    firsts = hashed.groupBy("whole", "more").agg(F.min("doc").alias("first"))
    copies = hashed.join(firsts, ["whole", "more"]).where("first < doc")

    half = (window + 1) // 2
    units = texts.join(firsts.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi")
    short = units.mapInArrow(_representatives(window, half), "doc long, part long, spread int, shared boolean")
    by_part = Window.partitionBy("part", "spread")
    repeated = (
        short.withColumns({"lo": F.min("doc").over(by_part), "hi": F.max("doc").over(by_part)})
        .where("shared or lo < hi")
        .groupBy("doc")
        .agg(F.collect_set("part").alias("parts"))
    )
    full = texts.join(repeated, "doc").mapInArrow(
        _extended(window, half), "doc long, run long, check int, spread int, shared boolean"
    )
    owned = (
        full.withColumn("owner", F.min("doc").over(Window.partitionBy("run", "check", "spread")))
        .where("shared or owner < doc")
        .select("doc", "run", F.lit(None).cast("long").alias("whole"))
    )
    marks = (
        owned.unionByName(copies.select("doc", F.lit(None).cast("long").alias("run"), "whole"))
        .groupBy("doc")
        .agg(F.collect_set("run").alias("runs"), F.collect_set("whole").alias("wholes"))
    )
    marked = texts.join(marks, "doc", "left").select(
        "doc", "text", "runs", F.coalesce(F.array_contains("wholes", F.xxhash64("text")), F.lit(False)).alias("copy")
    )
    result = marked.mapInArrow(_remaining(window), "doc long, n_words long, n_removed long, kept string")
    return result.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")


def _scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every word, and the number of words per text."""
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_spans(data, offsets)
    return word_hashes(data, starts, ends), np.repeat(np.arange(len(counts)), counts), counts


def _chosen(words: np.ndarray, window: int, half: int) -> np.ndarray:
    """For each window, the smallest hash among its half-length windows."""
    parts = window_hashes(words, half)
    n = len(words) - window + 1
    least = parts[:n].copy()
    for k in range(1, window - half + 1):
        np.minimum(least, parts[k : k + n], out=least)
    return least


def _representatives(window: int, half: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in chunks(*batch.columns):
                words, text_no, _ = _scan(texts)
                if len(words) < window:
                    continue
                least = _chosen(words, window, half)
                at = text_no[: len(least)]
                inside = at == text_no[window - 1 :]
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1]) | ~inside[:-1]
                new &= inside
                ids = ids.to_numpy(zero_copy_only=False)[at[new]]
                rows, spread, first, alone = _settled(ids, least[new])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(least[new][rows].view(np.int64)), spread, pa.array(~first | ~alone)],
                    ["doc", "part", "spread", "shared"],
                )

    return run


def _extended(window: int, half: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, parts in chunks(*batch.columns):
                words, text_no, _ = _scan(texts)
                if len(words) < window:
                    continue
                known = np.unique(parts.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                least = _chosen(words, window, half)
                at = text_no[: len(least)]
                keep = (at == text_no[window - 1 :]) & _among(least, known)
                ids = ids.to_numpy(zero_copy_only=False)[at[keep]]
                runs, checks = (window_hashes(words, window, base)[keep] for base in WORD_BASES)
                rows, spread, first, _ = _settled(ids, runs)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[rows]),
                        pa.array(runs[rows].view(np.int64)),
                        pa.array((checks[rows] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        spread,
                        pa.array(~first),
                    ],
                    ["doc", "run", "check", "spread", "shared"],
                )

    return run


def _settled(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Compares documents that are read together.

    Returns the rows to pass on, each pair of document and hash once; a number
    that is 0 for the smallest document of each hash and spreads the others
    over tasks; which rows are that first document's; and whether the document
    is the only one here with its hash.
    """
    order = np.lexsort((ids, hashes))
    new_hash, new_pair = np.ones(len(order), bool), np.ones(len(order), bool)
    new_hash[1:] = hashes[order][1:] != hashes[order][:-1]
    new_pair[1:] = new_hash[1:] | (ids[order][1:] != ids[order][:-1])
    rows, first = order[new_pair], new_hash[new_pair]
    alone = np.append(first[1:], True)
    spread = np.where(first, 0, 1 + ids[rows] % (1 << 30)).astype(np.int32)
    return rows, pa.array(spread), first, alone


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _remaining(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, runs, copies in chunks(*batch.columns):
                words, text_no, counts = _scan(texts)
                removed = np.repeat(copies.to_numpy(zero_copy_only=False).astype(bool) & (counts >= window), counts)
                if runs.null_count < len(runs) and len(words) >= window:
                    owned, lengths = runs.flatten(), runs.value_lengths().fill_null(0).to_numpy()
                    owned = owned.to_numpy(zero_copy_only=False).view(np.uint64)
                    hashes = window_hashes(words, window)
                    hit = _among(hashes, np.unique(owned)) & (text_no[: len(hashes)] == text_no[window - 1 :])
                    # A window counts for the documents that were told to drop it.
                    hit[hit] = _told(text_no[: len(hashes)][hit], hashes[hit], lengths, owned)
                    cover = np.zeros(len(words) + 1, np.int64)
                    cover[: len(hit)] += hit
                    cover[window : window + len(hit)] -= hit
                    removed |= np.cumsum(cover)[:-1] > 0
                gone = np.bincount(text_no[removed], minlength=len(counts))
                kept, start = [], 0
                for text, n, dropped in zip(texts, counts.tolist(), gone.tolist(), strict=True):
                    own = text.as_py().encode().split() if dropped < n else []
                    kept.append(b" ".join(compress(own, ~removed[start : start + n]) if dropped else own))
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept).cast(pa.string())],
                    ["doc", "n_words", "n_removed", "kept"],
                )

    return run


def _told(text_no: np.ndarray, hashes: np.ndarray, lengths: np.ndarray, owned: np.ndarray) -> np.ndarray:
    """Which (text, window) pairs are among the pairs listed per text."""
    def key(no: np.ndarray, h: np.ndarray) -> np.ndarray:
        return mixed(h ^ no.astype(np.uint64) * np.uint64(WORD_BASES[1]))

    return np.isin(key(text_no, hashes), key(np.repeat(np.arange(len(lengths)), lengths), owned))
