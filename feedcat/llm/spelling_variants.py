"""Groups spelling variants: rare words one letter away from a frequent one.

Words are found to be near by partition and enumeration of their letters. A
word's letters are a set of elements (letter, how often it came before); a
replaced letter changes two elements, an inserted one changes one. The elements
are dealt to a few partitions, so near words agree on all but two partitions,
or all but one. Each choice of partitions left out gives one signature, a hash
of the remaining elements and the length. Near words share a signature for
certain; an equi-join on signatures finds them, and their edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcat.session import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"A-Za-zÀ-ÿ"
PARTITIONS = 7


def spelling_variants(
    docs: DataFrame, text_column: str = "text", min_length: int = 7, min_occurrences: int = 2, times: int = 10
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    A word is a longest run of letters with at least ``min_length`` of them,
    A-Z lower-cased, that occurs ``min_occurrences`` times (``n``) or more. Two
    words are near if one letter inserted, deleted or replaced separates them.
    The most frequent near word (ties: the first by code point) is a word's
    ``form`` if it occurs at least ``times`` as often, else ``form`` is null.
    ``root`` is the last of the forms that follow from the word, or the word
    itself. Null and empty texts have no words; other columns are ignored.
    """
    run = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), F.lit(0))
    words = docs.select(F.explode(run).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_occurrences)
    vocabulary = materialise(counted, "vocabulary")

    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    known = materialise(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of near words, both ways round, from
    distinct words and their counts ``n``."""
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''")
    # One row per letter of the alphabet.
    frequent_first = [r.letter for r in letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()]
    half = (F.length("word") / 2).cast("int")
    parted = materialise(
        vocabulary.select(
            "word",
            "n",
            F.length("word").alias("length"),
            F.hash(F.substring("word", F.lit(1), half)).alias("head"),
            F.hash(F.substring("word", half + 1, F.length("word"))).alias("tail"),
            _partition_hashes(frequent_first)(F.col("word")).alias("parts"),
        ).withColumn("letters", F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a.bitwiseXOR(p))),
        "letter-partitions",
    )

    def signed(length: Column, left_out: int) -> DataFrame:
        signatures = []
        for chosen in combinations(range(PARTITIONS), left_out):
            rest = F.col("letters")
            for c in chosen:
                rest = rest.bitwiseXOR(F.col("parts")[c])
            signatures.append(F.xxhash64(length, *map(F.lit, chosen), rest))
        return parted.select(F.explode(F.array(*signatures)).alias("signature"), "word", "n", "head", "tail")

    a, b = F.col("a.word"), F.col("b.word")
    one_edit = F.levenshtein(a, b, 1) == 1
    same_length = signed(F.col("length"), 2)
    # One replaced letter leaves half of the word as it is: a cheap test before the edit distance.
    same_half = (F.col("a.head") == F.col("b.head")) | (F.col("a.tail") == F.col("b.tail"))
    replaced = same_length.alias("a").join(
        same_length.alias("b"), (F.col("a.signature") == F.col("b.signature")) & same_half & (a < b) & one_edit
    )
    inserted = (
        signed(F.col("length"), 1)
        .alias("a")
        .join(signed(F.col("length") + 1, 1).alias("b"), (F.col("a.signature") == F.col("b.signature")) & one_edit)
    )
    pairs = replaced.select("a.word", "a.n", b.alias("near"), F.col("b.n").alias("near_n")).unionByName(
        inserted.select("a.word", "a.n", b.alias("near"), F.col("b.n").alias("near_n"))
    )
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.distinct().select(F.inline(F.array(F.struct("word", "near", "near_n"), back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each ``word`` ends. Every
    form is more frequent than its word, so paths end; each step halves them."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = materialise(
            reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "last-forms"
        )


def _partition_hashes(frequent_first: list[str]):
    """A function that gives, for each word, one hash per partition of its
    letters. The most frequent letters go to different partitions."""
    codes = np.array([ord(c) for c in frequent_first], np.int64)
    order = np.argsort(codes)
    codes, rank = codes[order], order

    def hashes(words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(texts)), lengths)
        by_letter = np.lexsort((letters, word))
        letters, at = letters[by_letter], np.arange(len(letters))
        first = np.ones(len(letters), bool)
        first[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
        before = at - np.maximum.accumulate(np.where(first, at, 0))
        place = rank[np.searchsorted(codes, letters)] % (2 * PARTITIONS)
        part = (np.minimum(place, 2 * PARTITIONS - 1 - place) + 3 * before) % PARTITIONS
        element = (letters << 32 | before).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        element = (element ^ (element >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        element ^= element >> np.uint64(32)
        out = np.zeros((len(texts), PARTITIONS), np.uint64)
        np.bitwise_xor.at(out, (word, part), element)
        return pa.ListArray.from_arrays(
            np.arange(0, out.size + 1, PARTITIONS, dtype=np.int32), pa.array(out.view(np.int64).ravel())
        )

    return F.arrow_udf(hashes, "array<long>")
