"""Finds collocations: words that stand together more often than apart.

Every task counts the word sequences of its texts in weighted acyclic automata,
built from sorted sequences and united as it goes on. It writes them by range,
a slice of the hashes of what a sequence begins with; one task unites all
automata of a range, which sums their weights, and keeps frequent sequences.

Texts are read twice. The first pass counts words and pairs of words. Longer
sequences can only be frequent if all their pairs are, so the second pass counts
only those, told by a bit table of fixed size. A full table lets rare ones
through too; they cost time but change nothing.

The parts of a phrase are looked up in automata of the frequent sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcat.llm.transducers import Transducer, summed
from feedcat.llm.words import chunks, text_bytes, word_hashes, word_spans
from feedcat.session import materialise

UNKNOWN = "und"
BLANKS, MARKS = b" \t", b".,;:!?\n\x0b\x0c\r"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
PAIR_BITS = 1 << 26  # of the table of frequent pairs: 8 MB
RANGE_BYTES = 16 << 20  # of text whose sequences meet in one range, about
HELD = 1 << 21  # sequences held by a task before it writes them
WRITTEN_IN = 16  # parts, one after the other
LOOKUPS = 1 << 19  # parts looked up in one task, about
SHARES = 8  # of a language's phrases that are ranked by themselves, for each LOOKUPS sequences
SCALE = 1_000_000

COUNTS = "lang string, range long, arcs long, labels binary, ends binary, below binary, words binary"
SEQUENCES = "lang string, words array<long>, n long, word string"


def collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    inside_percent: int = 80,
    top: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases per language.

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words
    at blanks and tabs; A-Z count as a-z. A phrase has 2 to ``max_words`` words
    and occurs ``a >= min_count`` times. Cut in two parts that occur ``l`` and
    ``r`` times, it scores ``2 * a / (l + r)`` in millionths, rounded down; its
    weakest cut counts (ties: the first). A phrase within a longer one that
    occurs at least ``inside_percent`` as often is left out. Ties in rank go to
    the more frequent phrase, then to the first in byte order. ``n`` counts the
    words of the language; a null language is ``und``. Null texts are empty.
    """
    spoken = docs.select(F.coalesce(lang_column, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    sizes = spoken.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    languages = materialise(sizes, "languages")
    ranges = 1 + (languages.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES

    short = frequent_sequences(spoken, ranges, min_count, 2, None)
    if max_words > 2:
        long = frequent_sequences(spoken, ranges, min_count, max_words, frequent_pairs(short))
        sequences = materialise(short.unionByName(long), "frequent-sequences")
    else:
        sequences = short

    phrases = sequences.where("size(words) > 1").select("lang", "words", F.col("n").alias("a"))
    scored = _weakest_cuts(phrases, sequences)
    longer = phrases.where("size(words) > 2").select("lang", F.explode(_inner("words")).alias("words"), "a")
    around = longer.groupBy("lang", "words").agg(F.max("a").alias("around"))
    alone = scored.join(around, ["lang", "words"], "left").where(
        F.coalesce(F.col("around").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside_percent, F.lit(True))
    )
    spelt = (
        alone.select("*", F.posexplode("words").alias("place", "id"))
        .join(sequences.where("word is not null").select("lang", F.col("words")[0].alias("id"), "word"), ["lang", "id"])
        .groupBy("lang", "words", "a", "cut")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " ").alias("phrase"))
    )
    best_first = F.desc("cut.score"), F.desc("a"), "phrase"
    # The best of every share of a language's phrases first, so that no task sorts all of them.
    shares = 1 + sequences.count() // LOOKUPS
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares * SHARES))
    for keys in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first)).cast("long")
        spelt = spelt.withColumn("share", share).withColumn("rank", place).where(F.col("rank") <= top)
    ranked = spelt
    return ranked.join(languages, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def frequent_sequences(
    spoken: DataFrame, ranges: int, min_count: int, max_words: int, pairs: np.ndarray | None
) -> DataFrame:
    """``lang, words, n, word``: sequences of word hashes found ``min_count``
    times or more; ``word`` is the text of a single word. Without ``pairs``,
    sequences of one and two words; with them, longer ones."""
    counted = materialise(spoken.mapInArrow(_count(ranges, max_words, pairs), COUNTS), "sequence-counts")
    united = counted.groupBy("lang", "range").applyInArrow(_unite(min_count, max_words, 1 if pairs is None else 3), SEQUENCES)
    return materialise(united, "sequences")


def frequent_pairs(sequences: DataFrame) -> np.ndarray:
    """A bit for every pair of words, set if the pair (or one that shares its
    bit) is frequent. Its size is fixed, whatever the number of pairs."""
    first, second = F.col("words")[0], F.col("words")[1]
    bit = first.bitwiseXOR(F.shiftrightunsigned(second, 1)).bitwiseAND(F.lit(PAIR_BITS - 1))
    bits = sequences.where("size(words) = 2").select(bit.alias("bit"))
    slots = bits.groupBy(F.shiftright("bit", 5).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")
    )
    table = np.zeros(PAIR_BITS // 32, np.uint32)
    found = slots.toArrow()
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return table


def _may_pair(first: np.ndarray, second: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    bit = (first ^ (second >> np.uint64(1))) & np.uint64(PAIR_BITS - 1)
    return (pairs[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def _windows(texts: pa.Array, max_words: int, pairs: np.ndarray | None) -> tuple[np.ndarray, dict[int, bytes]]:
    """The sequence that begins at each word, up to ``max_words`` or the end of
    its piece; and the texts of the words, if all sequences are wanted."""
    data, offsets = text_bytes(texts)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    starts, ends, per_text = word_spans(data, offsets, BLANKS + MARKS)
    words = np.maximum(word_hashes(data, starts, ends), np.uint64(1))  # 0 fills up sequences
    mark = np.zeros(256, bool)
    mark[list(MARKS)] = True
    piece = np.searchsorted(np.flatnonzero(mark[data]), starts) + np.repeat(np.arange(len(per_text)), per_text)
    linked = piece[1:] == piece[:-1]
    if pairs is not None:
        linked &= _may_pair(words[:-1], words[1:], pairs)
    linked = np.append(linked, np.zeros(max_words, bool))
    paths = np.zeros((len(words), max_words), np.uint64)
    inside = np.ones(len(words), bool)
    for d in range(max_words):
        paths[: len(words) - d, d] = np.where(inside[: len(words) - d], words[d:], 0)
        inside &= linked[d : d + len(words)]
    if pairs is not None:
        return paths[paths[:, 2] != 0], {}
    ids, first = np.unique(words, return_index=True)
    text = data.tobytes()
    spelt = (text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True))
    return paths, dict(zip(ids.tolist(), spelt, strict=True))


def _range(paths: np.ndarray, ranges: int, words: int) -> np.ndarray:
    """The range of each sequence, by the hash of its first words."""
    begin = paths[:, 0].copy()
    for d in range(1, words):
        begin = (begin ^ (paths[:, d] >> np.uint64(d))) * np.uint64(0x9E3779B97F4A7C15)
    return ((begin >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _count(ranges: int, max_words: int, pairs: np.ndarray | None):
    def written(lang: str, held: list, spelt: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        ranged = [(_range(paths, ranges, 1 if pairs is None else 2), paths, counts) for paths, counts in held]
        # Some ranges at a time, as sorting takes several times the memory of what is sorted.
        for begin, end in pairwise(np.linspace(0, ranges, WRITTEN_IN + 1).astype(np.int64).tolist()):
            own = [((of >= begin) & (of < end), paths, counts) for of, paths, counts in ranged]
            paths, counts = summed(*(np.concatenate(x) for x in zip(*((p[at], n[at]) for at, p, n in own), strict=True)))
            yield from by_range(lang, paths, counts, spelt)

    def by_range(lang: str, paths: np.ndarray, counts: np.ndarray, spelt: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        of = _range(paths, ranges, 1 if pairs is None else 2)
        order = np.argsort(of, kind="stable")
        bounds = np.flatnonzero(np.diff(of[order], prepend=-1, append=ranges))
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            own = order[lo:hi]
            automaton = Transducer.of_sorted(paths[own], counts[own])
            words = b"\n".join(map(spelt.__getitem__, automaton.labels[0].tolist())) if spelt else b""
            row = [lang, int(of[own[0]]), *automaton.to_bytes(), words]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [c.split()[0] for c in COUNTS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        spelt: dict[str, dict[int, bytes]] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for (part,) in chunks(texts, text=0):
                    paths, words = _windows(part, max_words, pairs)
                    if len(paths):
                        held.setdefault(lang, []).append(summed(paths, np.ones(len(paths), np.int64)))
                        spelt.setdefault(lang, {}).update(words)
                    if sum(len(p) for own in held.values() for p, _ in own) > HELD:
                        for name in list(held):
                            yield from written(name, held.pop(name), spelt.pop(name))
        for name, own in held.items():
            yield from written(name, own, spelt[name])

    return run


def _unite(min_count: int, depth: int, least_words: int):
    """Unites the automata of a range and returns the frequent sequences of at
    least ``least_words`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, spelt, waiting = None, {}, []  # automata of growing size, as in a binary counter
        for batch in batches:
            for row in batch.to_pylist():
                lang = row["lang"]
                one = Transducer.from_bytes(row["arcs"], row["labels"], row["ends"], row["below"], depth)
                if row["words"]:
                    spelt.update(zip(one.labels[0].tolist(), row["words"].split(b"\n"), strict=True))
                size = 0
                while waiting and waiting[-1][0] <= size:
                    one, size = one.union(waiting.pop()[1]), size + 1
                waiting.append((size, one))
        while len(waiting) > 1:
            waiting.append((0, waiting.pop()[1].union(waiting.pop()[1])))
        paths, weights, _ = waiting[0][1].sequences()
        words = (paths != 0).sum(axis=1)
        kept = (weights >= min_count) & (words >= least_words)
        paths, weights, words = paths[kept], weights[kept], words[kept]
        texts = [spelt[p].decode("utf-8", "replace") if n == 1 else None for p, n in zip(paths[:, 0].tolist(), words, strict=True)]
        flat = pa.array(paths[paths != 0].view(np.int64))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(words)]).astype(np.int32), flat)
        columns = [pa.array([lang] * len(words), pa.string()), lists, pa.array(weights), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "n", "word"])

    return run


def _inner(words: str) -> Column:
    """All shorter phrases within a phrase."""
    size = F.size(words)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice(words, at, n)),
        )
    )


def _weakest_cuts(phrases: DataFrame, sequences: DataFrame) -> DataFrame:
    """Adds ``cut``, a struct of ``score, k, l, r``, to the phrases."""
    size = F.size("words")
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda k: F.array(
                F.struct(k.alias("k"), F.lit(True).alias("left"), F.slice("words", 1, k).alias("part")),
                F.struct(k.alias("k"), F.lit(False).alias("left"), F.slice("words", k + 1, size).alias("part")),
            ),
        )
    )
    asked = phrases.select("lang", "words", "a", F.inline(parts))
    tables = 1 + sequences.count() // LOOKUPS
    table = F.pmod(F.xxhash64("lang", "part"), F.lit(tables))
    sized = asked.withColumn("table", table)
    # A part that very many phrases share is looked up in several tasks.
    shards = sized.groupBy("table").agg(F.ceil(F.count("*") / LOOKUPS).alias("shards"))
    sharded = sized.join(shards, "table").withColumn("shard", F.pmod(F.xxhash64("words"), F.col("shards")))
    known = sequences.select(F.pmod(F.xxhash64("lang", "words"), F.lit(tables)).alias("table"), "lang", "words", "n")
    copies = known.join(shards, "table").select(
        F.col("table").alias("table"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
        F.col("lang").alias("lang"),
        F.col("words").alias("words"),
        F.col("n").alias("n"),
    )
    found = (
        sharded.select("table", "shard", "lang", "words", "a", "k", "left", "part")
        .groupBy("table", "shard")
        .cogroup(copies.groupBy("table", "shard"))
        .applyInArrow(_look_up, "lang string, words array<long>, a long, k int, left boolean, n long")
    )
    both = found.groupBy("lang", "words", "a", "k").agg(
        F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r")
    )
    score = F.expr(f"cast(a as decimal(20,0)) * {2 * SCALE} div (cast(l as decimal(20,0)) + r)")
    return both.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _matrix(lists: pa.ChunkedArray, langs: pa.ChunkedArray, codes: dict) -> np.ndarray:
    """Sequences as rows of a matrix, their language in front."""
    lists = lists.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy()
    out = np.zeros((len(lists), 1 + lengths.max(initial=0)), np.uint64)
    out[:, 0] = [codes.setdefault(lang, len(codes) + 1) for lang in langs.to_pylist()]
    out[:, 1:][np.arange(out.shape[1] - 1) < lengths[:, None]] = lists.flatten().to_numpy().view(np.uint64)
    return out


def _look_up(asked: pa.Table, sequences: pa.Table) -> pa.Table:
    codes: dict = {}
    paths = _matrix(sequences["words"], sequences["lang"], codes)
    parts = _matrix(asked["part"], asked["lang"], codes)
    order = np.lexsort(paths.T[::-1])
    counts = sequences["n"].to_numpy()[order]
    automaton = Transducer.of_sorted(paths[order], counts)
    # Only the sequence itself counts here, not those that go on from it.
    automaton.weights = automaton.ends
    width = max(paths.shape[1], parts.shape[1])
    n = automaton.compose(np.pad(parts, ((0, 0), (0, width - parts.shape[1]))))
    return asked.select(["lang", "words", "a", "k", "left"]).append_column("n", pa.array(n))
