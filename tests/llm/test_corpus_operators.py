"""Corpus operators against plain versions, over small tables with odd rows."""

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedcat.llm import collocations, exact_dedup, line_dedup, packing, quality, simhash_dedup, source_mix
from feedcat.llm import nearest_neighbours as nearest
from feedcat.llm import substring_dedup, top_k_search, vector_cells
from feedcat.llm.language_id import UNKNOWN, fit_languages, language
from feedcat.llm.nearest_neighbours import nearest_neighbours
from feedcat.llm.spelling_variants import near_words, spelling_variants
from feedcat.llm.token_counts import token_count
from feedcat.llm.transducers import Transducer, summed
from tests.llm import brute_force

SCHEMA = "doc_id long, text string, source string, row string, doc string, score double"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up_texts(seed=1):
    """Invented texts: random words, shared passages and lines, near copies,
    exact copies, empty and null texts, odd white space, one long text."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(300)] + ["Éa", "日本", "A", "a", "<|endoftext|>"]
    passage, line = " ".join(rng.choices(words, k=30)), "Read MORE here"
    texts = [None, "", " ", "\n", "one", "one two", " lead\ttab\x0bend ", "x " * 40, "Z   y", "\n\n" + line]
    for n in range(60):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 90)))
        texts.append(text + (f"\n{passage}" if n % 4 == 0 else "") + (f"\n  {line.upper()}\t\nend" if n % 3 == 0 else ""))
    texts += [texts[20], texts[20].replace(" ", "  "), texts[21], " ".join(rng.choices(words, k=30_000))]
    texts += [texts[-1] + " more", texts[22] + " more"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    rows = [(i, t, f"s{i % 5}" if i % 7 else None, "r", "d", 0.5) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_repeated_passages(docs, texts, nothing):
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == brute_force.repeated_passages(texts)
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_repeated_passages_with_repeated_and_missing_ids(spark):
    words = " ".join(f"w{n}" for n in range(20))
    df = spark.createDataFrame([(1, words), (1, words + " x"), (None, words), (2, words)], "doc_id long, text string")
    rows = substring_dedup.remove_repeated_passages(df).collect()
    assert Counter((r.doc_id, r.n_removed) for r in rows) == Counter([(1, 0), (1, 0), (None, 20), (2, 20)])


def test_common_lines(docs, texts, nothing):
    rows = line_dedup.drop_common_lines(docs, min_documents=10).select("doc.doc_id", "n_lines", "n_dropped", "kept")
    found = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert found == brute_force.common_lines(texts) and any(n for _, n, _ in found.values())
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_equal_texts(docs, texts, nothing, monkeypatch):
    want = brute_force.equal_texts(texts)
    for held in (exact_dedup.HELD_BYTES, 2000):  # the second writes out subtrees all the time
        monkeypatch.setattr(exact_dedup, "HELD_BYTES", held)
        rows = exact_dedup.equal_text_groups(docs).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    assert exact_dedup.equal_text_groups(nothing).count() == 0


def test_trie_splits_edges():
    trie, texts = exact_dedup.Node(), [b"", b"a", b"abc", b"abd", b"abcde", b"b", b"abc"]
    for n, text in enumerate(texts):
        trie.put(text, n, n)
    assert {t: (node.smallest, node.entries) for t, node in trie.texts()} == {
        t: (texts.index(t), [n for n, x in enumerate(texts) if x == t]) for t in texts
    }


def test_near_duplicates(docs, texts, nothing):
    rows = simhash_dedup.near_duplicate_groups(docs).collect()
    prints = {i: brute_force.fingerprint(t) for i, t in texts}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == brute_force.near_groups(prints)
    assert simhash_dedup.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprints_link_up_to_the_distance(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in (1, 2, 3)]
    df = spark.createDataFrame([(p - (p >> 63 << 64),) for p in set(prints)], "fingerprint long")
    links = [(r.src % 2**64, r.dst % 2**64) for r in simhash_dedup.fingerprint_links(df, max_bits).collect()]
    assert all((a ^ b).bit_count() <= max_bits for a, b in links)
    want = brute_force.near_groups({p: p for p in prints}, max_bits)
    label = {p: p for p in prints}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == want


def test_source_mix_reaches_its_targets(docs, texts, nothing):
    plan = source_mix.mixing_plan(docs, source_mix.cyclic_weights(docs)).collect()
    size = {i: len(brute_force.WORD.findall(t or "")) for i, t in texts}
    assert {r.doc_id: r.size for r in plan} == size
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.positions)
        targets[r.source] = r.target
    weights = {s: n % 3 + 1 for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    assert targets == pytest.approx(brute_force.mix_targets(sizes, weights))
    largest = {s: max(r.size for r in plan if r.source == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in sizes)
    assert source_mix.mixed_documents(nothing, source_mix.cyclic_weights(nothing)).columns == nothing.columns


def test_source_mix_of_repeated_rows(spark):
    rows = [(1, "a b c", "a")] * 30 + [(n, "a b", ["b", None][n % 2]) for n in range(100)] + [(1, "a b c", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    schedule = source_mix.cyclic_weights(docs, (1, 2, 4))
    planned = Counter()
    for r in source_mix.mixing_plan(docs, schedule).collect():
        planned[r.source] += len(r.positions)
    assert Counter(r.source for r in source_mix.mixed_documents(docs, schedule).collect()) == planned
    assert 0 < planned["a"] < 30


def test_source_mix_follows_a_changing_schedule(spark):
    docs = spark.createDataFrame([(n, "a b c d", "ab"[n % 2]) for n in range(400)], "doc_id long, text string, source string")
    schedule = spark.createDataFrame([("a", 0, 3.0), ("a", 1, 1.0), ("b", 0, 1.0), ("b", 1, 3.0)], "source string, phase int, weight double")
    order = [r.source for r in source_mix.mixed_documents(docs.coalesce(1), schedule).collect()]
    assert len(order) == 400
    assert abs(order[:200].count("a") - 150) <= 2 and abs(order[200:].count("b") - 150) <= 2


def test_top_k(spark):
    rng = np.random.default_rng(2)
    vectors = {n: (rng.normal(size=8) * 50 * (1 + n % 9)).astype(int).tolist() for n in range(400)}
    vectors |= {400: vectors[0], 401: vectors[0], 402: [0] * 8}
    rows = [*vectors.items(), (None, [1] * 8), (403, None), (404, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [n for n in vectors if n % 20 == 0]
    found = top_k_search.top_k(df, F.col("vec_id").isin(queries), k=5)
    assert {tuple(r) for r in found.collect()} == brute_force.top_matches(vectors, queries, 5)


def test_top_k_prunes_vectors_of_equal_length():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    vectors = np.floor(1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    queries = vectors[:50]
    scores = queries @ vectors.T
    limits = np.sort(scores, axis=1)[:, -10]
    may = top_k_search.to_verify(queries, vectors, limits)
    assert may[scores >= limits[:, None]].all() and may.mean() < 0.25


def test_top_k_of_vectors_along_the_axes(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "VECTORS_PER_CELL", 40)  # several cells
    vectors = {n: [0] * 3 for n in range(600)}
    for n, vector in vectors.items():
        vector[n % 3] = (1000 + n // 6 % 50) * (-1 if n % 7 == 0 else 1)  # with copies
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    queries = [n for n in vectors if n % 20 == 0]
    want = brute_force.top_matches(vectors, queries, 5)
    for rows in (df, df.unionByName(df).unionByName(df)):  # repeated rows change nothing
        found = top_k_search.top_k(rows, F.col("vec_id").isin(queries), k=5).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert top_k_search.top_k(df.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_top_k_of_large_components(spark):
    vectors = {0: [2**40, 1], 1: [2**20 + 1, 2**40 + 1], 2: [3, 2**41], 3: [2**62, 2**62], 4: [-(2**62), 5]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>".replace("double", "long"))
    found = {(r.query_id, r.vec_id): r.score for r in top_k_search.top_k(df, F.lit(True), k=4).collect()}
    for (q, v), score in found.items():
        exact = sum(a * b for a, b in zip(vectors[q], vectors[v], strict=True))
        assert score == max(1 - 2**63, min(2**63 - 1, exact))
    assert len(found) == 20


def test_whole_numbers(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([1e60],)]
    df = spark.createDataFrame(rows, "v array<double>").select(top_k_search.whole_numbers(F.col("v")).alias("v"))
    assert [r.v for r in df.collect()] == [[512, -1], None, None, None, None, [1e60 * 1024]]


def test_nearest_neighbours(spark, monkeypatch):
    """Recall against all cosines, with copies, scaled copies and unusable vectors."""
    monkeypatch.setattr(vector_cells, "VECTORS_PER_CELL", 500)
    rng = np.random.default_rng(4)
    vectors = {n: v.tolist() for n, v in enumerate(rng.normal(size=(1500, 32)))}
    vectors |= {1500 + n: vectors[7] for n in range(40)} | {1600: [x * 1e200 for x in vectors[3]]}
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (None, [1.0] * 32), (2004, [])]
    df = spark.createDataFrame([*vectors.items(), *odd, (0, vectors[0])], "vec_id long, vector array<double>")
    found = nearest_neighbours(df, F.col("vec_id") % 25 == 0, k=5).collect()
    assert Counter(r.query_id for r in found) == {n: 5 for n in vectors if n % 25 == 0}
    ids = np.array(list(vectors))
    units = np.array([np.array(v) / max(map(abs, v)) for v in vectors.values()])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = 0
    for q in {r.query_id for r in found}:
        cosine = dict(zip(ids.tolist(), (units @ units[ids == q][0]).round(12), strict=True))
        want = sorted((i for i in cosine if i != q), key=lambda i: (-cosine[i], i))[:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert all(r.score == pytest.approx(cosine[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(want))
    assert hits >= 0.95 * len(found)
    assert nearest_neighbours(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_estimates_stay_within_their_bounds(spark):
    rng = np.random.default_rng(5)
    units = nearest.unit(rng.normal(size=(400, 48)))
    df = spark.createDataFrame([(u.tolist(),) for u in units], "v array<double>")
    codes = [r[0] for r in df.select(nearest.one_bit_codes(F.col("v"))).collect()]
    bits = np.frombuffer(b"".join(bytes(c.bits) for c in codes), np.uint8).reshape(400, -1)
    correction = np.array([c.correction for c in codes])
    off = nearest.estimates(units @ nearest.rotation(48), bits, correction) - units @ units.T
    spread = np.sqrt((1 - correction**2) / 47) / correction
    assert bits.shape[1] == 6 and (np.abs(off) <= nearest.ERROR_BOUND * spread).mean() > 0.97


def test_spelling_variants(spark):
    words = ["reading"] * 30 + ["raeding", "readings"] * 2 + ["readng", "reeding", "reeding"] + ["bricklayer"] * 2000
    words += ["bricklaier"] * 150 + ["briclaier"] * 3 + ["éclatante"] * 20 + ["éclatant", "eclatante"] * 2 + ["short"] * 9
    rows = [(n, " ".join(words[n::7]).title() + " 7", "w") for n in range(7)] + [(8, None, "w"), (9, "", "w")]
    df = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(df).collect()}
    assert found == brute_force.spelling_variants([r[1] for r in rows])
    assert found["briclaier"][:2] == ("bricklaier", "bricklayer") and found["reeding"][0] == "reading"
    assert spelling_variants(df.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("held", [collocations.HELD, 50])  # the second writes out counts all the time
def test_collocations(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5000)
    monkeypatch.setattr(collocations, "LOOKUPS", 10)
    rng = random.Random(9)
    words = "Éa b cc new york city of the . , the\tof \n x".split(" ")
    rows = [(n, " ".join(rng.choices(words, k=60)) + " New York! city of stars", ["x", "y", None][n % 3], "p") for n in range(240)]
    rows += [(300, None, "x", "p"), (301, "", "z", "p"), (302, "a " * 20_000, "y", "p"), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(3)
    found = collocations.collocations(df, top=60).collect()
    want = brute_force.collocations([(r[1], r[2]) for r in rows], top=60)
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 60
    assert collocations.collocations(df.where("doc_id < 0")).count() == 0


def test_counting_word_sequences_takes_little_memory():
    # Made-up texts of 500,000 different pairs of words.
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 5000, 1000))) for _ in range(500)]
    batches = [pa.RecordBatch.from_pydict({"lang": ["x"] * 50, "text": texts[n : n + 50]}) for n in range(0, 500, 50)]
    tracemalloc.start()
    try:
        written = sum(1 for _ in collocations._count(40, 2, None)(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert written == 40 and peak < 30 << 20


def test_transducers_add_up_and_look_up():
    rng = np.random.default_rng(10)

    def sequences(n, depth):
        paths = rng.integers(1, 5, (n, depth)).astype(np.uint64)
        paths[np.arange(depth) >= rng.integers(1, depth + 1, n)[:, None]] = 0
        return paths, rng.integers(1, 9, n)

    for depth in (1, 2, 4) * 10:
        parts, want = [sequences(n, depth) for n in (80, 5)], Counter()
        for path, count in ((p, c) for paths, counts in parts for p, c in zip(paths.tolist(), counts.tolist(), strict=True)):
            for k in range(1, depth + 1):
                if path[k - 1]:
                    want[tuple(path[:k])] += count
        one, other = (Transducer.of_sorted(*summed(*p)) for p in parts)
        both = Transducer.from_bytes(*one.to_bytes(), depth).union(other)
        found = {tuple(x for x in p if x): n for p, n in zip(*(x.tolist() for x in both.sequences()[:2]), strict=True)}
        assert found == want
        asked, _ = sequences(50, depth)
        assert both.compose(asked).tolist() == [want[tuple(x for x in p if x)] for p in asked.tolist()]


def test_near_words_of_random_letters(spark):
    rng = random.Random(8)
    words = list({"".join(rng.choices("abc", k=rng.randrange(1, 9))) for _ in range(900)}) + ["a" * 5000, "a" * 5001]
    df = spark.createDataFrame([(w, n + 1) for n, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near) for r in near_words(df).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force.near_pairs(words)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts(docs, texts, name):
    path = os.path.join(TOKENIZERS, name)
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    assert dict(docs.select("doc_id", token_count(F.col("text"), path)).collect()) == want


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_packing_is_a_round_trip(docs, texts, nothing):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, sequence_tokens=512, open_windows=4, keep_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(r.ids)
        pieces[r.doc_id][r.start], sequences[r.sequence_id][r.offset] = ids, ids
    for i, text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, ids in sorted(pieces[i].items()) for x in ids] == want
    sizes = []
    for parts in sequences.values():
        size = 0
        for offset, ids in sorted(parts.items()):
            assert offset == size
            size += len(ids)
        sizes.append(size)
    assert max(sizes) == 512 and sum(s < 512 for s in sizes) <= 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_languages(spark):
    words = {"x": "the and of with from this", "y": "der und von mit aus diese", "z": "είναι και από με αυτό"}
    rng = random.Random(6)
    rows = [(n, " ".join(rng.choices(words[k].split(), k=12)), k) for n, k in enumerate("xyz" * 60)]
    model = fit_languages(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    odd = [(1000, None, None), (1001, "12 !? 3", None), (1002, "日本", None)]
    test = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r.found for r in test.select("doc_id", language(F.col("text"), model).alias("found")).collect()}
    assert all(found[n].lang == k for n, _, k in rows[120:])
    assert found[1000].lang == found[1001].lang == UNKNOWN and found[1002].lang != UNKNOWN
    strict = test.select("doc_id", language(F.col("text"), model, max_distance=0.5)["lang"].alias("lang"))
    assert dict(strict.collect())[1002] == UNKNOWN
    # Without its labels, a language is rejected; the others stay.
    model = fit_languages(spark.createDataFrame([r for r in rows[:120] if r[2] != "y"], "doc_id long, text string, lang string"))
    longer = [(n, " ".join(rng.choices(words[k].split(), k=60)), k) for n, k in enumerate("xyz" * 20)]
    known = spark.createDataFrame(longer, "doc_id long, text string, lang string").select(
        "lang", language(F.col("text"), model, known_only=True)["lang"].alias("found")
    )
    assert {tuple(r) for r in known.distinct().collect()} == {("x", "x"), ("y", UNKNOWN), ("z", "z")}
    unlearned = fit_languages(test.where("doc_id >= 1000"))
    assert test.select(language(F.col("text"), unlearned)["lang"]).distinct().collect() == [(UNKNOWN,)]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(7)
    words = ["plain", "words", "make", "a", "readable", "sentence", "with", "sense"]

    def text(good):
        own = rng.choices(words, k=rng.randrange(20, 200))
        return " ".join(own) + "." if good else " ".join(w.upper() + "!!$" for w in own)

    rows = [(n, text(n % 3), int(n % 3 > 0)) for n in range(300)] + [(300, None, None), (301, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    described = df.withColumn("statistics", quality.text_statistics(F.col("text")))
    model = quality.fit_quality(described.where("doc_id < 200"))
    scored = described.select("doc_id", "label", quality.quality_score(F.col("statistics"), model).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored if 200 <= r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scored)
    assert described.where("doc_id < 0").select(quality.quality_score(F.col("statistics"), model)).count() == 0
