"""Every column of the corpus queries, over whole tables, against plain versions."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedcat.llm import queries
from feedcat.sources.tables import read_table
from tests.helpers import scale_folder
from tests.llm import brute_force

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(scope="module")
def folder():
    return scale_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return read_table(spark, folder, "documents").collect()


@pytest.fixture(scope="module")
def texts(docs):
    return [(d.doc_id, d.text) for d in docs]


@pytest.fixture(scope="module")
def vectors(spark, folder):
    return {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect()}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def by_id(df):
    """Rows by document; there must be one for each."""
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_passages_and_lines(spark, folder, texts):
    for query, plain in (
        (queries.repeated_passages, brute_force.repeated_passages),
        (queries.common_lines_dropped, brute_force.common_lines),
    ):
        want = {i: (n, gone, brute_force.sha(kept)) for i, (n, gone, kept) in plain(texts).items()}
        assert {i: tuple(r)[1:] for i, r in by_id(query(spark, folder)).items()} == want
        assert any(gone for _, gone, _ in want.values())


def test_equal_documents(spark, folder, texts):
    found = by_id(queries.equal_documents(spark, folder))
    want = brute_force.equal_texts(texts)
    assert {i: (r.keep_id, r.group_size, r.text_sha256) for i, r in found.items()} == want
    assert all(r.kept == (r.keep_id == i) for i, r in found.items())


def test_near_duplicates(spark, folder, texts):
    prints = {i: brute_force.fingerprint(t) for i, t in texts}
    groups = brute_force.near_groups(prints)
    found = by_id(queries.near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()
    }


def test_languages(spark, folder, docs):
    found = by_id(queries.document_languages(spark, folder))
    assert all(r.held_out == held_out(i) and 0 <= r.score <= 1 for i, r in found.items())
    labelled = [(d.text, d.lang) for d in docs if not held_out(d.doc_id) and d.text is not None and d.lang is not None]
    plain = brute_force.languages(labelled, [d.text for d in docs])
    agree = [found[d.doc_id].lang_pred == lang for d, lang in zip(docs, plain, strict=True)]
    assert np.mean(agree) >= 0.97
    kept_back = [found[d.doc_id].lang_pred == d.lang for d in docs if held_out(d.doc_id) and d.lang and d.text]
    assert np.mean(kept_back) >= 0.95


def test_quality(spark, folder, docs):
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    labelled = [(d.text, labels[d.doc_id]) for d in docs if labels.get(d.doc_id) is not None and not held_out(d.doc_id)]
    plain = brute_force.quality(labelled, [d.text for d in docs])
    found = by_id(queries.document_quality(spark, folder))
    assert [found[d.doc_id].score for d in docs] == pytest.approx(plain.tolist(), abs=1e-6)
    assert all(r.held_out == held_out(i) and r.predicted == int(r.score >= 0.3) for i, r in found.items())


def test_mixed_sources(spark, folder, docs):
    found = by_id(queries.mixed_sources(spark, folder))
    sizes, taken = Counter(), Counter()
    for d in docs:
        r = found[d.doc_id]
        assert r.size == len(brute_force.WORD.findall(d.text or ""))
        assert r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0)
        sizes[d.source] += r.size
        taken[d.source] += r.taken
    weights = {s: n % 3 + 1 for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets = brute_force.mix_targets(sizes, weights)
    for d in docs:
        r = found[d.doc_id]
        assert r.source_size == sizes[d.source] and math.isclose(r.target, targets[d.source], rel_tol=1e-9)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(found[d.doc_id].size for d in docs if d.source == source)
    assert by_id(queries.mixed_sources(spark, folder)) == found


@needs_tokenizers
def test_token_counts(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    found = by_id(queries.document_tokens(spark, folder))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        i: (len((t or "").encode()), want[i], want[i] > 2048) for i, t in texts
    }


@needs_tokenizers
def test_packed_sequences(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts}
    covered, sequences = Counter(), defaultdict(list)
    rows = queries.packed_sequences(spark, folder).orderBy("doc_id", "start").collect()
    for r in rows:
        assert r.start == covered[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(own) for i, own in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) * 2048 <= 1.05 * sum(covered.values()) + 2048


def test_nearest_vectors(spark, folder, vectors):
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors.items()}
    want = brute_force.top_matches(whole, [i for i in whole if i % 100 == 0], 10)
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == want


def test_similar_vectors(spark, folder, vectors):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    found = defaultdict(list)
    for r in queries.similar_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    hits = 0
    assert sorted(found) == [i for i in ids if i % 50 == 0]
    for query, rows in found.items():
        cosine = matrix @ matrix[np.searchsorted(ids, query)]
        assert [rank for rank, _, _ in rows] == [1, 2, 3, 4, 5]
        assert [s for _, _, s in rows] == pytest.approx([cosine[np.searchsorted(ids, i)] for _, i, _ in rows])
        best = sorted((-c, i) for c, i in zip(cosine, ids, strict=True) if i != query)[:5]
        hits += len({i for _, i in best} & {i for _, i, _ in rows})
    assert hits >= 0.9 * 5 * len(found)


def test_common_phrases(spark, folder, docs):
    want = brute_force.collocations([(d.text, d.lang) for d in docs])
    assert {tuple(r) for r in queries.common_phrases(spark, folder).collect()} == want and want
