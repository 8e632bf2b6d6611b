"""Every stage of the corpus pipeline on odd rows made up for these tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

# The columns of documents, and extra ones with names that the stages use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ", key string, doc string, row string, kept string, line string, position double, fingerprint long"
WORDS = {"x": "the and of with from this".split(), "y": "der und von mit aus diese".split()}


def odd_rows():
    rng = random.Random(4)
    texts = [(n, " ".join(rng.choices(WORDS["xy"[n % 2]], k=40 + n)) + "\nSame line", "xy"[n % 2]) for n in range(30)]
    texts += [texts[3], (40, *texts[4][1:]), (None, *texts[5][1:]), (6, texts[7][1] + " der von", "y")]
    texts += [(50, None, "x"), (51, "", None), (None, None, None), (52, "12 34 !", "x")]
    texts += [(53, " ".join(rng.choices(WORDS["x"], k=50_000)), "x")]
    extra = ("k", "d", "r", "t", "l", 0.5, 7)
    return [(i, t, lang, None if n % 5 == 0 else f"s{n % 3}", len(t or ""), *extra) for n, (i, t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS + EXTRA).repartition(3)


def test_languages_reject_only_texts_without_one(spark, docs):
    left = pipeline.identify_languages(spark, docs, "")
    gone = [r for r in odd_rows() if not any(c.isalpha() for c in r[1] or "")]
    assert left.columns == docs.columns
    assert left.count() == len(odd_rows()) - len(gone) and len(gone) == 4


def test_shared_lines_go_and_documents_stay(spark, docs):
    left = pipeline.drop_shared_lines(spark, docs, "").collect()
    want = Counter((r[0], (r[1] or "").replace("\nSame line", "")) for r in odd_rows() if "Same line der" not in (r[1] or ""))
    found = Counter((r.doc_id, r.text) for r in left if "Same line der" not in r.text)
    assert found == want and len(left) == len(odd_rows())
    assert all(r.n_chars == len(r.text) and r.kept == "t" for r in left)


def test_one_document_of_each_group_stays(spark, docs):
    left = pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    assert len(texts) == len(set(texts))
    ids = Counter(r.doc_id for r in left.collect())
    # The repeated row once; copies of 4 and 5 go; of the blank texts, the smallest id stays.
    assert ids[3] == ids[4] == ids[5] == ids[50] == 1
    assert ids[40] == ids[None] == ids[51] == 0


def test_mix_keeps_the_columns_and_rerun_agrees(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    again = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.count() > 0 and [r.doc_id for r in mixed.collect()] == [r.doc_id for r in again.collect()]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_packing_holds_every_document(spark, docs):
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    starts = Counter(r.doc_id for r in pieces if r.start == 0)
    assert starts == Counter(r[0] for r in odd_rows())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_packed_sequences_hold_the_texts(spark, docs):
    pieces = pipeline.pack_sequences(spark, docs.where("doc_id in (0, 1, 53)"), "").collect()
    library = Tokenizer.from_file(pipeline.tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text in [r[:2] for r in odd_rows() if r[0] in (0, 1, 53)]:
        own = sorted((r.start, bytes(r.ids)) for r in pieces if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES if stage is not pipeline.pack_sequences])
def test_stages_take_an_empty_table(spark, docs, stage):
    nothing = docs.where("doc_id < 0")
    left = stage(spark, nothing, "")
    assert left.count() == 0 and left.columns == docs.columns
