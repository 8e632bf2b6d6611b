"""The catalogue job: arguments, stage folders, and restart after a stop."""

import os
import tempfile

import pytest

from feedcat.plans import job
from tests.feeds import FEED_SCHEMA, VOCAB_SCHEMA, golden_lines, vocab_rows


@pytest.fixture()
def inputs(spark):
    base = tempfile.mkdtemp(prefix="feedcat-job-")
    feed_path = os.path.join(base, "feed_lines.parquet")
    spark.createDataFrame(golden_lines(), FEED_SCHEMA).write.parquet(feed_path)
    vocab = spark.createDataFrame(vocab_rows(), VOCAB_SCHEMA)
    return base, feed_path, vocab


def test_refuses_other_argument_counts(spark):
    with pytest.raises(ValueError):
        job.run(spark, "only-one")
    with pytest.raises(ValueError):
        job.run(spark, "a", "b", "c")


def test_writes_four_stage_folders(spark, inputs):
    base, feed_path, vocab = inputs
    folders = job.run(spark, feed_path, os.path.join(base, "out"), vocab=vocab)
    widths = {s: len(job.read_stage(spark, folders[s]).columns) for s in job.STAGE_FOLDERS}
    assert widths == {"preprocessed": 25, "normalised": 26, "extracted": 27, "integrated": 18}
    for s in job.STAGE_FOLDERS:
        assert job.read_stage(spark, folders[s]).count() == 3
    cities = {r.city for r in job.integrated_rows(spark, folders).collect()}
    assert "Zürich" in cities


def _files(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith("."))


def test_restart_keeps_complete_stages_and_rebuilds_the_rest(spark, inputs):
    base, feed_path, vocab = inputs
    root = os.path.join(base, "out")
    feed = job.read_feed(spark, feed_path)
    job.build_catalogue(spark, feed, vocab, root, until="normalised")
    before = _files(os.path.join(root, "preprocessed"))
    # Stage a crash in the third stage: its marker says "writing" and a
    # stray file from the stopped attempt sits in its folder.
    job._set_marker(spark, root, "extracted", "writing", job.input_fingerprint(feed, vocab, job.CAR_FEED))
    spark.createDataFrame([("stray",)], "value string").write.mode("append").text(os.path.join(root, "extracted"))
    folders = job.run(spark, feed_path, root, vocab=vocab)
    assert _files(os.path.join(root, "preprocessed")) == before
    assert job.read_stage(spark, folders["extracted"]).count() == 3
    assert job.integrated_rows(spark, folders).count() == 3


def test_a_different_input_rebuilds_every_stage(spark, inputs):
    base, feed_path, vocab = inputs
    root = os.path.join(base, "out")
    job.run(spark, feed_path, root, vocab=vocab)
    other = os.path.join(base, "other.parquet")
    spark.createDataFrame(golden_lines()[:4], FEED_SCHEMA).write.parquet(other)
    folders = job.run(spark, other, root, vocab=vocab)
    assert job.read_stage(spark, folders["preprocessed"]).count() == 1
    assert job.integrated_rows(spark, folders).count() == 1


def test_json_lines_input(spark, inputs):
    base, _, vocab = inputs
    src = os.path.join(base, "json")
    os.makedirs(src)
    # Made-up supplier lines; the second spells the key ID and has a number.
    with open(os.path.join(src, "part-1.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id":"1","MakeText":"BMW","TypeName":"x","TypeNameFull":"x","ModelText":"X3",'
                 '"ModelTypeText":"x","Attribute Names":"BodyColorText","Attribute Values":"grün","entity_id":"e"}\n')
        fh.write('{"ID":"1","MakeText":"BMW","TypeName":"x","TypeNameFull":"x","ModelText":"X3",'
                 '"ModelTypeText":"x","Attribute Names":"Km","Attribute Values":31900,"entity_id":"f"}\n')
    folders = job.run(spark, src, os.path.join(base, "out-json"), vocab=vocab)
    row = job.integrated_rows(spark, folders).first()
    assert (row.color, row.make, row.mileage, row.model) == ("green", "Bmw", 31900.0, "X3")


def test_a_changed_feed_or_vocabulary_rebuilds_every_stage(spark, inputs):
    base, feed_path, vocab = inputs
    root = os.path.join(base, "out")
    job.run(spark, feed_path, root, vocab=vocab)
    first = job.input_fingerprint(job.read_feed(spark, feed_path), vocab, job.CAR_FEED)
    other = vocab.limit(1)
    assert job.input_fingerprint(job.read_feed(spark, feed_path), other, job.CAR_FEED) != first
    changed = spark.createDataFrame(golden_lines()[:1], FEED_SCHEMA)
    changed.write.mode("overwrite").parquet(feed_path)
    assert job.integrated_rows(spark, job.run(spark, feed_path, root, vocab=vocab)).count() == 1


def test_restart_reads_the_saved_pivot(spark, inputs, monkeypatch):
    base, feed_path, vocab = inputs
    root, feed = os.path.join(base, "out"), job.read_feed(spark, feed_path)
    job.build_catalogue(spark, feed, vocab, root, until="normalised")
    monkeypatch.setattr(job.stages, "preprocess", lambda *a: pytest.fail("stage 1 ran again"))
    assert job.integrated_rows(spark, job.build_catalogue(spark, feed, vocab, root)).count() == 3
