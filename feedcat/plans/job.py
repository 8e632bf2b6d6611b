"""The catalogue job: supplier feed in, four stage folders out.

``build_catalogue`` runs the four stages and saves each as a CSV folder
(``preprocessed``, ``normalised``, ``extracted``, ``integrated``) under one
output root.

* Each stage is computed once. Stage 1 (the only shuffle) is saved as a
  Parquet table under the session's shared checkpoint folder and read back,
  which also cuts its lineage: a lost executor later costs a re-read, not a
  re-aggregation of the feed. Stages 2 and 3 are persisted while the next
  stage and their CSV write use them.
* A stage folder is complete only when its marker says so. Before a folder
  is (re)written its marker is set to ``writing``; after the write commits it
  is set to ``complete`` with a fingerprint of the input. A restarted run with
  the same input keeps complete folders and rewrites the others; Spark's
  overwrite mode replaces whatever a failed attempt left, so files of two
  attempts never mix.
"""

from __future__ import annotations

import hashlib
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedcat.plans import stages
from feedcat.session import scratch_path
from feedcat.sources.csv import header_of, read_csv, write_csv
from feedcat.sources.feed import read_feed
from feedcat.spec import CAR_FEED, CATALOGUE_SCHEMA, FeedSpec

STAGE_FOLDERS = ("preprocessed", "normalised", "extracted", "integrated")
MARKER_SCHEMA = "stage STRING, status STRING, fingerprint STRING, saved_as STRING"


def _marker_path(root: str, stage: str) -> str:
    return f"{root.rstrip('/')}/_stages/{stage}"


def _set_marker(
    spark: SparkSession, root: str, stage: str, status: str, fingerprint: str, saved_as: str | None = None
) -> None:
    row = spark.createDataFrame([(stage, status, fingerprint, saved_as)], MARKER_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(_marker_path(root, stage))


def completed_stages(spark: SparkSession, root: str, fingerprint: str) -> set[str]:
    """Stage folders under ``root`` completed by a run on the same input."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{root.rstrip('/')}/_stages/*")
    except AnalysisException:
        return set()
    done = markers.filter((F.col("status") == "complete") & (F.col("fingerprint") == fingerprint))
    return {r["stage"] for r in done.select("stage").collect()}


def _digest(df: DataFrame) -> str:
    """Number of rows and a sum over their hashes: the same in any order."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def input_fingerprint(feed: DataFrame, vocab: DataFrame, spec: FeedSpec) -> str:
    """Identifies a run's input: path, size and time of the feed's files (its
    rows if it was not read from files), the vocabulary's rows, and the spec."""
    files = feed.inputFiles()
    if files:
        found = feed.sparkSession.read.format("binaryFile").load(files)
        feed = found.select("path", "length", "modificationTime")
    return hashlib.sha256(json.dumps([_digest(feed), _digest(vocab), repr(spec)]).encode()).hexdigest()


def _saved_pivot(spark: SparkSession, root: str, fingerprint: str) -> DataFrame | None:
    """Stage 1 as an earlier run on the same input saved it, if it still exists."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(_marker_path(root, "pivot"))
        row = markers.where((F.col("status") == "complete") & (F.col("fingerprint") == fingerprint)).first()
        return spark.read.parquet(row["saved_as"]) if row else None
    except AnalysisException:
        return None


def build_catalogue(
    spark: SparkSession,
    feed: DataFrame,
    vocab: DataFrame,
    output_root: str,
    spec: FeedSpec = CAR_FEED,
    single_file: bool = False,
    until: str = "integrated",
) -> dict[str, str]:
    """Runs the stages up to ``until`` and saves each as a CSV folder.

    Returns the folder of every stage. Stages already completed under
    ``output_root`` by a run on the same input are kept, not rebuilt.
    """
    if until not in STAGE_FOLDERS:
        raise ValueError(f"unknown stage {until!r}; expected one of {STAGE_FOLDERS}")
    wanted = STAGE_FOLDERS[: STAGE_FOLDERS.index(until) + 1]
    root = output_root.rstrip("/")
    folders = {s: f"{root}/{s}" for s in STAGE_FOLDERS}
    fingerprint = input_fingerprint(feed, vocab, spec)
    done = completed_stages(spark, root, fingerprint)
    todo = [s for s in wanted if s not in done]
    if not todo:
        return {s: folders[s] for s in wanted}

    # Stage 1 is saved once as Parquet in shared scratch space and read back;
    # a restarted run finds it there.
    pre = _saved_pivot(spark, root, fingerprint)
    if pre is None:
        stage1_path = scratch_path(spark, "preprocessed")
        stages.preprocess(feed, spec).write.parquet(stage1_path)
        _set_marker(spark, root, "pivot", "complete", fingerprint, stage1_path)
        pre = spark.read.parquet(stage1_path)
    last = STAGE_FOLDERS.index(todo[-1])
    persisted: list[DataFrame] = []

    def keep(stage: str, df: DataFrame) -> DataFrame:
        # A stage that is written and also feeds a later stage is persisted,
        # so its write and its successor share one computation.
        if stage in todo and STAGE_FOLDERS.index(stage) < last:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(df)
        return df

    norm = keep("normalised", stages.normalise(pre, vocab, spec))
    ext = keep("extracted", stages.extract(norm, spec))
    frames = {"preprocessed": pre, "normalised": norm, "extracted": ext, "integrated": stages.integrate(ext, spec)}
    try:
        for stage in todo:
            _set_marker(spark, root, stage, "writing", fingerprint)
            write_csv(frames[stage], folders[stage], single_file=single_file)
            _set_marker(spark, root, stage, "complete", fingerprint)
    finally:
        for df in persisted:
            df.unpersist()
    return {s: folders[s] for s in wanted}


def read_stage(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Reads a stage folder back; every column as text unless a schema is given."""
    if schema is None:
        schema = ", ".join(f"`{c}` STRING" for c in header_of(spark, folder))
    return read_csv(spark, folder, schema)


def run(spark: SparkSession, *args: str, vocab: DataFrame | None = None) -> dict[str, str]:
    """The job's entry point: exactly an input location and an output root.

    The input is a feed table (Parquet) or a folder of JSON Lines files.
    The vocabulary defaults to the built-in car vocabulary.
    """
    if len(args) != 2:
        raise ValueError(f"expected 2 arguments (input location, output root), got {len(args)}")
    input_path, output_root = args
    if vocab is None:
        from feedcat.vocabularies import car_vocabulary

        vocab = car_vocabulary(spark)
    return build_catalogue(spark, read_feed(spark, input_path), vocab, output_root)


def integrated_rows(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    return read_stage(spark, folders["integrated"], CATALOGUE_SCHEMA)
