"""Immutable catalogue versions: every merge writes a new dataset.

Layout under a root folder::

    root/_versions/     commit log, one JSON file per committed version
    root/v000001-<id>/  Parquet data of version 1 (one folder per attempt)

A version counts only once its log entry is committed, which happens after
its data folder committed. A failed attempt leaves a data folder without a
log entry; readers never see it and the next attempt writes a new folder, so
nothing is ever overwritten or deleted. One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version INT, path STRING, committed_at TIMESTAMP, kind STRING, key STRING, note STRING"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed versions of a root: version, data path and commit time."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(_log_path(root))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def latest_version(spark: SparkSession, root: str) -> int | None:
    row = version_log(spark, root).agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def _commit(spark: SparkSession, root: str, version: int, path: str) -> None:
    entry = spark.createDataFrame(
        [(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "full", None, None)], LOG_SCHEMA
    )
    entry.coalesce(1).write.mode("append").json(_log_path(root))


def commit_deltas(entries: DataFrame, root: str, path: str, key: str) -> None:
    """Commits a run of *delta* versions at once.

    ``entries`` has one row per version (``version``, ``note``), numbered on
    from the newest committed one. ``path`` holds the changed rows of all of
    them, each with its version in the column ``_version``. A delta version is
    the one before it with these rows replacing (or adding) the rows of their
    keys; one without rows changes nothing. The log entries are written as one
    file, so either all versions are committed or none.
    """
    log = entries.select(
        "version",
        F.lit(path).alias("path"),
        F.current_timestamp().alias("committed_at"),
        F.lit("delta").alias("kind"),
        F.lit(key).alias("key"),
        "note",
    )
    log.coalesce(1).write.mode("append").json(_log_path(root))


def adopt_version(spark: SparkSession, root: str, path: str) -> int:
    """Registers an existing, never-modified Parquet dataset as the next
    version without copying it (for example the current catalogue as
    version 1 of a new history)."""
    last = latest_version(spark, root)
    version = 1 if last is None else last + 1
    _commit(spark, root, version, path)
    return version


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Writes ``df`` as the next version (or ``version``) and commits it.

    Refuses to write a version that is already committed.
    """
    spark = df.sparkSession
    last = latest_version(spark, root)
    if version is None:
        version = 1 if last is None else last + 1
    elif last is not None and version <= last:
        raise ValueError(f"version {version} is already committed under {root}")
    path = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _commit(spark, root, version, path)
    return version


def version_path(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, str]:
    """Version number and data path of a committed version (newest by default)."""
    log = version_log(spark, root)
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed version under {root}")
    row = log.filter(F.col("version") == version).select("path").first()
    if row is None:
        raise FileNotFoundError(f"version {version} is not committed under {root}")
    return version, row["path"]


def _newest_full(log: DataFrame) -> tuple[int, str]:
    full = log.filter(F.coalesce("kind", F.lit("full")) == "full")
    row = full.orderBy(F.desc("version")).select("version", "path").first()
    return row["version"], row["path"]


def _deltas_after(log: DataFrame, full: int) -> tuple[list[str], str | None]:
    """Folders with changes after a full version (one per run of commits), and the key column."""
    rows = log.filter((F.col("version") > full) & (F.col("kind") == "delta")).select("path", "key").distinct().collect()
    return [r["path"] for r in rows], rows[0]["key"] if rows else None


def compact(spark: SparkSession, root: str, share: float = 1.0, folders: int = 32) -> int:
    """Writes the newest version out in full once resolving it costs much:
    when the deltas since the last full version hold over ``share`` times its
    rows, or lie in over ``folders`` folders. Returns the newest version."""
    log = version_log(spark, root)
    full, path = _newest_full(log)
    deltas, _ = _deltas_after(log, full)
    if deltas and (
        len(deltas) > folders or spark.read.parquet(*deltas).count() > share * spark.read.parquet(path).count()
    ):
        return write_version(read_version(spark, root), root)
    return latest_version(spark, root)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Reads a committed version; the newest one by default.

    A delta version is resolved against the newest full version before it:
    per key, the row of the latest version that holds the key.
    """
    version, _ = version_path(spark, root, version)
    log = version_log(spark, root).filter(F.col("version") <= version)
    full, path = _newest_full(log)
    base = spark.read.parquet(path)
    deltas, key = _deltas_after(log, full)
    if not deltas:
        return base
    changes = spark.read.parquet(*deltas).filter(F.col("_version") <= version)
    layers = base.withColumn("_version", F.lit(full)).unionByName(changes.select(*base.columns, "_version"))
    newest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in base.columns if c != key]), F.col("_version")).alias("_row")
    return layers.groupBy(key).agg(newest).select(
        *[F.col(key) if c == key else F.col(f"_row.`{c}`").alias(c) for c in base.columns]
    )
