"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "feedcat", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles hot product keys in the few joins that
    are not preceded by a partial aggregation.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state on disk: it may outgrow the executors' memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; only a local-mode session without one gets a fresh
    temporary folder, since on a cluster a machine-local folder is useless.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedcat-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedcat/{name}-{uuid.uuid4().hex}"


def materialise(df, name: str):
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it
    back: computed once, reused by several passes, and with its lineage cut,
    so a lost executor costs a re-read rather than a recomputation."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
