"""Session helpers: a configured SparkSession, and where to put materialised data.

Jobs that must cut lineage (global numbering, running sums) call ``checkpoint``,
which writes to the folder the session names in ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage; it is only invented here when the
session runs in local mode and none was given.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: Makes Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Lets a task keep the files of so many partitions open, instead of sorting its rows by partition first.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and partition counts at run time, streaming state lives in RocksDB
    (on disk, not in the executor heap), the session time zone is pinned, and the web UI
    stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh folder of its own;
    any other session must name shared storage, so it is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"{CHECKPOINT_DIR_CONF} is not set; point it at shared storage so that "
        "materialised data survives the loss of an executor")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting for the jobs that run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    The rows no longer depend on the shuffles behind them, so those files are deleted at once.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        return df.select("*").checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for outputs of one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillroll-{name}-{uuid.uuid4().hex[:12]}"
