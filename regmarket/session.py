"""Session helpers: building a local session and finding the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local-mode session without it gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_ROWS_PER_TASK = 500_000


def build_session(master: str = "local[*]", app_name: str = "regmarket",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution coalesces small shuffles and splits skewed ones; the
    session time zone is pinned so that wall-clock timestamps read back the
    same everywhere; the web UI is off. Further settings are keyword
    arguments with each dot written as a double underscore, e.g.
    ``spark__checkpoint__dir="/shared/ckpt"``.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a new temporary folder is created and registered; on a
    cluster an unset value is an error, since a machine-local folder would not
    be visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get(_CHECKPOINT_KEY, None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running regmarket jobs")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running regmarket jobs")
    folder = tempfile.mkdtemp(prefix="regmarket-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/regmarket-{name}-{uuid.uuid4().hex[:12]}"


def release_shuffles(spark: SparkSession) -> None:
    """Has the shuffle files of finished steps deleted now.

    Spark deletes them once the driver's JVM has collected their plans as
    garbage, which a driver with free memory may put off for half an hour.
    """
    try:
        jvm = spark.sparkContext._jvm
    except Exception:  # a remote session has no JVM of its own
        return
    jvm.System.gc()


@contextmanager
def small_shuffle_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Deals what is written inside the block to more tasks the more ``rows`` are read and shuffled.

    Registration records shrink to a thirtieth when stored or shuffled, so that
    tasks of Spark's usual 128 MB of a table, or 64 MB of a shuffle, unpack to
    gigabytes when they sort them.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // _ROWS_PER_TASK)
    wanted = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
              "spark.sql.files.maxPartitionBytes": "8m"}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
