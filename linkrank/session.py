"""Session helpers: a configured SparkSession for scripts and tests, and where to cut lineage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "linkrank",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the settings the library is tuned for.

    Adaptive execution stays on (partition coalescing and skew-join splitting), the UI is off, and
    timestamps are UTC. On a cluster, pass ``master=None`` and size ``shuffle_partitions`` so that
    one partition of the edge table fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Checkpoints that a later state has replaced go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "16g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, setting one only in local mode.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``); a machine-local folder would not survive the loss of an
    executor, so an unset folder is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a shared folder before running iterative jobs")


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of hash partitions every keyed layout in the library uses."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job has written itself and needs no longer."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def side_by_side(spark: SparkSession, tasks: dict[object, Callable[[], object]], at_once: int | None = None) -> dict:
    """The result of each function, all (or ``at_once``) called at once: Spark fills the waits of one run's jobs with those of another."""
    with ThreadPoolExecutor(max(1, at_once or len(tasks))) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(task)) for name, task in tasks.items()}
        return {name: run.result() for name, run in running.items()}
