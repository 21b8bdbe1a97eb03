"""Spark session defaults and the shared storage folder used by loads."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# join choice, partition coalescing and skew splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Generated methods above the JIT's size limit run interpreted; let Spark
    # fall back to its non-generated path for them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Loads write their tables, backups and side tables below it, and long
    lineages are cut with ``checkpoint()`` into it.  Only when the setting is
    absent (a local run or a test) is a fresh folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def small_shuffle_tasks(spark: SparkSession, input_bytes: int, task_bytes: int = 4 * 1024 * 1024) -> Iterator[None]:
    """Deal the scans and shuffles of the jobs that run inside into tasks of about ``task_bytes``.

    Ledger rows take some forty times less space in a shuffle than in memory, so
    tasks of Spark's usual size need gigabytes each.  There are more partitions
    the more is read (``input_bytes``), so a task stays as small on large tables.
    A scan sums up its ledger rows by key before the shuffle, so its tasks must be
    small too; Spark would give each up to 128 MB of stored lines, millions of keys.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_bytes // task_bytes + 1)
    own = {"spark.sql.files.maxPartitionBytes": str(task_bytes),
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
           "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
