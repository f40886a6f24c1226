"""Session settings, the shared folder that jobs write their tables to, and jobs side by side."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Conf key naming a shared folder for tables the jobs write. When unset, the
# session's checkpoint folder (spark.checkpoint.dir) is used.
WAREHOUSE_CONF = "gridcast.warehouse.dir"

# Parts of a shuffle before Spark joins the small ones: 1000 of 64 MB hold some thousand regions' years.
SHUFFLE_PARTS = 1000

# The most bytes that one task reads of a file or of shuffled rows, both compressed: sorting them takes some 30 times the space.
PART_BYTES = 8 << 20
PART_CONFS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")

# Jobs in flight at once, whatever the number of cores or regions.
JOBS_AT_ONCE = 16


def prepare(spark: SparkSession) -> None:
    """The session settings that all jobs rely on.

    All times are UTC; calendar parts and hour truncation depend on it. Shuffled rows are
    dealt to many small parts, of which Spark gives each task as many as make a fair share,
    so that a task holds no more of a large table than of a small one. For the same reason
    a task reads a small part; a session that asks for still smaller ones keeps them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", SHUFFLE_PARTS)
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for conf in PART_CONFS:
        if in_bytes(spark.conf.get(conf)) > PART_BYTES:
            spark.conf.set(conf, PART_BYTES)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be configured (``spark.checkpoint.dir``); a folder
    local to one machine would not survive the loss of that machine. Only a
    local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and the tables they write"
        )
    folder = tempfile.mkdtemp(prefix="gridcast-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/gridcast-warehouse"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name for one run of one job; never shared between runs."""
    root = warehouse_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def in_parallel[T, R](spark: SparkSession, work: Callable[[T], R], items: Iterable[T], at_once: int = JOBS_AT_ONCE) -> list[R]:
    """Call ``work`` for each item, ``at_once`` at a time, and return the results in order.

    Each thread has a scheduler pool of its own: with ``spark.scheduler.mode=FAIR`` the
    calls share the cluster evenly, and a long one doesn't hold up the others.
    """

    def own_pool() -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", threading.current_thread().name)

    with ThreadPoolExecutor(at_once, thread_name_prefix="gridcast", initializer=own_pool) as pool:
        return list(pool.map(work, items))
