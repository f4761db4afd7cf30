"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch: list[list[str]] = []


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, in which every report time is written."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table of a few rows, made in one task and without a Python worker."""
    fields = [f.split() for f in schema.split(", ")]
    if not rows:
        return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in fields])
    structs = [F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, fields)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set to a folder every executor can reach, and a
    session without it is refused: a folder on the driver's disk would be lost
    with the driver and unreadable by executors. Only a local session with it
    unset, as in tests, takes a fresh local folder and registers it as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="pingreport-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/pingreport/{name}-{uuid.uuid4().hex[:12]}"
    if _scratch:
        _scratch[-1].append(path)
    return path


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't need each other at the same time; returns their results once all have ended.

    A small job leaves most cores idle while it is planned and committed. If steps fail, the first one's error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each thread has its own copy of the properties by which Spark knows the job, so that stopping a stream stops them all.
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        wait(running)
    return [r.result() for r in running]


@contextmanager
def tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block once it ends. For queries whose results are written."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that are made inside once the block ends.

    What is computed from them must be written by then, to a folder made outside.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_fs(spark, path)
    fs.delete(p, True)


class Handover:
    """Tables that follow each other: each is written to a work folder, and deleted once the next one is."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, None

    def write(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = work_dir(self.spark, name)
        with scratch(self.spark), tidy_shuffles(self.spark):
            make().write.parquet(path)
        if self.path:
            _delete(self.spark, self.path)
        self.path = path
        return self.spark.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, for listings and times."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value for Python workers.

    Code that runs inside tasks (``mapInPandas``, ``foreachPartition``) then
    reaches the executors with the job, whether or not the package is
    installed there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
