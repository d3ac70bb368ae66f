"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "txnfeatures.work.dir"
TASK_ROWS = 50_000
TASK_BYTES = "8m"


def build_session(master: str | None = None, app: str = "txnfeatures", **conf: str) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on.

    Cluster deployments pass their own master and keep their own
    ``spark.checkpoint.dir``; nothing here overrides a value already set.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables: the configured work dir, else the checkpoint dir.

    Both must name storage every executor can reach; a job fails rather than
    fall back to a machine-local folder.
    """
    root = spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or txnfeatures.work.dir) to a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return f"{shared_dir(spark)}/txnfeatures/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under the shared root and read it back, so later steps don't compute it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tables written inside are computed in more tasks, not in larger ones, as ``rows`` grows.

    A fixed number of shuffle partitions lets each task's sorts and hash tables grow
    with the input. Here every ``TASK_ROWS`` input rows add a partition, and scans
    and merged partitions stay near ``TASK_BYTES``. The session's settings return afterwards.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {partitions: str(max(int(spark.conf.get(partitions)), -(-rows // TASK_ROWS))),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES, "spark.sql.files.maxPartitionBytes": TASK_BYTES}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def local_path(path: str) -> str | None:
    """The filesystem path of a ``file:`` or plain path, None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's filesystem so remote stores work too."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stored_files(spark: SparkSession, path: str) -> list[str]:
    """Name and length of every data file below a folder, sorted; marker and hidden files are left out."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append(f"{status.getPath().toString().partition(hpath.getName() + '/')[2]} {status.getLen()}")
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a JSON report or a list) through Hadoop's filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    lp = local_path(path)
    if lp is not None and os.path.exists(lp):
        with open(lp, encoding="utf-8") as handle:
            return handle.read()
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
