"""Locating input tables and the shared working folder.

Input tables are read by name from a folder given by the caller.  Jobs that
write intermediate or output data put it under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CLICK_LOG = "click_log"
DETAIL_SHOW_LOG = "detail_show_log"
WEB_SHOW_LOG = "web_show_log"
APP_SHOW_LOG = "app_show_log"
RAW_LOG_LINES = "raw_log_lines"
BLACKLIST_LINES = "blacklist_lines"
PAIR_LINES = "pair_lines"
VISIT_LOG = "visit_log"

#: Rows of about this size in all go to a Python worker at a time.
BATCH_BYTES = "4m"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint folder, which the cluster shares.

    The location comes from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder, because there
    the driver and the executors share one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            base = current
        elif sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="prefpairs-")
            sc.setCheckpointDir(base)
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all executors share"
            )
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder name under :func:`shared_dir`."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)



def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so that any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the complete outputs in ``path``: folders that hold Spark's ``_SUCCESS`` marker."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [entry.getPath() for entry in fs.listStatus(hpath) if entry.isDirectory()]
    return sorted(p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)



def send_small_batches(spark: SparkSession) -> None:
    """Makes Spark hand rows to Python workers in batches of about ``BATCH_BYTES``.

    By default a batch has up to 64 MB of text.  The executor and its worker both
    hold it, and neither gives all that memory back.  The setting stays in the
    session, because most frames are computed after the function that made them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@contextmanager
def _deleting_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Each write in this block deletes its shuffle files when it ends.

    By default they stay until Spark's driver collects its garbage, so those of many
    short jobs pile up.  The setting is put back, because a frame that is computed
    twice would have to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, *parts: str, partition_by: str | None = None) -> tuple[DataFrame, str]:
    """Writes ``df`` as Parquet to a new folder under :func:`shared_dir` and reads it back.

    Iterative jobs use this instead of ``checkpoint()``: the plan restarts
    from files, and the optimizer's size estimate comes from the files, so
    neither grows with the number of iterations.  With ``partition_by``, filters on
    that column open only the files they need.  Returns the frame and its folder.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "prefpairs", *parts)
    schema = df.schema  # an empty partitioned write leaves no file to read a schema from
    writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
    with _deleting_shuffle_files(spark):
        writer.parquet(path)
    return (spark.read.parquet(path) if partition_by is None else spark.read.schema(schema).parquet(path)), path


def discard(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`materialize` created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class Workspace:
    """Intermediate tables of one job, deleted together when its ``with`` block ends.

    What the job returns must be written with :func:`materialize` instead,
    because it is read after the block.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.paths = spark, name, []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self.paths:
            discard(self.spark, path)

    def store(self, df: DataFrame, what: str) -> DataFrame:
        """Writes ``df`` and reads it back."""
        stored, path = materialize(df, self.name, what)
        self.paths.append(path)
        return stored


__all__ = [
    "APP_SHOW_LOG", "BLACKLIST_LINES", "CLICK_LOG", "DETAIL_SHOW_LOG", "PAIR_LINES",
    "RAW_LOG_LINES", "VISIT_LOG", "WEB_SHOW_LOG", "Workspace", "discard", "ensure_checkpoint_dir", "folders_in", "fresh_dir",
    "materialize", "path_exists", "read_table", "send_small_batches", "shared_dir",
]
