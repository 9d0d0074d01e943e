"""Session helpers: where jobs may write intermediate tables and how tables are loaded."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task takes when series are dealt out; a longer series stays whole.
ROWS_PER_TASK = 100_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    This is the session's checkpoint directory (``spark.checkpoint.dir``), which on a
    cluster must name storage that every executor can reach.  Only a local session
    without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="polycast-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work dir for one job's output."""
    return f"{work_dir(spark)}/polycast/{name}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deal_out(table: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """The rows of a stored table partitioned by ``keys``, over more tasks the more rows there are.

    Without a given number, adaptive execution merges partitions by their compressed size until there is one for each
    core, so that a task's memory grows with the table.  Counting a Parquet table reads its footers only; give the number of
    ``rows`` of a frame that is costly to count.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-(table.count() if rows is None else rows) // ROWS_PER_TASK))
    return table.repartition(tasks, *keys)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def url_path(spark: SparkSession, path: str) -> str:
    """The absolute path without its file system's name."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def content_version(spark: SparkSession, path: str) -> str:
    """Changes whenever a file at or below ``path`` is added, removed or rewritten."""
    fs, hpath = _fs_path(spark, path)
    folders, seen = [hpath], []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(sorted(seen))).hex


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def store(df: DataFrame, name: str) -> tuple[str, DataFrame]:
    """Write a frame as a Parquet table under the work dir; returns its path and the table read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return path, df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage for good: the frame as a stored table."""
    return store(df, name)[1]
