"""Session-level helpers: the shared work folder and file-system checks.

Jobs that must cut lineage or write intermediate tables use the shared folder
the cluster names in ``spark.checkpoint.dir``; nothing falls back to a folder
local to one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/frostline/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def publish(spark: SparkSession, staged: str, target: str) -> bool:
    """Move a fully written folder to ``target`` in one rename; False when ``target`` already exists.

    Some stores move a folder into a target that appeared in the meantime; it is then taken out again.
    """
    fs, source = _hadoop_path(spark, staged)
    _, destination = _hadoop_path(spark, target)
    if fs.exists(destination):
        return False
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        return False
    _, inside = _hadoop_path(spark, f"{target}/{source.getName()}")
    if fs.exists(inside):
        fs.rename(inside, source)
        return False
    return True


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file with the given content, failing if it already exists."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task that writes a partitioned table keep ``most`` partitions open at once.

    Spark otherwise sorts the rows of a task by partition, which takes memory for all of them. It starts to
    sort as soon as the number of open partitions reaches the setting, so that is one more than ``most``.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(most + 1, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(spark: SparkSession, frame, name: str, by: str | None = None):
    """Write ``frame`` once as a Parquet table in a fresh shared folder and read it back.

    This cuts the lineage: later actions read the stored rows instead of
    recomputing the plan, and the table survives the loss of any executor.
    With ``by``, rows are stored apart by that column, and a filter on it reads only its share.
    """
    path = new_work_folder(spark, name)
    frame.write.parquet(path, partitionBy=by)
    # An empty partitioned table has no file to tell its columns.
    return spark.read.schema(frame.schema).parquet(path) if by else spark.read.parquet(path)
