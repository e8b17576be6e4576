"""Session helpers: UTC labels and the shared work folder.

Jobs that land tables, checkpoints or report files write under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster). Only a local session, such as a test's, gets a fresh local folder
when that setting is absent; on a cluster its absence is an error, as machines
would not see each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Label windows in UTC: report labels are formatted in the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="biotally-")
        spark.sparkContext.setCheckpointDir(root)  # the setting itself cannot change in a running session
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = _join(root, f"biotally/{job}-{uuid.uuid4().hex[:12]}")
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)
    return path


def _join(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark takes it to be on, for readers and writers that do not ask Spark."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted, on any Hadoop file system."""
    fs, hpath = _fs_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; fails if it exists."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, False).close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small UTF-8 marker file, or None when it is absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 marker file (replacing an existing one)."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
