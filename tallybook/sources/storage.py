"""Where jobs write: a fresh folder under the cluster's shared checkpoint
location for every run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting unset, a new private folder is made and
    registered, so tests and single-machine runs work; on a cluster the
    setting must name storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tallybook-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, for one run of ``job``."""
    return f"{shared_root(spark)}/tallybook/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run wrote itself (never call it on input paths)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in the folder ``path``, sorted; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not exist yet."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of part files) rather than one file."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in a new run folder of ``job`` and read it
    back: later branches scan the stored rows instead of replaying the
    lineage, and a lost executor re-reads files rather than recomputing."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
