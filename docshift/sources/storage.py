"""Small file-system helpers over Hadoop's FileSystem, so that the same code works on local
disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, with all it holds."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of every file under ``path``, as one string."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return f"{path}:missing"
    files = fs.listFiles(jpath, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))
