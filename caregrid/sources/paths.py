"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join_path(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = f"{out}/{p.strip('/')}"
    return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the entries directly under ``path`` with an is-directory flag; empty if absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(jpath)]
