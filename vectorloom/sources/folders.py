"""Helpers for any Hadoop-compatible file system. None of them delete data."""

import os
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If unset, a local session falls back to LOCAL_CHECKPOINT_DIR, then to a folder in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = (
            os.environ.get("LOCAL_CHECKPOINT_DIR")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/vectorloom-{purpose}-{uuid.uuid4().hex}"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=8)
def _get_hadoop_handles(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def stamp(spark: SparkSession, path: str) -> str:
    """Return a change-detection fingerprint for a file or folder, based on its size and modification time.

    Object stores have no folder modification times, so the names and times of the first and last entries are included.
    """
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()} bytes at {status.getModificationTime()}"
    summary = fs.getContentSummary(hadoop_path)
    entries = fs.listStatus(hadoop_path)
    first_and_last = [entries[0], entries[len(entries) - 1]] if len(entries) else []
    mtimes = ", ".join(
        f"{entry.getPath().getName()} at {entry.getModificationTime()}"
        for entry in (status, *first_and_last)
    )
    return f"{summary.getLength()} bytes in {summary.getFileCount()} files, {mtimes}"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its full URI. Fail if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()
