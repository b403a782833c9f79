"""File-system checks through Hadoop's FileSystem API.

Jobs must refuse to overwrite an existing output folder before they start
writing, and must tell a completed staging folder (one holding the
``_SUCCESS`` marker that Spark's committer writes last) from one a stopped run
left behind. Both checks run on the Spark driver against whatever file system
the path names (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def count_files(spark: SparkSession, folder: str) -> int:
    """Number of files below a folder; 0 if it is missing."""
    fs, hadoop_path = _fs_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount() if fs.exists(hadoop_path) else 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    fs, hadoop_path = _fs_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` was fully written by a Spark job."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Immediate subfolders of ``folder``, sorted by name; empty if it is missing."""
    fs, hadoop_path = _fs_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    found = [status.getPath().toString() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return sorted(found)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise before any work when one of the output folders already exists."""
    present = [p for p in paths if exists(spark, p)]
    if present:
        raise FileExistsError(f"output folder already exists: {', '.join(present)}")
