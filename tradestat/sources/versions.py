"""Replacing a table atomically with versioned folders and commit markers.

Each publish writes the new content to its own ``version=<n>`` folder and
only then creates the empty marker ``_commits/<n>``; creating one small file
is atomic on HDFS and object stores alike. Readers take the highest
committed version, so they see the old table or the new one, never a mix,
and a publish stopped half-way leaves the current table untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradestat.sources.fs import _fs_path, exists

_COMMITS = "_commits"


def _committed(spark: SparkSession, root: str) -> list[int]:
    fs, path = _fs_path(spark, f"{root.rstrip('/')}/{_COMMITS}")
    if not fs.exists(path):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit())


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = _committed(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:012d}"


def publish(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it."""
    latest = current_version(spark, root)
    version = 1 if latest is None else latest + 1
    target = version_path(root, version)
    while exists(spark, target):
        version += 1
        target = version_path(root, version)
    df.write.mode("errorifexists").parquet(target)
    fs, marker = _fs_path(spark, f"{root.rstrip('/')}/{_COMMITS}/{version:012d}")
    fs.create(marker, False).close()
    return version


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The committed current content of the table (empty before the first publish)."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, version))
