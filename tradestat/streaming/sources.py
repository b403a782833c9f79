"""Streaming sources: landing folders of delivered files and revisions.

A batch costs time of its own, however few files it takes: it commits every
part of the state and publishes. So what has landed when a stream starts is
worked off in at most ``BACKLOG_BATCHES`` batches, which take more files each
as the backlog grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradestat.schema import LINES_SCHEMA, REVISIONS_SCHEMA
from tradestat.sources.fs import count_files

#: Most batches for the files that have landed before a stream starts.
BACKLOG_BATCHES = 4


def _landed_files(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """Files as a stream, oldest landed file first, ``files_per_batch`` at once or more for a long backlog."""
    at_once = max(files_per_batch, math.ceil(count_files(spark, landing) / BACKLOG_BATCHES))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", at_once)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def delivered_lines(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of delivered files as a stream, oldest landed file first."""
    return _landed_files(spark, landing, LINES_SCHEMA, files_per_batch)


def revision_feed(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Revisions as a stream, oldest landed file first."""
    return _landed_files(spark, landing, REVISIONS_SCHEMA, files_per_batch)
