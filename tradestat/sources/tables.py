"""Reading the Parquet tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: ``trade_records`` (typed trade figures), ``trade_text``
(lines of delivered files) and ``trade_revisions`` (corrections feed).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.schema import LINES_SCHEMA, REVISIONS_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from tradestat.sources.fs import size_in_bytes

TRADE_RECORDS = "trade_records"
TRADE_TEXT = "trade_text"
TRADE_REVISIONS = "trade_revisions"

#: Bytes of a table's files that one task reads within ``read_in_small_parts``; about 16 times as many in memory.
PART_BYTES = 16 * 1024 * 1024

MIN_PARTS = "spark.sql.files.minPartitionNum"

_SCHEMAS = {
    TRADE_RECORDS: TRADE_SCHEMA,
    TRADE_TEXT: LINES_SCHEMA,
    TRADE_REVISIONS: REVISIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    if name == TRADE_RECORDS:
        df = df.select(*TRADE_COLUMNS)
    return df


@contextmanager
def in_small_parts(spark: SparkSession, size: int) -> Iterator[None]:
    """Queries that run within this block read tables of ``size`` bytes in parts of about ``PART_BYTES``."""
    usual = spark.conf.get(MIN_PARTS, None)
    spark.conf.set(MIN_PARTS, str(max(math.ceil(size / PART_BYTES), int(usual or spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(MIN_PARTS)
        else:
            spark.conf.set(MIN_PARTS, usual)


@contextmanager
def read_in_small_parts(spark: SparkSession, folder: str, name: str) -> Iterator[None]:
    """Queries that run within this block read a table in parts of about ``PART_BYTES``.

    A task that groups whole rows holds all distinct rows of its part. Parts
    of a fixed size keep its memory the same however large the table is.
    """
    with in_small_parts(spark, size_in_bytes(spark, table_path(folder, name))):
        yield


def trade_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRADE_RECORDS)


def numbered_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """The trade records with ``row_key``, made from each row's file and place in it."""
    rows = spark.read.schema(TRADE_SCHEMA).parquet(table_path(folder, TRADE_RECORDS))
    key = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("row_key")
    return rows.select(*TRADE_COLUMNS, key)


def trade_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRADE_TEXT)


def trade_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRADE_REVISIONS)
