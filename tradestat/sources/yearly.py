"""A stored table that is changed in place, year by year.

Rows lie in ``data/load=<id>/year=<year>``. A small list, published as a whole
(see ``tradestat.sources.versions``), names the load that holds each year and the
changes that were applied. A change writes only the years it touches, as a new
load, and then publishes the next list: readers see all of it or nothing, a
stopped change leaves the table as it was, and one that the list names is not
applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.sources import versions
from tradestat.sources.fs import count_files, size_in_bytes, subfolders
from tradestat.sources.tables import in_small_parts

#: Files under this size are small; a change puts rows together again once their years have more than so many each.
SMALL_FILE_BYTES, SMALL_FILES = 1024 * 1024, 8

#: A year's folder and its load, or the name of a change and its load.
_LIST = T.StructType().add("folder", "string").add("change", "string").add("load", "string")


def _entries(spark: SparkSession, root: str) -> tuple[dict[str, str], dict[str, str]]:
    rows = versions.read_current(spark, root, _LIST).collect()
    return {r["folder"]: r["load"] for r in rows if r["folder"]}, {r["change"]: r["load"] for r in rows if r["change"]}


def _folder(year: int | None) -> str:
    return f"year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def _paths(root: str, folders: dict[str, str], years: Collection[int | None] | None) -> list[str]:
    wanted = folders if years is None else {_folder(year) for year in years} & set(folders)
    return [f"{root.rstrip('/')}/data/load={folders[x]}/{x}" for x in sorted(wanted)]


def applied_changes(spark: SparkSession, root: str) -> dict[str, str]:
    """Names of the changes applied so far, in their order, and the load that each made."""
    return _entries(spark, root)[1]


def read_years(spark: SparkSession, root: str, schema: T.StructType, years: Collection[int | None] | None = None) -> DataFrame:
    """The table's current rows, all or those of some years."""
    folders = _entries(spark, root)[0]
    paths = _paths(root, folders, years)
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(T.StructType([*schema, T.StructField("load", T.StringType())]))
    return reader.option("basePath", f"{root.rstrip('/')}/data").parquet(*paths).select(schema.names)


def new_load() -> str:
    return uuid.uuid4().hex[:12]


def replace_years(
    rows: DataFrame, root: str, years: Collection[int | None] | None, change: str, load: str | None = None, kept: DataFrame | None = None
) -> None:
    """Put ``rows`` in the place of all rows of the given years (None: of all), as the change of that name.

    ``kept`` are rows of those years that were read from this table and stay in it.
    They lie together by year already, so each task writes those it reads and none
    are shuffled, unless earlier changes have left many small files.
    """
    spark, load = rows.sparkSession, load or new_load()
    folders, changes = _entries(spark, root)
    path = f"{root.rstrip('/')}/data/load={load}"
    stored = _paths(root, folders, years) if kept is not None else []
    size, files = sum(size_in_bytes(spark, x) for x in stored), sum(count_files(spark, x) for x in stored)
    if kept is not None and files > size / SMALL_FILE_BYTES + SMALL_FILES * len(stored):
        rows, kept = rows.unionByName(kept), None
    rows = rows.hint("rebalance", "year")
    with in_small_parts(spark, size):  # a task sorts what it writes by year
        (rows if kept is None else rows.unionByName(kept)).write.partitionBy("year").parquet(path)
    remaining = {} if years is None else {x: old for x, old in folders.items() if x not in {_folder(year) for year in years}}
    remaining |= {x.rstrip("/").rpartition("/")[2]: load for x in subfolders(spark, path)}
    entries = [(x, None, of) for x, of in remaining.items()] + [(None, x, of) for x, of in (changes | {change: load}).items()]
    versions.publish(spark, spark.createDataFrame(entries, _LIST).coalesce(1), root)


def fingerprint(rows: DataFrame) -> str:
    """A name for a set of rows; repeated rows and their order don't matter."""
    n, *digests = rows.distinct().agg(F.count(F.lit(1)), *[F.bit_xor(F.xxhash64(F.lit(i), *rows.columns)) for i in (1, 2)]).first()
    return "-".join([str(n), *(f"{(x or 0) & (2**64 - 1):016x}" for x in digests)])
