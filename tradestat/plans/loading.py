"""Loading delivered files into a typed table, with validation.

* ``strict_read``: typed rows, or an error naming an invalid number; nothing
  is returned or written when any kept line has one.
* ``split_good_and_bad``: every kept line lands in exactly one of a clean
  typed table and a quarantine table with the reason it is bad.
* ``load_trade_files``: incremental, exactly-once load of delivered files
  into a year-partitioned Parquet table.

Exactly once, across stops and reruns: every load writes its rows under its
own ``load_id`` (the table is partitioned by year, then load), and then
appends ``(file_name, load_id)`` entries to a ledger. The ledger is the
commit: readers keep only rows whose file and load it records, and a rerun
skips the files it records. A load stopped before its ledger entries leaves
only invisible rows, and its files load again, once, on the next run. The
partition count grows with years times loads, not with files.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.operators.ranking import top_per_group
from tradestat.schema import LINE_ID, PARSED_SCHEMA, TRADE_COLUMNS
from tradestat.sources.fs import exists
from tradestat.sources.lines import (
    PARSE_TRADE_LINES_SQL,
    QUARANTINE_SQL,
    number_errors,
    parse_trade_lines,
    validate_trade_lines,
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("byte_offset", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("load_id", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)


class InvalidNumberError(ValueError):
    """A kept line holds a year, price or amount that is not a valid number."""


def line_place(row: Row) -> str:
    """Where a delivered line stands, and the line."""
    place = "" if row["byte_offset"] is None else f" at byte {row['byte_offset']}"
    return f"{row['file_name']}{place}: {row['line']!r}"


def strict_read(lines: DataFrame) -> DataFrame:
    """Typed rows of the kept lines, failing on the first invalid number.

    Short and long lines and empty fields are not errors. The check is one
    Spark job that stops at the first offending line; only then are the rows
    returned.
    """
    bad = number_errors(lines).limit(1).collect()
    if bad:
        raise InvalidNumberError(f"{bad[0]['reason']} in {line_place(bad[0])}")
    return parse_trade_lines(lines)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Bad kept lines with their reason."""
    return validate_trade_lines(lines).where(F.col("reason").isNotNull()).select(*LINE_ID, "line", "reason")


def good_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*LINE_ID, *TRADE_COLUMNS)


def split_good_and_bad(spark: SparkSession, lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write good lines, typed, to ``clean_path`` and bad ones to ``quarantine_path``.

    The lines are validated once and kept on executor disk for the two writes.
    """
    validated = validate_trade_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good_rows(validated).write.mode("errorifexists").partitionBy("year").parquet(clean_path)
        validated.where(F.col("reason").isNotNull()).select(*LINE_ID, "line", "reason").write.mode(
            "errorifexists"
        ).parquet(quarantine_path)
    finally:
        validated.unpersist()


def _paths(table_root: str) -> tuple[str, str, str]:
    root = table_root.rstrip("/")
    return f"{root}/data", f"{root}/quarantine", f"{root}/_loaded_files"


def loaded_files(spark: SparkSession, table_root: str) -> DataFrame:
    """Ledger entries ``(file_name, load_id, loaded_at)`` of committed loads, one per file."""
    _, _, ledger = _paths(table_root)
    if not exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return top_per_group(entries, ["file_name"], [F.col("loaded_at").asc(), F.col("load_id").asc()])


def write_validated(validated: DataFrame, table_root: str, load_id: str) -> None:
    """Append one load's validated lines: good ones to ``data``, bad ones to ``quarantine``.

    Good rows are partitioned by ``year`` and then ``load_id``, bad ones by
    ``load_id``; each load only adds its own new partitions and never
    rewrites or removes existing files. Rows of a year meet before they are
    written, so a load adds a few files a year however many tasks read it.
    """
    data, quarantine, _ = _paths(table_root)
    tagged = validated.withColumn("load_id", F.lit(load_id))
    good_rows(tagged).hint("rebalance", "year").withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(
        "year", "load_id"
    ).parquet(data)
    tagged.where(F.col("reason").isNotNull()).select(*LINE_ID, "line", "reason", "load_id").write.mode(
        "append"
    ).partitionBy("load_id").parquet(quarantine)


def record_loaded(files: DataFrame, table_root: str, load_id: str) -> None:
    """Append the ledger entries that make a load's files visible."""
    _, _, ledger = _paths(table_root)
    (
        files.select("file_name")
        .distinct()
        .withColumn("load_id", F.lit(load_id))
        .withColumn("loaded_at", F.current_timestamp())
        .write.mode("append")
        .parquet(ledger)
    )


def load_trade_files(spark: SparkSession, lines: DataFrame, table_root: str) -> int:
    """Load the not yet loaded files of ``lines`` into the table at ``table_root``.

    Exactly once across stops and reruns: this run writes its rows under a
    fresh ``load_id`` and only then records its files in the ledger. Readers
    see rows whose (file_name, load_id) the ledger holds, so the rows of a
    run stopped before its ledger entries stay invisible, and the next run
    loads those files again. Returns the number of files loaded by this run.
    """
    load_id = f"load-{uuid.uuid4().hex[:16]}"
    done = loaded_files(spark, table_root).select("file_name")
    pending = lines.join(done, "file_name", "left_anti")
    validated = validate_trade_lines(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_validated(validated, table_root, load_id)
        record_loaded(validated, table_root, load_id)
    finally:
        validated.unpersist()
    return loaded_files(spark, table_root).where(F.col("load_id") == F.lit(load_id)).count()


def _visible(spark: SparkSession, df: DataFrame, table_root: str) -> DataFrame:
    committed = loaded_files(spark, table_root).select(
        F.col("file_name").alias("_f"), F.col("load_id").alias("_l")
    )
    cond = (df["file_name"] == committed["_f"]) & (df["load_id"] == committed["_l"])
    return df.join(committed, cond, "left_semi")


def read_loaded_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed rows of committed loads, in the column order of parsed lines."""
    data, _, _ = _paths(table_root)
    if not exists(spark, data):
        return spark.createDataFrame([], PARSED_SCHEMA)
    schema = T.StructType(list(PARSED_SCHEMA.fields) + [T.StructField("load_id", T.StringType(), True)])
    rows = spark.read.schema(schema).parquet(data)
    return _visible(spark, rows, table_root).select(*PARSED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    _, quarantine, _ = _paths(table_root)
    if not exists(spark, quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    schema = T.StructType(list(QUARANTINE_SCHEMA.fields) + [T.StructField("load_id", T.StringType(), True)])
    rows = spark.read.schema(schema).parquet(quarantine)
    return _visible(spark, rows, table_root).select(*QUARANTINE_SCHEMA.fieldNames())


#: The rows a complete load holds, in SQL over a ``trade_text`` view: parsed
#: lines that are not bad.
LOADED_LINES_SQL = f"""
WITH parsed AS ({PARSE_TRADE_LINES_SQL}), bad AS ({QUARANTINE_SQL})
SELECT p.* FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.file_name = p.file_name AND b.byte_offset = p.byte_offset)
"""
