"""From delivered files to one clean trade table, and a check of the files themselves."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestat.operators.ranking import top_per_group
from tradestat.plans.loading import good_rows, quarantined_lines
from tradestat.schema import EXPORT, IMPORT, RE_EXPORT, RE_IMPORT, TRADE_COLUMNS, TRADE_TYPES
from tradestat.session import new_work_folder
from tradestat.sources.fs import require_absent
from tradestat.sources.lines import (
    BAD,
    BLANK,
    GOOD,
    HEADER,
    PARSE_TRADE_LINES_SQL,
    QUARANTINE_SQL,
    line_kinds,
    validate_trade_lines,
)

_TEXT = [c for c in TRADE_COLUMNS if TRADE_TYPES[c].typeName() == "string"]


def _uniform_text(rows: DataFrame) -> DataFrame:
    """Text columns in Unicode NFC without white space around them; what is then empty is NULL."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, field in enumerate(batch.schema):
                if field.name in _TEXT:
                    texts = batch.column(i).dictionary_encode()
                    uniform = [unicodedata.normalize("NFC", x).strip() or None for x in texts.dictionary.to_pylist()]
                    batch = batch.set_column(i, field.name, pa.array(uniform, pa.string()).take(texts.indices))
            yield batch

    return rows.mapInArrow(cleaned, rows.schema)


def curate_delivered_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the good lines as one clean table and the bad ones with their reason; returns the table.

    Country names that differ only in case take the spelling of most lines, ties to
    the smallest. Rows that are then equal become one, and ``n_lines`` counts the
    lines behind it. Equal lines collapse before any text is touched, so a file
    delivered again costs no more than its scan.
    """
    require_absent(spark, table, quarantine)
    quarantined_lines(lines).write.parquet(quarantine)
    n_lines = F.sum("n_lines").alias("n_lines")
    rows = good_rows(validate_trade_lines(lines)).withColumn("n_lines", F.lit(1).cast("bigint"))
    rows = _uniform_text(rows.groupBy(*TRADE_COLUMNS).agg(n_lines))
    flow = F.col("flow")
    for name in (IMPORT, EXPORT, RE_EXPORT, RE_IMPORT):
        flow = F.when(F.lower("flow") == name.lower(), F.lit(name)).otherwise(flow)
    staged = new_work_folder(spark, "uniform-text")
    rows.withColumns({"flow": flow, "_name": F.lower("country")}).write.parquet(staged)
    rows = spark.read.parquet(staged)

    spellings = rows.where(F.col("country").isNotNull()).groupBy("_name", "country").agg(n_lines)
    leading = top_per_group(spellings, ["_name"], [F.desc("n_lines"), F.asc("country")])
    named = rows.drop("country").join(leading.select("_name", "country"), "_name", "left")
    named.groupBy(*TRADE_COLUMNS).agg(n_lines).write.parquet(table)
    return spark.read.parquet(table)


def delivered_file_audit(lines: DataFrame) -> DataFrame:
    """What the lines of each delivered file are, and which earlier file it repeats.

    A file's fingerprint combines hashes of its lines with their places, so order
    counts although lines may be added up anywhere and in any order: no file has to
    sit in one task. Of files with the same lines the first to arrive is the
    original, ties to the smallest name.
    """
    counts = {"n_headers": HEADER, "n_blank": BLANK, "n_bad": BAD, "n_good": GOOD}
    prints = [F.xxhash64(F.lit(i), "byte_offset", "line").alias(f"_print_{i}") for i in (1, 2)]
    hashed = lines.select("file_name", "arrived_at", "line", *prints)
    files = line_kinds(hashed, ("file_name", "arrived_at", "_print_1", "_print_2")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("kind") == name).alias(column) for column, name in counts.items()],
        F.min("arrived_at").alias("arrived_at"),
        *[F.bit_xor(x).alias(x) for x in ("_print_1", "_print_2")],
    )
    twins = Window.partitionBy("n_lines", "_print_1", "_print_2")
    first = F.min(F.struct("arrived_at", "file_name")).over(twins)["file_name"]
    repeats = F.when(first != F.col("file_name"), first).alias("repeats_file")
    return files.select("file_name", "n_lines", *counts, repeats)


DELIVERED_FILE_AUDIT_SQL = f"""
WITH bad AS ({QUARANTINE_SQL}),
files AS (
  SELECT t.file_name, min(t.arrived_at) AS arrived_at, string_agg(t.line, chr(10) ORDER BY t.byte_offset) AS content, count(*) AS n_lines,
         count(*) FILTER (WHERE starts_with(t.line, 'country_or_area')) AS n_headers,
         count(*) FILTER (WHERE regexp_full_match(t.line, '\\s*')) AS n_blank, count(b.file_name) AS n_bad
  FROM trade_text t LEFT JOIN bad b ON b.file_name = t.file_name AND b.byte_offset = t.byte_offset GROUP BY t.file_name),
firsts AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original FROM files)
SELECT file_name, n_lines, n_headers, n_blank, n_bad, n_lines - n_headers - n_blank - n_bad AS n_good, nullif(original, file_name) AS repeats_file
FROM firsts
"""

#: The clean table, for text that only needs trimming and NFC.
CURATED_TRADES_SQL = f"""
WITH parsed AS ({PARSE_TRADE_LINES_SQL}), bad AS ({QUARANTINE_SQL}),
clean AS (
  SELECT {", ".join(f"nullif(trim(nfc_normalize({c}), ' ' || chr(9) || chr(13) || chr(160)), '') AS {c}" if c in _TEXT else c for c in TRADE_COLUMNS)}
  FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.file_name = p.file_name AND b.byte_offset = p.byte_offset)),
spelled AS (SELECT country, count(*) AS n FROM clean GROUP BY country),
chosen AS (SELECT lower(country) AS name, country FROM spelled QUALIFY row_number() OVER (PARTITION BY lower(country) ORDER BY n DESC, country) = 1)
SELECT l.country, c.year, c.commodity_code, c.commodity,
       CASE lower(c.flow) WHEN 'import' THEN 'Import' WHEN 'export' THEN 'Export'
                          WHEN 're-export' THEN 'Re-Export' WHEN 're-import' THEN 'Re-Import' ELSE c.flow END AS flow,
       c.price, c.weight, c.unit, c.amount, c.category, count(*) AS n_lines
FROM clean c LEFT JOIN chosen l ON l.name = lower(c.country) GROUP BY ALL
"""
