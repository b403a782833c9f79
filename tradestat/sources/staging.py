"""Staging folders: tab-separated intermediate tables between two stages.

A staged table is text, one row per line, fields joined by tabs, NULL written
as an empty field, no header, in parallel part files; a tab or line end within
a field is written as a percent code. It is complete once
Spark's committer has written its ``_SUCCESS`` marker; readers of a stage use
only complete attempts, so a run stopped half-way never feeds the next stage.
Each attempt writes its own folder, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.sources.fs import is_complete, subfolders


#: What would end a field or a line, and its code; the percent sign itself comes first on writing and last on reading.
_CODES = {"%": "%25", "\t": "%09", "\n": "%0A"}


def write_stage(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text; every column is printed as text."""

    def coded(column: str) -> Column:
        text = F.coalesce(F.col(column).cast("string"), F.lit(""))
        return reduce(lambda out, pair: F.replace(out, *map(F.lit, pair)), _CODES.items(), text)

    fields = [coded(c) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("line")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged table back with its schema; empty fields are NULL."""
    parts = F.split(F.col("value"), "\t", -1)

    def plain(text: Column) -> Column:
        return reduce(lambda out, pair: F.replace(out, F.lit(pair[1]), F.lit(pair[0])), reversed(_CODES.items()), text)

    columns = [
        F.nullif(plain(F.get(parts, i)), F.lit("")).cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return spark.read.option("lineSep", "\n").text(path).select(*columns)


def completed_attempt(spark: SparkSession, stage_root: str, key: str) -> str | None:
    """The first complete attempt below ``stage_root`` that was made for ``key``, if any."""
    for folder in subfolders(spark, stage_root):
        if folder.rstrip("/").rpartition("/")[2].startswith(f"attempt-{key}-") and is_complete(spark, folder):
            return folder
    return None


def new_attempt(stage_root: str, key: str) -> str:
    """A new folder for an attempt; ``key`` says for which input and parameters."""
    return f"{stage_root.rstrip('/')}/attempt-{key}-{uuid.uuid4().hex[:12]}"
