"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradestat.session import new_work_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Later steps start from the files: a lost executor costs no recomputation,
    and the planner knows the table's real size when it picks a join.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
