"""Publishing streaming results as a changelog table.

A stateful query in update mode emits, per micro-batch, the groups whose
value changed. ``changelog_sink`` appends those rows to the partition
``batch_id=<id>`` of a Parquet table. A batch replayed after a restart
carries the same rows under the same id, so an extra copy changes nothing:
``current`` reads the latest row per key (highest batch id), the published
result after the last completed batch. Nothing is ever rewritten or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.operators.ranking import top_per_group
from tradestat.sources.fs import exists


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(path)

    return write


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Latest published row per key (empty before the first batch)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    log = spark.read.schema(full).parquet(path)
    latest = top_per_group(log, list(keys), [F.col("batch_id").desc()])
    return latest.select(*schema.fieldNames())
