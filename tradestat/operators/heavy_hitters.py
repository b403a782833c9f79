"""Weighted heavy hitters in one pass with mergeable summaries.

Every input partition keeps, per group, at most ``k`` weighted counters
(Misra-Gries with batch reductions): a batch is summed exactly with pandas,
merged into the counters, and when more than ``k`` remain the (k+1)-th
largest value is subtracted from all and non-positive counters are dropped.
Each counter then underestimates its item's weight in that partition by at
most ``S / (k + 1)``, ``S`` being the partition's total weight for the group
(Agarwal et al., "Mergeable summaries", PODS 2012).

The partitions' counters and totals are added up by a Spark aggregation, so
the merged estimate of an item is below its true weight ``t`` by at most
``T / (k + 1)``, ``T`` being the group's total. Memory per task is bounded by
``k`` counters per group, and the input is read once. The bound needs
non-negative weights; a partition that meets a negative weight for a group
keeps that group's sums exact instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counters: pd.Series, k: int) -> pd.Series:
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    reduced = counters - cut
    return reduced[reduced > 0]


def _summaries(group: str, item: str, weight: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        totals: dict = {}
        exact: set = set()
        for batch in batches:
            batch = batch[batch[weight].notna()]
            if batch.empty:
                continue
            batch = batch.assign(**{weight: batch[weight].astype("int64")})
            for g, part in batch.groupby(group, dropna=False, sort=False):
                key = None if pd.isna(g) else g
                totals[key] = totals.get(key, 0) + int(part[weight].sum())
                if (part[weight] < 0).any():
                    # the error bound needs non-negative weights: keep this group exact here
                    exact.add(key)
                sums = part.groupby(item, dropna=False, sort=False)[weight].sum()
                current = counters.get(key)
                merged = sums if current is None else current.add(sums, fill_value=0)
                counters[key] = merged if key in exact else _reduce(merged, k)
        rows = []
        for key, series in counters.items():
            for it, value in series.items():
                rows.append((key, None if pd.isna(it) else it, int(value), False))
        for key, total in totals.items():
            rows.append((key, None, int(total), True))
        yield pd.DataFrame(rows, columns=[group, item, "_weight", "_is_total"])

    return summarise


def heavy_hitters(
    df: DataFrame,
    group: str,
    item: str,
    weight: str,
    threshold: float,
    counters: int = 2000,
) -> DataFrame:
    """Items holding at least ``threshold`` of their group's total weight.

    Returns ``group, item, estimate, total``. Every item with weight
    ``t >= threshold * T`` is returned, none with ``t < (threshold - 1/(k+1)) * T``,
    and ``t - T/(k+1) <= estimate <= t``. ``total`` is the exact group total.
    """
    k = counters
    slack = 1.0 / (k + 1)
    schema = T.StructType(
        [
            T.StructField(group, df.schema[group].dataType, True),
            T.StructField(item, df.schema[item].dataType, True),
            T.StructField("_weight", T.LongType(), False),
            T.StructField("_is_total", T.BooleanType(), False),
        ]
    )
    parts = df.select(group, item, weight).mapInPandas(_summaries(group, item, weight, k), schema)
    merged = parts.groupBy(group, item, "_is_total").agg(F.sum("_weight").alias("_weight"))
    totals = merged.where(F.col("_is_total")).select(F.col(group).alias("_g"), F.col("_weight").alias("total"))
    items = merged.where(~F.col("_is_total")).select(group, item, F.col("_weight").alias("estimate"))
    joined = items.join(totals, items[group].eqNullSafe(totals["_g"]))
    return joined.where(
        F.col("estimate") >= F.lit(threshold - slack) * F.col("total")
    ).select(group, item, "estimate", "total")
