"""Iterative outlier trimming per group (repeated three-sigma rule).

Each round takes the group's current values, computes their mean ``m`` and
population standard deviation ``s``, and removes every value with
``|v - m| > 3 s``; rounds repeat until one removes nothing.

Groups whose size is checked to be at most ``IN_MEMORY_LIMIT`` values run
all rounds inside one task (``applyInPandas``), which is one shuffle in all.
Larger groups, such as one holding a third of the table, take the
distributed path below.

There, the values of a group are summed up in narrow bins: how many there are,
their mean, spread, least and greatest. The rounds run over a group's bins, of
which there are at most ``BINS`` times ``OCTAVES``. A bin that a round cuts is
noted, with its neighbours, and the rounds go on with an estimate. Then the
values of the noted bins are counted one by one and the rounds run again. They
are exact once no bin is cut, which takes two or three passes over the values,
however many rounds there are. No group's values are ever collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestat.functions.numbers import finite
from tradestat.operators.aggregates import exact_mean
from tradestat.session import new_work_folder

#: Largest group trimmed in one task: 10^6 doubles, 8 MB of values.
IN_MEMORY_LIMIT = 1_000_000
#: Bins in each doubling of the distance to a group's least value, and the doublings told apart.
BINS, OCTAVES = 300, 50


def trim_values(values: np.ndarray, width: float = 3.0) -> tuple[float, float, int, int, int]:
    """The rule applied to one group's values held in memory.

    Returns (mean, population sd, kept, removed, rounds that removed something).
    """
    current = values
    rounds = 0
    while True:
        m = min(max(math.fsum(current) / current.size, float(current.min())), float(current.max()))
        s = float(np.sqrt(np.mean((current - m) ** 2)))
        keep = np.abs(current - m) <= width * s
        if keep.all():
            return m, s, int(current.size), int(values.size - current.size), rounds
        current = current[keep]
        rounds += 1


def _trim_group(keys: list[str], width: float):
    def trim(pdf: pd.DataFrame) -> pd.DataFrame:
        m, s, kept, removed, rounds = trim_values(pdf["_v"].to_numpy(dtype="float64"), width)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update(
            trimmed_mean=[m], final_sd=[s], n_kept=[kept], n_removed=[removed], n_rounds=[rounds]
        )
        return pd.DataFrame(row)

    return trim


def trimmed_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    width: float = 3.0,
    in_memory_limit: int = IN_MEMORY_LIMIT,
) -> DataFrame:
    """Per group: ``trimmed_mean``, ``final_sd``, ``n_kept``, ``n_removed``, ``n_rounds``.

    Groups of at most ``in_memory_limit`` values (counted first, so the bound
    is checked, not assumed) run all their rounds in one task with
    ``applyInPandas``; larger groups run round by round across the cluster.
    """
    keys = list(keys)
    values = df.select(*keys, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    small = sizes.where(F.col("_size") <= in_memory_limit).drop("_size")
    large = sizes.where(F.col("_size") > in_memory_limit).drop("_size")
    in_memory = _null_safe_semi(values, small, "left_semi")
    schema = T.StructType(
        [values.schema[k] for k in keys]
        + [
            T.StructField("trimmed_mean", T.DoubleType(), True),
            T.StructField("final_sd", T.DoubleType(), True),
            T.StructField("n_kept", T.LongType(), True),
            T.StructField("n_removed", T.LongType(), True),
            T.StructField("n_rounds", T.IntegerType(), True),
        ]
    )
    result = in_memory.groupBy(*keys).applyInPandas(_trim_group(keys, width), schema)
    if not large.isEmpty():
        distributed = trimmed_mean_distributed(_null_safe_semi(values, large, "left_semi"), keys, "_v", width)
        result = result.unionByName(distributed)
    return result


def _null_safe_semi(values: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in groups.columns])
    cond = reduce(lambda x, y: x & y, [values[k].eqNullSafe(g[f"_g_{k}"]) for k in groups.columns])
    return values.join(g, cond, how)


def _trim_pieces(keys: list[str], width: float):
    """The rule over pieces of a group: bins, and single values with their number of copies."""

    def trim(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mean, square, least, most = (pdf[c].to_numpy("float64") for c in ("_n", "_mean", "_square", "_least", "_most"))
        bins = pdf["_bin"].to_numpy("int64")
        share, cut, rounds = np.ones(len(n)), np.zeros(len(n), bool), 0
        while True:
            weight, left = n * share, share > 0
            total = weight.sum()
            m = min(max(math.fsum(weight * mean) / total, least[left].min()), most[left].max())
            s = math.sqrt(math.fsum(share * square + weight * (mean - m) ** 2) / total)
            below, above = np.abs(least - m), np.abs(most - m)
            nearest = np.where((least <= m) & (m <= most), 0.0, np.minimum(below, above))
            inside = np.maximum(below, above) <= width * s
            partly = ~inside & (nearest <= width * s) & left
            cut |= partly
            overlap = np.minimum(most, m + width * s) - np.maximum(least, m - width * s)
            part = np.clip(overlap / np.where(most > least, most - least, 1.0), 0.0, 1.0)
            after = np.where(inside, share, np.where(partly, np.minimum(share, part), 0.0))
            removed = (n * (share - after)).sum()
            if removed < 0.5 or not after.any():
                break
            share = after
            rounds += 1
        kept = int(weight.sum())
        noted = np.unique(bins[cut][:, None] + np.array([-1, 0, 1]))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update(trimmed_mean=[m], final_sd=[s], n_kept=[kept], n_removed=[int(n.sum()) - kept], n_rounds=[rounds], _cut=[noted])
        return pd.DataFrame(row)

    return trim


def trimmed_mean_distributed(
    df: DataFrame, keys: Sequence[str], value: str, width: float = 3.0
) -> DataFrame:
    """The same rule for groups of any size, in a few passes over the values.

    Every pass but the last counts the values of at least one more bin singly, so the passes end.
    """
    keys = list(keys)
    spark = df.sparkSession
    work = new_work_folder(spark, "trimmed_mean")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("errorifexists").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    values = df.select(*keys, finite(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    ranges = kept(values.groupBy(*keys).agg(F.min("_v").alias("_from"), F.max("_v").alias("_to")), "ranges")
    ends = ranges.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_from", "_to")
    same = reduce(lambda x, y: x & y, [values[k].eqNullSafe(ends[f"_r_{k}"]) for k in keys])
    # halves, since the whole distance may pass the range of a double
    distance = F.try_divide(F.col("_v") / 2 - F.col("_from") / 2, F.col("_to") / 2 - F.col("_from") / 2)
    place = F.floor(F.log2(1 + F.coalesce(distance, F.lit(0.0)) * 2.0**OCTAVES) * BINS)
    placed = values.join(F.broadcast(ends), same).select(*keys, "_v", place.alias("_bin"))

    n, least, most = F.count(F.lit(1)), F.min("_v"), F.max("_v")
    mean = F.greatest(least, F.least(most, exact_mean(F.col("_v"))))
    square = F.when(least == most, 0.0).otherwise(F.var_pop("_v") * n)
    summary = [n.alias("_n"), mean.alias("_mean"), square.alias("_square"), least.alias("_least"), most.alias("_most")]
    bins = kept(placed.groupBy(*keys, "_bin").agg(*summary), "bins")

    fields = [values.schema[k] for k in keys] + [
        T.StructField("trimmed_mean", T.DoubleType(), True),
        T.StructField("final_sd", T.DoubleType(), True),
        T.StructField("n_kept", T.LongType(), True),
        T.StructField("n_removed", T.LongType(), True),
        T.StructField("n_rounds", T.IntegerType(), True),
        T.StructField("_cut", T.ArrayType(T.LongType()), True),
    ]
    pieces, noted, passes = bins, None, 0
    while True:
        result = kept(pieces.groupBy(*keys).applyInPandas(_trim_pieces(keys, width), T.StructType(fields)), f"result-{passes}")
        cut = result.select(*keys, F.explode("_cut").alias("_bin"))
        if cut.isEmpty():
            return result.drop("_cut")
        noted = kept((cut if noted is None else noted.union(cut)).distinct(), f"noted-{passes}")
        single = _null_safe_semi(placed, noted, "left_semi").groupBy(*keys, "_bin", "_v").agg(F.count(F.lit(1)).alias("_n"))
        v = F.col("_v")
        single = single.select(*keys, "_bin", "_n", v.alias("_mean"), F.lit(0.0).alias("_square"), v.alias("_least"), v.alias("_most"))
        pieces = _null_safe_semi(bins, noted, "left_anti").unionByName(single)
        passes += 1
