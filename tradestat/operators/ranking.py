"""Winners and top-k rows per group.

``top_per_group`` uses ``row_number`` over a window and keeps the first ``k``;
Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so
every input partition sends at most ``k`` rows per group however skewed the
groups are. ``holders_of_max`` finds the single top row without sorting the
input at all, for winners over raw (not yet aggregated) rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.session import new_work_folder


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` in ``order``.

    ``order`` must break every tie for the result to be deterministic. With
    ``rank_col`` the 1-based position is kept as an int column of that name.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    return ranked.drop("_rank")


def group_maxima(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """``_best``, the largest ``measure`` of each group, beside its keys as ``_best_<key>``."""
    best = df.groupBy(*keys).agg(F.max(measure).alias("_best"))
    return best.select(*[F.col(k).alias(f"_best_{k}") for k in keys], "_best")


def holders_of_max(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    ties: Sequence[Column],
) -> DataFrame:
    """The row holding the largest ``measure`` per group, ties broken by ``ties``.

    Two phases instead of a sort of every row: a hash aggregate finds each
    group's maximum (partial before the shuffle), the rows equal to it are
    picked by a join on the group keys (NULL equal to NULL), and only those
    candidates are ranked by ``ties``. The maxima are written first, so that the
    planner knows how small they are and leaves the rows where they lie. Rows
    with a NULL measure never win.
    """
    keys = list(keys)
    maxima = new_work_folder(df.sparkSession, "group-maxima")
    group_maxima(df, keys, measure).write.parquet(maxima)
    b = df.sparkSession.read.parquet(maxima)
    same_group = reduce(lambda x, y: x & y, [df[k].eqNullSafe(b[f"_best_{k}"]) for k in keys])
    candidates = df.join(b, same_group & (df[measure] == b["_best"])).select(*df.columns)
    return top_per_group(candidates, keys, ties)
