"""Exact quantiles per group without gathering a large group in one task.

Holding a group's values in one place only works for small groups.
``quantiles_by_group`` counts the groups first and sorts the values of a
group in one buffer only for groups of at most ``IN_MEMORY_LIMIT`` values
(a checked bound); larger groups, such as one holding a third of all rows,
go through ``exact_quantiles``, which spreads the work by value:

1. Rows collapse to ``(group, value, copies)`` with map-side combining.
2. Those rows are range-partitioned on ``(group, value)``, so a large group is
   cut into many contiguous value blocks, and each block is checkpointed with
   its partition id.
3. A running count inside each block plus the sizes of the group's earlier
   blocks (a small table: one row per block) give every distinct value its
   global rank interval within the group.
4. The wanted ranks ``floor(h)`` and ``floor(h) + 1``, ``h = p * (n - 1)``,
   are looked up block by block and interpolated linearly.

Shuffles: one for the collapse, one for the range partitioning, one for the
block-local running count; the rest runs on tables with one row per block or
per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    count_col: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``.

    ``probs`` maps output column names to probabilities in [0, 1]. NULL and
    NaN values are left out; groups without values give no row. ``count_col``
    receives the number of values of the group.
    """
    keys = list(keys)
    v = F.col(value)

    counts = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data; coalescing merges neighbours, so ids stay in value order.
    range_cols = [F.col(k) for k in keys] + [v]
    spread = counts.repartitionByRange(partitions, *range_cols) if partitions else counts.repartitionByRange(*range_cols)
    placed = spread.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    in_block = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.withColumn("_hi", F.sum("_c").over(in_block)).withColumn("_lo", F.col("_hi") - F.col("_c"))

    blocks = placed.groupBy("_pid", *keys).agg(F.sum("_c").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    blocks = blocks.checkpoint(eager=True)

    sizes = blocks.groupBy(*keys).agg(F.sum("_size").alias("_n"))
    prob_items = list(probs.items())
    wanted = (
        sizes.select(
            *keys,
            "_n",
            F.explode(F.array(*[F.lit(float(p)) for _, p in prob_items])).alias("_p"),
        )
        .withColumn("_h", F.col("_p") * (F.col("_n") - 1))
        .withColumn("_j", F.floor("_h").cast("long"))
        .withColumn("_frac", F.col("_h") - F.col("_j"))
        .select(
            *keys,
            "_p",
            "_frac",
            F.posexplode(F.array(F.col("_j"), F.least(F.col("_j") + 1, F.col("_n") - 1))).alias("_which", "_rank"),
        )
    )

    b = blocks.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_pid", "_offset", "_size")
    located = wanted.join(
        b,
        reduce(lambda x, y: x & y, [wanted[k].eqNullSafe(b[f"_b_{k}"]) for k in keys])
        & (wanted["_rank"] >= b["_offset"])
        & (wanted["_rank"] < b["_offset"] + b["_size"]),
    ).select(*keys, "_p", "_frac", "_which", (F.col("_rank") - F.col("_offset")).alias("_local"), "_pid")

    r = ranked.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("_pid").alias("_r_pid"), "_lo", "_hi", v)
    hits = located.join(
        r,
        (located["_pid"] == r["_r_pid"])
        & reduce(lambda x, y: x & y, [located[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
        & (located["_local"] >= r["_lo"])
        & (located["_local"] < r["_hi"]),
    ).select(*keys, "_p", "_frac", "_which", v)

    per_p = hits.groupBy(*keys, "_p").agg(
        F.max(F.when(F.col("_which") == 0, v)).alias("_x0"),
        F.max(F.when(F.col("_which") == 1, v)).alias("_x1"),
        F.max("_frac").alias("_frac"),
    )
    per_p = per_p.withColumn(
        "_q",
        F.when(F.col("_frac") == 0, F.col("_x0")).otherwise(
            F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0"))
        ),
    )
    wide = per_p.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_p") == F.lit(float(p)), F.col("_q"))).alias(name) for name, p in prob_items]
    )
    s = sizes.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_n").alias(count_col))
    joined = wide.join(s, _null_safe_pairs(wide, s, keys))
    return joined.select(*keys, count_col, *[name for name, _ in prob_items])


def _null_safe_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_s_{k}"]) for k in keys])


#: Largest group whose quantiles one aggregation buffer may hold: 10^6 values.
IN_MEMORY_LIMIT = 1_000_000


def _interpolate(xs, n, p: float):
    """x(j) + (h - j) * (x(j+1) - x(j)) with h = p * (n - 1), j = floor(h), over sorted ``xs``."""
    h = F.lit(float(p)) * (n - 1)
    j = F.floor(h).cast("int")
    frac = h - j
    x0 = F.element_at(xs, j + 1)
    x1 = F.element_at(xs, F.least(j + 2, n.cast("int")))
    return F.when(frac == 0, x0).otherwise(x0 + frac * (x1 - x0))


def quantiles_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    count_col: str = "n",
    in_memory_limit: int = IN_MEMORY_LIMIT,
) -> DataFrame:
    """Exact quantiles per group: one buffer for groups of checked small size,
    range partitioning for the rest. Same definition and output as ``exact_quantiles``."""
    keys = list(keys)
    v = F.col(value)
    values = df.where(v.isNotNull() & ~F.isnan(v)).select(*keys, value)
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    small = sizes.where(F.col("_size") <= in_memory_limit).drop("_size")
    large = sizes.where(F.col("_size") > in_memory_limit).drop("_size")

    def restrict(groups: DataFrame) -> DataFrame:
        g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys])
        cond = reduce(lambda x, y: x & y, [values[k].eqNullSafe(g[f"_g_{k}"]) for k in keys])
        return values.join(g, cond, "left_semi")

    sorted_values = restrict(small).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col), F.array_sort(F.collect_list(v)).alias("_xs")
    )
    in_memory = sorted_values.select(
        *keys, count_col, *[_interpolate(F.col("_xs"), F.col(count_col), p).alias(n) for n, p in probs.items()]
    )
    if large.isEmpty():
        return in_memory
    return in_memory.unionByName(exact_quantiles(restrict(large), keys, value, probs, count_col))
