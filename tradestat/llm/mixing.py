"""Mixing sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) whole
copies. The rest of the target is a sample without replacement: each document
draws a random number, its odds are divided by the odds of its inclusion
probability (the fraction of r), and the documents with the smallest quotients
are taken until the source's target is met. The cut is found in a histogram of
quotients, so no source is sorted as a whole, and draws are hashes of the
document, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.words import WORD

#: Sources in the order of their names take these weights in turn.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words.
SHARE = 1.5
#: No document is taken more often than this.
MOST_COPIES = 2
#: Steps of the quotient's scale at which a source can be cut.
STEPS = 1 << 16


def text_size(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number in (0, 1) fixed by seed, id and text; repeated rows draw the same."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Every source gets its weight's part of the mix, but at most ``most`` times
    its size; what is over goes to the others by weight. In the order of cap per
    unit of weight, the capped sources come first, which leaves one level for
    all others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))) + 1)
    ).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = weighted.withColumn(
        "level",
        (F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    )
    open_level = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(open_level).over(every)).select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _sampled(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with ``copies`` for every document and ``cut``, the last step of the scale that gets one more."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = written(
        targets.withColumn("copies", F.floor(rate + 1e-9)).withColumn(
            "chance", F.greatest(rate - F.col("copies"), F.lit(0.0))
        ),
        "mix-targets",
    )
    joined = sizes.join(planned.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    steps = joined.groupBy("source", _step().alias("step")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("step")
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    cuts = (
        steps.withColumn("middle", F.sum("words").over(upto) - F.col("words") / 2)
        .join(planned.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("words") > 0) & (F.col("middle") <= rest))
        .groupBy("source")
        .agg(F.max("step").alias("cut"))
        .withColumnRenamed("source", "cut_of")
    )
    return written(
        planned.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left").drop("cut_of").withColumnRenamed("source", "of"),
        "mix-plan",
    )


def _step() -> Column:
    """Where a document's quotient of odds lies on the scale; the expected cut is in its middle."""
    drawn, wanted = F.col("draw") / (1 - F.col("draw")), F.col("chance") / (1 - F.col("chance"))
    return F.floor(drawn / (drawn + wanted) * STEPS)


def _copies() -> Column:
    return (F.col("copies") + F.coalesce(_step() <= F.col("cut"), F.lit(False)).cast("long")).cast("long")


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``.

    ``taken`` is the number of words that the mix takes of the document, repeats
    counted. A null source is a source of its own, after all others; null and
    empty texts have no words, and a source without words has the target 0.
    Repeated rows are taken alike. An empty table gives an empty result.
    """
    sizes = written(
        docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), _draw(seed).alias("draw")), "mix-sizes"
    )
    plan = _sampled(sizes, source_targets(sizes, weights, share, most))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken.

    Only the table of sources meets the texts, so that these stay where they are.
    """
    sizes = written(docs.select("source", text_size(F.col("text")).alias("size"), _draw(seed).alias("draw")), "mix-sizes")
    plan = _sampled(sizes, source_targets(sizes, weights, share, most))
    rows = docs.select(F.struct("*").alias("document"), F.col("source"), _draw(seed).alias("draw"))
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select("document", F.explode(F.array_repeat(F.lit(0), _copies().cast("int"))))
        .select("document.*")
    )
