"""Hard negatives: rows of other labels that score almost as high as a positive.

Threshold joins find the rows that score at least so much with an anchor. Each
part of the table has inverted lists that leave out the last dimensions of a
vector when their norm shows that they can't reach the threshold alone. Partial
scores grow along the lists; the norms of what is left out prune them, and only
what remains is scored in full. Thresholds start high and fall until every
anchor has as many rows as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.vectors import SCORES_AT_ONCE, Search, WholeVectors, distinct_seekers, search_all, whole_vectors
from tradestat.operators.ranking import top_per_group

#: Dimensions that lists take or leave together.
STRIDE = 8
#: Thresholds for positives, as shares of the anchor's score with itself; the last round has none.
POSITIVE_BARS = (0.5, 0.25)
#: Thresholds for negatives, as multiples of the least score that a window takes.
NEGATIVE_BARS = (2.7, 1.8, 1.0)
ANY = 1 << 62

FOUND = "seeker long, low long, high long, vec_id long, score long"


class InvertedLists:
    """Vectors of one part, dimension by dimension, and the norms of their ends."""

    def __init__(self, vectors: np.ndarray):
        energy = (vectors.astype(float) ** 2).sum(axis=0)
        self.order = np.argsort(-energy, kind="stable")  # ends are short when strong dimensions come first
        self.vectors = vectors[:, self.order].astype(float)
        self.starts = np.arange(0, vectors.shape[1] + STRIDE, STRIDE)
        self.rest = self.norms(self.vectors)

    def norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector from each start on; 0 after the last dimension."""
        squares = np.stack([(vectors[:, s : s + STRIDE] ** 2).sum(axis=1) for s in self.starts])
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

    def reaching(self, anchors: np.ndarray, bars: np.ndarray) -> np.ndarray:
        """For each anchor and vector, whether their inner product can be at least the anchor's bar."""
        anchors = anchors[:, self.order].astype(float)
        norms = self.norms(anchors)
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.nan_to_num(bars / norms[0], nan=0.0, posinf=np.inf, neginf=-np.inf).min()
        # ends shorter than this are in no list: with every anchor they stay below its bar
        listed = (self.rest >= max(reach, 0.0)).sum(axis=0) if reach > 0 else np.full(len(self.vectors), len(self.starts))
        listed = np.minimum(listed, len(self.starts) - 1)
        by_length = np.argsort(-listed, kind="stable")
        listed = listed[by_length]
        partial = np.zeros((len(anchors), len(listed)))
        for i, start in enumerate(self.starts[:-1]):
            n = np.searchsorted(-listed, -i, "left")  # vectors with more than i strides in the lists
            if n:
                partial[:, :n] += anchors[:, start : start + STRIDE] @ self.vectors[by_length[:n], start : start + STRIDE].T
        slack = 1e-9 * norms[0] * self.rest[0].max()  # rounding never hides a row
        partial += norms[listed].T * self.rest[listed, by_length]
        out = np.empty(partial.shape, bool)
        out[:, by_length] = partial >= (bars - slack)[:, None]
        return out


def _search(form: WholeVectors, same_label: bool, take: int):
    def build(rows: pa.Table) -> Search:
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        vectors = form.read(rows.column("v").combine_chunks())
        lists = InvertedLists(vectors)

        def first(windows: list[dict], near: np.ndarray, anchor: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
            scores = vectors[near].astype(np.int64) @ anchor
            order = np.lexsort([ids[near], -scores])
            near, scores = near[order], scores[order]
            for window in windows:
                low = np.searchsorted(-scores, -window["high"], "left")
                high = min(low + take, np.searchsorted(-scores, -window["low"], "right"))
                yield window["low"], window["high"], ids[near[low:high]], scores[low:high]

        def search(seekers: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            anchors, bars = form.read(seekers.column("v")).astype(np.int64), seekers.column("bar").to_numpy()
            names, own = seekers.column("seeker").to_pylist(), seekers.column("own_label").to_numpy()
            step = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, len(names), step):
                some = slice(at, at + step)
                fits = lists.reaching(anchors[some], bars[some]) & ((labels == own[some, None]) == same_label)
                found = [
                    (name, *rows)
                    for name, anchor, windows, fit in zip(names[some], anchors[some], seekers.column("windows")[some].to_pylist(), fits)
                    for rows in first(windows, np.flatnonzero(fit), anchor)
                ]
                counts = [len(x[3]) for x in found]
                columns = [np.repeat(np.array([x[i] for x in found], np.int64), counts) for i in range(3)]
                columns += [np.concatenate([x[i] for x in found]) for i in (3, 4)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], [x.split()[0] for x in FOUND.split(", ")])

        return search

    return build


def best_in_windows(
    vectors: DataFrame, form: WholeVectors, seekers: DataFrame, bars: Sequence[Column], take: int, same_label: bool
) -> DataFrame:
    """The first ``take`` rows of every window of scores: ``seeker, low, high, vec_id, score``.

    ``seekers`` have ``seeker, own_label, v, square, windows``. Each round joins
    at the next of the ``bars``; a window is done when it is full or reaches no
    lower than the bar. The last bar must lie at or below all windows.
    """
    window, rounds = ["seeker", "low", "high"], []
    order = [F.desc("score"), F.asc("vec_id")]
    for bar in bars:
        seekers = written(seekers.withColumn("bar", bar.cast("long")), "open-windows")
        if seekers.isEmpty():
            break
        found = search_all(vectors, seekers.drop("square"), _search(form, same_label, take), FOUND)
        best = written(top_per_group(found, window, order, take), "found")
        rounds.append(best)
        full = best.where(F.col("score") >= F.col("low")).groupBy(window).agg(F.count("*").alias("n"), F.min("score").alias("last"))
        full = full.where(F.col("n") >= take).groupBy("seeker").agg(F.collect_list(F.struct("low", "high", "last")).alias("full"))
        # below the bar a round sees only some rows, so these fill no window
        done = F.filter("full", lambda x: x["last"] >= F.col("bar"))
        done = F.coalesce(F.transform(done, lambda x: F.struct(x["low"], x["high"])), F.array().cast("array<struct<low:long,high:long>>"))
        left = F.array_except(F.filter("windows", lambda x: x["low"] < F.col("bar")), done)
        seekers = seekers.join(full, "seeker", "left").withColumn("windows", left).where(F.size("windows") > 0).drop("full", "bar")
    if not rounds:
        return vectors.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    everything = rounds[0]
    for more in rounds[1:]:
        everything = everything.union(more)
    return written(top_per_group(everything.distinct(), window, order, take, "rank"), "best")


def hard_negatives(
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    between: tuple[int, int] = (30, 90),
    every: int = 100,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. The
    positives of an anchor are the other rows of its label that score highest
    with it. For each of them, the negatives are the highest-scoring rows of other
    labels whose score lies ``between`` these percentages of the positive's.
    Scores are inner products of floor(scale * x), and ties go to the smaller id.

    Rows without an id, label or vector, or with a null or non-finite component,
    take no part. Rows with an anchor's id are its own; repeated rows count once.
    A positive with a negative score has no negatives. An empty table gives an
    empty result.
    """
    rows, form = whole_vectors(vectors.where("label is not null").select("vec_id", "embedding", "label"), scale, "label")
    rows = written(rows.distinct(), "vectors")
    # Of equal vectors with one label only the first few can be among the best.
    candidates = top_per_group(rows, ["v", "label"], [F.asc("vec_id")], max(positives + 1, negatives))
    candidates = written(candidates.select("vec_id", "v", "label"), "candidates")
    seekers, members = distinct_seekers(rows.where(F.col("vec_id") % every == 0), "label")
    members = members.withColumnRenamed("vec_id", "anchor_id")
    seekers = seekers.withColumnRenamed("label", "own_label")

    anywhere = F.array(F.struct(F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")))
    bars = [*(F.col("square") * share for share in POSITIVE_BARS), F.lit(-ANY)]
    alike = best_in_windows(candidates, form, seekers.withColumn("windows", anywhere), bars, positives + 1, True)
    alike = alike.select("seeker", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    low, high = (F.col("positive_score") * percent for percent in between)
    bounds = {"low": F.call_function("div", low + 99, F.lit(100)), "high": F.call_function("div", high, F.lit(100))}
    alike = written(alike.withColumns(bounds), "positives")
    windows = alike.where("positive_score >= 0").groupBy("seeker").agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    bars = [F.array_min("windows")["low"] * times for times in NEGATIVE_BARS]
    other = best_in_windows(candidates, form, seekers.join(windows, "seeker"), bars, negatives, False)

    pairs = members.join(alike, "seeker").where("anchor_id != positive_id")
    pairs = top_per_group(pairs, ["anchor_id", "seeker"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    found = pairs.join(other, ["seeker", "low", "high"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
