"""Exact top-k search with vector approximations.

Each component is rounded down to one of 64 cells, which bounds a vector's inner
product with a query from both sides. A scan of the cells leaves few vectors;
these are read in the order of their bounds until no unread one can reach the
k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.vectors import SCORES_AT_ONCE, Search, WholeVectors, distinct_seekers, search_all, whole_vectors
from tradestat.operators.ranking import top_per_group

CELLS = 64
#: Exact vectors read at a time.
READ = 32


class Approximations:
    """The vectors of one part and their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.least = vectors.min(axis=0).astype(np.int64)
        self.width = (vectors.max(axis=0) - self.least) // CELLS + 1
        self.cells = ((vectors - self.least) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that each vector can score with each query, and how far below that its score can lie."""
        weights = (queries * self.width).astype(float)
        scores = np.empty((len(queries), len(self.ids)))
        step = max(1, SCORES_AT_ONCE // max(1, queries.shape[1]))
        for low in range(0, len(self.ids), step):
            scores[:, low : low + step] = weights @ self.cells[low : low + step].T.astype(float)
        spread = np.abs(queries) @ (self.width - 1)
        scores += (queries @ self.least + np.maximum(queries, 0) @ (self.width - 1))[:, None]
        return scores, spread + 1e-12 * np.abs(scores).max(axis=1)  # the second term covers rounding of very large scores

    def best(self, query: np.ndarray, most: np.ndarray, spread: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k vectors that score highest, ties to smaller ids."""
        k = min(k, len(most))
        sure = np.partition(most, -k)[-k] - spread  # k vectors score at least this
        near = np.flatnonzero(most >= sure - spread * 1e-9)
        near = near[np.argsort(-most[near], kind="stable")]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for low in range(0, len(near), READ):
            if len(ids) == k and most[near[low]] < scores[-1]:
                break
            read = near[low : low + READ]
            ids = np.concatenate([ids, self.ids[read]])
            scores = np.concatenate([scores, self.vectors[read].astype(np.int64) @ query])
            order = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores


def _search(form: WholeVectors, k: int):
    def build(rows: pa.Table) -> Search:
        part = Approximations(rows.column("vec_id").to_numpy(), form.read(rows.column("v").combine_chunks()))

        def search(seekers: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            queries, names = form.read(seekers.column("v")).astype(np.int64), seekers.column("seeker").to_numpy()
            step = max(1, SCORES_AT_ONCE // len(part.ids))
            for low in range(0, len(names), step):
                most, spread = part.bounds(queries[low : low + step])
                found = [part.best(q, m, s, k) for q, m, s in zip(queries[low : low + step], most, spread)]
                owner = np.repeat(names[low : low + step], [len(ids) for ids, _ in found])
                ids, scores = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"seeker": owner, "vec_id": ids, "score": scores})

        return search

    return build


def nearest_vectors(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k other rows with the highest inner product of each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all rows are
    searched. Components are floor(scale * x) and ties go to the smaller id.
    Rows without an id or a vector, or with a null or non-finite component, take
    no part. Rows with the query's id are its own. Repeated rows are found as
    often as they occur, but a repeated query is answered once. An empty table
    gives an empty result.
    """
    rows, form = whole_vectors(vectors.select("vec_id", "embedding"), scale)
    rows = written(rows, "vectors")
    # Of equal vectors only the first k and the query itself can be among the best.
    candidates = written(top_per_group(rows, ["v"], [F.asc("vec_id")], k + 1).select("vec_id", "v"), "candidates")
    seekers, members = distinct_seekers(rows.where(F.col("vec_id") % every == 0))
    found = search_all(candidates, seekers.select("seeker", "v"), _search(form, k + 1), "seeker long, vec_id long, score long")
    order = [F.desc("score"), F.asc("vec_id")]
    best = written(top_per_group(found, ["seeker"], order, k + 1), "found")
    others = members.withColumnRenamed("vec_id", "query_id").join(best, "seeker").where("query_id != vec_id")
    return top_per_group(others, ["query_id", "seeker"], order, k, "rank").select("query_id", "rank", "vec_id", "score")
