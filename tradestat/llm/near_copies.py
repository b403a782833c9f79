"""Near copies: bottom-k sketches, inverted lists, and exact Jaccard similarity.

A document is the set of its word shingles. Its sketch holds the ``SKETCH``
smallest hashes of the set under one hash function. Documents with equal sets
are one class from the start. Inverted lists then hold, for every run of
``RUN`` consecutive sketch values, the classes that retain it: of two similar
sets nearly all small hashes agree, so they share many such runs, while a
common phrase alone gives few. Sketches of the union estimate the similarity of
the candidates, and the whole sets confirm it.

A list of thousands of near copies would give millions of pairs. So the members
of long lists are first compared with one of them only, the list's centre. All
lists with one centre then form a bundle. Members that are not yet in the
centre's component are compared with the whole bundle in blocks: a task counts
what the sets of two blocks share as a matrix product and returns only which
components belong together, so no table of pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.components import components
from tradestat.llm.storage import written
from tradestat.llm.words import Texts, find_words, hash_runs, hash_words, lower_ascii, text_slices
from tradestat.operators.key_filter import possible_matches, split_by_match

#: Hash values in a sketch, and consecutive ones that make a list. At a similarity of 0.8 two sets
#: miss each other with a probability of about 0.8 ** SKETCH; sets of up to SKETCH shingles never do.
SKETCH = 64
RUN = 4
#: Smaller sets also use shorter runs, which similar sets of that size are sure to share: largest size by run.
SHORT_RUNS = {3: 15, 2: 5}
#: Classes in a list that are all compared with each other at once.
SHORT_LIST = 8
#: Members of a bundle in one block, and their shingles, on average.
BLOCK = 256
BLOCK_SHINGLES = 1 << 20
#: Shingles in one step of the matrix product.
STEP = 1 << 13
#: By how much a sketch may underestimate the similarity: four standard deviations.
SLACK = 0.2

SKETCHES = "doc_id long, text_key long, n_shingles long, set_hash binary, sketch array<long>"


def _shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    data = lower_ascii(texts.data)
    words = find_words(data, texts.bounds)
    hashes = hash_words(data, words)
    ends = zip(words.first, words.first[1:])
    return [np.unique(hash_runs(hashes[low:high], min(size, high - low))) if high > low else hashes[:0] for low, high in ends]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document, the number, the digest and the smallest hashes of its shingles."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sets = _shingle_sets(texts, size)
                ends = np.cumsum([0, *(min(len(x), SKETCH) for x in sets)])
                smallest = np.concatenate([x[:SKETCH] for x in sets])
                rows = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        rows.column("text_key"),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((smallest >> np.uint64(1)).astype(np.int64))),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_hash", "sketch"],
                )

    return docs.select("doc_id", _text_key(), "text").mapInArrow(sketched, SKETCHES)


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _list_keys(sketch: Column, n: Column) -> Column:
    """Hashes of the runs of a sketch that name its inverted lists."""

    def of_length(run: int) -> Column:
        starts = F.when(F.size(sketch) >= run, F.sequence(F.lit(1), F.size(sketch) - run + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(sketch, i, F.lit(run))))

    none = F.array().cast("array<long>")
    short = [F.when(n <= most, of_length(run)).otherwise(none) for run, most in SHORT_RUNS.items()]
    return F.array_distinct(F.concat(of_length(RUN), *short))


def _candidates(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose sketches look similar, with the keys of their texts."""
    pairs = written(pairs, "pairs")
    paired = possible_matches(classes, pairs.select(F.explode(F.array("a", "b")).alias("node")), ["node"])
    for side in "ab":
        found = paired.select(F.col("node").alias(side), F.struct("sketch", "text_key").alias(f"of_{side}"))
        pairs = pairs.join(found, side)
    shared = F.array_intersect("of_a.sketch", "of_b.sketch")
    union = F.slice(F.array_sort(F.array_union("of_a.sketch", "of_b.sketch")), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, shared)) / F.size(union)
    return written(
        pairs.where(estimate >= percent / 100 - SLACK).select(
            "a", "b", F.col("of_a.text_key").alias("key_a"), F.col("of_b.text_key").alias("key_b")
        ),
        "candidates",
    )


def _texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts that comparisons need, one row for each key."""
    keys = written(keys.distinct(), "text-keys")
    texts = possible_matches(docs.select(_text_key(), "text"), keys, ["text_key"])
    return written(texts.dropDuplicates(["text_key"]).join(keys, "text_key"), "texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidates ``a, b`` whose whole sets are similar."""
    texts = texts.select("text_key", F.col("text").cast("binary").alias("text"))
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("text_key").alias(f"key_{side}"), F.col("text").alias(f"text_{side}")), f"key_{side}")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(64)
        def shingles(text: bytes) -> frozenset:
            words = text.lower().split()
            n = min(size, len(words))
            return frozenset(zip(*(words[i:] for i in range(n))))

        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                a, b = shingles(a.as_py()), shingles(b.as_py())
                both = len(a & b)
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return written(pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirmed, "a long, b long"), "links")


def _similar_sizes(percent: int) -> Column:
    """Whether two sets are close enough in size to be similar at all."""
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (F.col("a") != F.col("b"))


def _shared(sets: list[np.ndarray], left: np.ndarray) -> np.ndarray:
    """How many values each set named by ``left`` shares with every other set; with itself it may count fewer."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[value] > 1
    owner, value = owner[common], (np.cumsum(times > 1) - 1)[value[common]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    both = np.zeros((len(left), len(sets)))
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, STEP):
        step = slice(*np.searchsorted(value, [low, low + STEP]))
        holds = np.zeros((len(sets), STEP), np.float32)
        holds[owner[step], value[step] - low] = 1
        both += holds[left] @ holds.T
    return both


def _joined(alike: np.ndarray, left: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The smallest root that links lead to from each member; ``alike`` has a row for each one of ``left``."""
    none = np.iinfo(np.int64).max
    while True:
        least = root.copy()
        least[left] = np.minimum(root[left], np.where(alike, root, none).min(1))
        least = np.minimum(least, np.where(alike, least[left][:, None], none).min(0))
        if (least == root).all():
            return root
        root = least


def _bundle_links(bundles: DataFrame, roots: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between components that have similar sets in one bundle.

    Members outside the centre's component make the rows of a grid of blocks and
    all members its columns; each cell of the grid is one group for a task.
    """
    homes = roots.select(F.col("node").alias("centre"), F.col("root").alias("home"))
    placed = (
        bundles.join(roots, "node", "left")
        .join(homes, "centre", "left")
        .join(classes.select("node", "text_key", "n_shingles"), "node")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("apart", F.col("root") != F.coalesce("home", "centre"))
    )
    placed = written(placed.select("centre", "node", "root", "text_key", "n_shingles", "apart"), "bundles")

    def blocks(members: Column) -> Column:
        n, shingles = F.count(F.when(members, 1)), F.sum(F.when(members, F.col("n_shingles")))
        return F.greatest(F.ceil(n / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")

    grids = placed.groupBy("centre").agg(blocks(F.col("apart")).alias("height"), blocks(F.lit(True)).alias("width")).where("height > 0")
    placed = placed.join(grids, "centre")
    cell = ["centre", "node", "root", "text_key"]

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = placed.where("apart").select(*cell, F.lit(True).alias("left"), dealt("height").alias("i"), every("width").alias("j"))
    right = placed.select(*cell, F.lit(False).alias("left"), every("height").alias("i"), dealt("width").alias("j"))

    def compared(members: pa.Table) -> pa.Table:
        sets = [x for part in text_slices(members.column("text")) for x in _shingle_sets(part, size)]
        left = np.flatnonzero(members.column("left").to_numpy())
        root = members.column("root").to_numpy()
        both, n = _shared(sets, left), np.array([len(x) for x in sets])
        least = _joined(100 * both >= percent * (n[left][:, None] + n - both), left, root) if len(left) else root
        links = np.unique(np.stack([root, least])[:, root != least], axis=1)
        return pa.table({"a": links[0], "b": links[1]})

    cells = left.union(right).join(possible_matches(texts, placed, ["text_key"]), "text_key").select("centre", "i", "j", "left", "root", "text")
    return written(cells.groupBy("centre", "i", "j").applyInArrow(compared, "a long, b long"), "bundle-links")


def _class_links(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all classes with similar sets."""
    postings = classes.select("node", F.col("n_shingles").alias("n"), F.explode(_list_keys(F.col("sketch"), F.col("n_shingles"))).alias("key"))
    lengths = written(postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1"), "list-lengths")
    lists = written(possible_matches(postings, lengths, ["key"]).join(lengths, "key"), "inverted-lists")

    def pairs(left: DataFrame, right: DataFrame, on: Column) -> DataFrame:
        a = left.select("key", *(F.col(x).alias(f"{x}_a") for x in left.columns if x != "key")).withColumnRenamed("node_a", "a")
        b = right.select("key", *(F.col(x).alias(f"{x}_b") for x in right.columns if x != "key")).withColumnRenamed("node_b", "b")
        return a.join(b, "key").where(_similar_sizes(percent) & on).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    short, long = lists.where(F.col("length") <= SHORT_LIST), lists.where(F.col("length") > SHORT_LIST)
    # a text that others were copied from shares the most runs with all of them, so it is the best one to compare with
    reach = long.groupBy("node").agg(F.sum("length").alias("reach"))
    centres = (
        long.join(reach, "node").groupBy("key").agg(F.max(F.struct("reach", "node", "n")).alias("top")).select("key", "top.node", "top.n")
    )
    first = pairs(short, short, F.col("a") < F.col("b")).union(pairs(centres, long, F.lit(True))).distinct()
    candidates = _candidates(first, classes, percent)
    members = classes.join(long.select("node").distinct(), "node", "left_semi").select("text_key")
    texts = _texts(docs, candidates.select(F.explode(F.array("key_a", "key_b")).alias("text_key")).union(members))
    roots = components(_confirmed(candidates, texts, size, percent))
    bundles = long.join(centres.select("key", F.col("node").alias("centre")), "key").select("centre", "node").distinct()
    return roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_bundle_links(bundles, roots, classes, texts, size, percent))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` / 100, in any capitals of
    A-Z; a text of fewer words is one shingle. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and that document is the one to keep. Null
    and empty texts are linked with nothing and stay. Rows that repeat an id and
    a text share their component; a null id is never the smallest unless a
    component has no other, and such rows stay. An empty table gives an empty result.
    """
    found = _components(docs, size, percent)
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def _components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    rows = written(_sketches(docs, size).withColumn("row", F.monotonically_increasing_id()), "sketches")
    sets = rows.where("n_shingles > 0").groupBy("set_hash").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    sets = written(sets, "sets")
    classes = written(_first_of_each_set(rows, sets).withColumnRenamed("row", "node").drop("set_hash"), "classes")
    roots = components(_class_links(classes, docs, size, percent))
    rooted = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count("*").alias("sets"))
    placed = rooted.join(least, "root").select("set_hash", "component_id")
    return rows.drop("sketch").join(placed, "set_hash", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _first_of_each_set(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The first row of each set. Sketches are only shuffled if their set may repeat an earlier one."""
    rows = rows.where("n_shingles > 0")
    repeats = written(rows.select("row").join(sets, F.col("row") == F.col("node"), "left_anti"), "repeats")
    some, others = split_by_match(rows, repeats, ["row"])
    return others.unionByName(some.join(repeats, "row", "left_anti"))


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each component."""
    found = _components(docs, size, percent)
    kept = found.where(F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))).select("text_key").distinct()
    texts = docs.select(F.struct("*").alias("document"), _text_key())
    return texts.join(kept, "text_key", "left_semi").select("document.*")
