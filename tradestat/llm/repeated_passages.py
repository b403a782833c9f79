"""Repeated passages: words that an earlier document already has in the same order.

A window is ``WINDOW`` consecutive words. The minimiser of a window is the
smallest hash among its runs of ``SEED`` words, so equal windows have equal
minimisers, and neighbouring windows mostly share theirs. Neighbours with one
minimiser travel as one packed string of window fingerprints to the bucket of
that minimiser, where sorting brings equal windows together and shows which
document has each one first.

A passage that very many documents share gives its minimisers very many strings.
Those minimisers are counted beforehand; their strings stay where they are, and
a table of the windows that occur in several documents is sent to them instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.words import find_words, hash_words, mix, text_of, text_slices

WINDOW = 50
SEED = 8
#: Packed strings per bucket, and the number from which a minimiser gets the other way.
BUCKET = 40_000
COMMON = 4_000

STRINGS = "minimiser long, doc_id long, text_key long, start int, windows binary"
SPANS = "text_key long, low int, high int"


def _joined(a: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of longer runs from those of two shorter ones, the second ``gap`` words later."""
    return mix(a[: max(0, len(a) - gap)] * np.uint64(0x9E3779B97F4A7C15) + a[gap:])


def _run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words, by doubling."""
    length = 1
    while 2 * length <= n:
        hashes, length = _joined(hashes, length), 2 * length
    return _joined(hashes, n - length) if n > length else hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    length = 1
    while 2 * length <= width:
        values, length = np.minimum(values[: max(0, len(values) - length)], values[length:]), 2 * length
    gap = width - length
    return np.minimum(values[: max(0, len(values) - gap)], values[gap:]) if gap else values


def _strings(column: pa.Array, window: int) -> Iterator[tuple[slice, np.ndarray, ...]]:
    """Per slice of texts: minimiser, text, first word and fingerprints of each packed string."""
    for texts in text_slices(column):
        words = find_words(texts.data, texts.bounds)
        hashes = hash_words(texts.data, words)
        owner = text_of(words, window)
        seed = min(SEED, window)
        minima = _window_minima(_run_hashes(hashes, seed), window - seed + 1)
        prints = _run_hashes(hashes, window)
        inside = np.flatnonzero(owner >= 0)
        if len(inside):
            new = np.ones(len(inside), bool)
            new[1:] = (minima[inside[1:]] != minima[inside[:-1]]) | (owner[inside[1:]] != owner[inside[:-1]])
            first = np.flatnonzero(new)
            at = inside[first]
            bounds = np.append(first, len(inside))
            yield texts.rows, minima[at].view(np.int64), owner[at], at - words.first[owner[at]], prints[inside], bounds


def _minimiser_counts(docs: DataFrame, window: int) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, minimisers, *_ in _strings(batch.column("text"), window):
                values, n = np.unique(minimisers, return_counts=True)
                yield pa.RecordBatch.from_pydict({"minimiser": values, "n": n})

    found = docs.select("text").mapInArrow(counted, "minimiser long, n long")
    return found.groupBy("minimiser").agg(F.sum("n").alias("n"))


def _packed_strings(docs: DataFrame, window: int) -> DataFrame:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, minimisers, owner, start, prints, bounds in _strings(batch.column("text"), window):
                ends = pa.py_buffer((bounds * 8).astype(np.int32))
                binary = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, ends, pa.py_buffer(prints)])
                ids, keys = (batch.column(x).slice(rows.start, rows.stop - rows.start).take(pa.array(owner)) for x in ("doc_id", "text_key"))
                columns = [pa.array(minimisers), ids.cast(pa.int64()), keys, pa.array(start.astype(np.int32)), binary]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in STRINGS.split(", ")])

    return docs.where("doc_id is not null").select("doc_id", _text_key(), "text").mapInArrow(packed, STRINGS)


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _unpacked(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints mixed with their minimisers, the row of each, and its place in the row's string."""
    column = table.column("windows")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    prints = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].copy().view(np.uint64)
    sizes = np.diff(offsets) // 8
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(prints)) - np.repeat((offsets[:-1] - offsets[0]) // 8, sizes)
    return prints ^ mix(table.column("minimiser").to_numpy().view(np.uint64))[row], row, place


def _spans(table: pa.Table | pa.RecordBatch, row: np.ndarray, place: np.ndarray, window: int) -> pa.Table:
    """Word ranges that the given windows cover, one for each unbroken sequence of windows."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    start = table.column("start").to_numpy()[row[first]]
    low, high = start + place[first], start + place[last] + window
    keys = table.column("text_key").to_numpy()[row[first]]
    return pa.table({"text_key": keys, "low": low.astype(np.int32), "high": high.astype(np.int32)})


def _repeats(docs: DataFrame, window: int) -> DataFrame:
    """Ranges of words that windows of documents with a smaller id cover."""
    counts = written(_minimiser_counts(docs, window), "minimisers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = written(counts.where(F.col("n") > COMMON).select("minimiser", F.lit(True).alias("common")), "common-minimisers")
    strings = _packed_strings(docs, window)

    def sorted_out(table: pa.Table) -> pa.Table:
        prints, row, place = _unpacked(table)
        ids = table.column("doc_id").to_numpy()[row]
        order = np.lexsort((ids, prints))
        new = np.ones(len(order), bool)
        new[1:] = prints[order[1:]] != prints[order[:-1]]
        first_id = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        seen = np.zeros(len(order), bool)
        seen[order] = ids[order] > first_id
        return _spans(table, row[seen], place[seen], window)

    bucket = F.pmod("minimiser", F.lit(total // BUCKET + 1)).alias("bucket")
    rare = strings.join(common, "minimiser", "left_anti") if common.head(1) else strings
    spans = rare.groupBy(bucket).applyInArrow(sorted_out, SPANS)
    if common.head(1):
        spans = spans.union(_common_repeats(written(strings.join(common, "minimiser", "left_semi"), "common-strings"), window))
    return spans


def _common_repeats(strings: DataFrame, window: int) -> DataFrame:
    """The same for the strings of minimisers that very many documents share."""

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, row, _ = _unpacked(batch)
            ids = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((ids, prints))
            new = np.flatnonzero(np.append(True, prints[order[1:]] != prints[order[:-1]])[: len(order)])
            last = np.append(new[1:], len(order))[: len(new)] - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "minimiser": batch.column("minimiser").to_numpy()[row[order[new]]],
                    "print": prints[order[new]].view(np.int64),
                    "low": ids[order[new]],
                    "high": ids[order[last]],
                }
            )

    found = strings.mapInArrow(owners, "minimiser long, print long, low long, high long")
    shared = found.groupBy("minimiser", "print").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    tables = shared.groupBy("minimiser").agg(F.sort_array(F.collect_list(F.struct("print", "low"))).alias("owners"))
    tables = written(tables.select("minimiser", "owners.print", "owners.low"), "common-windows")

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            prints, row, place = _unpacked(batch)
            ids = batch.column("doc_id").to_numpy()[row]
            seen = np.zeros(len(row), bool)
            minimisers = batch.column("minimiser").to_numpy()
            for value, first in zip(*np.unique(minimisers, return_index=True)):
                if value not in known:
                    known = {value: tuple(batch.column(x)[int(first)].values.to_numpy() for x in ("print", "low"))}
                keys, low = known[value]
                own = np.flatnonzero(minimisers[row] == value)
                at = np.minimum(np.searchsorted(keys, prints[own].view(np.int64)), len(keys) - 1)
                seen[own] = (keys[at] == prints[own].view(np.int64)) & (low[at] < ids[own])
            yield from _spans(batch, row[seen], place[seen], window).to_batches()

    return strings.join(tables, "minimiser").mapInArrow(looked_up, SPANS)


REMAINDER = "n_words long, n_removed long, kept_text string"


def _remainder(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """Each text without the words that its ranges cover."""
    rows = []
    for text, low, high in zip(texts, lows, highs):
        words = (text.as_py() or "").encode().split()
        kept = words
        if low.is_valid:
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, low.values.to_numpy(), 1)
            np.add.at(gone, high.values.to_numpy(), -1)
            kept = [word for word, covered in zip(words, np.cumsum(gone).tolist()) if not covered]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    columns = zip(*rows) if rows else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["n_words", "n_removed", "kept_text"])


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    A word goes if a window of ``window`` words covers it whose words also stand,
    in this order and unchanged, in a document with a smaller ``doc_id``; windows
    are judged on the texts as they came. ``kept_text`` joins the other words by
    one space. Null and short texts lose nothing, nor do documents without an id,
    which take nothing from others either. Rows that repeat an id are one document:
    they take nothing from each other. An empty table gives an empty result.
    """
    spans = _repeats(docs, window).groupBy("text_key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    rows = docs.select("doc_id", "text", _text_key()).join(spans, "text_key", "left")
    remainder = F.arrow_udf(_remainder, REMAINDER)
    return rows.select("doc_id", remainder("text", "low", "high").alias("r")).select("doc_id", "r.*")
