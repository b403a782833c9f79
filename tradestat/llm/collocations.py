"""Phrase mining: runs of words that occur together more often than their parts suggest.

Counts of words and phrases lie in two orders, by what comes before the last
word and by what comes after the first. Merge joins walk the orders of
neighbouring lengths side by side, so that each phrase meets the counts of all
its beginnings and ends, and the longest phrases that extend it.

Words and phrases are counted by 64-bit hashes, sorted and packed: first all words,
then the pairs of frequent words, then the triples whose two pairs are frequent, and
so on. A bitmap of fixed size with the frequent ones reaches every task. Texts lie in
numbered chunks, and each frequent phrase is spelled out once, by one of the chunks
that hold it, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.words import Words, hash_runs, hash_words, lower_ascii
from tradestat.operators.ranking import top_per_group

#: Characters that end a piece; no phrase reaches over one.
PIECE_END = b".,;:!?\n\x0b\x0c\r"
#: Language of texts that name none.
NO_LANG = "und"
#: Bits of the filter of frequent phrases, 16 MB, as a power of 2.
FILTER_BITS = 27
#: The same for the filter of the phrases that one chunk spells out.
LIKELY_BITS = 22
#: Hashes that one bucket holds on average, at most.
BUCKET_HASHES = 1 << 21
CHARS_PER_HASH = 6
#: Bytes of the texts that are hashed together, and of those that a task takes at once.
CHUNK_CHARS = 16 << 20
SLICE_CHARS = 1 << 20

COUNTED = "chunk long, runs binary, times binary"

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(PIECE_END)] = 2


class Tokens(NamedTuple):
    """Words of some texts, each followed by one space in ``text``, and the number of each word's piece and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray

    def runs(self, size: int, lang: str) -> np.ndarray:
        """A hash of the ``size`` words from each word on, in this language."""
        return hash_runs(self.hashes, size) ^ np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()))

    def together(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on lie in one piece."""
        return self.piece[size - 1 :] == self.piece[: max(0, len(self.piece) - size + 1)]

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at the given words."""
        start, end = self.start[first], self.end[first + size - 1]
        bounds = np.concatenate([[0], np.cumsum(end - start)])
        chars = self.text[np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(chars))


def tokens(texts: pa.Array) -> Tokens:
    """Words in lower case (A-Z only), split at spaces, tabs and the ends of pieces; null is an empty text."""
    joined = b"\n".join(x.as_buffer() for x in texts.cast(pa.large_binary()) if x.is_valid)
    data = lower_ascii(np.frombuffer(joined + b"\n", np.uint8))
    kind = _KIND[data]
    inside = kind == 0
    after = ~inside
    after[0] = False
    after[1:] &= inside[:-1]
    kept = inside | after
    last = np.flatnonzero(after[kept])
    ends = kind == 2
    text = np.where(after, np.uint8(32), data)[kept]
    start = np.concatenate([[0], last[:-1] + 1])[: len(last)]
    hashes = hash_words(text, Words(start, last, np.array([0, len(last)])))
    return Tokens(text, start, last, (np.cumsum(ends) - ends)[after], hashes)


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """The column in slices of about ``SLICE_CHARS`` bytes, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_CHARS, "right")))
        yield column.slice(at, to - at)
        at = to


def _by_lang(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[str, Tokens]]:
    """The words of the batch, a slice of one language at a time."""
    for lang in pc.unique(batch.column("lang")):
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
        for part in _slices(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts):
            yield lang.as_py(), tokens(part)


def _in_chunks(docs: DataFrame) -> DataFrame:
    """``lang, text, chunk``: the texts in chunks of about ``CHUNK_CHARS`` bytes."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(size)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + (ends - size) // CHUNK_CHARS)], ["lang", "text", "chunk"])
            before = int(ends[-1]) if len(ends) else before

    lang = F.coalesce(F.col("lang"), F.lit(NO_LANG)).alias("lang")
    return written(docs.select(lang, "text").mapInArrow(numbered, "lang string, text string, chunk long"), "texts")


def _within(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _frequent_runs(texts: DataFrame, size: int, least: int, bits: int, shorter: Broadcast | None) -> DataFrame:
    """The hashes of all runs of ``size`` words that occur ``least`` times or more in a language, and how often they do.

    Each hash stands at one of the chunks that hold its run. Rows with a null
    chunk are the parts of a bitmap of all these hashes, in the order of ``times``.
    ``shorter`` is the bitmap of the runs of one word less; only what begins and
    ends with one of them can be frequent.
    """

    def packed(chunk: int, values: list[np.ndarray]) -> pa.RecordBatch:
        runs, times = np.unique(np.concatenate(values), return_counts=True)
        times = times.astype(np.uint32)
        cuts = np.searchsorted(runs, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        cuts = np.append(cuts, len(runs)).tolist()
        rows = [(i, low, high) for i, (low, high) in enumerate(zip(cuts, cuts[1:])) if low < high]
        rows = [{"bucket": i, "chunk": chunk, "runs": runs[low:high].tobytes(), "times": times[low:high].tobytes()} for i, low, high in rows]
        return pa.RecordBatch.from_pylist(rows, pa.schema({"bucket": pa.int32(), "chunk": pa.int64(), "runs": pa.binary(), "times": pa.binary()}))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, chunk = [], None
        for batch in batches:
            for at in pc.unique(batch.column("chunk")):
                if found and at.as_py() != chunk:
                    yield packed(chunk, found)
                    found = []
                chunk = at.as_py()
                for lang, words in _by_lang(batch.filter(pc.equal(batch.column("chunk"), at))):
                    kept = words.together(size)
                    if shorter is not None:
                        known = _within(shorter.value, words.runs(size - 1, lang))
                        kept &= known[:-1] & known[1:]
                    found.append(words.runs(size, lang)[kept])
        if found:
            yield packed(chunk, found)

    def counted(table: pa.Table) -> pa.Table:
        runs, times = _numbers(table["runs"], np.uint64), _numbers(table["times"], np.uint32)
        chunks = np.repeat(table["chunk"].to_numpy(), pc.binary_length(table["runs"]).to_numpy() // 8)
        order = np.argsort(runs)
        runs = runs[order]
        first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
        n = np.add.reduceat(times[order].astype(np.int64), first)
        copies = np.diff(first, append=len(runs)).astype(np.uint64)
        runs = runs[first]
        chunks = chunks[order[first + (runs % copies).astype(np.int64)]]  # deals the runs evenly among their chunks
        often = np.flatnonzero(n >= least)
        often = often[np.argsort(chunks[often], kind="stable")]
        runs, n, chunks = runs[often], n[often], chunks[often]

        bucket = table["bucket"][0].as_py()
        part = np.zeros(1 << (FILTER_BITS - bits), bool)
        part[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64) - (bucket << (FILTER_BITS - bits))] = True
        rows = [{"chunk": None, "runs": np.packbits(part, bitorder="little").tobytes(), "times": bucket.to_bytes(4)}]
        at = [*np.flatnonzero(np.diff(chunks, prepend=-1)).tolist(), len(runs)]
        rows += [{"chunk": int(chunks[low]), "runs": runs[low:high].tobytes(), "times": n[low:high].tobytes()} for low, high in zip(at, at[1:])]
        return pa.Table.from_pylist(rows, pa.schema({"chunk": pa.int64(), "runs": pa.binary(), "times": pa.binary()}))

    found = texts.mapInArrow(hashed, "bucket int, chunk long, runs binary, times binary")
    return written(found.groupBy("bucket").applyInArrow(counted, COUNTED), "frequent-runs")


def _bitmap(frequent: DataFrame, bits: int) -> np.ndarray:
    bitmap = np.zeros((1 << bits, 1 << (FILTER_BITS - bits - 3)), np.uint8)
    for row in frequent.where("chunk IS NULL").collect():  # 2 ** FILTER_BITS bits in all
        bitmap[int.from_bytes(row["times"])] = np.frombuffer(row["runs"], np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, phrase, size, n``: how often each phrase of up to ``longest`` words occurs that is found ``least`` times.

    Rows of size 0 have no phrase and add up to the number of all words of their language.
    """
    texts = _in_chunks(docs)
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(6, int(chars / CHARS_PER_HASH / BUCKET_HASHES).bit_length()), FILTER_BITS - 3)
    frequent, shorter = [], None
    for size in range(1, longest + 1):
        found = _frequent_runs(texts, size, least, bits, shorter)
        frequent.append(found.where("chunk IS NOT NULL").withColumn("size", F.lit(size)))
        if size < longest:
            shorter = docs.sparkSession.sparkContext.broadcast(_bitmap(found, bits))

    kinds = pa.schema({"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()})

    def spelled(texts: pa.Table, frequent: pa.Table) -> pa.Table:
        wanted = {}
        for size in pc.unique(frequent["size"]):
            rows = frequent.filter(pc.equal(frequent["size"], size))
            runs, n = _numbers(rows["runs"], np.uint64), _numbers(rows["times"], np.int64)
            order = np.argsort(runs)
            likely = np.zeros(1 << LIKELY_BITS, bool)  # spares most hashes the search
            likely[runs >> np.uint64(64 - LIKELY_BITS)] = True
            wanted[size.as_py()] = runs[order], n[order], np.ones(len(runs), bool), likely
        out = []
        for lang, words in _by_lang(texts):
            out.append(pa.table([[lang], [None], [0], [len(words.start)]], schema=kinds))
            for size, (runs, n, missing, likely) in wanted.items():
                hashes = words.runs(size, lang)
                here = np.flatnonzero(words.together(size) & likely[hashes >> np.uint64(64 - LIKELY_BITS)])
                at = np.minimum(np.searchsorted(runs, hashes[here]), len(runs) - 1)
                found = (runs[at] == hashes[here]) & missing[at]
                here = here[found]
                new, first = np.unique(at[found], return_index=True)
                missing[new] = False
                phrases = words.phrases(here[first], size).cast(pa.string())
                out.append(pa.table([pa.repeat(lang, len(new)), phrases, pa.repeat(pa.scalar(size, pa.int32()), len(new)), n[new]], schema=kinds))
        return pa.concat_tables(out) if out else kinds.empty_table()

    frequent = reduce(DataFrame.union, frequent)
    counts = texts.groupBy("chunk").cogroup(frequent.groupBy("chunk")).applyInArrow(spelled, "lang string, phrase string, size int, n long")
    return written(counts, "phrase-counts")


def _merged(phrases: DataFrame, others: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join two streams of counts that both lie in the order of ``key``."""
    return phrases.join(others.hint("merge"), ["lang", key], how)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    wide = a.cast("decimal(19,0)")
    return F.call_function("div", wide * wide * F.lit(1_000_000), left.cast("decimal(19,0)") * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts
    do that explain it best, ``n`` how many words the language has. A phrase goes
    when a longer one that holds it occurs at least ``inside_percent`` percent as
    often. Texts without a language count as ``und``; null and empty texts, an
    empty table and texts of punctuation alone give nothing. Repeated rows count
    as often as they occur.
    """
    counts = phrase_counts(docs, longest, least)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.array().cast("array<long>")
    shorter = counts.where("size = 1").select("lang", "phrase", "n", none.alias("begins"), none.alias("ends"))

    levels = []
    for size in range(2, longest + 1):
        prefix = F.substring_index("phrase", " ", size - 1).alias("prefix")
        suffix = F.substring_index("phrase", " ", 1 - size).alias("suffix")
        phrases = counts.where(F.col("size") == size).select("lang", "phrase", "n", prefix, suffix)
        # how often the first one, two, ... words occur, and all words from the second, third, ... one on
        begins = shorter.select("lang", F.col("phrase").alias("prefix"), F.array_append("begins", F.col("n")).alias("begins"))
        ends = shorter.select("lang", F.col("phrase").alias("suffix"), F.array_prepend("ends", F.col("n")).alias("ends"))
        shorter = written(_merged(_merged(phrases, begins, "prefix"), ends, "suffix"), "phrases")
        levels.append(shorter)

    found = []
    for phrases, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            for side in ("prefix", "suffix"):
                most = longer.groupBy("lang", F.col(side).alias("phrase")).agg(F.max("n").alias("most"))
                phrases = _merged(phrases, most, "phrase", "left")
                phrases = phrases.where(F.coalesce(F.col("most") * 100 < F.col("n") * inside_percent, F.lit(True))).drop("most")
        found.append(phrases.select("lang", "phrase", "n", "begins", "ends"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)

    parts = F.transform(
        F.arrays_zip("begins", "ends"),
        lambda cut, k: F.struct(_score(F.col("n"), cut["begins"], cut["ends"]).alias("score"), k.alias("k"), cut["begins"].alias("l"), cut["ends"].alias("r")),
    )
    scored = phrases.withColumn("cut", F.array_min(parts)).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = top_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
