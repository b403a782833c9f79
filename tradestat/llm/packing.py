"""Packing: fill training sequences of a fixed length with pieces of documents.

Documents are tokenised and cut into full windows and a rest. How often each
length occurs among the pieces is all that the plan needs: combinations of up to
three lengths that fill a window exactly are enumerated, non-negative least
squares finds how often to use each so that the histogram is met, the counts are
rounded down, and what remains is packed greedily. The n-th piece of a length
then looks up its place in the plan, so pieces are never gathered or sorted.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradestat.llm.storage import written

WINDOW = 1024
#: Id that ends each document.
END = 0
#: Steps of the least-squares solver.
STEPS = 400

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"
_JOINTS = re.compile(r"(?<=\S)(?= \S)")
_WIDE_SPACE = re.compile(r"\s\s|^\s|\s$")
#: Marks after a word that are parts of their own, and what stands for them while a text is cut.
_MARKS = {",": "\x01", ".": "\x02"}
_MARK_AFTER_NO_WORD = re.compile(r"[,.] (?<![^\W_]..)")
_BATCH_CHARS = 2 << 20
#: Distinct parts of texts that a worker remembers at most, about 250 MB.
MOST_PARTS = 1_500_000


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Token ids of texts, with each distinct part of a text encoded once.

    A byte-level vocabulary never joins characters across a single space between
    two words, so texts are cut there, and before a comma or full stop that follows
    a letter or digit. Parts are numbered; a word stands for itself after a space,
    and a tuple for its text as it is.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        marks = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in _MARKS]
        self.parts = _Numbers({None: 0} | {x: i for i, x in enumerate(_MARKS.values(), 1)})
        self.ids = np.array([END, *chain(*marks)], np.uint32)
        self.ends = np.cumsum([0, 1, *map(len, marks)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``END`` after it, and the bounds of the texts among them."""
        if len(self.parts) > MOST_PARTS:
            self.clear()
        parts, counts = [], []
        for text in texts:
            before = len(parts)
            if _WIDE_SPACE.search(text) or any(x in text for x in _MARKS.values()):
                parts.extend(self.parts[(x,)] for x in _JOINTS.split(text))
            else:
                if not _MARK_AFTER_NO_WORD.search(text):
                    for mark, sign in _MARKS.items():
                        text = text.replace(f"{mark} ", f" {sign} ")
                first, *others = text.split(" ")
                parts.append(self.parts[(first,)])
                parts.extend(map(self.parts.__getitem__, others))
            parts.append(0)
            counts.append(len(parts) - before)
        self._encode_new()
        parts = np.array(parts, np.int64)
        size = self.ends[parts + 1] - self.ends[parts]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.ends[parts] - (ends - size), size) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends[np.cumsum(counts) - 1]])

    def _encode_new(self) -> None:
        new = [x[0] if isinstance(x, tuple) else f" {x}" for x in islice(self.parts, len(self.ends) - 1, None)]
        if new:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(list(map(len, found)))])


@cache
def worker_encoder(tokenizer_path: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it has learned from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(Tokenizer.from_file(tokenizer_path))


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        return number


def _pieces(docs: DataFrame, tokenizer_path: str, window: int) -> DataFrame:
    """Pieces of all documents; ``nth`` counts those of the same length in a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        seen, part = np.zeros(window + 1, np.int64), TaskContext.get().partitionId()

        def rows(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
            tokens, bounds = encoder.encode(texts)
            out = []
            for doc_id, low, high in zip(ids, bounds.tolist(), bounds[1:].tolist()):
                for start in range(low, high, window):
                    end = min(high, start + window)
                    crc = zlib.crc32(tokens[start:end].astype("<u4").tobytes())
                    out.append((doc_id, start - low, end - start, crc, high - low, part, int(seen[end - start])))
                    seen[end - start] += 1
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

        for batch in batches:
            ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars >= _BATCH_CHARS:
                    yield rows(ids, texts)
                    ids, texts, chars = [], [], 0
            if ids:
                yield rows(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill the window with two or three of the lengths; a row is (a, b, c), c is 0 for two."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    rest = window - a - b
    good = (a >= b) & (rest >= 0) & (rest <= b) & there[np.maximum(rest, 0)]
    return np.stack([a[good], b[good], rest[good]], axis=1)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often to use each combination."""
    n, size = len(combos), len(histogram)
    uses = np.bincount(combos.ravel(), minlength=size).astype(float)
    uses[0] = 0
    scale = 1 / np.sqrt(np.maximum(uses, 1))  # evens out lengths that many combinations use
    scale[0] = 0
    x = look = np.zeros(n)
    pace = 1.0
    for _ in range(steps):
        made = np.bincount(combos.ravel(), np.repeat(look, 3), minlength=size)
        slope = (((made - histogram) * scale**2)[combos]).sum(axis=1)
        after = np.maximum(look - slope / 3, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        look, x, pace = after + (pace - 1) / faster * (after - x), after, faster
    return x


def packing_plan(histogram: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Fillings of the window, each a list of lengths, and how often to use them; they use up the histogram."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    combos = combinations(np.flatnonzero(left), window)
    if len(combos):
        wanted = np.floor(repeat_counts(combos, left) + 1e-6).astype(np.int64)
        for i in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
            filling = [int(x) for x in combos[i] if x]
            times = int(min(wanted[i], *(left[x] // filling.count(x) for x in filling)))
            if times:
                plan.append((filling, times))
                for x in filling:
                    left[x] -= times
    while left.any():
        filling, room = [], window
        there = np.flatnonzero(left)
        while room and len(there := there[there <= room]):
            longest = int(there[-1])
            fit = min(int(left[longest]), room // longest)
            filling += [longest] * fit
            room -= longest * fit
            there = there[:-1]
        times = min(int(left[x]) // filling.count(x) for x in set(filling))
        plan.append((filling, times))
        for x in filling:
            left[x] -= times
    return plan


def packed(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its token ids and ``END``; a null or empty text is ``END``
    alone. ``start`` is the piece's place in its document, ``offset`` its place
    in the sequence, which pieces fill without gaps. Repeated rows are packed as
    often as they occur, and null ids like others. An empty table gives an empty
    result.
    """
    pieces = written(_pieces(docs, tokenizer_path or default_tokenizer(), window), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]

    # for each length, from which piece on a filling has a place for it: (length, first, sequence, offset)
    places, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for filling, times in packing_plan(histogram, window):
        for length, offset in zip(filling, np.cumsum([0, *filling]).tolist()):
            places.append((length, int(used[length]), sequence, offset))
            used[length] += times
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    keys = (places[:, 0] << 48) + places[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + nth, "right") - 1
            columns = {name: batch.column(name) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            columns["sequence_id"] = places[at, 2] + nth - places[at, 1]
            columns["offset"] = places[at, 3]
            yield pa.RecordBatch.from_pydict(columns)

    ranked = pieces.join(counts.drop("n"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before")).drop("part", "before")
    return ranked.mapInArrow(
        placed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
