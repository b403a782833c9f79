"""Quality rules: how far a document's histograms lie from those of its language.

Two histograms describe a text: the share of each character class among its
characters, and the share of each common word of a language among its words.
Summed over all documents of a language they are that language's reference; its
common words are those that most of its documents hold. A text stays if its
Jensen-Shannon distance to its own language is small in both; other languages
say nothing about it, and one that is mostly junk would let junk of all others
pass. A text too short for a histogram to mean anything is not judged by it, and
neither is one whose language is unknown or has too little text for a reference.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.llm.words import Words, find_words, hash_runs, hash_words, mix, text_of, text_slices

#: Common words of each language, and the bytes of the longest one.
COMMON_WORDS = 30
LONGEST_COMMON = 100
#: Distinct words that a task counts before it hands the counts on.
COUNTED_WORDS = 200_000
#: Words a text needs before its word histogram is judged, and characters for the other.
LEAST_WORDS = 50
LEAST_CHARS = 200
#: Words of text that a language needs before it is a reference.
LEAST_REFERENCE = 2_000
#: Largest distances of a text that stays, from 0 (equal) to 1 (nothing in common). A histogram
#: of n words strays from its source by chance, in proportion to 1 / sqrt(n), which is allowed for.
MOST_CLASS_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.25
CHANCE_WORD_DISTANCE = 1.2

#: Classes: lower-case letter, capital, digit, sentence punctuation, other ASCII character, character
#: beyond ASCII; then what isn't counted: further bytes of a character and white space.
_COUNTED, _FURTHER, _SPACE = 6, 6, 7
_CLASS = np.full(256, 4, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[list(b".,;:!?'\"()-")] = 3
_CLASS[0xC0:] = 5
_CLASS[0x80:0xC0] = _FURTHER
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_PLAIN = bytes(0x20 if c in b".,;:!?\"()" else c + 32 if 65 <= c <= 90 else c for c in range(256))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double"


class Reference(NamedTuple):
    """A language's class histogram, common words and word histogram, which ends with the count of all other words."""

    classes: np.ndarray
    words: list[bytes]
    common: np.ndarray


def character_classes(text: bytes) -> np.ndarray:
    """Characters by class."""
    return np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=8)[:_COUNTED]


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two histograms."""

    def entropy(p: np.ndarray) -> float:
        return -np.sum(p * np.log2(np.where(p > 0, p, 1)))

    p, q = (x / max(x.sum(), 1) for x in (counts, reference))
    return float(np.sqrt(max(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0)))


def repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the number of its words inside runs of three words that it holds twice or more."""
    owner = text_of(words, 3)
    runs = np.flatnonzero(owner >= 0)
    keys = hash_runs(hashes, 3)[runs] ^ mix(owner[runs].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    starts = runs[np.concatenate([order[1:][same], order[:-1][same]])]
    inside = np.zeros(len(hashes), np.int64)
    for i in range(3):
        inside[starts + i] = 1
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[words.first])


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """The references of all languages with enough text, each from its own documents.

    Every task adds up its own documents, so that only counts of distinct words leave it.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = {}
        words: dict[str, tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, (n, holders) in words.items():
                # the classes and the number of all words come first, without a word
                rows = [(None, at, int(x), 0) for at, x in enumerate([*classes[lang], n.total()])]
                rows += [(word, _COUNTED + 1, x, holders[word]) for word, x in n.items() if len(word) <= LONGEST_COMMON]
                kinds = (pa.binary(), pa.int32(), pa.int64(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), *columns], ["lang", "word", "at", "n", "holders"])
            classes.clear()
            words.clear()

        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for texts in text_slices(batch.column("text")):
                for lang, low, high in zip(languages[texts.rows], texts.bounds, texts.bounds[1:]):
                    text = texts.data[low:high].tobytes()
                    found = Counter(text.translate(_PLAIN).split())
                    n, holders = words.setdefault(lang, (Counter(), Counter()))
                    n.update(found)
                    holders.update(found.keys())
                    classes[lang] = classes.get(lang, 0) + character_classes(text)
                if sum(len(n) for n, _ in words.values()) > COUNTED_WORDS:
                    yield from counted()
        yield from counted()

    found = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    found = found.mapInArrow(summed, "lang string, word binary, at int, n long, holders long")
    sums = found.groupBy("lang", "at", "word").agg(F.sum("n").alias("n"), F.sum("holders").alias("holders"))
    most_held = Window.partitionBy("lang", "at").orderBy(F.desc("holders"), F.desc("n"), "word")
    rows = sums.withColumn("rank", F.row_number().over(most_held)).where(F.col("rank") <= COMMON_WORDS)
    by_language: dict[str, list] = {}
    for row in rows.orderBy("lang", "at", "rank").collect():
        by_language.setdefault(row["lang"], []).append(row)
    references = {}
    for lang, own in by_language.items():
        total, held = own[_COUNTED]["n"], own[_COUNTED + 1 :]
        if total >= LEAST_REFERENCE:
            counts = [row["n"] for row in held]
            classes = np.array([row["n"] for row in own[:_COUNTED]])
            references[lang] = Reference(classes, [bytes(row["word"]) for row in held], np.array([*counts, total - sum(counts)]))
    return references


def measures(references: dict[str, Reference]) -> Callable[[Column, Column], Column]:
    """A function of a text and a language column that gives a struct of ``MEASURES``; distances are to the text's language."""

    def word_distance(text: bytes, reference: Reference) -> float:
        found = Counter(text.translate(_PLAIN).split())
        common = [found[word] for word in reference.words]
        return distance(np.array([*common, found.total() - sum(common)]), reference.common)

    @F.arrow_udf(MEASURES)
    def measured(column: pa.Array, lang: pa.Array) -> pa.Array:
        parts = []
        languages = lang.to_pylist()
        for texts in text_slices(column):
            words = find_words(texts.data, texts.bounds)
            n = np.diff(words.first)
            repeats = repeated_words(hash_words(texts.data, words), words)
            rows, far = [], np.zeros((len(n), 2))
            for i, (low, high) in enumerate(zip(texts.bounds, texts.bounds[1:])):
                text = texts.data[low:high].tobytes()
                lines = [line for line in text.split(b"\n") if line and not line.isspace()]
                classes = character_classes(text)
                chars = int(classes.sum())
                rows.append((chars, sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))), len(lines) - len(set(lines))))
                reference = references.get(languages[texts.rows.start + i])
                if reference and chars >= LEAST_CHARS:
                    far[i, 0] = distance(classes, reference.classes)
                if reference and n[i] >= LEAST_WORDS:
                    far[i, 1] = word_distance(text, reference)
            parts.append([n, *np.array(rows).T, repeats, *far.T])
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [[]] * 7
        names, kinds = zip(*(x.split() for x in MEASURES.split(", ")))
        kinds = [pa.int64() if kind == "long" else pa.float64() for kind in kinds]
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], list(names))

    return measured


def _verdict(measured: Column) -> tuple[Column, Column]:
    n = measured["n_words"]
    failed = (n < LEAST_WORDS) | (100 * measured["n_repeat_words"] > 50 * n)
    words_close = measured["word_distance"] <= MOST_WORD_DISTANCE + CHANCE_WORD_DISTANCE / F.sqrt(F.greatest(n, F.lit(1)))
    return failed, ~failed & (measured["class_distance"] <= MOST_CLASS_DISTANCE) & words_close


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    A text of fewer than 50 words, or with over half of its words in repeated
    runs of three, fails at once; a null text has no words. The others stay if
    both distances are small. Where the text's language is null or has too
    little text for a reference, the distances are 0. Rows are judged one by
    one, so repeated rows and null ids change nothing; an empty table gives an
    empty result.
    """
    measured = measures(language_references(docs))
    failed, kept = _verdict(F.col("m"))
    return docs.select("doc_id", measured(F.col("text"), F.col("lang")).alias("m")).select(
        "doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept")
    )


def documents_of_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    measured = measures(language_references(docs))
    rows = docs.select(F.struct("*").alias("document"), measured(F.col("text"), F.col("lang")).alias("m"))
    return rows.where(_verdict(F.col("m"))[1]).select("document.*")
