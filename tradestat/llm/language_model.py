"""Language-model scores by deleted interpolation, beside a word unigram.

A spelling model gives the chance of every word, seen or not, from its
characters (UTF-8 bytes). It mixes maximum-likelihood estimates that use the last
two, one and no characters, and an even share. How much each counts depends on
how often the context was seen: contexts are put into buckets by frequency, and
expectation-maximisation finds each bucket's weights on counts that were held out
from the estimates. A token's chance then mixes its share of all tokens with its
spelling, by a weight found in the same way.

Words are counted over all documents. They go to buckets by their hash, packed
with the documents that hold them; there they are counted, and each document's
part of the scores is summed up at once. The most frequent words, and the end that
every text has, would fill their buckets with an entry for nearly every document:
their counts go to all tasks instead, which score them where the text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.words import WORD, Texts, Words, find_words, hash_words, lower_ascii, text_of, text_slices

#: Documents are dealt by a checksum of their id: one part is never learned from, another one sets the weights.
PARTS, HELD_OUT, WEIGHING = 7, 2, 3
#: Bytes of text whose words share a bucket, and of a slice that is packed at once.
BUCKET_BYTES = 16 << 20
#: Small inputs also get 2**6 buckets, so that every core has some.
LEAST_BUCKETS_LOG2 = 6
PACKED_BYTES = 4 << 20
#: Occurrences from which a word is scored where the text is. A bucket holds fewer entries of any word,
#: and n tokens have at most n / 2**16 such words.
FREQUENT = 1 << 16

_END, _GAP = 0x0A, 0x20
_END_WORD = np.uint64(0x243F6A8885A308D3)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def part_of(doc_id: Column) -> Column:
    """The part that a document belongs to; null counts as an empty id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % PARTS


def _symbols(text: bytes | None) -> np.ndarray:
    """The text as the spelling model reads it: two gaps before each word and before the end."""
    words = (text or b"").translate(_LOWER).split()
    return np.frombuffer(b"  ".join([b"", *words, b"\n"]), np.uint8).astype(np.int64)


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """``trigram, n, held out n`` over all documents to learn from; at most 2**24 rows, some 100,000 in practice."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << 24), np.int64)
        for batch in batches:
            for weighing, text in zip(batch.column("weighing"), batch.column("text")):
                s = _symbols(text.as_py())
                np.add.at(total[int(weighing.as_py())], (s[:-2] << 16) | (s[1:-1] << 8) | s[2:], 1)
        found = np.flatnonzero(total.any(axis=0))
        for low in range(0, len(found), 1 << 16):
            at = found[low : low + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"trigram": at, "n": total[0, at], "held": total[1, at]})

    learned = docs.where(part_of(F.col("doc_id")) != HELD_OUT)
    learned = learned.select((part_of(F.col("doc_id")) == WEIGHING).alias("weighing"), F.col("text").cast("binary").alias("text"))
    found = learned.mapInArrow(counted, "trigram long, n long, held long")
    rows = found.groupBy("trigram").agg(F.sum("n").alias("n"), F.sum("held").alias("held")).toPandas()
    return rows.sort_values("trigram").to_numpy(np.int64).reshape(-1, 3)


def interpolated(counts: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte value, and log10 of the chance of a symbol after two others.

    Byte values that never occur in the counts share one number.
    """
    trigram, n, held = counts.T if len(counts) else np.zeros((3, 0), np.int64)
    a, b, c = trigram >> 16, trigram >> 8 & 255, trigram & 255
    number = np.zeros(256, np.int64)
    used = np.unique(np.concatenate([a, b, c, [_END, _GAP]]))
    number[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    table, dev = np.zeros((2, size, size, size), np.float32)
    at = (number[a], number[b], number[c])
    table[at], dev[at] = n, held

    pairs = table.sum(axis=0, dtype=float)
    singles = pairs.sum(axis=0)
    context = table.sum(axis=2, dtype=float)
    bucket = np.ceil(np.log2(context + 1)).astype(np.int64)
    lower = np.stack([pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1), np.tile(singles / max(singles.sum(), 1), (size, 1)), np.full((size, size), 1 / 256)])

    x, y, z = np.nonzero(dev)
    seen, of = dev[x, y, z].astype(float), bucket[x, y]
    parts = np.stack([table[x, y, z] / np.maximum(context[x, y], 1), *lower[:, y, z]])
    weights = np.full((bucket.max() + 1, 4), 0.25)
    for _ in range(rounds):
        share = weights[of].T * parts
        share *= seen / share.sum(axis=0)
        sums = np.stack([np.bincount(of, row, minlength=len(weights)) for row in share], axis=1) + 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    for first in range(size):
        own = np.concatenate([(table[first] / np.maximum(context[first], 1)[:, None])[None], lower])
        table[first] = np.log10(np.einsum("yk,kyz->yz", weights[bucket[first]], own))
    return number, table


def _spelled(data: np.ndarray, words: Words, spelling: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the chance of each word's spelling, with the gap after it."""
    number, table = spelling
    size, gap = len(table), int(number[_GAP])
    symbol = number[data].astype(np.int32)
    last, before = np.full((2, len(data) + 1), gap, np.int32)
    last[1:] = symbol
    last[words.start] = gap
    before[1:] = last[:-1]
    before[words.start] = gap
    steps = np.zeros(len(data) + 1)
    np.cumsum(table.ravel()[(before[:-1] * size + last[:-1]) * size + symbol], out=steps[1:])
    end = words.end - 1
    return steps[words.end] - steps[words.start] + table[last[end], symbol[end], gap]


def _tokens(texts: Texts, spelling: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and spelling of every token of a slice, sorted by hash and text."""
    data = lower_ascii(texts.data)
    words = find_words(data, texts.bounds)
    n = len(texts.bounds) - 1
    number, table = spelling
    end = table[number[_GAP], number[_GAP], number[_END]]
    hashes = np.concatenate([hash_words(data, words), np.full(n, _END_WORD)])
    owner = np.concatenate([text_of(words), np.arange(n)])
    order = np.lexsort((owner, hashes))
    return hashes[order], owner[order], np.append(_spelled(data, words, spelling), np.full(n, end))[order].astype(np.float32)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    other = np.ones(len(columns[0]), bool)
    other[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(other)


def _by_bucket(hashes: np.ndarray, buckets_log2: int) -> Iterator[tuple[int, int, int]]:
    """Each bucket of sorted hashes with its range."""
    bucket = (hashes >> np.uint64(64 - buckets_log2)).astype(np.int64)
    first = _firsts(bucket) if len(bucket) else np.zeros(0, np.int64)
    yield from zip(bucket[first].tolist(), first.tolist(), [*first[1:].tolist(), len(bucket)])


def _packs(rows: list[tuple], names: Sequence[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), *[pa.binary()] * len(names)]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["bucket", *names])


def _part() -> Column:
    return part_of(F.col("doc_id")).cast("int").alias("part")


def word_statistics(
    docs: DataFrame, spelling: tuple[np.ndarray, np.ndarray], buckets_log2: int, frequent: int = FREQUENT
) -> tuple[int, int, float, tuple[np.ndarray, np.ndarray]]:
    """Tokens learned from, distinct ones, the weight of a token's own share against its spelling, and frequent words.

    The latter are sorted hashes and how often each was learned from.
    """
    arrays = {"words": np.uint64, "n": np.int32, "held": np.int32, "unlearned": np.int32, "spelled": np.float32}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            for texts in text_slices(batch.column("text"), PACKED_BYTES):
                hashes, owner, spelled = _tokens(texts, spelling)
                of = part[texts.rows][owner]
                first = _firsts(hashes)
                held, unlearned = (np.add.reduceat((of == x).astype(np.int64), first) for x in (WEIGHING, HELD_OUT))
                values = (hashes[first], np.diff(np.append(first, len(hashes))) - held - unlearned, held, unlearned, spelled[first])
                yield _packs(
                    [
                        (bucket, *(x[low:high].astype(kind).tobytes() for x, kind in zip(values, arrays.values())))
                        for bucket, low, high in _by_bucket(values[0], buckets_log2)
                    ],
                    list(arrays),
                )

    def compared(table: pa.Table) -> pa.Table:
        words, n, held, unlearned, spelled = (np.frombuffer(b"".join(table.column(x).to_pylist()), kind) for x, kind in arrays.items())
        words, first, word = np.unique(words, return_index=True, return_inverse=True)
        n, held, unlearned = (np.bincount(word, x) for x in (n, held, unlearned))
        often = np.flatnonzero(n + held + unlearned >= frequent)
        ratio = np.where(n > 0, np.round(8 * (np.log2(np.maximum(n, 1)) - spelled[first] / np.log10(2))), -1)
        step, at = np.unique(np.minimum(ratio, 8_000).astype(np.int64), return_inverse=True)  # 2**1000 is certain enough
        totals = {"n": [int(n.sum())], "tokens": [int((n + held).sum())], "distinct": [int(np.count_nonzero(n + held))]}
        steps = {"step": step, "held": np.bincount(at, held).astype(np.int64)}
        own = {"word": words[often].view(np.int64), "tokens": (n + held)[often].astype(np.int64)}
        return pa.concat_tables([_statistics(x) for x in (totals, steps, own)])

    packs = docs.select(_part(), "text").mapInArrow(packed, "bucket long, " + ", ".join(f"{x} binary" for x in arrays))
    found = packs.groupBy("bucket").applyInArrow(compared, ", ".join(f"{x} long" for x in _STATISTICS.names))
    sums = found.groupBy("step", "word").agg(*(F.sum(x).alias(x) for x in _STATISTICS.names[2:])).orderBy("step", "word").collect()
    totals = next((row for row in sums if row["step"] is None and row["word"] is None), {"n": 0, "tokens": 0, "distinct": 0})
    often = np.array([(row["word"], row["tokens"]) for row in sums if row["word"] is not None], np.int64).reshape(-1, 2)
    hashes = often[:, 0].copy().view(np.uint64)
    order = np.argsort(hashes)
    steps = np.array([(row["step"], row["held"]) for row in sums if row["step"] is not None], float).reshape(-1, 2)
    odds = np.where(steps[:, 0] >= 0, 2 ** (steps[:, 0] / 8), 0) / max(totals["n"], 1)
    own = 0.5
    for _ in range(100):
        own = (np.sum(steps[:, 1] * own * odds / (own * odds + 1 - own)) + 1) / (steps[:, 1].sum() + 2)
    return totals["tokens"], totals["distinct"], float(own), (hashes[order], often[order, 1])


_STATISTICS = pa.schema([(x, pa.int64()) for x in ("step", "word", "held", "n", "tokens", "distinct")])


def _statistics(columns: dict[str, Sequence[int]]) -> pa.Table:
    """A table of these columns, with nulls in the others."""
    size = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[x], pa.int64()) if x in columns else pa.nulls(size, pa.int64()) for x in _STATISTICS.names], _STATISTICS)


def _places(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted words, and where those stand."""
    at = np.searchsorted(words, hashes)
    among = np.append(words, np.uint64(0))[at] == hashes
    among &= at < len(words)
    return among, at[among]


def _values(total: np.ndarray, spelled: np.ndarray, tokens: int, own: float) -> dict[str, np.ndarray]:
    """What each occurrence of a word adds to the sums of its text."""
    chance = own * total / max(tokens, 1) + (1 - own) * 10.0 ** spelled.astype(float)
    return {"n_known": total > 0, "logs": np.log10(total + 1), "score": np.log10(np.maximum(chance, 1e-300))}


def _frequent_sums(
    spelling: tuple[np.ndarray, np.ndarray], tokens: int, own: float, often: tuple[np.ndarray, np.ndarray]
) -> Column:
    """Per text, the sums over its frequent words."""
    kinds = {"n_known": pa.int64(), "logs": pa.float64(), "score": pa.float64()}

    @F.arrow_udf("n_known long, logs double, score double")
    def summed(column: pa.Array) -> pa.Array:
        parts = {name: [np.zeros(0)] for name in kinds}
        for texts in text_slices(column, PACKED_BYTES):
            hashes, owner, spelled = _tokens(texts, spelling)
            among, at = _places(hashes, often[0])
            for name, x in _values(often[1][at], spelled[among], tokens, own).items():
                parts[name].append(np.bincount(owner[among], x, minlength=len(texts.bounds) - 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(parts[x]).astype(kind.to_pandas_dtype())) for x, kind in kinds.items()], list(kinds))

    return summed(F.col("text"))


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _score_sums(
    docs: DataFrame, spelling: tuple[np.ndarray, np.ndarray], buckets_log2: int, tokens: int, own: float, often: np.ndarray
) -> DataFrame:
    """Per text with words that aren't frequent: known ones, the sum of log10(count + 1), and the model's score."""
    arrays = {"keys": np.int64, "learned": np.bool_, "words": np.uint64, "spelled": np.float32, "sizes": np.int32, "docs": np.int32, "counts": np.int32}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, learned = batch.column("text_key").to_numpy(), batch.column("part").to_numpy() != HELD_OUT
            for texts in text_slices(batch.column("text"), PACKED_BYTES):
                hashes, owner, spelled = _tokens(texts, spelling)
                rare = ~_places(hashes, often)[0]
                hashes, owner, spelled = hashes[rare], owner[rare], spelled[rare]
                if not len(hashes):
                    continue
                first = _firsts(hashes, owner)
                counts, hashes, owner, spelled = np.diff(np.append(first, len(hashes))), hashes[first], owner[first], spelled[first]
                rows = []
                for bucket, low, high in _by_bucket(hashes, buckets_log2):
                    word = low + _firsts(hashes[low:high])
                    found, docs_at = np.unique(owner[low:high], return_inverse=True)
                    found = found + texts.rows.start
                    values = (keys[found], learned[found], hashes[word], spelled[word], np.diff(np.append(word, high)), docs_at, counts[low:high])
                    rows.append((bucket, *(x.astype(kind).tobytes() for x, kind in zip(values, arrays.values()))))
                yield _packs(rows, list(arrays))

    def summed(table: pa.Table) -> pa.Table:
        part = {name: [np.frombuffer(x.as_py(), kind) for x in table.column(name)] for name, kind in arrays.items()}
        shift = np.cumsum([0, *map(len, part["keys"])])
        docs_at = np.concatenate([x + at for x, at in zip(part["docs"], shift)])
        keys, learned, words, spelled, sizes, counts = (np.concatenate(part[x]) for x in arrays if x != "docs")
        _, first, word = np.unique(words, return_index=True, return_inverse=True)
        word = np.repeat(word, sizes)
        total = np.bincount(word, counts * learned[docs_at], minlength=len(first))
        values = _values(total, spelled[first], tokens, own)
        sums = {name: np.bincount(docs_at, counts * x[word], minlength=len(keys)) for name, x in values.items()}
        return pa.table({"text_key": keys, **sums, "n_known": sums["n_known"].astype(np.int64)})

    packs = docs.select(_text_key(), _part(), "text").mapInArrow(packed, "bucket long, " + ", ".join(f"{x} binary" for x in arrays))
    found = packs.groupBy("bucket").applyInArrow(summed, "text_key long, n_known long, logs double, score double")
    return found.groupBy("text_key").agg(*(F.sum(x).alias(x) for x in ("n_known", "logs", "score")))


#: A row's part of the sums that all rows with its text share.
_EACH = {"n_known": "n_known div copies", "logs": "logs / copies", "score": "score / copies"}


def language_scores(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words, with A-Z as a-z, and one end. ``base_score`` is the
    text's log10 probability under a unigram with one added to each count, and
    ``score`` that of the interpolated model. A null text is an end alone, and a
    null id belongs to the part of the empty id. Repeated rows count as often as
    they occur and score alike. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets_log2 = max(LEAST_BUCKETS_LOG2, int(size // BUCKET_BYTES).bit_length())
    spelling = interpolated(trigram_counts(docs))
    tokens, distinct, own, often = word_statistics(docs, spelling, buckets_log2, frequent)
    n_tokens = (F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1).cast("long").alias("n_tokens")
    local = _frequent_sums(spelling, tokens, own, often).alias("local")
    rows = written(docs.select("doc_id", _text_key(), (_part() == HELD_OUT).alias("held_out"), n_tokens, local), "scored-documents")
    copies = rows.groupBy("text_key").agg(F.count("*").alias("copies"))
    sums = _score_sums(docs, spelling, buckets_log2, tokens, own, often[0]).join(copies, "text_key")
    n_known, logs, score = (F.col(f"local.{x}") + F.coalesce(F.expr(each), F.lit(0)) for x, each in _EACH.items())
    return rows.join(sums, "text_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        score.alias("score"),
    )
