"""Vectors of whole numbers, and searches that take a set of vectors to all others.

Components become whole numbers, so that inner products are exact and equal on
every machine. A table is dealt into parts that each fit a task; the vectors to
search for visit every part in a stream, and each part returns its best rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written

#: Most vectors in a part.
PART_ROWS = 1 << 19
#: Scores that a task holds at once.
SCORES_AT_ONCE = 1 << 22

Search = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


class WholeVectors:
    """Reads and writes vectors as bytes: ``dims`` numbers of the narrowest type that holds them all."""

    def __init__(self, dims: int, least: int, most: int):
        self.dims = dims
        self.dtype = np.promote_types(np.min_scalar_type(min(least, -1)), np.min_scalar_type(min(-1, -1 - most)))

    def pack(self, numbers: np.ndarray) -> pa.Array:
        size = self.dims * self.dtype.itemsize
        ends = np.arange(len(numbers) + 1, dtype=np.int32) * size
        return pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(ends), pa.py_buffer(numbers.astype(self.dtype))])

    def read(self, column: pa.Array) -> np.ndarray:
        data = np.frombuffer(b"".join(x.as_buffer() for x in column), self.dtype)
        return data.reshape(len(column), self.dims)


def whole_vectors(df: DataFrame, scale: int, *columns: str) -> tuple[DataFrame, WholeVectors]:
    """``vec_id``, the given columns, the packed vector ``v`` and its inner product with itself, ``square``.

    Each component x becomes floor(scale * x). Rows without an id or a vector, and
    vectors with a null or non-finite component, are left out. Shorter vectors
    end in zeros. Inner products must fit 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = df.where(F.col("vec_id").isNotNull() & sound).select("vec_id", *columns, whole.alias("v"))
    dims, least, most = rows.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    form = WholeVectors(dims or 0, least or 0, most or 0)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("v").flatten().to_numpy().reshape(len(batch), form.dims)
            square = pa.array(np.einsum("ij,ij->i", numbers, numbers), pa.int64())
            kept = [batch.column(x) for x in ("vec_id", *columns)]
            yield pa.RecordBatch.from_arrays([*kept, form.pack(numbers), square], ["vec_id", *columns, "v", "square"])

    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(form.dims) - F.size("v"))
    types = dict(rows.dtypes)
    kinds = ", ".join(f"{x} {types[x]}" for x in ("vec_id", *columns))
    return rows.withColumn("v", F.concat("v", zeros)).mapInArrow(packed, f"{kinds}, v binary, square long"), form


def search_all(vectors: DataFrame, seekers: DataFrame, build: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """Take every row of ``seekers`` to all parts of ``vectors``.

    ``build`` makes a search of one part's rows; it then gets the seekers in
    batches and returns what it finds. Parts grow with the square root of the
    table, which balances copies of seekers against the size of parts.
    """
    n = vectors.count()
    parts = max(1, math.ceil(math.sqrt(n) / 16), math.ceil(n / PART_ROWS))
    dealt = vectors.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)), "turn": F.lit(0)})
    asked = seekers.withColumns({"part": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))), "turn": F.lit(1)})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, search = None, [], None
        for batch in batches:
            key = batch.column("part").to_numpy() * 2 + batch.column("turn").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(batch)]
            for low, high in zip(cuts, cuts[1:]):
                part, turn = divmod(int(key[low]), 2) if high > low else (at, 0)
                rows = batch.slice(low, high - low)
                if turn == 0:
                    if part != at:
                        at, held, search = part, [], None
                    held.append(rows)
                elif part == at:  # else no vector fell into the part
                    if search is None:
                        search, held = build(pa.Table.from_batches(held)), []
                    yield from search(rows)

    both = dealt.unionByName(asked, allowMissingColumns=True)
    return both.repartition(parts, "part").sortWithinPartitions("part", "turn").mapInArrow(searched, schema)


def distinct_seekers(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """One ``seeker`` for all rows that are equal in ``v`` and the given columns, and ``vec_id, seeker`` of the rows."""
    same = ["v", *columns]
    seekers = written(rows.groupBy(*same).agg(F.min("vec_id").alias("seeker"), F.first("square").alias("square")), "seekers")
    return seekers, rows.join(seekers.drop("square"), same).select("vec_id", "seeker").distinct()
