"""Exact copies: a tree of merges over sorted runs of text digests.

Every partition of documents becomes a run: its digests in order, each with the
smallest document id that has the text. In each round ``FAN_IN`` neighbouring
runs merge into one, equal digests combine, and the smallest identifier
survives, until one run is left. A run is spread over tasks by digest, so no
task holds a whole run, and a text that a third of all documents share is one
row per run from the first round on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written
from tradestat.llm.words import SPACE

#: Runs merged into one per round: 16 takes two rounds for 256 partitions and five for a million.
FAN_IN = 16


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normal text in UTF-8, as lower-case hexadecimal."""
    return F.sha2(normal_text(text).cast("binary"), 256)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with equal normal texts form a group; the row with the smallest
    ``doc_id`` stays. Null texts are empty texts. A null ``doc_id`` comes after
    all others, so it stays only in a group without ids. Of rows that repeat
    both id and text exactly one is kept. An empty table gives an empty result.
    """
    rows = written(
        docs.select(
            F.col("doc_id"),
            text_digest(F.col("text")).alias("text_sha256"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ).sortWithinPartitions("text_sha256"),
        "digest-runs",
    )
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("row"))
    merged = rows.groupBy("run", "text_sha256").agg(F.min(first).alias("first"), F.count("*").alias("size"))
    while runs > 1:
        merged = merged.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), "text_sha256").agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        )
        runs = -(-runs // FAN_IN)
    groups = merged.where("size > 1").select("text_sha256", "first", "size")
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Ids and digests alone are merged; the texts move once, to meet the rows to keep.
    """
    key = [F.col("text_sha256"), F.xxhash64("doc_id").alias("id_hash")]
    kept = exact_copies(docs).where("kept").select(*key)
    texts = docs.select(
        F.struct("*").alias("document"), text_digest(F.col("text")).alias("text_sha256"), F.xxhash64("doc_id").alias("id_hash")
    )
    return texts.join(kept, ["text_sha256", "id_hash"], "left_semi").dropDuplicates(["text_sha256", "id_hash"]).select("document.*")
