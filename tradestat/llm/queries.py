"""The operators over the tables of a data folder: ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.llm.collocations import collocations
from tradestat.llm.exact_copies import exact_copies
from tradestat.llm.language_model import language_scores
from tradestat.llm.licences import licence_scan
from tradestat.llm.mixing import mixed
from tradestat.llm.near_copies import near_copies
from tradestat.llm.packing import packed
from tradestat.llm.personal_data import personal_data
from tradestat.llm.quality import quality_verdicts
from tradestat.llm.repeated_passages import repeated_passages
from tradestat.llm.top_search import nearest_vectors
from tradestat.llm.url_filter import url_verdicts
from tradestat.sources.tables import read_table


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of exact copies it belongs to and whether it stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of all sources to their target weights takes of it."""
    return mixed(read_table(spark, folder, "documents")).drop("source")


def quality_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its measures and whether it reads like the language it is in."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the known licence that it is and those that its lines name."""
    return licence_scan(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked and by which rule."""
    return url_verdicts(read_table(spark, folder, "pages"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near copies it belongs to, by pairs of words."""
    return near_copies(read_table(spark, folder, "documents"), size=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packed(read_table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier ones, and the digest of what is left."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where personal data stands in its text."""
    found = personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("exact").cast("binary"), 256).alias("base_sha256"), "spans")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely a language model learned from the others finds it."""
    return language_scores(read_table(spark, folder, "documents"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the phrases whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others that are most like it."""
    return nearest_vectors(read_table(spark, folder, "embeddings"))
