"""URL filters: allow and block rules, and a classifier for the URLs that no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.llm.labelled_urls import ALLOWED, BLOCKED

#: Verdict, host and path of each rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 15
#: The classifier blocks from this probability on: a good page lost costs more than a bad one kept.
BLOCK_CHANCE = 0.75

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for URLs without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; nulls if none does.

    A rule fits its host and all subdomains of it, where the path starts with its path.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, of, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        name, verdict = F.when(fits, of + start).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def grams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, between marks for start and end."""
    address = F.concat(F.lit("^"), host, F.lower(path), F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.when(F.length(address) >= n, F.sequence(F.lit(1), F.length(address) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(address, i, F.lit(n)))

    return F.concat(*map(of_length, GRAM_LENGTHS))


def url_model(spark: SparkSession, allowed: Sequence[str] = ALLOWED, blocked: Sequence[str] = BLOCKED) -> PipelineModel:
    """Train the classifier; label 1 means block."""
    rows = [(url, float(label)) for label, urls in enumerate((allowed, blocked)) for url in urls]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    features = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[features, regression]).fit(table.select("label", grams(*host_and_path(F.col("url"))).alias("grams")))


def url_verdicts(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, model: PipelineModel | None = None
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, block_chance``.

    The longest fitting rule decides; without one, the classifier blocks where
    it is sure enough (``BLOCK_CHANCE``). URLs that are null or hold no ``://``
    have an empty host and path, which no rule fits and the classifier judges.
    Only the column ``url`` is read; repeated rows and null ids are judged one by
    one, and an empty table gives an empty result.
    """
    model = model or url_model(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("grams", grams(F.col("host"), F.col("path"))))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    chance = vector_to_array("probability")[1]
    judged = F.when(chance >= BLOCK_CHANCE, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, judged).alias("verdict"),
        chance.alias("block_chance"),
    )
