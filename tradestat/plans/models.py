"""Learning tasks over the trade table: categories, forecasts and country profiles.

All three train on Spark: MLlib pipelines and SQL regression aggregates, so
training is a distributed aggregation and nothing is collected to the Spark driver
but the fitted model (a fixed-size matrix) and the cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestat.operators.aggregates import exact_sum
from tradestat.plans.analytics import exports

#: Share of labelled descriptions held out to measure accuracy (by hash, so stable).
HOLDOUT_PERCENT = 20


def _split(text):
    return F.when(F.abs(F.xxhash64(text)) % 100 < HOLDOUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def commodity_category_classifier(trades: DataFrame, num_features: int = 1 << 14, smoothing: float = 0.5) -> DataFrame:
    """Predict a description's category from its words (multinomial naive Bayes on TF-IDF).

    Trains on distinct (description, category) pairs of detail rows with a
    known category, holding out a stable fifth of the descriptions. Returns
    every distinct description with its known category (NULL when unknown),
    the predicted category and its split: ``train``, ``test`` or
    ``unlabelled``. Accuracy on ``test`` is the held-out accuracy.
    """
    described = trades.where(F.col("commodity").isNotNull() & F.coalesce(F.col("category") != "all_commodities", F.lit(True)))
    pairs = described.groupBy("commodity", "category").agg(F.count(F.lit(1)).alias("n_rows"))
    labelled = pairs.where(F.col("category").isNotNull()).withColumn("split", _split(F.col("commodity")))
    train = labelled.where(F.col("split") == "train")

    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="commodity", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[indexer, tokens, tf, idf, bayes]).fit(train)

    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    unlabelled = pairs.where(F.col("category").isNull()).withColumn("split", F.lit("unlabelled"))
    everything = labelled.unionByName(unlabelled)
    # score without the label indexer, which would drop rows of unknown category
    scored = PipelineModel(stages=model.stages[1:]).transform(everything)
    return to_name.transform(scored).select("commodity", "category", "predicted_category", "split", "n_rows")


def export_value_forecast(trades: DataFrame) -> DataFrame:
    """Each country's export value for the year after its last, from a linear trend.

    Per country, yearly export value (detail rows, flow ``Export``) is fitted
    by least squares on the year; the forecast is the fitted value at
    ``last_year + 1``, never below zero. A country with one year repeats it.
    """
    yearly = (
        exports(trades)
        .where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("export_value"))
    )
    latest = Window.partitionBy("country").orderBy(F.col("year").desc())
    last = yearly.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(
        "country", F.col("year").alias("last_year"), F.col("export_value").alias("last_value")
    )
    trend = yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("export_value", "year").alias("slope"),
        F.regr_intercept("export_value", "year").alias("intercept"),
    )
    joined = trend.join(last, "country")
    fitted = F.col("intercept") + F.col("slope") * (F.col("last_year") + 1)
    forecast = F.when(F.col("slope").isNull(), F.col("last_value")).otherwise(F.greatest(fitted, F.lit(0.0)))
    return joined.select(
        "country",
        "n_years",
        "last_year",
        "last_value",
        (F.col("last_year") + 1).alias("forecast_year"),
        forecast.alias("forecast_value"),
        F.col("slope").alias("trend_per_year"),
    )


def country_export_profile_clusters(trades: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Group countries into ``k`` clusters by the category mix of their exports (k-means).

    A country's profile is the share of each category in its total export
    value (detail rows, flow ``Export``), as a vector over the categories.
    """
    values = (
        exports(trades)
        .where(F.col("country").isNotNull() & F.col("category").isNotNull())
        .groupBy("country", "category")
        .agg(F.coalesce(exact_sum(F.col("price")), F.lit(0.0)).alias("value"))
    )
    indexed = StringIndexer(inputCol="category", outputCol="_idx").fit(values).transform(values)
    n_categories = indexed.agg(F.max("_idx")).first()[0]
    size = int(n_categories or 0) + 1
    total = F.sum("value").over(Window.partitionBy("country"))
    shares = indexed.withColumn("share", F.when(total != 0, F.col("value") / total).otherwise(F.lit(0.0)))
    dense = shares.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_idx").cast("int"), F.col("share")))).alias("_m"),
        F.sum("value").alias("export_value"),
    )
    vector = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    profiles = dense.select("country", "export_value", array_to_vector(vector).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    return model.transform(profiles).select("country", "cluster", "export_value")
