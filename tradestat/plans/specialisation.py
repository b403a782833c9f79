"""What countries specialise in, and what that says about countries and commodities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradestat.functions.numbers import finite
from tradestat.operators.aggregates import exact_sum
from tradestat.plans.analytics import exports
from tradestat.plans.reports import DEFAULT_YEAR
from tradestat.session import new_work_folder


def revealed_comparative_advantage(trades: DataFrame) -> DataFrame:
    """Per (country, year, commodity code), the code's share of the country's exports against its share of the world's.

    The rows are added up once; countries, codes and years get their totals from
    these sums, so that windows see one row per country and code. Sums are exact:
    equal shares give an advantage of exactly 1.
    """
    priced = exports(trades).where(finite(F.col("price")) > 0)
    values = priced.groupBy("country", "year", "commodity_code").agg(exact_sum(F.col("price")).alias("export_value"))
    value = F.col("export_value")
    values = values.withColumn("of_country", exact_sum(value, Window.partitionBy("country", "year")))
    values = values.withColumn("of_code", exact_sum(value, Window.partitionBy("year", "commodity_code")))
    world = priced.groupBy(F.col("year").alias("world_year")).agg(exact_sum(F.col("price")).alias("of_world"))
    shares = values.join(world, F.col("year").eqNullSafe(F.col("world_year")))
    advantage = (value / F.col("of_country")) / (F.col("of_code") / F.col("of_world"))
    return shares.select("country", "year", "commodity_code", "export_value", advantage.alias("advantage"))


REVEALED_COMPARATIVE_ADVANTAGE_SQL = """
WITH v AS (
  SELECT country, year, commodity_code, sum(price) AS export_value FROM trade_records
  WHERE flow = 'Export' AND (category IS NULL OR category <> 'all_commodities') AND price > 0 AND isfinite(price)
  GROUP BY ALL)
SELECT country, year, commodity_code, export_value,
       (export_value / sum(export_value) OVER (PARTITION BY country, year))
       / (sum(export_value) OVER (PARTITION BY year, commodity_code) / sum(export_value) OVER (PARTITION BY year)) AS advantage
FROM v
"""


def _key(name: str) -> Column:
    """A key that is never NULL: NULL names count as one country or code."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def _inverse(score: Column) -> Column:
    return F.coalesce(F.try_divide(F.lit(1.0), score), F.lit(float("inf")))


def economic_fitness_and_complexity(trades: DataFrame, year: int = DEFAULT_YEAR, rounds: int = 20) -> DataFrame:
    """Fitness of each country's exports and complexity of each commodity code in one year.

    A country is fit when it competes in many and complex commodities; a
    commodity is complex when no weakly fit country competes in it. Countries and
    codes are linked where the advantage is at least 1, and scores pass along the
    links from round to round. The links stay a table; each round writes the
    scores, so plans don't grow, and hands on only the two means by which they are
    divided. Each kind's mean score is 1.
    """
    spark, work = trades.sparkSession, new_work_folder(trades.sparkSession, "fitness")
    advantage = revealed_comparative_advantage(trades.where(F.col("year") == F.lit(year)))
    links = advantage.where("advantage >= 1").select(_key("country").alias("country"), _key("commodity_code").alias("code"))
    links.write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    def written(countries: DataFrame, codes: DataFrame, step: int) -> DataFrame:
        """Write the new scores and read them back divided by the mean of their kind."""
        scores = countries.select(F.lit("country").alias("kind"), F.col("country").alias("key"), "n_links", "score").union(
            codes.select(F.lit("commodity"), "code", "n_links", "score")
        )
        means, of = Observation(), {kind: F.when(F.col("kind") == kind, F.col("score")) for kind in ("country", "commodity")}
        scores.observe(means, *[F.avg(score).alias(kind) for kind, score in of.items()]).write.parquet(f"{work}/round-{step:04d}")
        mean = F.when(F.col("kind") == "country", F.lit(means.get["country"])).otherwise(F.lit(means.get["commodity"]))
        back = spark.read.schema(scores.schema).parquet(f"{work}/round-{step:04d}")
        return back.withColumn("score", F.col("score") / mean.cast("double"))

    n_links = F.count(F.lit(1)).alias("n_links")
    one = F.lit(1.0).alias("score")
    scores = written(links.groupBy("country").agg(n_links, one), links.groupBy("code").agg(n_links, one), 0)
    for step in range(1, rounds + 1):
        of_code = links.join(scores.where("kind = 'commodity'").select(F.col("key").alias("code"), "score"), "code")
        of_country = links.join(scores.where("kind = 'country'").select(F.col("key").alias("country"), "score"), "country")
        scores = written(
            of_code.groupBy("country").agg(n_links, F.sum("score").alias("score")),
            of_country.groupBy("code").agg(n_links, _inverse(F.sum(_inverse(F.col("score")))).alias("score")),
            step,
        )
    name = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("name")
    return scores.select("kind", name, "n_links", "score")
