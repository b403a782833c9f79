"""Data-quality checks over the typed trade table.

Trade releases repeat rows, spell a country several ways, give one code two
descriptions, store subtotals next to the detail and publish one key with
different figures. These queries find each case. Lists in their output are
built from distinct values only (a code's descriptions, a name's spellings,
a country's years), after an aggregation has collapsed the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.functions.names import normal_name
from tradestat.operators.aggregates import exact_sum, finite_max, finite_min, is_subtotal
from tradestat.operators.quantiles import quantiles_by_group
from tradestat.schema import NATURAL_KEY, TRADE_COLUMNS


def subtotal_reconciliation(trades: DataFrame) -> DataFrame:
    """Stored subtotal value against the sum of detail values per (country, year, flow)."""
    subtotal = is_subtotal(F.col("category"))
    return (
        trades.groupBy("country", "year", "flow")
        .agg(
            exact_sum(F.when(subtotal, F.col("price"))).alias("reported_total"),
            exact_sum(F.when(~subtotal, F.col("price"))).alias("detail_total"),
        )
        .withColumn("difference", F.col("reported_total") - F.col("detail_total"))
    )


SUBTOTAL_RECONCILIATION_SQL = """
SELECT country, year, flow, reported_total, detail_total, reported_total - detail_total AS difference FROM (
  SELECT country, year, flow,
         sum(price) FILTER (WHERE category = 'all_commodities') AS reported_total,
         sum(price) FILTER (WHERE category IS NULL OR category <> 'all_commodities') AS detail_total
  FROM trade_records GROUP BY country, year, flow) t
"""


def code_description_conflicts(trades: DataFrame) -> DataFrame:
    """Codes with two or more distinct description texts, listed in binary order."""
    pairs = (
        trades.where(F.col("commodity_code").isNotNull() & F.col("commodity").isNotNull())
        .groupBy("commodity_code", "commodity")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("commodity_code")
        .agg(
            F.count(F.lit(1)).alias("n_descriptions"),
            F.array_sort(F.collect_list("commodity")).alias("descriptions"),
            F.sum("_n").alias("n_rows"),
        )
        .where(F.col("n_descriptions") >= 2)
    )


CODE_DESCRIPTION_CONFLICTS_SQL = """
SELECT commodity_code, count(DISTINCT commodity) AS n_descriptions,
       list_sort(list(DISTINCT commodity)) AS descriptions, count(*) AS n_rows
FROM trade_records WHERE commodity_code IS NOT NULL AND commodity IS NOT NULL
GROUP BY commodity_code HAVING count(DISTINCT commodity) >= 2
"""


def country_name_variants(trades: DataFrame) -> DataFrame:
    """Country spellings that fold to one name (NFC, trimmed, lower case).

    Rows collapse to one per raw spelling first, so the Unicode folding runs
    once per distinct spelling.
    """
    spellings = (
        trades.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("normal_name", normal_name(F.col("country")))
    )
    return (
        spellings.groupBy("normal_name")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.array_sort(F.collect_list("country")).alias("spellings"),
            F.sum("_n").alias("n_rows"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def country_year_coverage(trades: DataFrame) -> DataFrame:
    """Per country: first and last year reported, how many, and the gaps between."""
    years = (
        trades.where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    span = years.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.collect_list("year").alias("_years"),
    )
    return span.select(
        "country",
        "first_year",
        "last_year",
        "n_years",
        F.array_except(F.sequence("first_year", "last_year"), F.col("_years")).alias("missing_years"),
    )


COUNTRY_YEAR_COVERAGE_SQL = """
WITH y AS (SELECT DISTINCT country, year FROM trade_records WHERE country IS NOT NULL AND year IS NOT NULL),
     s AS (SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years
           FROM y GROUP BY country)
SELECT s.country, first_year, last_year, n_years,
       coalesce((SELECT list(g.year ORDER BY g.year)
                 FROM (SELECT unnest(range(first_year, last_year + 1)) AS year) g
                 WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.country = s.country AND y.year = g.year)),
                []::INTEGER[]) AS missing_years
FROM s
"""


def reporter_completeness_per_year(trades: DataFrame) -> DataFrame:
    """Share of its usual chapters that each country reports in a year; a low one points to a partial release.

    A chapter is usual for a country that reports it in at least half of its
    years. Rows collapse to one per (country, year, category) first; lists hold
    chapters, of which a country has about a hundred.
    """
    chapter = F.when(~is_subtotal(F.col("category")), F.col("category"))
    reported = trades.groupBy("country", "year", chapter.alias("chapter")).agg(F.count(F.lit(1)).alias("_n"))
    years = reported.groupBy("country", "year").agg(F.collect_set("chapter").alias("_reported"))
    n_years = years.groupBy("country").agg(F.count(F.lit(1)).alias("_n_years"))
    seen = reported.where(F.col("chapter").isNotNull()).groupBy(F.col("country").alias("_of"), "chapter").agg(F.count(F.lit(1)).alias("_n_seen"))
    usual = seen.join(n_years, F.col("_of").eqNullSafe(F.col("country"))).where(2 * F.col("_n_seen") >= F.col("_n_years"))
    usual = usual.groupBy("_of").agg(F.collect_set("chapter").alias("_usual"))
    compared = years.join(usual, F.col("country").eqNullSafe(F.col("_of")), "left")
    none = F.array().cast("array<string>")
    n_usual = F.size(F.coalesce("_usual", none)).cast("long")
    n_reported = F.size(F.array_intersect("_reported", F.coalesce("_usual", none))).cast("long")
    counted = compared.select("country", "year", n_usual.alias("n_usual"), n_reported.alias("n_reported"))
    return counted.withColumn("completeness", F.try_divide(F.col("n_reported"), F.col("n_usual")))


REPORTER_COMPLETENESS_PER_YEAR_SQL = """
WITH years AS (SELECT DISTINCT country, year FROM trade_records),
n AS (SELECT country, count(*) AS n_years FROM years GROUP BY country),
chapters AS (SELECT DISTINCT country, year, category FROM trade_records WHERE category <> 'all_commodities'),
usual AS (SELECT c.country, c.category FROM chapters c JOIN n ON n.country IS NOT DISTINCT FROM c.country
          GROUP BY c.country, c.category, n.n_years HAVING 2 * count(*) >= n.n_years),
counted AS (
  SELECT y.country, y.year,
         (SELECT count(*) FROM usual u WHERE u.country IS NOT DISTINCT FROM y.country) AS n_usual,
         (SELECT count(*) FROM usual u JOIN chapters c ON c.category = u.category AND c.country IS NOT DISTINCT FROM u.country
          WHERE u.country IS NOT DISTINCT FROM y.country AND c.year IS NOT DISTINCT FROM y.year) AS n_reported
  FROM years y)
SELECT country, year, n_usual, n_reported, n_reported / nullif(n_usual, 0) AS completeness FROM counted
"""


def dedup_trade_records(trades: DataFrame) -> DataFrame:
    """One row per distinct trade row (all ten columns, NULL equal to NULL) with its copy count."""
    return trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


DEDUP_TRADE_RECORDS_SQL = f"""
SELECT {", ".join(TRADE_COLUMNS)}, count(*) AS n_copies FROM trade_records GROUP BY ALL
"""


def conflicting_key_figures(trades: DataFrame) -> DataFrame:
    """Natural keys whose rows are not all copies of one row.

    Rows of a key are told apart by their price and a 128-bit hash of the other
    columns, so that no long texts are shuffled.
    """
    others = [x for c in TRADE_COLUMNS if c not in (*NATURAL_KEY, "price") for x in (F.isnull(c), F.col(c))]
    hashes = [F.xxhash64(F.lit(i), *others).alias(f"_hash_{i}") for i in (1, 2)]
    distinct_rows = trades.groupBy(*NATURAL_KEY, "price", *hashes).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(*NATURAL_KEY)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            finite_min(F.col("price")).alias("min_price"),
            finite_max(F.col("price")).alias("max_price"),
        )
        .where(F.col("n_distinct") >= 2)
    )


CONFLICTING_KEY_FIGURES_SQL = f"""
SELECT country, year, commodity_code, flow, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT {", ".join(TRADE_COLUMNS)}, count(*) AS c FROM trade_records GROUP BY ALL) d
GROUP BY country, year, commodity_code, flow HAVING count(*) >= 2
"""


def unit_value_outliers_per_commodity(trades: DataFrame, factor: float = 10.0, min_rows: int = 3) -> DataFrame:
    """Rows whose unit value lies ``factor`` times above or below their group's median.

    Unit value is price per unit of amount, over rows with a price and an
    amount above 0. Groups are (commodity_code, year, unit) with at least
    ``min_rows`` such rows; the median is exact (see
    ``tradestat.operators.quantiles``) and joined back on the group keys.
    A typical sign of a misplaced decimal point or a wrong unit.
    """
    keys = ["commodity_code", "year", "unit"]
    priced = trades.where(
        F.col("price").isNotNull() & ~F.isnan("price") & (F.col("amount") > 0)
    ).withColumn("unit_value", F.col("price") / F.col("amount"))
    medians = quantiles_by_group(priced, keys, "unit_value", {"median_unit_value": 0.5}, count_col="group_rows")
    m = medians.where(F.col("group_rows") >= min_rows).select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], "median_unit_value", "group_rows"
    )
    same = reduce(lambda a, b: a & b, [priced[k].eqNullSafe(m[f"_m_{k}"]) for k in keys])
    joined = priced.join(m, same)
    ratio = F.col("unit_value") / F.col("median_unit_value")
    outlying = (F.col("median_unit_value") > 0) & ((ratio > F.lit(factor)) | (ratio < F.lit(1.0 / factor)))
    return joined.where(outlying).select(
        "country", "year", "commodity_code", "flow", "unit", "price", "amount",
        "unit_value", "median_unit_value", ratio.alias("ratio"), "group_rows",
    )


COUNTRY_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT country, count(*) AS n FROM trade_records WHERE country IS NOT NULL GROUP BY country),
f AS (SELECT lower(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) AS normal_name, country, n FROM s)
SELECT normal_name, count(*) AS n_spellings, list_sort(list(country)) AS spellings, CAST(sum(n) AS BIGINT) AS n_rows
FROM f GROUP BY normal_name HAVING count(*) >= 2
"""

UNIT_VALUE_OUTLIERS_PER_COMMODITY_SQL = """
WITH q AS (SELECT *, price / amount AS unit_value FROM trade_records
           WHERE price IS NOT NULL AND NOT isnan(price) AND amount > 0),
g AS (SELECT commodity_code, year, unit, list_sort(list(unit_value)) AS xs, count(*) AS group_rows
      FROM q GROUP BY commodity_code, year, unit),
m AS (SELECT commodity_code, year, unit, group_rows,
             CASE WHEN 0.5 * (group_rows - 1) = floor(0.5 * (group_rows - 1))
                  THEN xs[CAST(floor(0.5 * (group_rows - 1)) AS BIGINT) + 1]
                  ELSE xs[CAST(floor(0.5 * (group_rows - 1)) AS BIGINT) + 1]
                       + (0.5 * (group_rows - 1) - floor(0.5 * (group_rows - 1)))
                         * (xs[CAST(floor(0.5 * (group_rows - 1)) AS BIGINT) + 2]
                            - xs[CAST(floor(0.5 * (group_rows - 1)) AS BIGINT) + 1]) END AS median_unit_value
      FROM g)
SELECT q.country, q.year, q.commodity_code, q.flow, q.unit, q.price, q.amount, q.unit_value,
       m.median_unit_value, q.unit_value / m.median_unit_value AS ratio, m.group_rows
FROM q JOIN m ON q.commodity_code IS NOT DISTINCT FROM m.commodity_code AND q.year IS NOT DISTINCT FROM m.year
             AND q.unit IS NOT DISTINCT FROM m.unit
WHERE m.group_rows >= 3 AND m.median_unit_value > 0
  AND (q.unit_value / m.median_unit_value > 10 OR q.unit_value / m.median_unit_value < 0.1)
"""
