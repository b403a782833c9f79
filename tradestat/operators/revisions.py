"""Applying a corrections feed to the trade table.

A revision names a natural key (country, year, commodity_code, flow; NULL
equal to NULL) and either replaces that key's rows with one new row
(``upsert``, which also inserts new keys) or removes them (``delete``). Only
the latest revision of a key counts: greatest ``revised_at``, ties to the
greatest ``revision_id``. Re-sent revisions (same ``revision_id``) count once.

The merge is an anti join of the table with the revised keys plus the rows
of the latest upserts: two shuffles on the key, no per-key state in Python.
Applying the same feed twice gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.operators.key_filter import split_by_match
from tradestat.operators.ranking import top_per_group
from tradestat.schema import NATURAL_KEY, TRADE_COLUMNS, TRADE_SCHEMA
from tradestat.sources import yearly

UPSERT, DELETE = "upsert", "delete"


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The latest revision per natural key (re-sent revisions collapse first)."""
    unique = revisions.dropDuplicates(["revision_id"])
    return top_per_group(
        unique,
        NATURAL_KEY,
        [F.col("revised_at").desc(), F.col("revision_id").desc()],
    )


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in NATURAL_KEY])


def apply_latest(trades: DataFrame, latest: DataFrame) -> DataFrame:
    """Trade rows after applying one latest revision per key."""
    kept = trades.join(latest, _same_key(trades, latest), "left_anti")
    upserts = latest.where(F.col("action") == F.lit(UPSERT)).select(*TRADE_COLUMNS)
    return kept.select(*TRADE_COLUMNS).unionByName(upserts)


def merge_revisions(trades: DataFrame, revisions: DataFrame) -> DataFrame:
    """The trade table with every key's latest revision applied."""
    return apply_latest(trades, latest_revisions(revisions))


def apply_in_place(revisions: DataFrame, root: str) -> bool:
    """Apply a corrections feed to the stored table at ``root``; False if this feed was applied before.

    Only the years that the feed revises are read and written again, and readers
    see either the old table or the corrected one (``tradestat.sources.yearly``).
    """
    spark, feed = revisions.sparkSession, yearly.fingerprint(revisions)
    if feed in yearly.applied_changes(spark, root):
        return False
    years = [r["year"] for r in revisions.select("year").distinct().collect()]
    stored = yearly.read_years(spark, root, TRADE_SCHEMA, years)
    revised, others = split_by_match(stored, revisions, NATURAL_KEY)
    yearly.replace_years(merge_revisions(revised, revisions), root, years, feed, kept=others)
    return True


def figure_history(trades: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of each figure with the time from which and until which it held.

    Rows of the trade table hold from the start (``valid_from`` is NULL) until
    their key's first revision. Each later version holds until the next revision
    of its key, and a deletion only ends what was there. Of revisions at the same
    moment the greatest id counts.
    """
    unique = revisions.dropDuplicates(["revision_id"])
    counting = top_per_group(unique, [*NATURAL_KEY, "revised_at"], [F.col("revision_id").desc()])
    next_one = F.lead("revised_at").over(Window.partitionBy(*NATURAL_KEY).orderBy("revised_at"))
    upserts = counting.withColumns({"valid_from": F.col("revised_at"), "valid_to": next_one}).where(F.col("action") == F.lit(UPSERT))
    first = revisions.groupBy(*NATURAL_KEY).agg(F.min("revised_at").alias("valid_to"))
    published = trades.join(first, _same_key(trades, first), "left").select(
        *[trades[c] for c in TRADE_COLUMNS],
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to",
    )
    return published.unionByName(upserts.select(*published.columns))


def figures_as_of(history: DataFrame, time: Column) -> DataFrame:
    """The trade table as it was published at ``time``."""
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(valid).select(*TRADE_COLUMNS)


FIGURE_HISTORY_SQL = """
WITH unique_revisions AS (
  SELECT * FROM trade_revisions QUALIFY row_number() OVER (PARTITION BY revision_id) = 1),
counting AS (
  SELECT * FROM unique_revisions
  QUALIFY row_number() OVER (PARTITION BY country, year, commodity_code, flow, revised_at ORDER BY revision_id DESC) = 1),
dated AS (
  SELECT *, lead(revised_at) OVER (PARTITION BY country, year, commodity_code, flow ORDER BY revised_at) AS valid_to FROM counting)
SELECT t.country, t.year, t.commodity_code, t.commodity, t.flow, t.price, t.weight, t.unit, t.amount, t.category,
       NULL AS revision_id, NULL AS valid_from,
       (SELECT min(revised_at) AT TIME ZONE 'UTC' FROM trade_revisions r
        WHERE r.country IS NOT DISTINCT FROM t.country AND r.year IS NOT DISTINCT FROM t.year
          AND r.commodity_code IS NOT DISTINCT FROM t.commodity_code AND r.flow IS NOT DISTINCT FROM t.flow) AS valid_to
FROM trade_records t
UNION ALL
SELECT country, year, commodity_code, commodity, flow, price, weight, unit, amount, category, revision_id,
       revised_at AT TIME ZONE 'UTC', valid_to AT TIME ZONE 'UTC'
FROM dated WHERE action = 'upsert'
"""

#: The merged table in SQL over ``trade_records`` and ``trade_revisions`` views.
MERGE_REVISIONS_SQL = """
WITH unique_revisions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY revision_id) AS copy FROM trade_revisions) r
  WHERE copy = 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, year, commodity_code, flow
                                              ORDER BY revised_at DESC, revision_id DESC) AS rn
                 FROM unique_revisions) r
  WHERE rn = 1)
SELECT t.country, t.year, t.commodity_code, t.commodity, t.flow, t.price, t.weight, t.unit, t.amount, t.category
FROM trade_records t
WHERE NOT EXISTS (SELECT 1 FROM latest l
                  WHERE l.country IS NOT DISTINCT FROM t.country AND l.year IS NOT DISTINCT FROM t.year
                    AND l.commodity_code IS NOT DISTINCT FROM t.commodity_code
                    AND l.flow IS NOT DISTINCT FROM t.flow)
UNION ALL
SELECT country, year, commodity_code, commodity, flow, price, weight, unit, amount, category
FROM latest WHERE action = 'upsert'
"""
