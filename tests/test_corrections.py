"""Corrections applied in place, and the history of every figure."""

import os

import pytest

from tests.helpers import assert_same_rows, duck
from tradestat.operators import revisions
from tradestat.schema import REVISIONS_SCHEMA, TRADE_SCHEMA
from tradestat.sources import versions, yearly
from tradestat.sources.tables import trade_records, trade_revisions


@pytest.fixture()
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return trade_records(spark, folder), trade_revisions(spark, folder)


def test_feed_applies_once(spark, tables, work):
    trades, feed = tables
    yearly.replace_years(trades, work, None, "first load")
    assert revisions.apply_in_place(feed, work)
    version = versions.current_version(spark, work)
    expected = revisions.merge_revisions(trades, feed).collect()
    assert_same_rows(yearly.read_years(spark, work, TRADE_SCHEMA).collect(), expected)
    assert not revisions.apply_in_place(feed.union(feed), work)
    assert versions.current_version(spark, work) == version


def test_only_revised_years_are_written(spark, work):
    # made-up figures of three years, one of them unknown
    trades = spark.createDataFrame([("A", y, "1", "x", "Export", 1.0, None, "u", 1, "c") for y in (2014, 2015, None)], TRADE_SCHEMA)
    yearly.replace_years(trades, work, None, "first load")
    feed = spark.createDataFrame([(1, "A", 2015, "1", "Export", None, None, None, None, None, None, "delete", None)], REVISIONS_SCHEMA)
    assert revisions.apply_in_place(feed, work)
    assert {r["year"] for r in yearly.read_years(spark, work, TRADE_SCHEMA).collect()} == {2014, None}
    loads = yearly.applied_changes(spark, work)
    assert list(loads)[0] == "first load" and not os.path.exists(f"{work}/data/load={list(loads.values())[1]}/year=2014")


def figure(country, year, code, price=1.0):
    return country, year, code, "x", "Export", price, None, "u", 1, "c"


def test_only_revised_figures_are_merged(spark, work, monkeypatch):
    # made-up figures; NULL in a key is equal to NULL
    trades = [figure("A", 2015, str(i)) for i in range(50)] + [figure(None, 2015, "1"), figure(None, 2015, "1"), figure(None, 2015, None)]
    yearly.replace_years(spark.createDataFrame(trades, TRADE_SCHEMA), work, None, "first load")
    feed = [(1, "A", 2015, "7", "Export", "u", "x", 2.0, None, 1, "c", "upsert", None), (2, None, 2015, "1", "Export", *[None] * 6, "delete", None)]
    merge, merged = revisions.merge_revisions, []
    monkeypatch.setattr(revisions, "merge_revisions", lambda rows, feed: merged.extend(rows.collect()) or merge(rows, feed))
    assert revisions.apply_in_place(spark.createDataFrame(feed, REVISIONS_SCHEMA), work)
    assert {(r["country"], r["commodity_code"]) for r in merged} == {("A", "7"), (None, "1")}
    expected = [x for x in trades if x not in (figure("A", 2015, "7"), figure(None, 2015, "1"))] + [figure("A", 2015, "7", 2.0)]
    assert_same_rows(yearly.read_years(spark, work, TRADE_SCHEMA).collect(), expected)


@pytest.mark.parametrize(("small_files", "files"), [(8, 2), (0, 1)])
def test_many_small_files_are_put_together(spark, work, monkeypatch, small_files, files):
    monkeypatch.setattr(yearly, "SMALL_FILES", small_files)
    yearly.replace_years(spark.createDataFrame([figure("A", 2015, "1")], TRADE_SCHEMA), work, None, "first load")
    feed = spark.createDataFrame([(1, "B", 2015, "1", "Export", "u", "x", 1.0, None, 1, "c", "upsert", None)], REVISIONS_SCHEMA)
    assert revisions.apply_in_place(feed, work)
    table = yearly.read_years(spark, work, TRADE_SCHEMA)
    assert table.count() == 2 and len(table.inputFiles()) == files


def test_stopped_change_leaves_the_table(spark, tables, work, monkeypatch):
    trades, feed = tables
    yearly.replace_years(trades, work, None, "first load")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            revisions.apply_in_place(feed, work)
    assert yearly.read_years(spark, work, TRADE_SCHEMA).count() == trades.count()
    assert revisions.apply_in_place(feed, work)


def test_history_holds_every_state(spark, data_dir, tables):
    from pyspark.sql import functions as F

    trades, feed = tables
    history = revisions.figure_history(trades, feed).cache()
    assert_same_rows(history.where("valid_to is null").select(*TRADE_SCHEMA.names).collect(), revisions.merge_revisions(trades, feed).collect())
    for day in ("2017-01-01", "2017-09-15", "2018-06-30"):
        time = F.lit(day).cast("timestamp")
        published = revisions.merge_revisions(trades, feed.where(F.col("revised_at") <= time))
        assert_same_rows(revisions.figures_as_of(history, time).collect(), published.collect())
    assert_same_rows(history.collect(), duck(os.path.join(data_dir, "odd")).execute(revisions.FIGURE_HISTORY_SQL).fetchall())
