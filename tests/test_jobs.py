"""Jobs that write: report files, staged totals, loaded tables, published versions."""

import os

import pytest

from tests.helpers import TEN_ROWS, assert_same_rows, lines_frame
from tradestat.plans import files, loading
from tradestat.schema import TRADE_SCHEMA
from tradestat.sources import versions


@pytest.fixture(scope="module")
def lines(spark):
    second = lines_frame(spark, TEN_ROWS[:4], file_name="f2.csv", arrived_at="2017-02-01 00:00:00")
    bad = lines_frame(spark, ["Chile;2016;1;X;Export;abc;1;U;5;C", "Chile;2016"], "f3.csv")
    return lines_frame(spark, TEN_ROWS).unionByName(second).unionByName(bad).cache()


def test_country_job_counts_repeated_files_twice(spark, lines, work):
    result = files.run_report_job(spark, lines, files.COUNTRY_COUNT, f"{work}/c", country="Brazil")
    assert_same_rows(result.collect(), [("Brazil", 8)])


def test_stage_of_another_year_or_input_is_not_reused(spark, lines, work):
    first = files.top_commodity_job(spark, lines, f"{work}/stage", None, year=2016).collect()
    other = files.top_commodity_job(spark, lines, f"{work}/stage", None, year=2015).collect()
    assert other == files.top_commodity_job(spark, lines, f"{work}/fresh", None, year=2015).collect() != first
    more = lines.union(lines_frame(spark, ["Chile;2016;999999;New;Export;1;1;Number of items;100000;x"], "late.csv"))
    assert "999999" in {r["commodity_code"] for r in files.top_commodity_job(spark, more, f"{work}/stage", None, year=2016).collect()}


def test_all_reports(spark, lines, work):
    result = files.run_all_reports(spark, lines, f"{work}/reports", f"{work}/parsed")
    assert result.ok and not result.errors
    counts = dict(result.rows)
    assert counts["country_count"] == 1 and counts["year_count"] == 2 and counts["top_commodity"] == 3
    assert sorted(os.listdir(f"{work}/reports")) == sorted(r.name for r in files.ALL_REPORTS)
    with pytest.raises(FileExistsError):
        files.run_all_reports(spark, lines, f"{work}/reports", f"{work}/parsed2")


def test_split_good_and_bad_covers_every_kept_line(spark, lines, work):
    loading.split_good_and_bad(spark, lines, f"{work}/clean", f"{work}/quarantine")
    good = spark.read.parquet(f"{work}/clean").count()
    bad = spark.read.parquet(f"{work}/quarantine").collect()
    assert good + len(bad) == 10 + 3 + 2
    assert sorted(r.reason for r in bad) == ["bad_price", "field_count"]


def test_load_is_exactly_once(spark, lines, work):
    table = f"{work}/table"
    first_files = lines.where("file_name = 'f1.csv'")
    # a run stopped after writing its rows but before recording its files
    validated = loading.validate_trade_lines(first_files)
    loading.write_validated(validated, table, "load-stopped")
    assert loading.read_loaded_table(spark, table).count() == 0
    assert loading.load_trade_files(spark, first_files, table) == 1
    assert loading.load_trade_files(spark, lines, table) == 2
    assert loading.load_trade_files(spark, lines, table) == 0
    loaded = loading.read_loaded_table(spark, table)
    good = loading.good_rows(loading.validate_trade_lines(lines))
    assert_same_rows(loaded.collect(), good.collect())
    assert loading.read_quarantine(spark, table).count() == 2


def test_publish_versions(spark, work):
    root = f"{work}/published"
    assert versions.read_current(spark, root, TRADE_SCHEMA).count() == 0
    one = spark.createDataFrame([("A", 2016, "1", "x", "Export", 1.0, None, "u", 1, "c")], TRADE_SCHEMA)
    assert versions.publish(spark, one, root) == 1
    two = one.unionByName(one)
    # a publish stopped before its commit marker is not visible
    two.write.parquet(versions.version_path(root, 2))
    assert versions.read_current(spark, root, TRADE_SCHEMA).count() == 1
    assert versions.publish(spark, two, root) == 3
    assert versions.read_current(spark, root, TRADE_SCHEMA).count() == 2


def test_full_load_matches_sql(spark, data_dir, work):
    from tests.helpers import duck
    from tradestat.sources.tables import trade_text

    folder = os.path.join(data_dir, "odd")
    loading.load_trade_files(spark, trade_text(spark, folder), f"{work}/t")
    expected = duck(folder).execute(loading.LOADED_LINES_SQL).fetchall()
    assert_same_rows(loading.read_loaded_table(spark, f"{work}/t").collect(), expected)


def test_late_file_report_changes(spark):
    # made-up deliveries: main years 2010, 2012, then a late 2005 file, then 2013
    def rows(year, n, flow="Export"):
        return [f"A;{year};1;X;{flow};5;1;U;1;C"] * n

    a = lines_frame(spark, rows(2010, 3), "a.csv", "2017-01-01 00:00:00")
    b = lines_frame(spark, rows(2012, 2) + rows(2010, 1), "b.csv", "2017-02-01 00:00:00")
    late = lines_frame(spark, rows(2005, 2) + rows(2005, 1, "Import") + rows(2011, 1), "late.csv", "2017-03-01 00:00:00")
    d = lines_frame(spark, rows(2013, 1), "d.csv", "2017-04-01 00:00:00")
    got = files.late_file_report_changes(a.unionByName(b).unionByName(late).unionByName(d)).collect()
    assert_same_rows(
        got,
        [("late.csv", 2005, 2005, "Export", 2), ("late.csv", 2005, 2005, "Import", 1), ("late.csv", 2005, 2011, "Export", 1)],
    )
