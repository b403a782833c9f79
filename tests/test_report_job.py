"""The command that turns delivered files into a text report."""

import pytest

from tradestat.plans.files import late_file_report_changes

# Trade lines made up for the tests; the last one has a price that is no number.
GOOD = """country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category
Chile;2016;0101;Horses;Export;700;1;Number of items;7;01_live_animals
Chile;2015;0101;Horses;Import;300;1;Number of items;3;01_live_animals
Peru;2016;0102;Cattle;Export;500;1;Number of items;5;01_live_animals
"""
BAD = "Chile;2014;0101;Horses;Export;seven;1;Number of items;7;01_live_animals\n"


def test_files_older_than_one_before_them_are_late(spark):
    def lines(name, arrived, *years):
        return [(name, i, f"Chile;{y};1;x;Export;1;1;kg;1;c", arrived) for i, y in enumerate(years)]

    rows = [*lines("a", 1, 2010, 2010, 2012), *lines("b", 2, 2009, 2009), *lines("c", 3, 2011), *lines("d", 3, 2010, 2010, 2012)]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, line string, at long")
    df = df.selectExpr("file_name", "byte_offset", "line", "timestamp_seconds(at) AS arrived_at")
    got = {tuple(r) for r in late_file_report_changes(df).collect()}
    assert got == {("b", 2009, 2009, "Export", 2), ("d", 2010, 2010, "Export", 2), ("d", 2010, 2012, "Export", 1)}
