"""Shared test helpers: fixture files, row comparison and DuckDB views."""

from __future__ import annotations

import math
import os

import duckdb

from tradestat.schema import LINES_SCHEMA

HEADER = "country_or_area;year;commodity_code;commodity;flow;price;col6;unit;amount;category"

# Ten hand-made trade lines (invented for the tests) plus a second header.
TEN_ROWS = [
    HEADER,
    "Brazil;2016;010111;Horses;Export;100;500;Number of items;10;01_live_animals",
    "Brazil;2016;010210;Cattle;Export;300;900;Number of items;25;01_live_animals",
    "Chile;2016;010111;Horses;Export;300;700;Number of items;20;01_live_animals",
    "Brazil;2016;100110;Wheat, durum;Import;50;40;Weight in kilograms;40;10_cereals",
    "Chile;2016;100510;Maize;Import;70;40;Weight in kilograms;40;10_cereals",
    "Brazil;2015;100510;Maize;Export;20000000;999;Weight in kilograms;999;10_cereals",
    HEADER,
    "Brazil;2016;TOTAL;All goods;Export;5000000000;;No Quantity;;all_commodities",
    'Brazil;2016;730410;Pipe 5" wide;Re-Export;0;;Length in metres;;73_articles_of_iron_or_steel',
    "brazil;2015;950100;Item B;Re-Import;10;1;Number of items;1;95_toys_games_sports_requisites",
    "Chile;2016;950200;Item A;Re-Import;30;1;Number of items;2;95_toys_games_sports_requisites",
]


def lines_frame(spark, lines, file_name="f1.csv", arrived_at="2017-01-01 00:00:00"):
    """A trade_text frame for the given lines of one file."""
    import datetime

    ts = datetime.datetime.fromisoformat(arrived_at)
    rows, offset = [], 0
    for line in lines:
        rows.append((file_name, offset, line, ts))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _norm(value):
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected):
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for a, b in zip(left, right):
        assert _close(a, b), f"{a} != {b}"


def duck(folder):
    con = duckdb.connect()
    for t in ("trade_records", "trade_text", "trade_revisions"):
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
