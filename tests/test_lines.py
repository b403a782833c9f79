"""Keeping, splitting, typing and validating delivered lines."""

import pytest

from tests.helpers import lines_frame
from tradestat.plans.loading import InvalidNumberError, quarantined_lines, strict_read
from tradestat.sources.lines import parse_trade_lines, validate_trade_lines

# Deliberately malformed lines, made up for the tests.
ODD_LINES = [
    "country_or_area;year;commodity_code;commodity;flow;price;weight;unit;amount;category",
    "﻿country_or_area;year;commodity_code;commodity;flow;price;weight;unit;amount;category",
    "Brazil;2016;1;X;Export;abc;1;U;5;C",
    "Brazil;2016;1;X;Export;7;1;U;2.5;C",
    'Brazil;2016;1;"X; Y";Export;7;1;U;5;C',
    "Brazil;2016",
    "Brazil;2016;1;X;Export;7;1;U;5;C;extra",
    ";2016;1;X;Export;7;1;U;5;C",
    "",
    "   ",
    "\r",
    " Brazil ; 2016 ;1;X;export;  12.50 ;;U; +7 ;C\r",
    "Brazil;2O15;1;X;Export;1 234;1;U;1e3;C",
    "Brazil;99999999999;1;X;Export;1e3;1;U;99999999999999999999;C",
    "Brazil;2016;1;X;Export;12,5;1;U;n/a;C",
    "Brazil;2016;1;X;Export;.5;1;U;-3;",
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = parse_trade_lines(lines_frame(spark, ODD_LINES)).orderBy("byte_offset").collect()
    return {r["byte_offset"]: r for r in rows}


def by_line(spark, rows):
    offsets = {}
    offset = 0
    for line in ODD_LINES:
        offsets[line] = offset
        offset += len(line.encode("utf-8")) + 1
    return offsets


def test_headers_and_blank_lines_are_dropped(spark, parsed):
    offsets = by_line(spark, None)
    assert offsets[ODD_LINES[0]] not in parsed
    assert offsets[""] not in parsed and offsets["   "] not in parsed and offsets["\r"] not in parsed
    bom = parsed[offsets[ODD_LINES[1]]]
    assert bom["country"] == ODD_LINES[1].split(";")[0] and bom["year"] is None
    assert len(parsed) == len(ODD_LINES) - 4


def test_fields_and_numbers(spark, parsed):
    offsets = by_line(spark, None)
    bad_price = parsed[offsets["Brazil;2016;1;X;Export;abc;1;U;5;C"]]
    assert bad_price["price"] is None and bad_price["amount"] == 5 and bad_price["year"] == 2016
    assert parsed[offsets["Brazil;2016;1;X;Export;7;1;U;2.5;C"]]["amount"] is None
    shifted = parsed[offsets['Brazil;2016;1;"X; Y";Export;7;1;U;5;C']]
    assert shifted["commodity"] == '"X' and shifted["flow"] == ' Y"' and shifted["price"] is None
    short = parsed[offsets["Brazil;2016"]]
    assert short["year"] == 2016 and short["commodity_code"] is None and short["category"] is None
    assert parsed[offsets["Brazil;2016;1;X;Export;7;1;U;5;C;extra"]]["category"] == "C"
    assert parsed[offsets[";2016;1;X;Export;7;1;U;5;C"]]["country"] is None
    spaced = parsed[offsets[" Brazil ; 2016 ;1;X;export;  12.50 ;;U; +7 ;C\r"]]
    assert spaced["country"] == " Brazil " and spaced["year"] == 2016 and spaced["price"] == 12.5
    assert spaced["amount"] == 7 and spaced["weight"] is None and spaced["category"] == "C\r"
    assert spaced["flow"] == "export"
    odd = parsed[offsets["Brazil;2O15;1;X;Export;1 234;1;U;1e3;C"]]
    assert odd["year"] is None and odd["price"] is None and odd["amount"] is None
    big = parsed[offsets["Brazil;99999999999;1;X;Export;1e3;1;U;99999999999999999999;C"]]
    assert big["year"] is None and big["price"] == 1000.0 and big["amount"] is None
    comma = parsed[offsets["Brazil;2016;1;X;Export;12,5;1;U;n/a;C"]]
    assert comma["price"] is None and comma["amount"] is None
    last = parsed[offsets["Brazil;2016;1;X;Export;.5;1;U;-3;"]]
    assert last["price"] == 0.5 and last["amount"] == -3 and last["category"] is None


def test_quarantine_reasons(spark):
    offsets = by_line(spark, None)
    bad = {r["byte_offset"]: r["reason"] for r in quarantined_lines(lines_frame(spark, ODD_LINES)).collect()}
    assert bad[offsets["Brazil;2016;1;X;Export;abc;1;U;5;C"]] == "bad_price"
    assert bad[offsets["Brazil;2016;1;X;Export;7;1;U;2.5;C"]] == "bad_amount"
    assert bad[offsets['Brazil;2016;1;"X; Y";Export;7;1;U;5;C']] == "field_count"
    assert bad[offsets["Brazil;2016"]] == "field_count"
    assert bad[offsets["Brazil;2016;1;X;Export;7;1;U;5;C;extra"]] == "field_count"
    assert bad[offsets["Brazil;2O15;1;X;Export;1 234;1;U;1e3;C"]] == "bad_year"
    assert bad[offsets[ODD_LINES[1]]] == "bad_year"
    assert offsets[";2016;1;X;Export;7;1;U;5;C"] not in bad
    assert offsets[" Brazil ; 2016 ;1;X;export;  12.50 ;;U; +7 ;C\r"] not in bad
    validated = validate_trade_lines(lines_frame(spark, ODD_LINES))
    assert validated.count() == len(ODD_LINES) - 4


def test_strict_read(spark):
    good = [ODD_LINES[0], "Brazil;2016", ";2016;1;X;Export;7;1;U;5;C", "Brazil;2016;1;X;Export;7;1;U;5;C;extra"]
    assert strict_read(lines_frame(spark, good)).count() == 3
    with pytest.raises(InvalidNumberError, match="bad_price"):
        strict_read(lines_frame(spark, good + ["Brazil;2016;1;X;Export;abc;1;U;5;C"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_sql(spark, data_dir, scale):
    import os

    from tests.helpers import assert_same_rows, duck
    from tradestat.sources.lines import PARSE_TRADE_LINES_SQL, QUARANTINE_SQL
    from tradestat.sources.tables import trade_text

    folder = os.path.join(data_dir, scale)
    con = duck(folder)
    lines = trade_text(spark, folder)
    assert_same_rows(parse_trade_lines(lines).collect(), con.execute(PARSE_TRADE_LINES_SQL).fetchall())
    assert_same_rows(quarantined_lines(lines).collect(), con.execute(QUARANTINE_SQL).fetchall())


def test_drop_header_rows_matches_brute_force(spark, data_dir):
    import os

    from tradestat.sources.lines import drop_header_rows
    from tradestat.sources.tables import trade_text

    lines = trade_text(spark, os.path.join(data_dir, "odd"))
    kept = {(r["file_name"], r["byte_offset"]) for r in drop_header_rows(lines).collect()}
    expected = {
        (r["file_name"], r["byte_offset"]) for r in lines.collect() if not r["line"].startswith("country_or_area")
    }
    assert kept == expected and len(kept) < lines.count()
