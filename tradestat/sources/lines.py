"""Delivered trade lines: keeping, splitting, typing and validating.

A delivered file is ``;``-separated text with ten fields per line and no
quoting: a description holding ``;`` is cut there, exactly as a plain split
does. Lines arrive as rows ``(file_name, byte_offset, line, arrived_at)``.

* Kept lines: not blank (only white space) and not a header (starting with
  ``country_or_area``, wherever it occurs; a line starting with a byte-order
  mark is data, not a header).
* Fields: split on every ``;``; missing fields are NULL, extra fields are
  ignored, empty fields are NULL, other text is kept exactly (untrimmed, a
  trailing carriage return included).
* Numbers: ``year`` and ``amount`` take integer text, ``price`` decimal text
  (see ``tradestat.functions.numbers``); other text is NULL when parsing
  leniently and an error when reading strictly.

Everything is one projection of Spark expressions over the scan: no Python
runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.numbers import WHITE_SPACE, empty_to_null, parse_decimal, parse_integer
from tradestat.schema import HEADER_PREFIX, LINE_ID, TRADE_COLUMNS

N_FIELDS = len(TRADE_COLUMNS)

#: Reasons a kept line is bad, in the order they are checked.
FIELD_COUNT, BAD_YEAR, BAD_PRICE, BAD_AMOUNT = "field_count", "bad_year", "bad_price", "bad_amount"


#: Number fields and what a wrong one is called, in the order in which they are checked.
NUMBERS = {"year": BAD_YEAR, "price": BAD_PRICE, "amount": BAD_AMOUNT}

#: What a delivered line can be.
HEADER, BLANK, BAD, GOOD = "header", "blank", "bad", "good"


def is_kept(line: Column) -> Column:
    """Not blank and not a header line."""
    return (F.trim(line, F.lit(WHITE_SPACE)) != F.lit("")) & ~line.startswith(HEADER_PREFIX)


def kept_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_kept(F.col("line")))


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop every header line, wherever it sits in its file; keep all others."""
    return lines.where(~F.coalesce(F.col("line").startswith(HEADER_PREFIX), F.lit(False)))


def _text(parts: Column) -> dict[str, Column]:
    """The ten fields; empty text is NULL, and empty number fields stay, since no number matches them."""
    fields = {name: F.get(parts, i) for i, name in enumerate(TRADE_COLUMNS)}
    return {name: field if name in NUMBERS else empty_to_null(field) for name, field in fields.items()}


def _typed(text: dict[str, Column]) -> dict[str, Column]:
    typed = dict(text)
    typed["year"] = parse_integer(text["year"], "int")
    typed["price"] = parse_decimal(text["price"])
    typed["amount"] = parse_integer(text["amount"], "bigint")
    return typed


def _number_error(text: dict[str, Column], typed: dict[str, Column]) -> Column:
    reason = F.lit(None)
    for name, error in reversed(NUMBERS.items()):
        reason = F.when((text[name] != "") & typed[name].isNull(), F.lit(error)).otherwise(reason)
    return reason


def _parsed(lines: DataFrame) -> DataFrame:
    """Kept lines with their fields in ``_parts`` and typed; each line is split and each number read once."""
    split = kept_lines(lines).withColumn("_parts", F.split("line", ";", -1))
    return split.withColumns(_typed(_text(F.col("_parts"))))


def _column_errors() -> Column:
    """The number error of a row of ``_parsed``."""
    return _number_error(_text(F.col("_parts")), {c: F.col(c) for c in TRADE_COLUMNS})


def parse_trade_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines as typed trade rows with ``file_name`` and ``byte_offset``.

    Lenient: invalid numbers become NULL and every kept line gives one row.
    Columns named in ``keep`` (such as ``arrived_at``) are carried along.
    """
    return _parsed(lines).select(*LINE_ID, *TRADE_COLUMNS, *keep)


def validate_trade_lines(lines: DataFrame) -> DataFrame:
    """Kept lines typed as by ``parse_trade_lines``, plus ``line`` and ``reason``.

    ``reason`` is NULL for a good line; otherwise ``field_count`` when the line
    does not have exactly ten fields, else the first of ``bad_year``,
    ``bad_price`` and ``bad_amount`` that applies.
    """
    reason = F.when(F.size("_parts") != F.lit(N_FIELDS), F.lit(FIELD_COUNT)).otherwise(_column_errors())
    return _parsed(lines).select(*LINE_ID, *TRADE_COLUMNS, "line", reason.alias("reason"))


def line_kinds(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``kind`` of every line, beside the columns in ``keep``: ``header``, ``blank``, ``bad`` or ``good``."""
    line = F.col("line")
    split = lines.select(*keep, "line", F.split(line, ";", -1).alias("_parts")).withColumns(_typed(_text(F.col("_parts"))))
    is_bad = (F.size("_parts") != F.lit(N_FIELDS)) | _column_errors().isNotNull()
    kind = F.when(line.startswith(HEADER_PREFIX), HEADER).when(~is_kept(line), BLANK).when(is_bad, BAD).otherwise(GOOD)
    return split.select(*keep, kind.alias("kind"))


def number_errors(lines: DataFrame) -> DataFrame:
    """Kept lines whose year, price or amount is non-empty and invalid."""
    return _parsed(lines).select(*LINE_ID, "line", _column_errors().alias("reason")).where(F.col("reason").isNotNull())


def invalid_numbers(lines: DataFrame, name: str) -> DataFrame:
    """Kept lines whose number field of that name is non-empty and invalid."""
    field = _text(F.col("_parts"))[name]
    return _parsed(lines).where((field != "") & F.col(name).isNull()).select(*LINE_ID, "line")


#: The lenient parse in SQL over a ``trade_text`` view (1-based list indexing).
PARSE_TRADE_LINES_SQL = r"""
WITH kept AS (
  SELECT file_name, byte_offset, string_split(line, ';') AS f
  FROM trade_text
  WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, 'country_or_area')
), t AS (
  SELECT file_name, byte_offset,
         nullif(f[1], '') AS country, nullif(f[2], '') AS year_text,
         nullif(f[3], '') AS commodity_code, nullif(f[4], '') AS commodity,
         nullif(f[5], '') AS flow, nullif(f[6], '') AS price_text,
         nullif(f[7], '') AS weight, nullif(f[8], '') AS unit,
         nullif(f[9], '') AS amount_text, nullif(f[10], '') AS category
  FROM kept)
SELECT file_name, byte_offset, country,
       CASE WHEN regexp_full_match(year_text, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_extract(year_text, '[+-]?[0-9]+') AS INTEGER) END AS year,
       commodity_code, commodity, flow,
       CASE WHEN regexp_full_match(price_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_extract(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       END AS price,
       weight, unit,
       CASE WHEN regexp_full_match(amount_text, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_extract(amount_text, '[+-]?[0-9]+') AS BIGINT) END AS amount,
       category
FROM t
"""

#: The bad kept lines and their reasons, in SQL over a ``trade_text`` view.
QUARANTINE_SQL = rf"""
WITH parsed AS ({PARSE_TRADE_LINES_SQL}),
fields AS (
  SELECT file_name, byte_offset, line, string_split(line, ';') AS f FROM trade_text
  WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, 'country_or_area'))
SELECT x.file_name, x.byte_offset, x.line,
       CASE WHEN len(x.f) <> 10 THEN 'field_count'
            WHEN nullif(x.f[2], '') IS NOT NULL AND p.year IS NULL THEN 'bad_year'
            WHEN nullif(x.f[6], '') IS NOT NULL AND p.price IS NULL THEN 'bad_price'
            WHEN nullif(x.f[9], '') IS NOT NULL AND p.amount IS NULL THEN 'bad_amount' END AS reason
FROM fields x JOIN parsed p ON x.file_name = p.file_name AND x.byte_offset = p.byte_offset
WHERE len(x.f) <> 10
   OR (nullif(x.f[2], '') IS NOT NULL AND p.year IS NULL)
   OR (nullif(x.f[6], '') IS NOT NULL AND p.price IS NULL)
   OR (nullif(x.f[9], '') IS NOT NULL AND p.amount IS NULL)
"""
