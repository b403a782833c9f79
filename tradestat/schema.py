"""Column names and Spark schemas of the trade tables."""

from pyspark.sql import types as T

#: The ten fields of a trade record, in the order they appear in a delivered line.
TRADE_COLUMNS = [
    "country",
    "year",
    "commodity_code",
    "commodity",
    "flow",
    "price",
    "weight",
    "unit",
    "amount",
    "category",
]

#: Columns that identify one published figure.
NATURAL_KEY = ["country", "year", "commodity_code", "flow"]

#: Columns of a delivered line and its position in its file.
LINE_ID = ["file_name", "byte_offset"]

TRADE_TYPES = {
    "country": T.StringType(),
    "year": T.IntegerType(),
    "commodity_code": T.StringType(),
    "commodity": T.StringType(),
    "flow": T.StringType(),
    "price": T.DoubleType(),
    "weight": T.StringType(),
    "unit": T.StringType(),
    "amount": T.LongType(),
    "category": T.StringType(),
}

TRADE_SCHEMA = T.StructType([T.StructField(c, TRADE_TYPES[c], True) for c in TRADE_COLUMNS])

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("byte_offset", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("byte_offset", T.LongType(), True),
    ]
    + list(TRADE_SCHEMA.fields)
)

REVISIONS_SCHEMA = T.StructType(
    [T.StructField("revision_id", T.LongType(), True)]
    + [T.StructField(c, TRADE_TYPES[c], True) for c in NATURAL_KEY]
    + [T.StructField(c, TRADE_TYPES[c], True) for c in ["unit", "commodity", "price", "weight", "amount", "category"]]
    + [
        T.StructField("action", T.StringType(), True),
        T.StructField("revised_at", T.TimestampType(), True),
    ]
)

#: Category label of subtotal rows stored next to the detail rows.
SUBTOTAL_CATEGORY = "all_commodities"

#: Flow labels as published.
IMPORT, EXPORT, RE_IMPORT, RE_EXPORT = "Import", "Export", "Re-Import", "Re-Export"

#: Prefix of a header line in a delivered file.
HEADER_PREFIX = "country_or_area"
