"""Folding country-name spellings to one normal form.

The normal form is Unicode NFC composition, then removal of surrounding white
space, then Unicode lower case. Spark has no Unicode normaliser, so this is a
vectorised Pandas UDF; callers apply it to distinct names, not to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_name_of(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normal_name_of(s))


def normal_name(name: Column) -> Column:
    return _normal_name(name)
