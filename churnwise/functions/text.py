"""Text helpers for category values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normalisation function)."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def canonical_category(c: Column) -> Column:
    """Canonical spelling of a category: NFC, surrounding white space removed, upper case.

    Apply it to distinct values only: the Python step then runs once per value,
    not once per row.
    """
    return F.upper(F.regexp_replace(nfc(c), r"^\s+|\s+$", ""))
