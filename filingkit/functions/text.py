"""Unicode-aware name keys.

Spark has no Unicode normalization or full case folding (``ß`` to ``ss``), so
name keys are built by a vectorized pandas UDF.  It is a per-value helper:
joins and groupings on the key stay in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key(value):
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).casefold()
    # casefold can produce decomposed forms again; normalize once more
    folded = unicodedata.normalize("NFC", folded)
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(_name_key, na_action="ignore")


def name_key(col: Column) -> Column:
    """NFC-normalize, case-fold, collapse white-space runs and trim."""
    from filingkit.session import ship_package
    ship_package()
    return _name_key_udf(col)


def name_words(col: Column) -> Column:
    """The words of a name key, split on single blanks; empty keys give []."""
    key = name_key(col)
    return F.when(key.isNull() | (key == ""), F.array().cast("array<string>")).otherwise(F.split(key, " "))


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).casefold())


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def fold_text(col: Column) -> Column:
    """NFC-normalize and case-fold text, keeping its blanks."""
    from filingkit.session import ship_package
    ship_package()
    return _fold_udf(col)
