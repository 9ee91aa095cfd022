"""Text normalisation that Spark has no built-in for (Unicode NFKC).

The normaliser is an Arrow-batched pandas UDF: one Python call per batch of
rows, not per row. This module is pickled by value, so executors run it
without the package being installed on them.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")


def normalize_key_value(text: str | None) -> str | None:
    """NFKC form, lower-cased, white-space runs made one space, ends trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).lower()
    return _SPACES.sub(" ", folded).strip()


@pandas_udf(T.StringType())
def _normalize_key(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_key_value, na_action="ignore")


def normalized_key(col: Column) -> Column:
    """Comparison key for titles and names: case and spacing do not matter."""
    return _normalize_key(col)


def word_key(col: Column) -> Column:
    """The words of a text (letters, marks and digits), one space apart: punctuation does not matter either."""
    return F.trim(F.regexp_replace(_normalize_key(col), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def name_key_value(name: str | None) -> str | None:
    """First initial and last word of a name, without case and accents; None if it has no word.

    "Last, First" is read as "First Last"; a single word is the key itself.
    """
    folded = "".join(c for c in unicodedata.normalize("NFKD", name or "")
                     if not unicodedata.category(c).startswith("M")).lower()
    last, comma, first = folded.partition(",")
    words = (f"{first} {last}" if comma else folded).split()
    return f"{words[0][0]} {words[-1]}" if len(words) > 1 else words[0] if words else None


@pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_value)


def name_key(col: Column) -> Column:
    """Key that spelling variants of a person's name share (see ``name_key_value``)."""
    return _name_key(col)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
