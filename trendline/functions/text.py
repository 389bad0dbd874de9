"""Unicode-aware text helpers.

Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
pandas UDF: a small per-value helper over whole column batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_value(v):
    return None if v is None else unicodedata.normalize("NFC", v)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string."""
    return s.map(_nfc_value, na_action="ignore")


def _tag_key(v):
    if v is None:
        return None
    key = unicodedata.normalize("NFC", v).strip().lower()
    return key or None


@F.pandas_udf(T.ArrayType(T.StringType()))
def normalized_tags(s: pd.Series) -> pd.Series:
    """Distinct normal forms (NFC, trimmed, lower-cased) of each tag list.

    Empty results and null elements are dropped; a null list stays null.
    """
    def one(tags):
        if tags is None:
            return None
        seen = dict.fromkeys(k for k in (_tag_key(t) for t in tags) if k)
        return list(seen)
    return s.map(one)


def tag_key(c: Column) -> Column:
    """Normal form of one tag: NFC, trimmed, lower-cased; empty gives null."""
    return F.element_at(normalized_tags(F.array(c)), 1)
