"""Canonical text of free-text tags, evaluated on the executors in Arrow batches.

Spark SQL has no Unicode NFC function, so this is the one Python step of the tag jobs. The
module is pickled by value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.executor import ship_by_value


def normalize_text(text: str) -> str:
    """NFC, Unicode lower case, trimmed, each inner run of white space as one space."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())
    return " ".join(folded.split())


def _normalize_batch(tags: pd.Series) -> pd.Series:
    return tags.map(normalize_text, na_action="ignore")


_normalize_udf = F.pandas_udf(_normalize_batch, T.StringType())


def normalize_tag(tag: Column) -> Column:
    return _normalize_udf(tag)


ship_by_value(__name__)
