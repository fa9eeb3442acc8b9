"""Names of films for comparison, evaluated on the executors in Arrow batches.

Spark SQL cannot decompose Unicode text, so this is a Python step. The module is pickled by
value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.executor import ship_by_value

YEAR = re.compile(r"\([0-9]{4}\)")


def plain_name(title: str) -> str:
    """The title's words in lower case, without years in parentheses, accents, signs and 'the'."""
    letters = []
    for char in unicodedata.normalize("NFD", YEAR.sub("", title).lower()):
        kind = unicodedata.category(char)
        if not kind.startswith("M"):
            letters.append(char if kind.startswith("L") or kind == "Nd" else " ")
    return " ".join(word for word in "".join(letters).split(" ") if word and word != "the")


def _plain_names(titles: pd.Series) -> pd.Series:
    return titles.map(plain_name, na_action="ignore")


film_name = F.pandas_udf(_plain_names, T.StringType())

ship_by_value(__name__)
