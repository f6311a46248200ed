"""Words of texts in any script."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Letters with their combining marks, and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Texts with letters and accents put together where one character stands for both.

    Spark has no function for this, so it runs in Python.
    """
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def distinct_words(text: Column) -> Column:
    """The words of a text, each once, in lower case; NULL for NULL."""
    return F.array_distinct(F.transform(F.regexp_extract_all(composed(text), F.lit(WORD), 0), F.lower))
