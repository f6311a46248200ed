"""Names brought to one plain form, so that spellings can be compared."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(name: str) -> str:
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join(letters.lower().split())


@F.arrow_udf(T.StringType())
def plain_name(name: pa.Array) -> pa.Array:
    """Names without accents, in lower case, with single spaces between words and none around them.

    Spark has no function that takes letters and accents apart, so this one runs in Python; apply it to
    distinct names.
    """
    return pa.array([None if n is None else _plain(n) for n in name.to_pylist()], pa.string())
