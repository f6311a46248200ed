"""Zone-less time handling for the order feeds.

The feeds carry times as text.  Only the exact shape ``yyyy-MM-dd HH:mm:ss``
is a valid time; empty text, zero dates, impossible dates and day-first text
all count as NULL.  Parsing stays inside the JVM: a regular-expression guard
for the shape and a ``try_cast`` that rejects impossible calendar values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exact shape of a valid time text: four-digit year, two-digit fields, and no line break after them.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Parse time text strictly into ``timestamp_ntz``; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), c.try_cast(T.TimestampNTZType()))


def to_time(df_type: T.DataType, c: Column | str) -> Column:
    """Parse ``c`` if it is text, otherwise bring it to ``timestamp_ntz``."""
    c = _col(c)
    if isinstance(df_type, T.StringType):
        return parse_time(c)
    if isinstance(df_type, T.TimestampNTZType):
        return c
    return c.cast(T.TimestampNTZType())


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, so 23:59 to 00:01 is 1."""
    return F.datediff(_col(end), _col(start))


def one_hour_after(c: Column | str) -> Column:
    return _col(c) + F.expr("INTERVAL 1 HOUR")
