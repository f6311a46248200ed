"""Money and measure casts.

Raw amounts are doubles.  Silver stores them as ``DECIMAL(10,2)``, rounded
half away from zero on their decimal text; a value that does not fit becomes
NULL instead of failing the job.  Totals are ``DECIMAL(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    return _col(c).try_cast(MONEY)


def to_total(c: Column | str) -> Column:
    return _col(c).try_cast(TOTAL)
