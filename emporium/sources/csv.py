"""Header CSV sources, read the way the raw exports are written.

The exports are UTF-8 with a byte-order mark, a header row whose names may be
padded, quoted fields that hold line breaks and doubled quotes, and the usual
missing-value tokens.  Columns are read as text, names are trimmed, missing
tokens become NULL and each column is then cast to its declared type, so one
bad value yields a NULL instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from emporium.operators.column_types import find_types, with_types

# Text read as a missing value (the tokens common CSV writers and readers use).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read a header CSV file or folder into a typed DataFrame.

    ``multi_line`` keeps quoted line breaks inside one record; such files
    cannot be split, so callers with one-line records should turn it off to
    let Spark split large files across tasks.  Without ``schema`` each column
    gets the narrowest type that all of its values fit, which reads the files
    once more.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = trim_headers(raw)
    tokens = list(missing)

    def cleaned(name: str) -> F.Column:
        c = F.col(f"`{name}`")
        return F.when(c.isin(tokens), F.lit(None)).otherwise(c) if tokens else c

    if schema is None:
        text = df.select(*[cleaned(c).alias(c) for c in df.columns])
        return with_types(text, find_types(text))
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = cleaned(field.name)
            if not isinstance(field.dataType, T.StringType):
                c = _typed(c, field.dataType)
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    extra = [cleaned(c).alias(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def _typed(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Integer columns with gaps are often written as floats ("2.0").
        return F.coalesce(c.try_cast(dtype), c.try_cast(T.DoubleType()).try_cast(dtype))
    return c.try_cast(dtype)
