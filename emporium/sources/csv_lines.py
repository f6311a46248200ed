"""CSV records from tables that hold the lines of files.

A quoted field may run over several lines, so where a record begins depends on all quotes before it
in its file.  Their number is summed over slices of the file, which lets tasks share a large file;
Spark's own reader gives a file with such fields to one task.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.running import Slices
from emporium.sources.csv import MISSING_TOKENS

BYTE_ORDER_MARK = "\ufeff"


def records(lines: DataFrame, file: str = "file_name", number: str = "line_no", text: str = "line") -> DataFrame:
    """The records of all files: the columns of ``lines``, with the record's first number and its whole text.

    ``number`` gives the order of a file's lines.  ``is_header`` tells each file's first record.
    Empty lines between records are left out.  Fields that hold quotes must be quoted.
    """
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    others = [c for c in lines.columns if c not in (file, number, text)]
    slices = Slices.of(lines, [file], [number]).sums("__quotes", quotes, inclusive=False)
    begins = F.when(F.col("__quotes") % 2 == 0, F.col(number))
    slices = slices.last("__record", begins).last("__earlier", begins, inclusive=False)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(number, text))), lambda line: line[text]), "\n")
    whole = slices.result().groupBy(file, F.col("__record").alias(number)).agg(
        *[F.first(c).alias(c) for c in others], joined.alias(text), F.bool_or(F.col("__earlier").isNull()).alias("is_header")
    )
    return whole.where(F.col(text) != "")


def column_names(header: str) -> list[str]:
    """Names in a header line, without the byte-order mark and the spaces around them."""
    return [name.strip() for name in next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))]


def fields(text: Column, names: list[str]) -> list[Column]:
    """The fields of a record as text, under ``names``; missing-value tokens and absent fields are NULL."""
    schema = T.StructType([T.StructField(f"_{n}", T.StringType()) for n in range(len(names))])
    parsed = F.from_csv(text, schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), {"escape": '"', "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"})
    value = lambda n: parsed[f"_{n}"]
    return [F.when(~value(n).isin(*MISSING_TOKENS), value(n)).alias(name) for n, name in enumerate(names)]
