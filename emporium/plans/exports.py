"""Loading of CSV exports whose column types nobody declared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.column_types import find_types, type_report, with_types
from emporium.session import checkpoint_dir
from emporium.sources.catalog import Warehouse, replace_table
from emporium.sources.csv_lines import column_names, fields, records

REPORT = "feed string, column_name string, position int, data_type string, missing long, records long, distinct_values long"


def load_untyped(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Store one typed table per feed as ``bronze.<feed>`` and report the type found for every column.

    ``lines`` has ``feed``, ``file_name``, ``line_no`` and ``line``; all files of a feed have the same
    columns.  A rerun replaces the tables.
    """
    checkpoint_dir(wh.spark)
    found = records(lines).checkpoint()
    headers = found.where("is_header").groupBy("feed").agg(F.min_by("line", "line_no").alias("header")).orderBy("feed").collect()
    reports = [wh.spark.createDataFrame([], REPORT)]
    for feed, header in headers:
        rows = found.where((F.col("feed") == feed) & ~F.col("is_header"))
        text = rows.select(*fields(F.col("line"), column_names(header)))
        types = find_types(text)
        replace_table(with_types(text, types), wh.name("bronze", f"`{feed}`"), wh.location("bronze", feed))
        reports.append(type_report(text, types).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, reports)
