"""Checks of addresses and of the next delivery before they are merged."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.names import plain_name
from emporium.operators.spelling import standard_names


def city_spelling_groups(addresses: Iterable[tuple[DataFrame, Column, Column]]) -> DataFrame:
    """Every spelling of a city in each state, its rows, and the standard name it is a misspelling of.

    ``addresses`` are tables with their columns of city and state; rows without either are left out.
    Case, accents and spacing make no difference.
    """
    both = reduce(DataFrame.unionByName, [df.select(city.alias("city"), state.alias("state")) for df, city, state in addresses])
    spelt = both.where("city IS NOT NULL AND state IS NOT NULL").groupBy("city", "state").agg(F.count(F.lit(1)).alias("n"))
    state = F.upper(F.regexp_replace("state", r"^\s+|\s+$", ""))
    names = spelt.groupBy(state.alias("place"), plain_name("city").alias("name")).agg(F.sum("n").alias("row_count"))
    return standard_names(names).select(F.col("place").alias("state"), F.col("name").alias("city_name"), "row_count", "standard_name")
