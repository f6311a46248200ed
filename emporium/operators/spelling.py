"""Groups of names that differ by single typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir


def standard_names(names: DataFrame) -> DataFrame:
    """``names`` (``place``, ``name``, ``row_count``, each pair once) with the ``standard_name`` of each.

    Names of a place are neighbours if inserting, deleting or replacing one character turns one into
    the other.  A name ranks by its rows, then by code point.  It points to its highest-ranking
    neighbour if that ranks above itself, and its standard name is where the pointers end.

    No two names are compared.  Each name meets others at what is left of it without one
    character: those with the same rest and gap are its replacements, the one that is the rest is a
    deletion, and those whose rest it is are insertions.  Only the highest rank of each kind travels on.
    """
    checkpoint_dir(names.sparkSession)
    rank = F.struct((-F.col("row_count")).alias("rows"), F.col("name").alias("name"))  # the least ranks highest
    gaps = F.posexplode(F.concat(F.array("name"), F.transform(F.sequence(F.lit(1), F.length("name")), lambda n: F.concat(F.substring("name", F.lit(1), n - 1), F.substring("name", n + 1, F.length("name"))))))
    empty = F.length("name") == 0
    ranked = names.select("place", "name", rank.alias("rank"))
    rests = ranked.where(~empty).select("*", gaps.alias("gap", "rest")).unionByName(ranked.where(empty).select("*", F.lit(0).alias("gap"), F.lit("").alias("rest")))
    same_rest, same_gap = Window.partitionBy("place", "rest"), Window.partitionBy("place", "rest", "gap")
    whole = F.col("gap") == 0
    met = rests.withColumn("shorter", F.min(F.when(whole, F.col("rank"))).over(same_rest)).withColumn("longer", F.min(F.when(~whole, F.col("rank"))).over(same_rest))
    met = met.withColumn("replaced", F.min("rank").over(same_gap))
    best = F.when(whole, F.col("longer")).otherwise(F.least("shorter", "replaced"))
    pointers = met.groupBy("place", "name").agg(F.min(F.least("rank", best)).alias("best")).select("place", "name", F.col("best.name").alias("to")).checkpoint()
    while True:  # each step doubles how far a pointer has been followed
        onward = pointers.select("place", F.col("name").alias("to"), F.col("to").alias("next"))
        followed = pointers.join(onward, ["place", "to"]).select("place", "name", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")).checkpoint()
        pointers = followed.drop("moved")
        if followed.where("moved").isEmpty():
            return names.join(pointers.withColumnRenamed("to", "standard_name"), ["place", "name"])
