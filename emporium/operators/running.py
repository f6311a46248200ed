"""Running totals in the order of each key's rows, with the rows of a large key spread over tasks.

A window over a key sorts all of its rows in one task.  Here rows are range-partitioned by key and
order, so a large key fills several slices, and what its earlier slices add up to is carried into
the next.  A slice holds further rows of at most one key of the slices before it, its first, so the
table of carried totals has no more than a row for each slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir


@dataclass(frozen=True)
class Slices:
    """Rows dealt by ``keys`` and ``order``; ``rows`` has all their columns and the number of their ``__slice``.

    ``to_deal`` is how many slices there are, or 0 once they are with tasks of their own.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    to_deal: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], keep_order: bool = True) -> Slices:
        """Deal ``df``; ``order`` must tell the rows of a key apart.  NULL keys are a key of their own, and NULLs come first.

        Without ``keep_order`` each slice is sorted here, and then the place of a row stands for its columns
        of ``order``.  That spares room where these are long and not in the result.
        """
        checkpoint_dir(df.sparkSession)
        sorting = [F.col(c).asc_nulls_first() for c in (*keys, *order)]
        dealt = df.repartitionByRange(*sorting)
        if not keep_order:
            dealt = dealt.sortWithinPartitions(*sorting).withColumn("__place", F.monotonically_increasing_id()).drop(*order)
            order = ["__place"]
        rows = dealt.withColumn("__slice", F.spark_partition_id()).checkpoint()
        return cls(rows, tuple(keys), tuple(order), max(1, rows.rdd.getNumPartitions()))

    def with_columns(self, **columns: Column) -> Slices:
        return replace(self, rows=self.rows.withColumns(columns))

    def sums(self, name: str, value: Column, inclusive: bool = True, **more: Column) -> Slices:
        """Add the sum of ``value`` over the key's rows up to each row, or only over those before it.

        Sums of ``more`` values, given by name, are taken in the same pass, which holds a slice's rows once.
        """
        return self._running({name: value, **more}, F.sum, F.sum, lambda own, carried: F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0)), inclusive)

    def last(self, name: str, value: Column, inclusive: bool = True) -> Slices:
        """Add the last ``value`` that is not NULL among the key's rows up to each row, or only among those before it."""
        place = F.struct(*self.order)
        newest = lambda v: F.max_by(v, F.when(v.isNotNull(), place))
        return self._running({name: value}, newest, lambda v: F.last(v, ignorenulls=True), F.coalesce, inclusive)

    def _key(self) -> Column:
        """The key as one value.  The ends of structs are found by sorting, so a single column that is never NULL stands for itself."""
        alone = len(self.keys) == 1 and not self.rows.schema[self.keys[0]].nullable
        return F.col(self.keys[0]) if alone else F.struct(*self.keys)

    def _running(self, values, total, so_far, merge, inclusive) -> Slices:
        n = range(len(values))
        rows = self.rows.withColumns({f"__value_{i}": value for i, value in enumerate(values.values())})
        key = self._key()
        ends = F.broadcast(rows.groupBy(F.col("__slice").alias("__of")).agg(F.min(key).alias("__first"), F.max(key).alias("__last")))
        at_ends = rows.join(ends, F.col("__slice") == F.col("__of")).where((key == F.col("__first")) | (key == F.col("__last")))
        totals = at_ends.groupBy(F.col("__slice").alias("__of"), key.alias("__key")).agg(*[total(F.col(f"__value_{i}")).alias(f"__total_{i}") for i in n])
        earlier = Window.partitionBy("__key").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select("__of", "__key", *[so_far(F.col(f"__total_{i}")).over(earlier).alias(f"__carried_{i}") for i in n])
        within = Window.partitionBy("__slice", *self.keys).orderBy(*[F.col(c).asc_nulls_first() for c in self.order])
        within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        # Each slice stays a task's whole work: merged by their size when compressed, several could be too large to sort.
        if self.to_deal:
            rows = rows.repartitionById(self.to_deal, "__slice")
        rows = rows.withColumns({f"__own_{i}": so_far(F.col(f"__value_{i}")).over(within) for i in n})
        same = (F.col("__slice") == F.col("__of")) & key.eqNullSafe(F.col("__key"))
        rows = rows.join(F.broadcast(carried), same, "left")
        rows = rows.withColumns({name: merge(F.col(f"__own_{i}"), F.col(f"__carried_{i}")) for i, name in enumerate(values)})
        return replace(self, to_deal=0, rows=rows.drop("__of", "__key", *[f"__{part}_{i}" for part in ("value", "own", "carried") for i in n]))

    def result(self) -> DataFrame:
        return self.rows.drop("__slice", "__place")
