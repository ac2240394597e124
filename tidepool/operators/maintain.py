"""Keeping stored query results up to date from changes instead of recomputing them.

* ``MaintainedAggregate``: count, sum, minimum and maximum per group.  It stores
  how often each value occurs, cut into ranges of values, and a summary of each
  range.  Deleting a maximum finds the next one in the same range, or in the
  summaries of the others.
* ``MaintainedJoin``: an inner equi-join.  Both sides and the result are stored
  in equal buckets of the join key, so a batch reads the buckets of its own
  keys only: ``Δ(L ⋈ R) = ΔL ⋈ R_new + L_old ⋈ ΔR``.

A batch of changes has the relation's columns and ``_diff``.  Batches have
rising numbers; one that was interrupted can be applied again, and one that was
applied changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.changes import DIFF, consolidate, expand_copies
from tidepool.operators.stored import BucketedTable
from tidepool.session import written_copy

RANGE = "_range"


def apply_to(table: BucketedTable, changes: DataFrame, only: set[int], batch: int) -> None:
    """Add signed rows to a table that holds its rows with their number in ``_diff``."""
    if not table.holds(batch):
        rows = consolidate(table.read(only).unionByName(changes))
        table.replace(rows.where(F.col(DIFF) > 0), only, batch)


class MaintainedAggregate:
    """Aggregates of the whole-number column ``measure`` per group, kept under ``path``.

    ``keys`` is the groups' DDL.  ``width`` is the size of a range of values: a
    batch reads the buckets of the ranges that it changes.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, measure: str, width: int, buckets: int = 64):
        self.keys, self.measure, self.width = spark.createDataFrame([], keys).columns, measure, width
        at = [*self.keys, RANGE]
        self.values = BucketedTable(spark, f"{path}/values", f"{keys}, {RANGE} long, {measure} long, {DIFF} long", at, buckets)
        self.ranges = BucketedTable(spark, f"{path}/ranges", f"{keys}, {RANGE} long, n long, n_values long, total long, low long, high long", at, buckets)

    def apply(self, changes: DataFrame, batch: int) -> None:
        measure = F.col(self.measure)
        per_value = consolidate(changes.select(*self.keys, F.floor(measure / self.width).alias(RANGE), measure.cast("long").alias(self.measure), DIFF))
        per_value = written_copy(per_value, "value_changes")
        only = self.values.touched(per_value)
        apply_to(self.values, per_value, only, batch)
        if not self.ranges.holds(batch):
            n = F.col(DIFF)
            summary = self.values.read(only).groupBy(*self.keys, RANGE).agg(
                F.sum(n).alias("n"), F.sum(F.when(measure.isNotNull(), n).otherwise(0)).alias("n_values"),
                F.sum(measure * n).alias("total"), F.min(measure).alias("low"), F.max(measure).alias("high"),
            )
            self.ranges.replace(summary, only, batch)

    def read(self) -> DataFrame:
        """Per group its rows ``n``, ``total``, ``low``, ``high`` and ``average``; null measures count in ``n`` only."""
        out = self.ranges.read().groupBy(*self.keys).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n_values").alias("_values"),
        )
        return out.withColumn("average", F.when(F.col("_values") > 0, F.col("total") / F.col("_values")).cast("double")).drop("_values")


class MaintainedJoin:
    """The inner join of two relations on one column each, kept under ``path``.

    ``left`` and ``right`` are their DDL; apart from the join columns, names
    must differ.  Rows may repeat on both sides.  A null never matches.
    """

    def __init__(self, spark: SparkSession, path: str, left: str, right: str, on: tuple[str, str], buckets: int = 64):
        self.on, count = on, f"{DIFF} long"
        self.left = BucketedTable(spark, f"{path}/left", f"{left}, {count}", [on[0]], buckets)
        self.right = BucketedTable(spark, f"{path}/right", f"{right}, {count}", [on[1]], buckets)
        self.columns = spark.createDataFrame([], f"{left}, {right}").columns
        self.joined = BucketedTable(spark, f"{path}/joined", f"{left}, {right}, {count}", [on[0]], buckets)

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        both = left.withColumnRenamed(DIFF, "_l").join(right.withColumnRenamed(DIFF, "_r"), F.col(self.on[0]) == F.col(self.on[1]))
        return both.select(*self.columns, (F.col("_l") * F.col("_r")).alias(DIFF))

    def apply(self, left: DataFrame, right: DataFrame, batch: int) -> None:
        """Apply the changes of both sides; either may be empty."""
        left, right = written_copy(consolidate(left), "left_changes"), written_copy(consolidate(right), "right_changes")
        of_left, of_right = self.left.touched(left), self.right.touched(right)
        if not self.joined.holds(batch):
            right_new = consolidate(self.right.read(of_left).unionByName(right))
            delta = self._pairs(left, right_new).unionByName(self._pairs(self.left.read(of_right), right))
            apply_to(self.joined, delta, of_left | of_right, batch)
        apply_to(self.left, left, of_left, batch)
        apply_to(self.right, right, of_right, batch)

    def read(self) -> DataFrame:
        return expand_copies(self.joined.read(), DIFF).select(*self.columns)
