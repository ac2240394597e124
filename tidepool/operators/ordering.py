"""Order-dependent operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
When one key holds a third of a 100 TB log that task never finishes.  Here a
key's rows are first split into buckets of a coarse, monotone position (for
example ``offset // span``), the window runs per (key, bucket), and only one
summary row per (key, bucket) crosses bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 16


def _bucket(order: Sequence[str], span: int) -> Column:
    return F.floor(F.col(order[0]) / F.lit(span)).cast("long")


def previous_in_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prev: str = "_prev",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``prev``: a struct of the ``carry`` columns of the previous row of the same key.

    Rows are ordered by ``order`` (whose first column must be numeric and
    non-decreasing in that order, such as an offset or a log sequence number).
    ``prev`` is null for a key's first row.  Key columns must not be null.

    Cost: one shuffle on (key, bucket) for the window, one small aggregate of
    the last row per (key, bucket), and a window over those summaries per key,
    whose size is the number of buckets a key spans rather than its row count.
    """
    key, order, carry = list(key), list(order), list(carry)
    tagged = F.struct(F.lit(True).alias("_present"), *[F.col(c) for c in carry])
    d = df.withColumn("_bkt", _bucket(order, span))
    within = Window.partitionBy(*key, "_bkt").orderBy(*order)
    d = d.withColumn("_lag", F.lag(tagged).over(within))
    last = d.groupBy(*key, "_bkt").agg(F.max_by(tagged, F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*key).orderBy("_bkt")
    last = last.select(*key, "_bkt", F.lag("_last").over(across).alias("_bucket_prev"))
    joined = d.join(last, [*key, "_bkt"], "left")
    picked = F.coalesce(F.col("_lag"), F.col("_bucket_prev"))
    out = joined.withColumn(
        prev,
        F.when(picked.isNotNull(), F.struct(*[picked[c].alias(c) for c in carry])),
    )
    return out.drop("_bkt", "_lag", "_bucket_prev")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as ``key`` plus ``payload`` columns.

    A grouped ``max_by``: map-side partial aggregation reduces a hot key to one
    row per task before the shuffle, so skew does not concentrate work.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols)).alias("_w"))
        .select(*key, *[F.col("_w")[c].alias(c) for c in payload])
    )


def running_max(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Replace ``value`` by its maximum over the rows of the same key up to and including each row.

    Nulls are skipped.  Buckets of ``span`` in the first order column keep a
    frequent key spread over tasks, as in ``previous_in_key``.
    """
    key, order = list(key), list(order)
    d = df.withColumn("_bkt", _bucket(order, span))
    earlier = Window.partitionBy(*key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    before = d.groupBy(*key, "_bkt").agg(F.max(value).alias("_top")).select(*key, "_bkt", F.max("_top").over(earlier).alias("_before"))
    within = Window.partitionBy(*key, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = d.withColumn(value, F.max(value).over(within)).join(before, [*key, "_bkt"], "left")
    return out.withColumn(value, F.greatest(value, "_before")).drop("_bkt", "_before")
