"""The algebra of ``changes``: signed rows that turn one version of a relation into the next.

A *changes* frame holds the relation's columns plus ``_batch`` and ``_diff``
(``+1`` inserts a copy of the row, ``-1`` retracts one; an update is both).
Summing ``_diff`` per row over all batches gives the relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.envelopes import TOMBSTONE

DIFF = "_diff"
BATCH = "_batch"


def emit(df: DataFrame, keep: Sequence[str | Column], variants: Sequence[tuple[Column, Sequence[Column]]]) -> DataFrame:
    """Per input row, one output row for every variant whose condition holds.

    Each variant is ``(condition, columns)``; all variants name the same
    columns with the same types.  One pass over ``df``: unlike a union of two
    filtered copies, the input (and any shuffle or window under it) is
    computed once.
    """
    rows = F.array(*[F.when(cond, F.struct(*cols)) for cond, cols in variants])
    return df.select(*keep, F.inline(F.filter(rows, lambda r: r.isNotNull())))


def consolidate(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sum ``_diff`` per row (and batch, when present) and drop rows that cancel out."""
    cols = list(columns or [c for c in changes.columns if c != DIFF])
    return (
        changes.groupBy(*cols)
        .agg(F.sum(DIFF).cast("long").alias(DIFF))
        .where(F.col(DIFF) != 0)
    )


def changes_between(old: DataFrame, new: DataFrame, batch: int | None = None) -> DataFrame:
    """Consolidated changes from ``old`` to ``new`` (both multisets with the same columns).

    One signed union and one grouped sum: a single shuffle, with partial
    aggregation on the map side.  Unchanged rows cancel and disappear.
    """
    cols = old.columns
    signed = old.select(*cols, F.lit(-1).cast("long").alias(DIFF)).unionByName(
        new.select(*cols, F.lit(1).cast("long").alias(DIFF))
    )
    out = consolidate(signed, cols)
    if batch is not None:
        out = out.select(*cols, F.lit(batch).cast("long").alias(BATCH), DIFF)
    return out


def apply_changes(state: DataFrame, changes: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Apply changes to a stored state; ``apply_changes(old, changes_between(old, new)) == new``.

    Keyed: rows whose key any change touches are replaced by that key's
    inserted row, if any (a left-anti join on the touched keys, then a union).
    Keyless: the state is a multiset and ``_diff`` sums per whole row.
    """
    cols = state.columns
    if key:
        key = list(key)
        touched = changes.select(*key).distinct()
        kept = state.join(touched, [state[k].eqNullSafe(touched[k]) for k in key], "left_anti")
        inserted = changes.where(F.col(DIFF) > 0).select(*cols)
        return kept.unionByName(inserted)
    signed = state.select(*cols, F.lit(1).cast("long").alias(DIFF)).unionByName(changes.select(*cols, DIFF))
    totals = signed.groupBy(*cols).agg(F.sum(DIFF).alias("_n")).where(F.col("_n") > 0)
    return expand_copies(totals, "_n", spread=True).select(*cols)


# Most copies of one row expanded from one array; larger counts are cut into pieces of this size.
COPY_CHUNK = 1 << 20


def expand_copies(df: DataFrame, count: str, chunk: int = COPY_CHUNK, spread: bool = False) -> DataFrame:
    """One row per copy: a row with ``count = n`` becomes n rows (multiset expansion).

    A count below 1 (or null) yields no rows.  Each row is cut into pieces of
    at most ``chunk`` copies, then each piece into its copies, so no array
    holds more than ``chunk`` elements and counts beyond the int range work.

    ``spread=True`` is for multisets where one row may repeat a large share
    of the data (identical rows of a keyless table): the piece rows are
    shuffled on the piece number and the row, over a fixed partition count
    (so adaptive execution does not merge the small piece rows back into one
    task), and the copies of a hot row are built by many tasks.  It costs one
    shuffle of the counted rows, which are already one per distinct row.
    """
    n = F.col(count).cast("long")
    pieces = df.where(n >= 1).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1)))
    if spread:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Map values cannot be hashed; the other columns and the piece number spread the rows.
        hashable = [c for c in df.columns if c != count and "map<" not in df.schema[c].dataType.simpleString()]
        pieces = pieces.repartition(parts, "_piece", *hashable)
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_piece") * F.lit(chunk))
    return pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1), size.cast("int")))).drop("_piece", "_copy")


def batch_changes(
    decoded: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    batch: Column,
    payload: Sequence[str],
    tombstone: str = TOMBSTONE,
) -> DataFrame:
    """Consolidated changes of a keyed upsert state, per batch of records.

    ``decoded`` holds records with key, ordering, payload and tombstone
    columns; ``batch`` assigns each record to a batch (for example its day).
    The state at the end of batch b is the latest record per key among all
    records of batches <= b (a later batch may hold an older record, which
    then does not win).  For every (key, batch) whose row changed, the old
    row is retracted and the new one inserted.

    Records are first reduced to one per (key, batch) with partial
    aggregation, so the per-key window afterwards holds at most one row per
    batch, however many records a hot key has.
    """
    key, order, payload = list(key), list(order), list(payload)
    row = F.struct(F.col(tombstone).alias("_t"), *[F.col(c) for c in payload])
    per_batch = decoded.groupBy(*key, batch.alias(BATCH)).agg(
        F.max_by(row, F.struct(*order)).alias("_r"),
        F.max(F.struct(*order)).alias("_o"),
    )
    running = Window.partitionBy(*key).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_batch.select(*key, BATCH, F.max_by("_r", "_o").over(running).alias("_cur"))
    states = states.withColumn("_prev", F.lag("_cur").over(Window.partitionBy(*key).orderBy(BATCH)))
    live_prev = F.col("_prev").isNotNull() & ~F.col("_prev._t")
    live_cur = ~F.col("_cur._t")
    same = live_prev & live_cur & F.col("_prev").eqNullSafe(F.col("_cur"))

    def side(name: str, diff: int) -> list[Column]:
        return [*[F.col(f"{name}.{c}").alias(c) for c in payload], F.lit(diff).cast("long").alias(DIFF)]

    out = emit(states, [*key, BATCH], [(live_prev & ~same, side("_prev", -1)), (live_cur & ~same, side("_cur", 1))])
    return out.select(*key, *payload, BATCH, DIFF)


def state_from_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The relation that a changes frame adds up to (rows with positive net count)."""
    totals = changes.groupBy(*columns).agg(F.sum(DIFF).alias("_n")).where(F.col("_n") > 0)
    return expand_copies(totals, "_n").select(*columns)
