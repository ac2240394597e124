"""Change-driven jobs over the order state: diffs between versions, sinks, maintained views.

``S(T)`` is the order state built from messages with a broker timestamp
before ``T``.  Versions are computed in one pass: each message is assigned to
a batch (a cut-off or a UTC day), reduced to one record per (key, batch), and
a per-key running ``max_by`` over those few rows gives the state at the end
of every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.times import utc_day, utc_time
from tidepool.operators import changes as ch
from tidepool.operators import maintain, sinks
from tidepool.operators.envelopes import TOMBSTONE
from tidepool.operators.ordering import previous_in_key
from tidepool.operators.views import read_current, store_version
from tidepool.plans.orders import decode_orders, order_state, orders_log
from tidepool.plans.topics import CUSTOMERS_TOPIC, decode_customers, message_log
from tidepool.session import scratch_dir, written_copy
from tidepool.streaming.batches import read_batches, write_batch_once

CUTOFF = "2026-02-01 00:00:00"
FIRST_DAY = 20454  # 2026-01-01, in days since 1970-01-01
ORDER = ["offset", "partition"]
ROW = ["order_key", "status", "amount_cents"]
LAST_DAYS = 1  # days that maintained results take one by one after their history
AMOUNT_RANGE = 10_000  # cents
BUCKETS = 8


def good_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records the state accepts: non-null key, value null (delete) or a JSON object."""
    d = decode_orders(orders_log(spark, base_dir))
    return d.where(F.col("order_key").isNotNull() & ~F.col("_bad"))


def cutoff_batch(ts: str = CUTOFF) -> Column:
    """Batch 1 for messages before the cut-off, batch 2 after it."""
    return F.when(F.col("timestamp") < utc_time(ts), 1).otherwise(2).cast("long")


def day_batch() -> Column:
    """Batch = UTC days since 2026-01-01 of the broker timestamp."""
    return utc_day("timestamp") - FIRST_DAY


def two_version_changes(spark: SparkSession, base_dir: str, payload=("status", "amount_cents")) -> DataFrame:
    """Batch 1: empty to ``S(cut-off)``; batch 2: ``S(cut-off)`` to ``S(infinity)``."""
    d = good_orders(spark, base_dir)
    return ch.batch_changes(d, ["order_key"], ORDER, cutoff_batch(), list(payload))


def changes_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidated changes from the order state at 2026-02-01 to the current state."""
    c = two_version_changes(spark, base_dir).where(F.col(ch.BATCH) == 2)
    return c.select(*ROW, ch.BATCH, ch.DIFF)


def apply_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order state at 2026-02-01, stored, and replaced by itself with all later changes: equals the current state."""
    # Batch 1 of the two-version changes is the state at the cut-off (all inserts from empty):
    # the changes are decoded and written once, and both the stored state and its diff come from them.
    c = written_copy(two_version_changes(spark, base_dir), "order-changes")
    target = scratch_dir(spark, "order_state")
    store_version(c.where(F.col(ch.BATCH) == 1).select(*ROW), target)
    new = ch.apply_changes(read_current(spark, target), c.where(F.col(ch.BATCH) == 2), key=["order_key"]).select(*ROW)
    store_version(new, target)
    return read_current(spark, target)


def upsert_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message by message, the retraction of a key's previous row and the insertion of its new one."""
    # Distinct decoded records are read twice by previous_in_key: written once, not decoded twice.
    d = written_copy(good_orders(spark, base_dir).select("order_key", *ORDER, TOMBSTONE, "status", "amount_cents")
                     .distinct(), "order-records")
    p = previous_in_key(d, ["order_key"], ORDER, [TOMBSTONE, "status", "amount_cents"])
    had_row = F.col("_prev").isNotNull() & ~F.col(f"_prev.{TOMBSTONE}")
    retract = [F.col("_prev.status").alias("status"), F.col("_prev.amount_cents").alias("amount_cents"),
               F.lit(-1).cast("long").alias(ch.DIFF)]
    insert = [F.col("status"), F.col("amount_cents"), F.lit(1).cast("long").alias(ch.DIFF)]
    out = ch.emit(p, ["order_key", F.col("offset").alias("_seq")], [(had_row, retract), (~F.col(TOMBSTONE), insert)])
    return out.select("order_key", "status", "amount_cents", "_seq", ch.DIFF)


def orders_daily_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates, deletes and no-ops applied to the order state per UTC day of arrival."""
    d = written_copy(good_orders(spark, base_dir).select("order_key", *ORDER, "timestamp", TOMBSTONE).distinct(),
                     "order-records")
    p = previous_in_key(d, ["order_key"], ORDER, [TOMBSTONE])
    present = F.col("_prev").isNotNull() & ~F.col(f"_prev.{TOMBSTONE}")
    kind = (
        F.when(~present & ~F.col(TOMBSTONE), "insert")
        .when(present & ~F.col(TOMBSTONE), "update")
        .when(present & F.col(TOMBSTONE), "delete")
        .otherwise("noop")
    )
    return (
        p.select(F.date_from_unix_date(utc_day("timestamp").cast("int")).alias("day"), kind.alias("kind"))
        .groupBy("day", "kind")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def sink_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert messages for batch 1 (to 2026-02-01) and batch 2 (to now): JSON value or null, each batch written once."""
    messages, target = written_copy(sinks.sink_upsert(two_version_changes(spark, base_dir), ["order_key"], ROW), "messages"), scratch_dir(spark, "order_messages")
    for batch in (1, 2):
        write_batch_once(messages.where(F.col(ch.BATCH) == batch), target, batch)
    return read_batches(spark, target).select(*messages.columns)


def sink_debezium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before/after envelopes for the same two batches."""
    c = two_version_changes(spark, base_dir)
    return sinks.sink_debezium(c, ["order_key"], ROW)


def sink_snapshot_then_changes(spark: SparkSession, base_dir: str, snapshot: bool = True) -> DataFrame:
    """The state at 2026-02-01 as batch 0, then the later consolidated changes as batch 1."""
    c = written_copy(two_version_changes(spark, base_dir), "order-changes")
    snap = c.where(F.col(ch.BATCH) == 1).select(*ROW)
    later = c.where(F.col(ch.BATCH) == 2).select(*ROW, ch.DIFF)
    return sinks.sink_snapshot(snap, later, snapshot=snapshot)


def sink_partition_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output partition of each live order's upsert message: amount_cents modulo 8."""
    s = order_state(decode_orders(orders_log(spark, base_dir)))
    return sinks.sink_partition_by(s, F.col("amount_cents"), 8).select("order_key", "partition")


def daily_order_changes(spark: SparkSession, base_dir: str, payload) -> DataFrame:
    d = good_orders(spark, base_dir)
    return ch.batch_changes(d, ["order_key"], ORDER, day_batch(), list(payload))


def daily_customer_changes(spark: SparkSession, base_dir: str, payload) -> DataFrame:
    """Daily changes of the customer state (latest envelope per key; null after deletes)."""
    d = decode_customers(message_log(spark, base_dir, CUSTOMERS_TOPIC)).where(~F.col("_bad"))
    d = d.where(F.col("key_id").isNotNull()).withColumn(TOMBSTONE, F.col(TOMBSTONE) | F.col("_after").isNull())
    d = d.select("key_id", *ORDER, "timestamp", TOMBSTONE, *[F.col("_after")[c].alias(c) for c in payload])
    return ch.batch_changes(d, ["key_id"], ORDER, day_batch(), list(payload))


def in_daily_loads(changes: DataFrame, days: int = LAST_DAYS) -> list[tuple[int, DataFrame]]:
    """Changes as a maintained result takes them: all history in one load, then each of the last ``days`` by itself.

    Each load is named by its last day.  ``changes`` should be a written table.
    """
    last = changes.agg(F.max(ch.BATCH)).first()[0]
    if last is None:
        return []
    day = F.col(ch.BATCH)
    loads = [(last - days, day <= last - days), *((d, day == d) for d in range(last - days + 1, last + 1))]
    return [(d, changes.where(inside).drop(ch.BATCH)) for d, inside in loads]


def maintain_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-status aggregate of live orders, stored and kept up to date from each day's changes."""
    changes = written_copy(daily_order_changes(spark, base_dir, ["status", "amount_cents"]), "order-changes")
    stored = maintain.MaintainedAggregate(spark, scratch_dir(spark, "orders_by_status"), "status string", "amount_cents", AMOUNT_RANGE, BUCKETS)
    for day, rows in in_daily_loads(changes):
        stored.apply(rows, day)
    return stored.read().select(
        "status", F.col("n").alias("orders"), F.col("total").alias("total_cents"), F.col("low").alias("min_cents"), F.col("high").alias("max_cents"),
        F.col("average").alias("avg_cents"),
    )


def maintain_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join of live orders with live customers, stored and kept up to date from each day's changes of both sides."""
    orders = daily_order_changes(spark, base_dir, ["customer_id", "status", "amount_cents"]).select("order_key", "customer_id", "status", "amount_cents", ch.BATCH, ch.DIFF)
    customers = daily_customer_changes(spark, base_dir, ["id", "tier", "name"]).select("id", "tier", F.col("name").alias("customer_name"), ch.BATCH, ch.DIFF)
    both = written_copy(orders.unionByName(customers, allowMissingColumns=True).withColumn("_is_order", F.col("order_key").isNotNull()), "both-changes")
    stored = maintain.MaintainedJoin(
        spark, scratch_dir(spark, "orders_with_customers"), "order_key string, customer_id long, status string, amount_cents long",
        "id long, tier string, customer_name string", ("customer_id", "id"), BUCKETS,
    )
    for day, rows in in_daily_loads(both):
        left = rows.where("_is_order").select("order_key", "customer_id", "status", "amount_cents", ch.DIFF)
        stored.apply(left, rows.where("NOT _is_order").select("id", "tier", "customer_name", ch.DIFF), day)
    return stored.read().select("order_key", "customer_id", "status", "amount_cents", "tier", "customer_name")


def stored_view_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders per customer, refreshed at the end of each UTC day, published as changes."""
    c = daily_order_changes(spark, base_dir, ["customer_id", "amount_cents"])
    m = F.col("amount_cents")
    per_batch = c.groupBy("customer_id", ch.BATCH).agg(
        F.sum(ch.DIFF).alias("_d_rows"),
        F.sum(F.when(m.isNotNull(), F.col(ch.DIFF)).otherwise(0)).alias("_d_nn"),
        F.sum(F.coalesce(m, F.lit(0)) * F.col(ch.DIFF)).alias("_d_sum"),
    )
    w = Window.partitionBy("customer_id").orderBy(ch.BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select(
        "customer_id", ch.BATCH,
        F.struct(
            F.sum("_d_rows").over(w).cast("long").alias("orders"),
            F.when(F.sum("_d_nn").over(w) > 0, F.sum("_d_sum").over(w)).cast("long").alias("total_cents"),
        ).alias("_cur"),
    )
    running = running.withColumn("_prev", F.lag("_cur").over(Window.partitionBy("customer_id").orderBy(ch.BATCH)))
    changed = ~F.col("_prev").eqNullSafe(F.col("_cur"))
    old_live = F.col("_prev").isNotNull() & (F.col("_prev.orders") > 0)
    new_live = F.col("_cur.orders") > 0
    def side(name: str, diff: int):
        return [F.col(f"{name}.orders").alias("orders"), F.col(f"{name}.total_cents").alias("total_cents"),
                F.lit(diff).cast("long").alias(ch.DIFF)]

    out = ch.emit(running, ["customer_id", ch.BATCH], [(changed & old_live, side("_prev", -1)), (changed & new_live, side("_cur", 1))])
    return out.select("customer_id", "orders", "total_cents", ch.BATCH, ch.DIFF)


def sink_cutover(spark: SparkSession, base_dir: str, at_batch: int = 30) -> DataFrame:
    """A sink of (order key, status) changes switched at day 30 to (customer id, tier) changes."""
    o = daily_order_changes(spark, base_dir, ["status"]).select(
        F.col("order_key").alias("key"), F.col("status").alias("value"), ch.BATCH, ch.DIFF
    )
    c = daily_customer_changes(spark, base_dir, ["tier"]).select(
        F.col("key_id").cast("string").alias("key"), F.col("tier").alias("value"), ch.BATCH, ch.DIFF
    )
    return sinks.sink_cutover(o, c, at_batch)
