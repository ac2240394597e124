"""Jobs that follow rows through time: account versions, order statuses and customer tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.times import DAY
from tidepool.operators.envelopes import TOMBSTONE
from tidepool.operators.ordering import previous_in_key, running_max
from tidepool.plans.cdc import accounts_changes
from tidepool.plans.orders import decode_orders, orders_log
from tidepool.plans.topics import CUSTOMERS_TOPIC, decode_customers, message_log
from tidepool.session import written_copy
from tidepool.sources.cdc import Field, replica_records

TRACKED = [Field("full_name"), Field("email"), Field("salary", type="decimal(10,2)"), Field("is_active", type="boolean")]


def accounts_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every account with the change and time that opened and closed it.

    A version ends when a tracked field changes or the account is deleted;
    changes to other fields do not open a new one.
    """
    changes = accounts_changes(spark, base_dir).dropDuplicates(["lsn"])
    names = [f.name for f in TRACKED]
    records = replica_records(changes.withColumn("at", F.struct("lsn", "commit_ts", F.col("after").isNull().alias("gone"))), [Field("id", type="bigint")], TRACKED, position="at")
    alive = ~F.col(TOMBSTONE) & ~F.col("_pos.gone")
    states = records.where("id is not null").select("id", "_pos.lsn", "_pos.commit_ts", F.when(alive, F.struct(*names)).alias("state"))
    states = previous_in_key(written_copy(states, "account_states"), ["id"], ["lsn"], ["state"])
    turns = states.where(~F.col("state").eqNullSafe(F.col("_prev.state"))).select("id", "lsn", "commit_ts", "state", (-F.col("lsn")).alias("back"))
    closed = previous_in_key(written_copy(turns, "account_turns"), ["id"], ["back"], ["lsn", "commit_ts"], prev="end")
    return closed.where("state is not null").select(
        "id", *[F.col(f"state.{n}").alias(n) for n in names], F.col("lsn").alias("from_lsn"), F.col("commit_ts").alias("valid_from"),
        F.col("end.lsn").alias("to_lsn"), F.col("end.commit_ts").alias("valid_to"),
    )


def order_status_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often orders move from one status to the next, and how long they stayed before.

    Deleting an order moves it to ``deleted``.  Broker times that run backwards
    count as the latest time seen so far for the order.
    """
    d = decode_orders(orders_log(spark, base_dir)).where("order_key is not null and not _bad").dropDuplicates(["partition", "offset"])
    status = F.when(F.col(TOMBSTONE), "deleted").otherwise(F.coalesce(F.lower(F.trim("status")), F.lit("unknown")))
    messages = written_copy(d.select("order_key", "offset", "partition", status.alias("status"), F.unix_micros("timestamp").alias("at")), "order_statuses")
    order = ["offset", "partition"]
    timed = written_copy(running_max(messages, ["order_key"], order, "at"), "timed_statuses")
    stays = previous_in_key(timed, ["order_key"], order, ["status"]).where(~F.col("status").eqNullSafe(F.col("_prev.status"))).drop("_prev")
    moves = previous_in_key(written_copy(stays, "status_stays"), ["order_key"], order, ["status", "at"]).where("_prev is not null")
    micros = F.col("at") - F.col("_prev.at")
    return moves.groupBy(F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count("*").alias("moves"), (F.avg(micros) / 1e6).alias("avg_seconds"), (F.max(micros) / 1e6).alias("max_seconds"))


def orders_tier_when_placed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order as first placed, with the tier its customer had at that moment.

    In force is the customer's message with the highest offset among those
    whose broker time is not after the order's.  Customer messages and orders
    run through one ordered pass per customer and day, so no order is paired
    with all messages of its customer.
    """
    d = decode_orders(orders_log(spark, base_dir)).where(f"order_key is not null and not _bad and not {TOMBSTONE}")
    placed = d.groupBy("order_key").agg(F.min_by(F.struct("timestamp", "customer_id", "amount_cents"), F.struct("offset", "partition")).alias("o"))
    customers = decode_customers(message_log(spark, base_dir, CUSTOMERS_TOPIC)).where("key_id is not null and not _bad")
    tier = F.when(~F.col(TOMBSTONE), F.col("_after.tier"))
    orders = placed.select(
        F.col("o.customer_id").alias("customer"), F.unix_micros("o.timestamp").alias("at"), F.lit(1).alias("kind"), "order_key", "o",
        F.lit(None).cast("struct<offset:bigint,partition:int,tier:string>").alias("force"))
    messages = customers.select(
        F.col("key_id").alias("customer"), F.unix_micros("timestamp").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("order_key"),
        F.lit(None).cast(orders.schema["o"].dataType).alias("o"), F.struct("offset", "partition", tier.alias("tier")).alias("force"))
    both = written_copy(orders.unionByName(messages), "orders_and_customers")
    return running_max(both, ["customer"], ["at", "kind"], "force", span=DAY).where("kind = 1").select(
        "order_key", F.col("o.timestamp").alias("placed_at"), "o.customer_id", "o.amount_cents", "force.tier")
