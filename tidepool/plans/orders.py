"""Jobs over the ``shop.orders`` topic: order keys with JSON values, tombstones as deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.times import utc_time
from tidepool.functions.decode import (
    is_json_object,
    iso_timestamp,
    json_field,
    json_variant,
    utf8_text,
)
from tidepool.operators.envelopes import TOMBSTONE, envelope_none, envelope_upsert, upsert_inline_errors
from tidepool.operators.views import view
from tidepool.session import table_path, written_copy
from tidepool.sources.log import read_log, source_table

ORDERS_TOPIC = "shop.orders"


def orders_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed ``shop.orders`` messages (the topic filter reaches the Parquet scan)."""
    return read_log(spark, table_path(base_dir, "message_log"), topic=ORDERS_TOPIC)


def decode_orders(log: DataFrame) -> DataFrame:
    """Decode order messages: key text, JSON fields, and flags for tombstones and bad values.

    Output columns: order_key, partition, offset, timestamp, ``_tombstone``
    (null value), ``_bad`` (non-null value that is not a JSON object),
    customer_id, status, amount_cents, currency, updated_at.
    """
    text = utf8_text("value")
    v = json_variant(text)
    return log.select(
        F.col("key").cast("string").alias("order_key"),
        "partition",
        "offset",
        "timestamp",
        F.col("value").isNull().alias(TOMBSTONE),
        (F.col("value").isNotNull() & ~is_json_object(text)).alias("_bad"),
        json_field(v, "$.customer_id", "bigint").alias("customer_id"),
        json_field(v, "$.status", "string").alias("status"),
        json_field(v, "$.amount_cents", "bigint").alias("amount_cents"),
        json_field(v, "$.currency", "string").alias("currency"),
        iso_timestamp(json_field(v, "$.updated_at", "string")).alias("updated_at"),
    )


def order_state(decoded: DataFrame, before=None, columns=("status", "amount_cents")) -> DataFrame:
    """Current order state: latest (offset, partition) per key among good messages.

    ``before``: only messages with a broker timestamp before this instant count
    (``None`` counts all).  Null keys and undecodable values are left out; a
    null value deletes the key.  Output: order_key plus ``columns``.
    """
    d = decoded.where(F.col("order_key").isNotNull() & ~F.col("_bad"))
    if before is not None:
        d = d.where(F.col("timestamp") < F.lit(before).cast("timestamp"))
    d = d.select("order_key", "offset", "partition", TOMBSTONE, *columns)
    return envelope_upsert(d, ["order_key"]).select("order_key", *columns)


def orders_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages the state job rejects, with the reason (null key or bad value)."""
    d = decode_orders(orders_log(spark, base_dir))
    reason = F.when(F.col("order_key").isNull(), "null_key").when(F.col("_bad"), "bad_value")
    return (
        d.select("partition", "offset", "timestamp", "order_key", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def orders_upsert_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order key: upserts applied, tombstones deleting."""
    d = decode_orders(orders_log(spark, base_dir))
    d = d.where(F.col("order_key").isNotNull() & ~F.col("_bad"))
    cols = ["customer_id", "status", "amount_cents", "currency", "updated_at"]
    d = d.select(
        "order_key", "offset", "partition", TOMBSTONE, *cols,
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
    )
    return written_copy(envelope_upsert(d, ["order_key"]).select("order_key", *cols, "src_partition", "src_offset"), "orders")


def envelope_none_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decoded order message as its own row; null values skipped, bad values quarantined."""
    d = decode_orders(orders_log(spark, base_dir)).where(~F.col("_bad"))
    rows = d.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "order_key",
        "status",
        "amount_cents",
        F.col("timestamp").alias("message_ts"),
        TOMBSTONE,
    )
    return written_copy(envelope_none(rows).distinct(), "order_messages")



def orders_upsert_inline_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order state where a winning value that fails to decode yields an error row."""
    d = decode_orders(orders_log(spark, base_dir)).where(F.col("order_key").isNotNull())
    error = F.when(F.col("_bad"), F.lit("value is not a JSON object"))
    d = d.select(
        "order_key", "offset", "partition", TOMBSTONE,
        F.when(~F.col("_bad"), F.col("status")).alias("status"),
        F.when(~F.col("_bad"), F.col("amount_cents")).alias("amount_cents"),
        error.alias("error"),
    )
    return upsert_inline_errors(d, ["order_key"]).select("order_key", "status", "amount_cents", "error")


def orders_state_as_of(spark: SparkSession, base_dir: str, as_of="2026-02-15 00:00:00") -> DataFrame:
    """The order state as it stood at a broker time (messages at or before ``as_of``)."""
    d = decode_orders(orders_log(spark, base_dir))
    d = d.where(F.col("timestamp") <= utc_time(as_of))
    return order_state(d)


def live_orders_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders and their value per customer tier and normalized status.

    Orders are pre-aggregated per (customer, status) before the join, so the
    join moves one row per customer and status instead of one per order.
    """
    from tidepool.plans.topics import customer_state

    orders = order_state(decode_orders(orders_log(spark, base_dir)), columns=("customer_id", "status", "amount_cents"))
    per_customer = orders.groupBy("customer_id", F.lower(F.trim("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_cents").alias("_v")
    )
    customers = customer_state(spark, base_dir).select("id", "tier")
    joined = per_customer.join(customers, per_customer["customer_id"] == customers["id"], "left")
    return joined.groupBy(F.when(F.col("id").isNull(), "unknown").otherwise(F.col("tier")).alias("tier"), "status").agg(
        F.sum("_n").cast("long").alias("live_orders"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("value_cents"),
    )


# Spark SQL of the order detail view, over the two named source tables.
ORDER_DETAILS_VIEW = """
SELECT o.order_key, o.customer_id, o.status, o.amount_cents, o.currency,
       c.name AS customer_name, c.tier AS customer_tier
FROM live_orders o LEFT JOIN live_customers c ON o.customer_id = c.id
"""


def order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders with their customer's name and tier, as named views over one shared log.

    Orders and customers are two tables of the same landed log, each with its
    own decoder and envelope (JSON values under the upsert envelope; diff
    envelopes).  Both are named as session views (``live_orders``,
    ``live_customers``, replacing views of those names) and ``order_details``
    is a Spark SQL statement over them.  Catalyst plans the three as one
    query: each topic filter reaches the scan and only the named fields are
    decoded.  The join moves one row per live order and per live customer,
    shuffled on the customer id; adaptive execution splits the partition of a
    customer holding a large share of the orders.
    """
    from tidepool.plans.topics import CUSTOMERS_TOPIC, customers_from_envelopes, decode_customers

    log = read_log(spark, table_path(base_dir, "message_log"))
    orders = source_table(
        log, ORDERS_TOPIC, decode_orders,
        lambda d: order_state(d, columns=("customer_id", "status", "amount_cents", "currency")))
    customers = source_table(log, CUSTOMERS_TOPIC, decode_customers, customers_from_envelopes)
    view(spark, "live_orders", orders)
    view(spark, "live_customers", customers)
    return view(spark, "order_details", ORDER_DETAILS_VIEW)
