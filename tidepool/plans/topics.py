"""Jobs over the other topics of the message log: customers (diff envelopes),
sensor CSV readings, application log lines, and the log's own metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.times import utc_time
from tidepool.functions.decode import (
    decimal_text,
    is_json_object,
    is_valid_utf8,
    json_field,
    json_variant,
    split_fields,
    utf8_text,
)
from tidepool.operators.envelopes import TOMBSTONE, envelope_debezium
from tidepool.operators.payloads import decode_csv
from tidepool.session import table_path, written_copy
from tidepool.sources import log as logsrc

CUSTOMERS_TOPIC = "shop.customers.cdc"
SENSORS_TOPIC = "plant.sensors.csv"
APP_LOGS_TOPIC = "app.logs"
CUSTOMER_FIELDS = ["id", "name", "email", "tier", "credit"]


def message_log(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    return logsrc.read_log(spark, table_path(base_dir, "message_log"), topic=topic)


# --- customers: before/after envelopes keyed by {"id": n} ---------------------------------

def decode_customers(log: DataFrame) -> DataFrame:
    """Decode customer diff envelopes: key id, tombstone and bad-value flags, the after-image."""
    text = utf8_text("value")
    v = json_variant(text)
    after = F.struct(
        json_field(v, "$.after.id", "bigint").alias("id"),
        json_field(v, "$.after.name", "string").alias("name"),
        json_field(v, "$.after.email", "string").alias("email"),
        json_field(v, "$.after.tier", "string").alias("tier"),
        decimal_text(json_field(v, "$.after.credit", "string"), 12, 2).alias("credit"),
    )
    has_after = json_field(v, "$.after", "variant").isNotNull() & ~F.coalesce(
        F.is_variant_null(json_field(v, "$.after", "variant")), F.lit(True)
    )
    return log.select(
        json_field(json_variant(utf8_text("key")), "$.id", "bigint").alias("key_id"),
        "partition",
        "offset",
        "timestamp",
        F.col("value").isNull().alias(TOMBSTONE),
        (F.col("value").isNotNull() & ~is_json_object(text)).alias("_bad"),
        F.when(has_after, after).alias("_after"),
    )


def customers_from_envelopes(decoded: DataFrame, before=None) -> DataFrame:
    """Live customers from decoded envelopes: latest per key id; a tombstone or a null/missing after deletes.

    ``before``: only messages with a broker timestamp before this instant count.
    """
    d = decoded.where(~F.col("_bad"))
    if before is not None:
        d = d.where(F.col("timestamp") < utc_time(before))
    state = envelope_debezium(d.select("key_id", "offset", "partition", TOMBSTONE, "_after"), ["key_id"], CUSTOMER_FIELDS)
    return state.select(*CUSTOMER_FIELDS)


def customer_state(spark: SparkSession, base_dir: str, before=None) -> DataFrame:
    """Live customers of the customer topic (see ``customers_from_envelopes``)."""
    return customers_from_envelopes(decode_customers(message_log(spark, base_dir, CUSTOMERS_TOPIC)), before)


def customers_debezium_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer rows after applying every diff envelope of the customer topic, as a stored table."""
    return written_copy(customer_state(spark, base_dir), "customers")


def decode_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer messages with key and value decoded independently: key as JSON, value as text."""
    log = message_log(spark, base_dir, CUSTOMERS_TOPIC)
    return logsrc.distinct_messages(
        log,
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        json_field(json_variant(utf8_text("key")), "$.id", "bigint").alias("key_id"),
        utf8_text("value").alias("value_text"),
    )


# --- sensors: CSV readings ------------------------------------------------------------------

# Position and type of each CSV field of a sensor message.
SENSOR_COLUMNS = [("sensor", "string"), ("reading", "double"), ("unit", "string"), ("time", "timestamp")]


def decode_sensor_csv(log: DataFrame) -> DataFrame:
    """Split CSV readings into typed fields with a reject reason (null when the row is good).

    Reasons: null_value, bad_utf8, field_count, bad_reading, bad_time.
    """
    d = decode_csv(log.select("partition", "offset", "value", F.col("value").isNull().alias("_null")), SENSOR_COLUMNS)
    reason = F.when(F.col("_null"), "null_value").when(F.col("value_error") == "not valid UTF-8", "bad_utf8") \
        .otherwise(F.col("value_error"))
    return d.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "sensor", "reading", "unit",
        F.col("time").alias("reading_time"),
        reason.alias("reject_reason"),
    )


def sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_sensor_csv(message_log(spark, base_dir, SENSORS_TOPIC))


def sensor_csv_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, append-only sensor readings; rows with a bad field count or value are left out."""
    d = sensor_readings(spark, base_dir).where(F.col("reject_reason").isNull())
    return written_copy(d.select("sensor", "reading", "unit", "reading_time", "src_partition", "src_offset").distinct(), "sensor_readings")


def sensor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor messages rejected by the CSV decoder, with the reason."""
    d = sensor_readings(spark, base_dir).where(F.col("reject_reason").isNotNull())
    return d.select("src_partition", "src_offset", "reject_reason").distinct()


# --- application logs: text lines -------------------------------------------------------------

def app_log_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application log payloads as text, with a flag for payloads that are not valid UTF-8."""
    log = message_log(spark, base_dir, APP_LOGS_TOPIC)
    return logsrc.distinct_messages(
        log,
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("line"),
        F.coalesce(is_valid_utf8("value"), F.lit(True)).alias("valid"),
    )


#: Level, UTC time and milliseconds of a served request.
REQUEST_LINE = r"^\s*(\w+) (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z) request took (\d+) ms\s*$"


def app_log_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, errors and response times of each service and UTC day, from the lines that tell of a served request.

    Lines are first counted per number of milliseconds.  The exact percentiles
    then come from running totals over at most as many rows as a service has
    different response times in a day.
    """
    text = utf8_text("value")
    level, time, ms = (F.regexp_extract(text, REQUEST_LINE, k) for k in (1, 2, 3))
    log = message_log(spark, base_dir, APP_LOGS_TOPIC).where(text.rlike(REQUEST_LINE) & time.try_cast("timestamp").isNotNull())
    lines = logsrc.distinct_messages(
        log, "partition", "offset", F.col("key").cast("string").alias("service"), F.left(time, F.lit(10)).cast("date").alias("day"),
        (F.upper(level) == "ERROR").alias("is_error"), ms.try_cast("bigint").alias("ms")).where("ms is not null")
    counts = lines.groupBy("service", "day", "ms").agg(F.count("*").alias("n"), F.count_if("is_error").alias("errors"))
    own = Window.partitionBy("service", "day")
    counts = counts.withColumns({"so_far": F.sum("n").over(own.orderBy("ms")), "total": F.sum("n").over(own)})

    def percentile(percent: int):
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("ms"))).alias(f"p{percent}_ms")

    return counts.groupBy("service", "day").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors"), percentile(50), percentile(99), F.max("ms").alias("max_ms"))


# --- the log itself ----------------------------------------------------------------------------

def source_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: the next offset to consume and the number of offsets seen."""
    return written_copy(logsrc.source_progress(message_log(spark, base_dir)), "source_progress")


def log_with_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages with key, partition, offset, timestamp and headers under aliases."""
    log = message_log(spark, base_dir, "shop.orders")
    return logsrc.include_metadata(
        log,
        utf8_text("value").alias("value_text"),
        key="message_key",
        partition="message_partition",
        offset="message_offset",
        timestamp="message_ts",
        headers="message_headers",
    ).distinct()


def lower_median_offsets(log: DataFrame, partitions) -> DataFrame:
    """Per listed partition, the lower median of its distinct offsets (the ceil(n/2)-th smallest).

    Exact and skew-safe: offsets are counted per coarse bucket, a running sum
    over the few bucket rows of a partition finds the bucket holding the
    target rank, and only that bucket's offsets are ranked.
    """
    span = 1 << 12
    d = log.where(F.col("partition").isin(list(partitions))).select("partition", "offset").distinct()
    d = d.withColumn("_b", F.floor(F.col("offset") / span))
    from pyspark.sql import Window

    buckets = d.groupBy("partition", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("partition").orderBy("_b")
    buckets = buckets.select(
        "partition", "_b",
        (F.sum("_n").over(w) - F.col("_n")).alias("_before"),
        F.sum("_n").over(w).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("partition")).alias("_total"),
    ).withColumn("_k", F.ceil(F.col("_total") / 2))
    target = buckets.where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
    inside = d.join(target, ["partition", "_b"])
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy("partition", "_b").orderBy("offset")))
    return ranked.where(F.col("_before") + F.col("_r") == F.col("_k")).select(
        "partition", F.col("offset").alias("_start_offset")
    )


def start_at_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages from a start offset per partition (inclusive; unlisted partitions from 0).

    The start offsets here are each listed partition's lower median offset,
    computed from the log itself; the start table has one row per partition.
    """
    log = message_log(spark, base_dir, "shop.orders")
    starts = written_copy(lower_median_offsets(log, [0, 1, 2]), "start-offsets")
    d = log.join(starts, ["partition"], "left").where(
        F.col("_start_offset").isNull() | (F.col("offset") >= F.col("_start_offset"))
    )
    return logsrc.distinct_messages(
        d,
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("key").cast("string").alias("message_key"),
    )


def start_at_timestamp(spark: SparkSession, base_dir: str, start="2026-02-01 00:00:00") -> DataFrame:
    """Order messages from where each partition's broker timestamp first reaches ``start``."""
    log = message_log(spark, base_dir, "shop.orders")
    d = logsrc.start_at_timestamp(log, start)
    return logsrc.distinct_messages(
        d,
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("message_ts"),
    )


def decode_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per topic by decode outcome (ok, tombstone, bad_json, bad_csv, bad_utf8)."""
    log = message_log(spark, base_dir)
    text = utf8_text("value")
    topic = F.col("topic")
    outcome = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(topic.isin("shop.orders", CUSTOMERS_TOPIC), F.when(is_json_object(text), "ok").otherwise("bad_json"))
        .when(topic == SENSORS_TOPIC,
              F.when(F.coalesce(F.size(split_fields(text, ",")) == 4, F.lit(False)), "ok").otherwise("bad_csv"))
        .when(topic == APP_LOGS_TOPIC, F.when(text.isNotNull(), "ok").otherwise("bad_utf8"))
        .otherwise("unknown_topic")
    )
    msgs = log.select("topic", "partition", "offset", outcome.alias("outcome")).distinct()
    return msgs.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def conform_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines cast to ``array<struct<sku string, qty int>>`` in JSON order."""
    log = message_log(spark, base_dir, "shop.orders")
    text = utf8_text("value")
    v = json_variant(text)
    items = json_field(v, "$.lines", "array<variant>")
    lines = F.transform(
        items,
        lambda e: F.struct(
            F.try_variant_get(e, "$.sku", "string").alias("sku"),
            F.try_variant_get(e, "$.qty", "int").alias("qty"),
        ),
    )
    return (
        log.where(is_json_object(text))
        .select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), lines.alias("lines"))
        .distinct()
    )


# --- the log itself -----------------------------------------------------------------------

def log_offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which offsets of each topic partition have landed, as unbroken ranges, and how many are missing before each."""
    return logsrc.offset_ranges(message_log(spark, base_dir))


def compact_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed topics' log with only the last usable message of each key, written as a log of its own."""
    keyed = message_log(spark, base_dir).where(F.col("topic").isin("shop.orders", CUSTOMERS_TOPIC))
    columns = ["topic", "partition", "offset", "timestamp", "key", "value", "headers"]
    return written_copy(logsrc.compact_keyed(keyed).select(*columns), "compacted_log")
