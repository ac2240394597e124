"""Continuous versions of the log, feed and webhook jobs, run over landed files as streams.

Each job streams its input folder (here, the landed table), keeps its state
in a checkpoint under the session's checkpoint root, and returns the
consolidated output.  Run with a processing-time trigger they keep running;
run here with ``availableNow`` they process what has landed and stop, and a
second run resumes from the checkpoint without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.envelopes import TOMBSTONE
from tidepool.plans import cdc as cdc_plans
from tidepool.plans import webhooks as wh_plans
from tidepool.plans.orders import decode_orders
from tidepool.plans.topics import decode_sensor_csv
from tidepool.session import scratch_dir, stream_source, table_path
from tidepool.sources import webhooks as wh
from tidepool.sources.cdc import image_columns
from tidepool.sources.log import LOG_SCHEMA, read_log
from tidepool.streaming import jobs


def _run(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def orders_upsert_stream_into(spark: SparkSession, source: str, target: str, trigger: dict | None = None):
    """Start the continuous orders upsert from a landing folder of log files into ``target``."""
    log = read_log(spark, stream_source(spark, source), topic="shop.orders", stream=True)
    d = decode_orders(log).where(F.col("order_key").isNotNull() & ~F.col("_bad"))
    d = d.select("order_key", "offset", "partition", TOMBSTONE, "status", "amount_cents",
                 F.col("offset").alias("src_offset"))
    return jobs.keyed_upsert_stream(d, ["order_key"], ["offset", "partition"], ["status", "amount_cents", "src_offset"],
                                    target, f"{target}/_checkpoint", trigger)


def orders_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order state maintained by a checkpointed stream over the landed log."""
    target = scratch_dir(spark, "orders_upsert_stream")
    _run(orders_upsert_stream_into(spark, table_path(base_dir, "message_log"), target))
    return jobs.read_keyed_upsert(spark, target, ["order_key"]).select("order_key", "status", "amount_cents", "src_offset")


def cdc_stream_replicate_into(spark: SparkSession, source: str, target: str, trigger: dict | None = None):
    """Start continuous replication of the accounts table from a landing folder of feed files."""
    schema = spark.read.parquet(source).schema
    feed = spark.readStream.schema(schema).parquet(stream_source(spark, source))
    ch = feed.where((F.col("source_db") == "pg_main") & (F.col("schema_name") == "public")
                    & (F.col("table_name") == "accounts"))
    key = F.coalesce(F.try_variant_get(F.try_parse_json("after"), "$.id", "bigint"),
                     F.try_variant_get(F.try_parse_json("before"), "$.id", "bigint")).alias("id")
    fields = [f for f in cdc_plans.ACCOUNT_FIELDS if f.name in ("full_name", "email", "salary")]
    d = ch.select(key, "lsn", (F.col("op") == "d").alias(TOMBSTONE), *image_columns(F.col("after"), fields),
                  F.col("lsn").alias("last_lsn")).where(F.col("id").isNotNull())
    return jobs.keyed_upsert_stream(d, ["id"], ["lsn"], ["full_name", "email", "salary", "last_lsn"],
                                    target, f"{target}/_checkpoint", trigger)


def cdc_stream_replicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accounts replica maintained by a checkpointed stream over the landed feed."""
    target = scratch_dir(spark, "cdc_stream_replicate")
    _run(cdc_stream_replicate_into(spark, table_path(base_dir, "cdc_feed"), target))
    return jobs.read_keyed_upsert(spark, target, ["id"]).select("id", "full_name", "email", "salary", "last_lsn")


def webhook_stream_ingest_into(spark: SparkSession, source: str, secrets: DataFrame, target: str,
                               trigger: dict | None = None):
    """Start continuous verified ingestion of landed requests into ``target``, each request id once."""
    reqs = wh.read_requests(spark, stream_source(spark, source), stream=True)

    def verify(batch: DataFrame) -> DataFrame:
        v = wh_plans.verify_requests(batch, secrets)
        return v.select("request_id", "received_at", "event_type", F.col("body_text").alias("body_json"), "reason")

    return jobs.dedup_verify_stream(reqs, verify, target, f"{target}/_checkpoint", trigger)


def webhook_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted requests written by the checkpointed verification stream."""
    target = scratch_dir(spark, "webhook_stream_ingest")
    _run(webhook_stream_ingest_into(spark, table_path(base_dir, "http_requests"), wh_plans.secrets(spark, base_dir), target))
    from tidepool.streaming.batches import read_batches

    accepted = read_batches(spark, f"{target}/accepted")
    if accepted is None:  # nothing has landed yet
        return spark.createDataFrame([], "request_id bigint, received_at timestamp, event_type string, body_json string")
    return accepted.select("request_id", "received_at", "event_type", "body_json")


def sensor_hourly_stats_into(spark: SparkSession, source: str, target: str, trigger: dict | None = None):
    log = spark.readStream.schema(LOG_SCHEMA).parquet(stream_source(spark, source)).where(
        F.col("topic") == "plant.sensors.csv")
    r = decode_sensor_csv(log).where(F.col("reject_reason").isNull())
    return jobs.windowed_stats_stream(r, ["src_partition", "src_offset"], ["sensor"], "reading_time", "reading",
                                      target, f"{target}/_checkpoint", "hour", trigger)


def sensor_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and UTC hour (count, average, minimum, maximum), kept by a stream."""
    target = scratch_dir(spark, "sensor_hourly_stats")
    _run(sensor_hourly_stats_into(spark, table_path(base_dir, "message_log"), target))
    return jobs.read_latest_groups(spark, target, ["sensor", "hour"]).select(
        "sensor", "hour", "readings", F.col("avg_reading"), F.col("min_reading"), F.col("max_reading"))


def sink_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order state changes upserted into a keyed table by a checkpointed sink.

    The two change batches (to 2026-02-01, then to now) land as files; the
    sink stream commits them into the table, which ends equal to the current
    order state.
    """
    from tidepool.plans.order_changes import ROW, two_version_changes

    work = scratch_dir(spark, "sink_table_upsert")
    landing = f"{work}/changes"
    changes = two_version_changes(spark, base_dir)
    changes.write.partitionBy("_batch").parquet(landing)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    _run(jobs.sink_table_stream(stream, ["order_key"], ROW[1:], f"{work}/table", f"{work}/_checkpoint", once=True))
    return jobs.read_keyed_upsert(spark, f"{work}/table", ["order_key"], version="_batch").select(*ROW)
