"""Streams equal batch: landing files arrive out of order, the job stops and resumes."""

import os
import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tidepool.plans import streams
from tidepool.plans.orders import decode_orders, order_state
from tidepool.session import scratch_dir
from tidepool.streaming import jobs


def _land(df, folder, name):
    """Land one file directly in the folder the stream watches (a small test slice)."""
    pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"))


def test_orders_stream_with_restart_equals_batch(spark, sf001):
    log = spark.read.parquet(f"{sf001}/message_log.parquet")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, target = f"{work}/landing", f"{work}/target"
    os.makedirs(landing)
    # later offsets land first, so older records arrive after newer ones
    _land(log.where(F.col("offset") >= 100), landing, "part-late")
    q = streams.orders_upsert_stream_into(spark, landing, target)
    q.awaitTermination()
    _land(log.where(F.col("offset") < 100), landing, "part-early")
    _land(log.where(F.col("offset") < 10), landing, "part-redelivered")
    q = streams.orders_upsert_stream_into(spark, landing, target)
    q.awaitTermination()
    got = jobs.read_keyed_upsert(spark, target, ["order_key"]).select("order_key", "status", "amount_cents")
    want = order_state(decode_orders(log.where(F.col("topic") == "shop.orders")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cdc_stream_resumes_and_equals_batch(spark, sf001):
    from tidepool.plans import cdc as cdc_plans

    feed = spark.read.parquet(f"{sf001}/cdc_feed.parquet")
    lsns = sorted(r["lsn"] for r in feed.select("lsn").distinct().collect())
    middle = lsns[len(lsns) // 2]
    work = tempfile.mkdtemp(prefix="cdc-stream-")
    landing, target = f"{work}/landing", f"{work}/target"
    os.makedirs(landing)
    _land(feed.where(F.col("lsn") > middle), landing, "part-late")        # later changes land first
    streams.cdc_stream_replicate_into(spark, landing, target).awaitTermination()
    _land(feed.where(F.col("lsn") <= middle), landing, "part-early")
    _land(feed.where(F.col("lsn") <= lsns[20]), landing, "part-redelivered")
    streams.cdc_stream_replicate_into(spark, landing, target).awaitTermination()
    cols = ["id", "full_name", "email", "salary", "last_lsn"]
    got = jobs.read_keyed_upsert(spark, target, ["id"]).select(*cols)
    want = cdc_plans.accounts_replica(spark, sf001).select(*cols)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_sink_table_takes_the_highest_batch_in_any_order(spark):
    work = scratch_dir(spark, "sink_order")
    for folder, status, batch in (("1", "paid", 2), ("2", "new", 1)):  # the later change lands first
        changes = spark.createDataFrame([("k", status, batch, 1)], "order_key string, status string, _batch long, _diff long")
        changes.write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(changes.schema).parquet(f"{work}/landing")
        jobs.sink_table_stream(stream, ["order_key"], ["status"], f"{work}/table", f"{work}/_checkpoint", once=True).awaitTermination()
    assert jobs.read_keyed_upsert(spark, f"{work}/table", ["order_key"], version="_batch").first().status == "paid"


def test_compaction_keeps_newer_rows_and_deletes_of_a_sink_table(spark):
    """Batches land out of order, and an older one after the compaction."""
    work = scratch_dir(spark, "sink_compaction")
    schema = "order_key string, status string, _batch long, _diff long"

    def land(*rows):
        changes = spark.createDataFrame(rows, schema)
        changes.write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(changes.schema).parquet(f"{work}/landing")
        jobs.sink_table_stream(stream, ["order_key"], ["status"], f"{work}/table", f"{work}/_checkpoint", once=True).awaitTermination()

    def table():
        return sorted((r.order_key, r.status) for r in jobs.read_keyed_upsert(spark, f"{work}/table", ["order_key"], version="_batch").collect())

    land(("a", "two", 2, 1), ("b", "new", 5, -1))
    land(("a", "one", 1, 1))
    assert table() == [("a", "two")]
    jobs.compact(spark, f"{work}/table", ["order_key"])
    assert table() == [("a", "two")]
    land(("b", "old", 4, 1))
    assert table() == [("a", "two")]
