"""Payloads that look right at first: text after an object, numbers and times that only a cast accepts.  All are made up."""

import pytest
from pyspark.sql import functions as F

from tidepool.functions.decode import is_json_object, typed_field
from tidepool.operators.sinks import sink_headers
from tidepool.plans import order_changes, orders, topics, webhooks


def test_json_objects_end_where_the_text_ends(spark):
    texts = ['{"a":1}', ' {"a":{"b":"]"}} ', '{"a":1} x', '{"a":1}{', '{"a":1},{"b":2}', '{"a":1}]', "[1]", "null", "{", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", is_json_object("text").alias("ok")).collect()
    assert [r.k for r in sorted(rows) if r.ok] == [0, 1]


def test_numbers_and_times_are_complete(spark):
    texts = ["1", "-2.5e3", ".5", "NaN", "Infinity", "1d", "12:30", "2026-01-02T03:04:05Z", "2026-01-02 03:04:05.25+01:00", "x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    got = sorted(rows.select("k", typed_field("text", "double").alias("n"), typed_field("text", "timestamp").alias("t")).collect())
    assert [r.k for r in got if r.n is not None] == [0, 1, 2] and [r.k for r in got if r.t is not None] == [7, 8]


def test_byte_headers_stay_as_they_are(spark):
    got = sink_headers(spark.sql("SELECT map('b', X'ff00') AS h"), "h").first().headers
    assert [(h.key, bytes(h.value)) for h in got] == [("b", b"\xff\x00")]


@pytest.mark.parametrize("job", [orders.orders_state_as_of, order_changes.changes_between, order_changes.orders_daily_change_counts, topics.start_at_timestamp, webhooks.webhook_events_per_hour])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            frame = job(spark, sf001)
            times = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in frame.dtypes]
            found.append(sorted(map(str, frame.select(times).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]
