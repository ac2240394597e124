"""The algebra of changes, envelopes and maintained views on small hand-made frames."""

from pyspark.sql import functions as F

from tidepool.operators import changes as ch
from tidepool.operators import sinks
from tidepool.operators.envelopes import TOMBSTONE, envelope_upsert, upsert_latest

ROW = "k string, s string, v bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_diff_then_apply_is_identity_keyed(spark):
    old = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", None, None)], ROW)
    new = spark.createDataFrame([("a", "x", 1), ("b", "y", 3), ("d", "z", 4)], ROW)
    c = ch.changes_between(old, new, batch=1)
    assert rows(c) == [("b", "y", 2, 1, -1), ("b", "y", 3, 1, 1), ("c", None, None, 1, -1), ("d", "z", 4, 1, 1)]
    assert rows(ch.apply_changes(old, c, key=["k"])) == rows(new)


def test_diff_then_apply_is_identity_keyless_with_duplicates(spark):
    old = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("b", None, 2)], ROW)
    new = spark.createDataFrame([("a", "x", 1), ("b", None, 2), ("b", None, 2)], ROW)
    c = ch.changes_between(old, new)
    assert rows(ch.apply_changes(old, c)) == rows(new)


def test_delete_one_of_two_identical_keyless_rows(spark):
    old = spark.createDataFrame([("a", "x", 1), ("a", "x", 1)], ROW)
    c = spark.createDataFrame([("a", "x", 1, -1)], ROW + ", _diff bigint")
    assert rows(ch.apply_changes(old, c)) == [("a", "x", 1)]


def _records(spark, data):
    return spark.createDataFrame(data, "k string, offset bigint, partition int, _tombstone boolean, s string")


def test_set_delete_set_gives_last_value(spark):
    d = _records(spark, [("a", 1, 0, False, "x"), ("a", 2, 0, True, None), ("a", 3, 0, False, "z")])
    assert rows(envelope_upsert(d, ["k"])) == [("a", 3, 0, "z")]


def test_tombstone_beats_older_offset(spark):
    d = _records(spark, [("a", 5, 0, True, None), ("a", 4, 0, False, "old")])
    assert rows(envelope_upsert(d, ["k"])) == []
    latest = upsert_latest(d, ["k"]).collect()[0]
    assert latest[TOMBSTONE] is True


def test_batch_changes_later_batch_with_older_record_changes_nothing(spark):
    d = spark.createDataFrame(
        [("a", 10, 0, False, "new", 1), ("a", 3, 0, False, "old", 2), ("b", 1, 0, False, "x", 1), ("b", 2, 0, True, None, 1)],
        "k string, offset bigint, partition int, _tombstone boolean, s string, day bigint",
    )
    c = ch.batch_changes(d, ["k"], ["offset", "partition"], F.col("day"), ["s"])
    assert rows(c) == [("a", "new", 1, 1)]


def test_insert_and_delete_in_one_batch_send_nothing(spark):
    d = spark.createDataFrame([("a", 1, 0, False, "x", 1), ("a", 2, 0, True, None, 1)],
                              "k string, offset bigint, partition int, _tombstone boolean, s string, day bigint")
    c = ch.batch_changes(d, ["k"], ["offset", "partition"], F.col("day"), ["s"])
    assert sinks.sink_upsert(c, ["k"], ["k", "s"]).count() == 0


def test_sink_upsert_and_debezium_messages(spark):
    c = spark.createDataFrame(
        [("a", "x", 1, 1), ("a", "x", 2, -1), ("a", "y", 2, 1), ("b", "z", 2, -1)], "k string, s string, _batch bigint, _diff bigint")
    up = {(r["_batch"], r["key"]): r["value"] for r in sinks.sink_upsert(c, ["k"], ["k", "s"]).collect()}
    assert up == {(1, "a"): '{"k":"a","s":"x"}', (2, "a"): '{"k":"a","s":"y"}', (2, "b"): None}
    dbz = {(r["_batch"], r["key"]): (r["before"], r["after"]) for r in sinks.sink_debezium(c, ["k"], ["k", "s"]).collect()}
    assert dbz[(2, "b")] == ('{"k":"b","s":"z"}', None)
    assert dbz[(1, "a")] == (None, '{"k":"a","s":"x"}')


def test_inline_errors_and_tombstones_on_a_landed_log(spark):
    import datetime as dt
    import tempfile

    from tidepool.plans import orders
    from tidepool.sources.log import LOG_SCHEMA

    t = dt.datetime(2026, 1, 5)
    good = b'{"customer_id": 1, "status": "paid", "amount_cents": 100}'
    newer = b'{"customer_id": 1, "status": "shipped", "amount_cents": 100}'
    msgs = [
        ("k1", good, 1), ("k1", b'{"status": ', 2), ("k1", newer, 3),   # good, bad, good
        ("k2", good, 4), ("k2", b"null", 5),                            # JSON null is bad, not a delete
        ("k3", good, 6), ("k3", None, 7),                               # null value deletes
        ("k4", good, 8), ("k4", b"", 9),                                # empty bytes are bad, not a delete
        ("k1", good, 1),                                                # a redelivered copy
    ]
    rows = [(k.encode(), v, "shop.orders", 0, o, t, []) for k, v, o in msgs] + [(None, good, "shop.orders", 0, 10, t, [])]
    base = tempfile.mkdtemp(prefix="landed-")
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{base}/message_log.parquet")
    state = {r["order_key"]: r["status"] for r in orders.orders_upsert_state(spark, base).collect()}
    assert state == {"k1": "shipped", "k2": "paid", "k4": "paid"}
    inline = {r["order_key"]: (r["status"], r["error"] is not None)
              for r in orders.orders_upsert_inline_errors(spark, base).collect()}
    assert inline == {"k1": ("shipped", False), "k2": (None, True), "k4": (None, True)}
    quarantined = {(r["order_key"], r["reason"]) for r in orders.orders_quarantine(spark, base).collect()}
    assert quarantined == {("k1", "bad_value"), ("k2", "bad_value"), ("k4", "bad_value"), (None, "null_key")}


def test_expand_copies_cuts_large_counts_into_spread_pieces(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 4), ("d", 10), ("e", 0), ("f", None)], "k string, n bigint"
    ).repartition(1)
    for spread in (False, True):
        out = ch.expand_copies(df, "n", chunk=3, spread=spread)
        counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
        assert counts == {"a": 1, "b": 3, "c": 4, "d": 10}
    # Spread, the copies of a large count come from more than one task.
    out = ch.expand_copies(df, "n", chunk=3, spread=True)
    tasks = out.where("k = 'd'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_keyless_debezium_sends_one_message_per_unit(spark):
    changes = spark.createDataFrame(
        [("a", {"x": 1}, 1, 2), ("b", None, 1, -1), ("a", {"x": 1}, 2, -1)],
        "k string, m map<string,int>, _batch bigint, _diff bigint",
    )
    def order(r):
        return tuple("" if v is None else str(v) for v in r)

    got = sorted(((r["_batch"], r["key"], r["before"], r["after"]) for r in
                  sinks.sink_debezium(changes).collect()), key=order)
    a, b = '{"k":"a","m":{"x":1}}', '{"k":"b","m":null}'
    want = [(1, None, None, a), (1, None, None, a), (1, None, b, None), (2, None, a, None)]
    assert got == sorted(want, key=order)
