"""Payload decoders, column options, webhook checks and stored views on rows built here."""

import base64
import datetime as dt
import hashlib
import hmac
import json
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import tables, views
from tidepool.sources import log as logsrc
from tidepool.sources import webhooks as wh


def _log(spark, values, topic="t"):
    rows = [(None, v, topic, 0, i, dt.datetime(2026, 1, 1), []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, logsrc.LOG_SCHEMA)


def test_exclude_and_text_columns(spark):
    df = spark.createDataFrame([(1, "long", ["a", "b"], {"k": 1}, 2.5)],
                               "id bigint, notes string, tags array<string>, attrs map<string,int>, x double")
    assert tables.exclude_columns(df, ["notes", "absent"]).columns == ["id", "tags", "attrs", "x"]
    r = tables.text_columns(df, ["tags", "attrs", "x", "id"]).first()
    assert (r["tags"], r["attrs"], r["x"], r["id"]) == ('["a","b"]', '{"k":1}', "2.5", "1")


# The secret and signatures below are made up for the test.
SECRET = b"s" * 80


def test_header_column_and_signatures(spark):
    t = dt.datetime(2026, 1, 1)
    body = b'{"n": 1}'
    good = hmac.new(SECRET, body, hashlib.sha256).digest()
    rows = [(1, t, body, {"X-Signature": base64.b64encode(good).decode()}),
            (2, t, body, {"x-signature": base64.b64encode(b"forged").decode()}),
            (3, t, body, {"x-signature": "%%%"}),
            (4, t, body, {}),
            (5, t, b'{"n": 2}', {"x-signature": base64.b64encode(good).decode()})]
    reqs = spark.createDataFrame(rows, wh.REQUESTS_SCHEMA)
    secrets = spark.createDataFrame([("signing", SECRET), ("other", b"x")], "secret_name string, secret_value binary")
    got = {r["request_id"]: r["signature_ok"] for r in wh.verify_signatures(reqs, secrets, "signing").collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}
    hexed = spark.createDataFrame([(1, t, body, {"sig": hmac.new(SECRET, body, hashlib.sha1).hexdigest()})],
                                  wh.REQUESTS_SCHEMA)
    assert wh.verify_signatures(hexed, secrets, "signing", "sig", "sha1", "hex").first()["signature_ok"] is True
    assert wh.verify_signatures(reqs, secrets, "missing").where("signature_ok").count() == 0
    col = wh.header_column(reqs, "x-signature", "sig", as_bytes=True).orderBy("request_id").collect()
    assert col[3]["sig"] is None and bytes(col[0]["sig"]) == base64.b64encode(good)


def test_view_and_stored_view_versions(spark):
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string").createOrReplaceTempView("kv_input")
    v = views.view(spark, "kv_view", "SELECT k, v FROM kv_input WHERE k > 1")
    assert spark.table("kv_view").count() == 2 and v.count() == 2
    target = tempfile.mkdtemp(prefix="stored-view-") + "/kv"
    first = views.stored_view(spark.table("kv_input"), target)
    assert sorted(map(tuple, first.collect())) == [(1, "a", 0, 1), (2, "b", 0, 2)]
    changed = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    second = views.stored_view(changed, target)
    assert sorted(map(tuple, second.collect())) == [(1, "a", 1, -1), (2, "b", 1, -1), (3, "c", 1, 1)]
    assert views.stored_view(changed, target).count() == 0


def test_stored_view_compares_only_changed_buckets(spark, capsys):
    target = tempfile.mkdtemp(prefix="stored-view-") + "/numbers"
    numbers = spark.range(5000).selectExpr("id % 4000 as id", "cast(id % 7 as string) as v")
    assert views.stored_view(numbers, target).count() == 5000
    changes = views.stored_view(numbers.where("id <> 17").union(spark.sql("SELECT 9000L, NULL")), target)
    assert sorted(map(tuple, changes.collect())) == [(17, "3", 1, -1), (17, "6", 1, -1), (9000, None, 1, 1)]
    assert views.read_current(spark, target).columns == ["id", "v"]
    changes.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert len(filters) == 2 and all("In(_bucket" in line for line in filters)
    assert views.stored_view(numbers.limit(0), target).count() == 5000 - 2 + 1 and views.read_current(spark, target).isEmpty()
    views.store_version(numbers, target)  # a version without buckets is compared as a whole
    assert views.stored_view(numbers, target).isEmpty()


def test_write_log_every_compression(spark):
    from tidepool.operators.sinks import COMPRESSIONS, write_log

    df = spark.createDataFrame([(1, 2, "a"), (3, 4, None)], "a int, b int, v string")
    for codec in COMPRESSIONS:
        path = tempfile.mkdtemp(prefix="log-out-") + "/t"
        write_log(df, path, "out", value="v", key=["a", "b"], compression=codec)
        got = sorted((bytes(r["key"]).decode(), r["value"], r["topic"]) for r in spark.read.parquet(path).collect())
        assert got == [("1,2", "a", "out"), ("3,4", None, "out")], codec
    keyless = tempfile.mkdtemp(prefix="log-out-") + "/t"
    write_log(df, keyless, "out", value="v")
    assert spark.read.parquet(keyless).where("key IS NOT NULL").count() == 0


def test_upsert_sink_with_a_map_key(spark):
    from tidepool.operators.sinks import sink_partition_by, sink_upsert

    schema = "column_1 map<string,string>, column_2 int, _batch bigint, _diff bigint"
    ab = F.map_from_arrays(F.array(F.lit("a"), F.lit("b")), F.array(F.lit("1"), F.lit("2")))
    ba = F.map_from_arrays(F.array(F.lit("b"), F.lit("a")), F.array(F.lit("2"), F.lit("1")))
    rows = spark.createDataFrame([(0, 1, -1), (1, 7, 1), (2, 3, 1)], "which int, column_2 int, _diff bigint")
    changes = rows.select(
        F.when(F.col("which") == 2, F.create_map(F.lit("c"), F.lit("3"))).when(F.col("which") == 0, ab).otherwise(ba)
        .alias("column_1"), "column_2", F.lit(1).cast("long").alias("_batch"), "_diff")
    out = {r["key"]: r["value"] for r in sink_upsert(changes.select(*[c.split()[0] for c in schema.split(", ")]),
                                                       ["column_1"], ["column_2"]).collect()}
    assert out == {'{"a":"1","b":"2"}': '{"column_2":7}', '{"c":"3"}': '{"column_2":3}'}
    parts = sink_partition_by(changes, F.col("column_2"), 4).select("column_2", "partition").collect()
    assert {(r["column_2"], r["partition"]) for r in parts} == {(1, 1), (7, 3), (3, 3)}


def test_conform_nested_shapes(spark):
    docs = [
        ('{"a": {"a": 1, "b": "x"}, "b": 2.5}', "[[1, 2], [3]]", '{"m": {"k": 1}, "n": {}}'),
        ('{"a": {"a": "not int", "b": null}, "b": "nan?"}', '[[1, "two"], null]', '{"m": {"k": "x"}}'),
        ('{"b": 1}', "[]", "{}"),
        (None, None, None),
    ]
    df = spark.createDataFrame(docs, "r string, l string, m string").select(
        *[F.try_parse_json(c).alias(c) for c in ("r", "l", "m")])
    types = {"r": "struct<a struct<a int, b string>, b double>", "l": "array<array<int>>", "m": "map<string,map<string,int>>"}
    out = tables.conform_nested(df, types).collect()
    assert out[0]["r"]["a"]["a"] == 1 and out[0]["r"]["a"]["b"] == "x" and out[0]["r"]["b"] == 2.5
    assert out[0]["l"] == [[1, 2], [3]] and out[0]["m"] == {"m": {"k": 1}, "n": {}}
    assert out[2]["r"]["a"] is None and out[2]["r"]["b"] == 1.0 and out[2]["l"] == [] and out[2]["m"] == {}
    assert all(out[3][c] is None for c in ("r", "l", "m"))
    assert str(df.schema["r"].dataType) == "VariantType()"
    want = [spark.createDataFrame([], f"x {t}").schema[0].dataType for t in types.values()]
    assert [f.dataType for f in tables.conform_nested(df, types).schema.fields] == want
    bad = out[1]
    assert bad["r"]["a"]["a"] is None and bad["r"]["a"]["b"] is None and bad["r"]["b"] is None
    assert bad["l"] == [[1, None], None] and bad["m"] == {"m": {"k": None}}
