"""Access-list parsing and nesting on known answers."""

from pyspark.sql import functions as F

from tidepool.functions.privileges import parse_acl_item
from tidepool.operators import catalog as cat


def test_access_items_known_answers(spark):
    df = spark.createDataFrame([("u18=arwd/s1",), ("u44=Ur/u5",), ("=r/u1",), ("u9=rx/u2",), ("u7arw/u1",)], "item string")
    got = [tuple(r[0]) for r in df.select(parse_acl_item(F.col("item"))).collect()]
    assert got[0] == ("u18", "s1", ["INSERT", "SELECT", "UPDATE", "DELETE"], None)
    assert got[1] == ("u44", "u5", ["USAGE", "SELECT"], None)
    assert got[2][:3] == ("PUBLIC", "u1", ["SELECT"])
    assert got[3][2] == ["SELECT"] and got[3][3] is not None
    assert got[4][0] is None and got[4][3] is not None


def test_last_item_for_a_grantee_wins(spark):
    objs = spark.createDataFrame([("o1", ["u1=r/u0", "u2=w/u0", "u1=a/u0"])], "id string, privileges array<string>")
    got = {r["grantee"]: r["privileges"] for r in cat.acl_by_grantee(objs).collect()}
    assert got == {"u1": ["INSERT"], "u2": ["UPDATE"]}


def test_parent_without_children_gets_empty_array(spark):
    parents = spark.createDataFrame([("p1",), ("p2",)], "policy_id string")
    kids = spark.createDataFrame([("p1", "b", "allow"), ("p1", "a", "deny")], "policy_id string, rule_name string, action string")
    out = {r["policy_id"]: r["_json"] for r in
           cat.nest_children(parents, kids, "policy_id", [F.col("rule_name").alias("name"), "action"], "rule_name").collect()}
    assert out == {"p1": '[{"name":"a","action":"deny"},{"name":"b","action":"allow"}]', "p2": "[]"}


def test_written_index_keeps_rows_and_spreads_a_hot_key(spark):
    import tempfile

    from tidepool.operators import tables

    hot = [("hot", i, None) for i in range(300)]
    rest = [(f"k{i % 7}", i, {"a": i}) for i in range(100)] + [(None, -1, None), ("k1", 5, {"a": 5})]
    df = spark.createDataFrame(hot + rest, "k string, n int, m map<string,int>")
    path = tempfile.mkdtemp(prefix="index-test-") + "/idx"
    tables.write_index(df, ["k"], path, buckets=4, files=8)
    back = tables.read_index(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    hot_files = back.where("k = 'hot'").select(F.input_file_name()).distinct().count()
    assert hot_files > 1
    assert tables.lookup(back, k="k1").count() == len([r for r in rest if r[0] == "k1"])
    assert tables.lookup(back, k=None).count() == 1


def test_index_inventory_lists_every_index(spark):
    objs = spark.createDataFrame(
        [("v1", "orders_v", "view", None, None, None), ("t1", "raw", "table", None, None, None),
         ("i1", "by_key", "index", "v1", "c1", [3, 1]), ("i2", "raw_idx", "index", "t1", "c9", [1]), ("i3", "lost", "index", "x9", None, None)],
        "id string, name string, object_type string, on_id string, cluster_id string, index_positions array<int>",
    ).withColumn("created_at", F.lit(None).cast("timestamp"))
    columns = spark.createDataFrame([("v1", 1, "a"), ("v1", 3, "c"), ("t1", 1, "id")], "object_id string, position int, name string")
    dims = spark.createDataFrame([("cluster", "c1", "quick"), ("role", "c9", "x")], "kind string, id string, name string")
    got = sorted(tuple(r)[:-1] for r in cat.index_inventory(objs, columns, dims).collect())
    assert got == [("i1", "by_key", "orders_v", "view", ["c", "a"], "quick"), ("i2", "raw_idx", "raw", "table", ["id"], None), ("i3", "lost", None, None, None, None)]
