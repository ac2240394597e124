"""Change-feed reject reasons and not-null violations on rows built here, plus counts on the odd tables."""

import os

from tidepool.operators.tables import not_null_violations
from tidepool.plans import cdc as cdc_plans
from tidepool.sources import cdc

FEED = "lsn bigint, source_db string, schema_name string, table_name string, op string, before string, after string"
ACC = ("pg_main", "public", "accounts")
LEDGER = ("pg_main", "public", "ledger_entries")


def test_each_reject_reason(spark):
    rows = [
        (1, *ACC, "c", None, '{"id": 1}'),                # fine
        (2, *ACC, "x", None, '{"id": 2}'),                # unknown op
        (3, *ACC, None, None, '{"id": 3}'),               # null op
        (4, *ACC, "u", '{"id": 4}', None),                # update without after
        (5, *ACC, "d", None, None),                       # delete without before
        (6, *ACC, "c", None, '{"id": 6'),                 # truncated JSON
        (7, *ACC, "u", "[1]", '{"id": 7}'),               # before is not an object
        (8, *ACC, "c", None, '{"name": "no id"}'),        # key absent
        (9, *ACC, "d", '{"id": 9}', None),                # fine
        (10, *LEDGER, "c", None, '{"amount": "1.00"}'),   # keyless: no key needed
        (11, *ACC, "c", None, "null"),                    # JSON null is not an object
        (2, *ACC, "x", None, '{"id": 2}'),                # redelivered copy
    ]
    feed = spark.createDataFrame(rows, FEED)
    got = {r["lsn"]: r["reason"] for r in cdc.change_rejects(feed, cdc_plans.KEYED_TABLES).collect()}
    assert got == {2: "unknown_op", 3: "unknown_op", 4: "missing_after", 5: "missing_before", 6: "bad_after",
                   7: "bad_before", 8: "missing_key", 11: "bad_after"}
    assert cdc.change_rejects(feed, cdc_plans.KEYED_TABLES).count() == len(got)


def test_not_null_violations_one_row_per_column(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, None, None), (3, None, 7), (None, "d", 1)], "id bigint, name string, n int")
    got = sorted((r["column_name"], r["id"]) for r in not_null_violations(df, ["name", "n"], ["id"]).collect())
    assert got == [("n", 2), ("name", 2), ("name", 3)]


def test_odd_tables_have_rejects(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    reasons = {r["reason"] for r in cdc_plans.cdc_feed_rejects(spark, base).collect()}
    assert {"missing_after", "missing_before"} <= reasons


def test_conform_rules_on_odd_images(spark):
    import datetime as dt
    import decimal

    from tidepool.operators.tables import conform_json

    images = [
        (1, '{"id": 1, "full_name": "A", "age": 30, "salary": "10.50", "is_active": false, "updated_at": "2026-01-02T03:04:05.000000Z"}'),
        (2, '{"id": 2, "full_name": "B"}'),                                    # absent: defaults
        (3, '{"id": 3, "full_name": "C", "is_active": null, "age": null}'),   # explicit nulls stay null
        (4, '{"id": 4, "full_name": "D", "age": "old"}'),                     # does not convert
        (5, '{"id": 5, "full_name": null, "salary": "x"}'),                   # not-null first in declared order
        (6, '{"full_name": "F"}'),                                            # missing id
        (7, '{"id": 7, "full_name": "G", "salary": "123456789.00"}'),         # too wide for decimal(10,2)
        (8, '{"id": 8, "full_name": "H", "updated_at": "yesterday"}'),
    ]
    df = spark.createDataFrame(images, "lsn bigint, after string")
    out = {r["lsn"]: r for r in conform_json(df, "after", cdc_plans.ACCOUNT_DECLARED).collect()}
    assert out[1]["reject_reason"] is None and out[1]["salary"] == decimal.Decimal("10.50")
    assert out[1]["updated_at"] == dt.datetime(2026, 1, 2, 3, 4, 5) and out[1]["is_active"] is False
    assert out[2]["reject_reason"] is None and out[2]["is_active"] is True and out[2]["age"] is None
    assert out[3]["reject_reason"] is None and out[3]["is_active"] is None
    assert (out[4]["reject_reason"], out[4]["age"]) == ("age", None)
    assert out[5]["reject_reason"] == "full_name"
    assert out[6]["reject_reason"] == "id"
    assert (out[7]["reject_reason"], out[7]["salary"]) == ("salary", None)
    assert (out[8]["reject_reason"], out[8]["updated_at"]) == ("updated_at", None)


def test_table_set_change_keeps_unchanged_tables_and_retires_dropped_ones(spark, sf001):
    import glob
    import tempfile

    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="table-set-") + "/replica"
    feed = cdc_plans.feed(spark, sf001)
    first = cdc.route_tables(spark, feed, [("public", "accounts"), ("shop", "order_status")])
    assert cdc.apply_table_set(spark, first, ["accounts", "order_status"], path) == 0
    accounts_files = sorted(glob.glob(f"{path}/data/load=0/target=accounts/*.parquet"))
    assert accounts_files
    added, _retired = cdc.backfill_plan(spark, [("public", "accounts"), ("shop", "order_status")],
                                        [("public", "accounts"), ("dbo", "devices")])
    devices = cdc.route_tables(spark, feed.join(added, ["schema_name", "table_name"], "left_semi"), [("dbo", "devices")])
    assert cdc.apply_table_set(spark, devices, ["accounts", "devices"], path) == 1
    assert sorted(glob.glob(f"{path}/data/load=0/target=accounts/*.parquet")) == accounts_files
    assert glob.glob(f"{path}/data/load=1/target=devices/*.parquet")
    assert not glob.glob(f"{path}/data/load=1/target=accounts")
    current = cdc.read_table_set(spark, path)
    assert {r["target"] for r in current.select("target").distinct().collect()} == {"accounts", "devices"}
    want = feed.where(F.col("table_name").isin("accounts", "devices")).count()
    assert current.count() == want


def test_stored_state_versions(spark):
    import tempfile

    from tidepool.operators import views

    target = tempfile.mkdtemp(prefix="state-") + "/s"
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    assert views.store_version(a, target) == 0
    assert views.store_version(b, target) == 1
    assert sorted(map(tuple, views.read_current(spark, target).collect())) == [(1, "b"), (2, "c")]
    assert sorted(map(tuple, views.read_current(spark, target, 0).collect())) == [(1, "a")]


def test_replication_restarts_from_the_applied_position(spark, sf001):
    from pyspark.sql import functions as F

    changes = cdc_plans.accounts_changes(spark, sf001)
    lsns = sorted(r["lsn"] for r in changes.select("lsn").distinct().collect())
    middle = lsns[len(lsns) // 2]
    first = cdc.cdc_replicate(changes.where(F.col("lsn") <= middle), cdc_plans.ACCOUNT_KEY, cdc_plans.ACCOUNT_FIELDS)
    state, applied = cdc.cdc_replicate_increment(first, changes, cdc_plans.ACCOUNT_KEY, cdc_plans.ACCOUNT_FIELDS, middle)
    assert applied == lsns[-1]
    full = cdc.cdc_replicate(changes, cdc_plans.ACCOUNT_KEY, cdc_plans.ACCOUNT_FIELDS)
    cols = full.columns
    assert sorted(map(repr, state.select(*cols).collect())) == sorted(map(repr, full.collect()))
    again, same = cdc.cdc_replicate_increment(state, changes, cdc_plans.ACCOUNT_KEY, cdc_plans.ACCOUNT_FIELDS, applied)
    assert same == applied and again.count() == full.count()


def test_routing_all_tables_keeps_every_change_under_its_table_name(spark, sf001):
    from pyspark.sql import functions as F

    feed = cdc_plans.feed(spark, sf001)
    routed = cdc.route_tables(spark, feed)
    assert routed.count() == feed.count()
    assert routed.where(F.col("target") != F.col("table_name")).count() == 0
    listed = cdc.route_tables(spark, feed, [("public", "accounts", "acct")])
    assert {r["target"] for r in listed.select("target").distinct().collect()} == {"acct"}


def test_joins_with_a_table_list_leave_the_changes_of_a_table_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    listed, other = [("public", "accounts")], [("dbo", "devices")]
    changes = spark.createDataFrame([(lsn, "public", "accounts") for lsn in range(400)], "lsn bigint, schema_name string, table_name string").repartition(4)
    added, _retired = cdc.backfill_plan(spark, other, listed)
    for joined in (
        cdc.route_tables(spark, changes, listed),
        cdc.difference(changes, cdc.table_list(spark, other), ["schema_name", "table_name"]),
        changes.join(added, "table_name", "left_semi"),
    ):
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 400 and max(per_task) <= 200
