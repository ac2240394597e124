"""Plan checks: no cartesian products, no Python evaluation, filters reach the scan."""

import os

import pytest

from tidepool.plans import catalog, cdc, order_changes, orders, topics, webhooks

BATCH_JOBS = [
    orders.orders_upsert_state, orders.orders_upsert_inline_errors, orders.live_orders_by_tier,
    topics.customers_debezium_state, topics.sensor_csv_append, topics.start_at_offsets, topics.start_at_timestamp,
    order_changes.changes_between, order_changes.upsert_changes, order_changes.sink_upsert,
    order_changes.maintain_aggregate, order_changes.maintain_join, order_changes.stored_view_refresh,
    order_changes.sink_cutover, webhooks.webhook_ingest_json, webhooks.payment_totals_by_customer,
    cdc.cdc_replicate_accounts, cdc.cdc_replicate_keyless, cdc.account_ledger_balance, cdc.conform_accounts,
    catalog.object_inventory, catalog.grant_drift, catalog.dependencies, catalog.source_references,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(spark, monkeypatch):
    """The plans of all frames that a job writes on its way, in order."""
    plans, frame = [], type(spark.range(1))
    monkeypatch.setattr(frame, "write", property(lambda self, write=frame.write: plans.append(plan_text(self)) or write.fget(self)))
    return plans


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_shape(spark, sf001, job, written):
    text = "\n".join([plan_text(job(spark, sf001)), *written])
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def test_topic_filter_and_columns_reach_the_scan(spark, sf001, written):
    orders.orders_upsert_state(spark, sf001)
    [text] = written
    assert "EqualTo(topic,shop.orders)" in text
    assert "headers" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_cluster_settings_scale_with_input():
    from tidepool.session import cluster_settings

    small = cluster_settings(10 << 20, total_cores=8)
    big = cluster_settings(100 << 40, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert cluster_settings(1 << 40, total_cores=100)["spark.sql.shuffle.partitions"] == "4096"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_scratch_scope_removes_only_what_it_made(spark):
    from tidepool.session import scratch_dir, scratch_scope, written_copy

    before = scratch_dir(spark, "kept")
    with scratch_scope(spark):
        df = written_copy(spark.range(10), "scoped")
        assert df.count() == 10
        made = df.inputFiles()[0].rsplit("/", 1)[0].replace("file://", "").replace("file:", "")
        assert os.path.isdir(made)
    assert not os.path.exists(made)
    assert os.path.isdir(before.replace("file:", ""))
