"""Each job against an independent DuckDB statement of its result, on clean and on dirty tables."""

import os

import pytest

from tests.oracle import assert_same
from tidepool.plans import (
    catalog,
    catalog_sql,
    cdc,
    cdc_sql,
    log_sql,
    order_changes,
    orders,
    streams,
    topics,
)

CASES = [
    (orders.orders_upsert_state, log_sql.ORDERS_UPSERT_STATE),
    (orders.orders_upsert_inline_errors, log_sql.ORDERS_UPSERT_INLINE_ERRORS),
    (orders.envelope_none_orders, log_sql.ENVELOPE_NONE_ORDERS),
    (orders.orders_state_as_of, log_sql.ORDERS_STATE_AS_OF),
    (orders.live_orders_by_tier, log_sql.LIVE_ORDERS_BY_TIER),
    (orders.order_details, log_sql.ORDER_DETAILS),
    (topics.customers_debezium_state, log_sql.CUSTOMERS_DEBEZIUM_STATE),
    (topics.decode_key_value, log_sql.DECODE_KEY_VALUE),
    (topics.sensor_csv_append, log_sql.SENSOR_CSV_APPEND),
    (topics.app_log_text, log_sql.APP_LOG_TEXT),
    (topics.source_progress, log_sql.SOURCE_PROGRESS),
    (topics.log_with_metadata, log_sql.LOG_WITH_METADATA),
    (topics.start_at_offsets, log_sql.START_AT_OFFSETS),
    (topics.start_at_timestamp, log_sql.START_AT_TIMESTAMP),
    (topics.decode_error_report, log_sql.DECODE_ERROR_REPORT),
    (topics.conform_nested, log_sql.CONFORM_NESTED),
    (order_changes.changes_between, log_sql.CHANGES_BETWEEN),
    (order_changes.apply_changes, log_sql.APPLY_CHANGES),
    (order_changes.upsert_changes, log_sql.UPSERT_CHANGES),
    (order_changes.orders_daily_change_counts, log_sql.ORDERS_DAILY_CHANGE_COUNTS),
    (order_changes.sink_upsert, log_sql.SINK_UPSERT),
    (order_changes.sink_debezium, log_sql.SINK_DEBEZIUM),
    (order_changes.sink_snapshot_then_changes, log_sql.SINK_SNAPSHOT_THEN_CHANGES),
    (order_changes.sink_partition_by, log_sql.SINK_PARTITION_BY),
    (order_changes.maintain_aggregate, log_sql.MAINTAIN_AGGREGATE),
    (order_changes.maintain_join, log_sql.MAINTAIN_JOIN),
    (order_changes.stored_view_refresh, log_sql.STORED_VIEW_REFRESH),
    (order_changes.sink_cutover, log_sql.SINK_CUTOVER),
    (streams.orders_upsert_stream, log_sql.ORDERS_UPSERT_STREAM),
    (streams.sink_table_upsert, log_sql.SINK_TABLE_UPSERT),
    (streams.sensor_hourly_stats, log_sql.SENSOR_HOURLY_STATS),
    (streams.cdc_stream_replicate, cdc_sql.CDC_STREAM_REPLICATE),
    (cdc.cdc_replicate_accounts, cdc_sql.CDC_REPLICATE_ACCOUNTS),
    (cdc.cdc_replicate_keyless, cdc_sql.CDC_REPLICATE_KEYLESS),
    (cdc.cdc_exclude_columns, cdc_sql.CDC_EXCLUDE_COLUMNS),
    (cdc.cdc_text_columns, cdc_sql.CDC_TEXT_COLUMNS),
    (cdc.cdc_backfill_tables, cdc_sql.CDC_BACKFILL_TABLES),
    (cdc.cdc_route_tables, cdc_sql.CDC_ROUTE_TABLES),
    (cdc.cdc_source_progress, cdc_sql.CDC_SOURCE_PROGRESS),
    (cdc.cdc_feed_outside_list, cdc_sql.CDC_FEED_OUTSIDE_LIST),
    (cdc.cdc_transaction_sizes, cdc_sql.CDC_TRANSACTION_SIZES),
    (cdc.ledger_debezium, cdc_sql.LEDGER_DEBEZIUM),
    (cdc.accounts_change_stream, cdc_sql.ACCOUNTS_CHANGE_STREAM),
    (cdc.account_ledger_balance, cdc_sql.ACCOUNT_LEDGER_BALANCE),
    (cdc.encode_json_messages, cdc_sql.ENCODE_JSON_MESSAGES),
    (cdc.accounts_not_null_violations, cdc_sql.ACCOUNTS_NOT_NULL_VIOLATIONS),
    (cdc.cdc_feed_rejects, cdc_sql.CDC_FEED_REJECTS),
    (cdc.conform_accounts, cdc_sql.CONFORM_ACCOUNTS),
    (cdc.db_snapshot_load, cdc_sql.DB_SNAPSHOT_LOAD),
    (cdc.replica_against_export, cdc_sql.REPLICA_AGAINST_EXPORT),
    (cdc.cdc_publish_daily, cdc_sql.CDC_PUBLISH_DAILY),
    (topics.log_offset_gaps, log_sql.LOG_OFFSET_GAPS),
    (topics.compact_log, log_sql.COMPACT_LOG),
    (orders.orders_quarantine, log_sql.ORDERS_QUARANTINE),
    (topics.sensor_quarantine, log_sql.SENSOR_QUARANTINE),
    (catalog.object_inventory, catalog_sql.OBJECT_INVENTORY),
    (catalog.index_inventory, catalog_sql.INDEX_INVENTORY),
    (catalog.filter_objects, catalog_sql.FILTER_OBJECTS),
    (catalog.upstream_tables, catalog_sql.UPSTREAM_TABLES),
    (catalog.column_dictionary, catalog_sql.COLUMN_DICTIONARY),
    (catalog.index_coverage, catalog_sql.INDEX_COVERAGE),
    (catalog.subsources, catalog_sql.SUBSOURCES),
    (catalog.source_references, catalog_sql.SOURCE_REFERENCES),
    (catalog.default_grants, catalog_sql.DEFAULT_GRANTS),
    (catalog.acl_by_grantee, catalog_sql.ACL_BY_GRANTEE),
    (catalog.grant_drift, catalog_sql.GRANT_DRIFT),
    (catalog.network_policy_rules, catalog_sql.NETWORK_POLICY_RULES),
    (catalog.dependencies, catalog_sql.DEPENDENCIES),
    (catalog.lineage_transitive, catalog_sql.LINEAGE_TRANSITIVE),
    (catalog.drop_impact, catalog_sql.DROP_IMPACT),
    (catalog.objects_per_owner, catalog_sql.OBJECTS_PER_OWNER),
    (catalog.assert_not_null, catalog_sql.ASSERT_NOT_NULL),
    (catalog.keyed_index, catalog_sql.KEYED_INDEX),
    (catalog.sink_key_violations, catalog_sql.SINK_KEY_VIOLATIONS),
]

JSON_COLUMNS = {
    "sink_upsert": ["value"],
    "sink_debezium": ["before", "after"],
    "ledger_debezium": ["before", "after"],
    "network_policy_rules": ["rules"],
    "encode_json_messages": ["value"],
}
ORDERED = {"column_dictionary", "index_coverage"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    name = job.__name__
    assert_same(job(spark, base), base, sql, json_cols=JSON_COLUMNS.get(name, ()), ordered=name in ORDERED)
