"""History, access and supplier jobs against DuckDB statements, Python's csv module and small hand-written rows."""

import csv
import io
import os

import pytest
from tidepool.operators.ordering import running_max
from tidepool.plans import access, catalog, cdc


def test_running_max_crosses_buckets(spark):
    rows = [("a", k, v) for k, v in enumerate([3, None, 1, 5, 2, None, 7, 1])] + [("b", 9, None), ("b", 12, 1)]
    out = running_max(spark.createDataFrame(rows, "k string, at long, v long"), ["k"], ["at"], "v", span=3)
    assert [r.v for r in out.orderBy("k", "at").collect()] == [3, 3, 3, 5, 5, 5, 7, 7, None, 1]


def test_source_tables_are_replicated_together(spark):
    entry = '{"account_id": 1, "amount": "2.50", "memo": "m"}'
    rows = [  # lsn, table, op, before, after
        (1, "ledger_entries", "d", entry, None), (2, "ledger_entries", "c", None, entry), (3, "ledger_entries", "c", None, entry),
        (4, "ledger_entries", "c", None, None), (5, "ledger_entries", "d", entry, None), (2, "ledger_entries", "c", None, entry),
        (6, "accounts", "c", None, '{"id": 7, "salary": "1.50", "email": "a@example.com", "age": 3}'),
        (7, "accounts", "c", None, '{"id": 8, "salary": "2"}'), (8, "accounts", "u", '{"id": 8}', None),
    ]
    feed = spark.createDataFrame([("pg_main", "public", *r) for r in rows], "source_db string, schema_name string, lsn long, table_name string, op string, before string, after string")
    got = {name: [tuple(r) for r in rows.collect()] for name, rows in cdc.replicate_source(feed).items()}
    assert [(*r[:2], str(r[1]), *r[2:])[2:] for r in got["ledger_entry"]] == [("2.50", "m")]  # the first removal found no copy
    assert got["account"] == [(7, None, 3, "1.50", None, None, None)]
    assert got["device"] == got["order_status"] == []


def test_source_replica_matches_single_tables(spark, odd):
    out = cdc.cdc_replicate_source(spark, odd)
    counts = {r.target: r["count"] for r in out.groupBy("target").count().collect()}
    assert counts["ledger_entries"] == cdc.cdc_replicate_keyless(spark, odd).count()
    assert counts["devices"] == cdc.cdc_exclude_columns(spark, odd).count()
