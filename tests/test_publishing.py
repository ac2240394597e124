"""What the jobs store and refuse to store, on small rows made up for the tests."""

import datetime as dt

import pytest

from tidepool.operators.sinks import KeyViolation
from tidepool.operators.tables import NotNullViolation
from tidepool.operators.views import read_current
from tidepool.plans import cdc


def test_removing_an_absent_ledger_copy_does_not_cancel_a_later_one(spark, tmp_path):
    table, when = ("pg_main", "public"), dt.datetime(2026, 1, 1)
    entry, account = '{"account_id": 1, "amount": "2.50", "memo": "x"}', '{"id": 1, "full_name": "made up"}'
    rows = [
        (1, 1, *table, "accounts", "r", None, account, when), (2, 1, *table, "ledger_entries", "d", entry, None, when),
        (3, 1, *table, "ledger_entries", "c", None, entry, when),
    ]
    spark.createDataFrame(rows, "lsn long, tx_id long, source_db string, schema_name string, table_name string, op string, before string, after string, commit_ts timestamp").write.parquet(f"{tmp_path}/cdc_feed.parquet")
    balance = cdc.account_ledger_balance(spark, str(tmp_path)).first()
    assert (balance.entries, str(balance.balance)) == (1, "2.50")
