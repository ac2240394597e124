"""Exported snapshots with the changes after them, and daily releases of whole transactions, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.plans import cdc
from tidepool.sources import log, transactions

TABLE = ("db", "public", "t")
SPLITS = "split_id long, source_db string, schema_name string, table_name string, key_from long, key_to long, snapshot_lsn long"
FEED = "lsn long, tx_id long, source_db string, schema_name string, table_name string, op string, before string, after string, commit_ts timestamp"


def image(k, v):
    return None if v is None else f'{{"id": {k}, "v": "{v}"}}'


def changes(spark, *rows):
    """Rows of (lsn, transaction, op, key, old value, new value, day)."""
    start = dt.datetime(2026, 1, 1, 12)
    return spark.createDataFrame([(lsn, tx, *TABLE, op, image(k, a), image(k, b), start + dt.timedelta(days=day)) for lsn, tx, op, k, a, b, day in rows], FEED)


def test_loaded_tables_equal_the_replica_of_the_feed(spark, sf001):
    loaded = cdc.db_snapshot_load(spark, sf001).where("table_name = 'accounts'")
    ids = cdc.exported(spark, sf001)[2].where("table_name = 'accounts'").select("row_key").distinct()
    got = {r.row_key for r in loaded.join(ids, "row_key").collect()}
    assert got == {r.id for r in cdc.accounts_replica(spark, sf001).select("id").collect()} and loaded.count() > len(got)


def test_offset_ranges_join_across_blocks_of_offsets(spark):
    landed = [*range(0, 10), *range(65_530, 200_000), 300_000]
    rows = spark.createDataFrame([(o,) for o in landed], "offset long").select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset")
    got = sorted(tuple(r)[2:] for r in log.offset_ranges(rows.union(rows.limit(20))).collect())
    assert got == [(0, 9, None), (65_530, 199_999, 65_520), (300_000, 300_000, 100_000)]
    assert log.offset_ranges(rows.limit(0)).count() == 0


def test_compacting_twice_changes_nothing(spark, sf001):
    from tidepool.plans import topics

    once = topics.compact_log(spark, sf001)
    assert sorted(map(repr, log.compact_keyed(once).collect())) == sorted(map(repr, once.collect()))
