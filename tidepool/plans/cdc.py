"""Jobs over the change feed of four upstream tables.

``pg_main.public.accounts`` (key ``id``), ``pg_main.public.ledger_entries``
(keyless), ``shop.shop.order_status`` (key ``order_id``) and
``mssql_ops.dbo.devices`` (key ``device_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.times import utc_day
from tidepool.functions.encode import json_object
from tidepool.operators.changes import BATCH, DIFF, consolidate
from tidepool.operators.sinks import sink_debezium
from tidepool.operators.tables import ColumnSpec, conform_json, not_null_violations
from tidepool.operators.views import read_current, store_version
from tidepool.session import scratch_dir, table_path, written_copy
from tidepool.sources import cdc, snapshots, transactions
from tidepool.sources.cdc import Field

ACCOUNT_KEY = [Field("id", type="bigint")]
ACCOUNT_FIELDS = [
    Field("full_name"),
    Field("email"),
    Field("age", type="int"),
    Field("salary", type="decimal(10,2)"),
    Field("is_active", type="boolean"),
    Field("created_at", type="timestamp"),
    Field("updated_at", type="timestamp"),
    Field("display_name", source="display-name"),
]
LEDGER_FIELDS = [Field("account_id", type="bigint"), Field("amount", type="decimal(12,2)"), Field("memo")]
DEVICE_KEY = [Field("device_id", type="bigint")]
DEVICE_FIELDS = [Field("name"), Field("tiny_int", type="smallint"), Field("firmware_built", type="timestamp")]
ORDER_STATUS_KEY = [Field("order_id", type="bigint")]
ORDER_STATUS_FIELDS = [Field("status"), Field("tags")]


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "cdc_feed"))


def accounts_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.table_changes(feed(spark, base_dir), "pg_main", "public", "accounts")


def ledger_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ledger changes (a redelivered change must not add a second copy)."""
    return cdc.table_changes(feed(spark, base_dir), "pg_main", "public", "ledger_entries").dropDuplicates(["lsn"])


def accounts_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = cdc.cdc_replicate(accounts_changes(spark, base_dir), ACCOUNT_KEY, ACCOUNT_FIELDS)
    return rep.select("id", *[f.name for f in ACCOUNT_FIELDS], "last_lsn")


def cdc_replicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accounts table, stored from its snapshot rows and then brought up to date from the changes after them."""
    changes, target = accounts_changes(spark, base_dir), scratch_dir(spark, "accounts")
    snapshot = changes.where("op = 'r'")
    store_version(cdc.cdc_replicate(snapshot, ACCOUNT_KEY, ACCOUNT_FIELDS), target)
    state, _ = cdc.cdc_replicate_increment(read_current(spark, target), changes, ACCOUNT_KEY, ACCOUNT_FIELDS, applied=snapshot.agg(F.max("lsn")).first()[0])
    store_version(state.select("id", *[f.name for f in ACCOUNT_FIELDS], "last_lsn"), target)
    return read_current(spark, target)


def ledger_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.cdc_replicate_keyless(ledger_changes(spark, base_dir), LEDGER_FIELDS)


def cdc_replicate_keyless(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyless ledger table as a multiset, duplicates preserved."""
    return ledger_replica(spark, base_dir)


def cdc_exclude_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The devices table without its long-text ``notes`` column."""
    ch = cdc.table_changes(feed(spark, base_dir), "mssql_ops", "dbo", "devices")
    rep = cdc.cdc_replicate(ch, DEVICE_KEY, DEVICE_FIELDS)
    return rep.select("device_id", "name", "tiny_int", "firmware_built")


def cdc_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order_status table with its set-like ``tags`` column read as plain text."""
    ch = cdc.table_changes(feed(spark, base_dir), "shop", "shop", "order_status")
    return cdc.cdc_replicate(ch, ORDER_STATUS_KEY, ORDER_STATUS_FIELDS).select("order_id", "status", "tags")


ROUTED_TABLES = [("public", "accounts"), ("shop", "order_status"), ("dbo", "devices")]


def cdc_route_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of the listed tables, each written to a folder of its own named after the upstream table."""
    routed = cdc.route_tables(spark, feed(spark, base_dir), ROUTED_TABLES).select("target", "lsn", "op", "after", "before").distinct()
    path = scratch_dir(spark, "routed_tables") + "/targets"
    cdc.write_routed(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def cdc_backfill_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """After changing the table set, the full state of each newly added table (here devices).

    The stored set first holds accounts and order_status, then accounts and
    devices: devices are loaded in full, accounts keep the files that they
    have, and order_status leaves the set.
    """
    old, new = [("public", "accounts"), ("shop", "order_status")], [("public", "accounts"), ("dbo", "devices")]
    changes = snapshots.keyed_changes(feed(spark, base_dir), {table: key[0] for table, key in KEYED_TABLES.items()})
    latest = changes.groupBy("schema_name", "table_name", "row_key").agg(F.max_by(F.struct("row_json"), "lsn")["row_json"].alias("after"))
    path = scratch_dir(spark, "table_set")
    for tables in (old, new):
        rows = cdc.route_tables(spark, latest.where("after IS NOT NULL"), tables).select("target", "row_key", "after")
        cdc.apply_table_set(spark, rows, [table for _, table in tables], path)
    added, _retired = cdc.backfill_plan(spark, old, new)
    held = cdc.read_table_set(spark, path).withColumnRenamed("target", "table_name")
    return held.join(added, "table_name", "left_semi").select("table_name", F.col("row_key").alias("device_id"), "after")


def cdc_source_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each upstream database's feed has been applied."""
    return cdc.feed_progress(feed(spark, base_dir))


def cdc_feed_outside_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows of tables not in the list, duplicates included."""
    listed = cdc.table_list(spark, [("public", "accounts"), ("shop", "order_status")])
    f = feed(spark, base_dir)
    return cdc.difference(f, listed, ["schema_name", "table_name"]).select(
        "lsn", "schema_name", "table_name", "op"
    )


def cdc_transaction_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction: changes, tables touched, first and last position, commit time."""
    return cdc.transaction_sizes(feed(spark, base_dir))


def ledger_debezium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger changes published per UTC commit day as keyless before/after messages.

    The ledger has no key, so each unit of change is its own message: a
    removed copy carries only ``before``, an added copy only ``after``.
    Changes are signed whole rows consolidated per row and day (days since
    1970-01-01 as ``_batch``), so a row added and removed on one day sends
    nothing.  Consolidation is a partially aggregated group-by; the copies of
    a row changed many times over are built by many tasks.
    """
    names = [f.name for f in LEDGER_FIELDS]
    rows = cdc.signed_rows(ledger_changes(spark, base_dir), LEDGER_FIELDS, keep=("commit_ts",))
    daily = rows.select(*names, utc_day("commit_ts").alias(BATCH), DIFF)
    return sink_debezium(consolidate(daily), key=None, value=names)


def accounts_change_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts changes as signed rows (id, email, salary) with their position."""
    ch = accounts_changes(spark, base_dir).dropDuplicates(["lsn"])
    fields = [Field("id", type="bigint"), Field("email"), Field("salary", type="decimal(10,2)")]
    return cdc.signed_rows(ch, fields).select("id", "email", "salary", "_lsn", DIFF)


def account_ledger_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live account's ledger entry count and balance (0 when it has none).

    The ledger is aggregated per account from the counts of its rows before the
    join, so the join moves one row per account.
    """
    per_account = cdc.keyless_counts(ledger_changes(spark, base_dir), LEDGER_FIELDS).groupBy("account_id").agg(
        F.sum("_n").alias("entries"), F.sum(F.col("amount") * F.col("_n")).alias("_balance")
    )
    acc = accounts_replica(spark, base_dir).select("id", "full_name")
    j = acc.join(per_account, acc["id"] == per_account["account_id"], "left")
    return j.select(
        "id", "full_name",
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
        F.coalesce(F.col("_balance"), F.lit(0)).cast("decimal(14,2)").alias("balance"),
    )


ACCOUNT_DECLARED = [
    ColumnSpec("id", "bigint", not_null=True),
    ColumnSpec("full_name", "string", not_null=True),
    ColumnSpec("age", "int"),
    ColumnSpec("salary", "decimal(10,2)"),
    ColumnSpec("is_active", "boolean", default="true"),
    ColumnSpec("updated_at", "timestamp"),
]


def conform_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account after-images fitted to declared types, defaults and not-null rules, rejects marked."""
    ch = accounts_changes(spark, base_dir).where(F.col("after").isNotNull()).select("lsn", "after").distinct()
    out = conform_json(ch, "after", ACCOUNT_DECLARED)
    return out.select("lsn", *[c.name for c in ACCOUNT_DECLARED], "reject_reason")


def accounts_not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica rows that break a declared not-null account column: the gate before publishing the replica.

    One row per (column, id) with the change that produced the row; the
    replica may be published when this is empty.
    """
    declared = [c.name for c in ACCOUNT_DECLARED if c.not_null]
    return not_null_violations(accounts_replica(spark, base_dir), declared, ["id", "last_lsn"])


KEYED_TABLES = {
    ("pg_main", "public", "accounts"): ACCOUNT_KEY,
    ("shop", "shop", "order_status"): ORDER_STATUS_KEY,
    ("mssql_ops", "dbo", "devices"): DEVICE_KEY,
}


def cdc_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes replication cannot apply as sent (unknown op, missing or malformed images, missing key)."""
    return cdc.change_rejects(feed(spark, base_dir), KEYED_TABLES)


def encode_json_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account replica rows as JSON messages keyed by id, nulls written out."""
    rep = accounts_replica(spark, base_dir)
    return rep.select(F.col("id").cast("string").alias("key"), json_object(["id", "full_name", "age"]).alias("value"))


def publish_log_folder(spark: SparkSession, base_dir: str, compression: str = "zstd") -> DataFrame:
    """Publish one message per accounts change (value = after text, no key) to a folder, and read it back."""
    from tidepool.operators.sinks import write_log

    msgs = accounts_changes(spark, base_dir).dropDuplicates(["lsn"]).select(F.col("after").alias("value"))
    path = scratch_dir(spark, "publish_log_folder") + "/accounts.out"
    write_log(msgs, path, "accounts.out", value="value", key=None, compression=compression)
    return spark.read.parquet(path).select("key", "value", "topic")


#: Output column, upstream table, key and fields of each replicated table; excluded columns are not listed, and text columns are strings.
SOURCE_TABLES = [
    ("account", ("pg_main", "public", "accounts"), ACCOUNT_KEY,
     [Field("full_name"), Field("age", type="int"), Field("salary"), Field("is_active", type="boolean"), Field("created_at"), Field("updated_at", type="timestamp")]),
    ("order_status", ("shop", "shop", "order_status"), ORDER_STATUS_KEY, ORDER_STATUS_FIELDS),
    ("device", ("mssql_ops", "dbo", "devices"), DEVICE_KEY, [Field("name"), Field("tiny_int", type="smallint"), Field("firmware_built")]),
    ("ledger_entry", ("pg_main", "public", "ledger_entries"), [], LEDGER_FIELDS),
]


def replicate_source(changes: DataFrame) -> dict[str, DataFrame]:
    """The live rows of every table in ``SOURCE_TABLES``, each as a table of its own; a null after image deletes its key."""
    out = {}
    for column, table, key, fields in SOURCE_TABLES:
        own = cdc.table_changes(changes, *table)
        if key:
            own = own.withColumn("op", F.when(F.col("after").isNull(), "d").otherwise(F.col("op")))
            out[column] = cdc.cdc_replicate(own, key, fields).where(F.col(key[0].name).isNotNull()).select(key[0].name, *[f.name for f in fields])
        else:
            out[column] = cdc.cdc_replicate_keyless(own.dropDuplicates(["lsn"]), fields)
    return out


def cdc_replicate_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replicate all tables of the feed at once, each with its own excluded and text columns.

    Every table is written to a folder of its own; the result lists all their
    rows, with the upstream table's name and its columns as one struct.
    """
    tables = {name: written_copy(rows, f"replica_{name}") for name, rows in replicate_source(feed(spark, base_dir)).items()}
    rows = [tables[name].select(F.lit(table[2]).alias("target"), F.struct("*").alias(name)) for name, table, *_ in SOURCE_TABLES]
    union = rows[0]
    for other in rows[1:]:
        union = union.unionByName(other, allowMissingColumns=True)
    return union


def exported(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The exported splits, their rows, and the keyed changes of the feed."""
    splits, rows = (spark.read.parquet(table_path(base_dir, name)) for name in ("db_snapshot_splits", "db_snapshot_rows"))
    return splits, rows, snapshots.keyed_changes(feed(spark, base_dir), {table: key[0] for table, key in KEYED_TABLES.items()})


def db_snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upstream tables loaded from their exported splits, and brought up to date from each split's own position."""
    return snapshots.load_and_follow(*exported(spark, base_dir)).select("table_name", "row_key", "row_json", "last_lsn")


def replica_against_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the exported rows and what the feed gives for the same keys at the same position."""
    return snapshots.compare_with_export(*exported(spark, base_dir))


def cdc_publish_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tables' changes in daily releases, a folder each, none of which holds half a transaction."""
    changes = snapshots.keyed_changes(feed(spark, base_dir), {table: key[0] for table, key in KEYED_TABLES.items()})
    releases = transactions.publish_by_day(changes, transactions.daily_cuts(feed(spark, base_dir)))
    path = scratch_dir(spark, "daily_releases") + "/releases"
    releases.write.partitionBy("publish_date").parquet(path)
    return spark.read.schema(releases.schema).parquet(path).select(*releases.columns)
