"""Database change feeds: replicate upstream tables from snapshot rows plus changes.

A *feed* frame has ``lsn bigint, tx_id bigint, source_db, schema_name,
table_name, op, before, after, commit_ts``: ``op`` is ``r`` (snapshot read),
``c`` (insert), ``u`` (update) or ``d`` (delete); ``before`` and ``after`` are
JSON images of the row.  ``lsn`` orders changes regardless of file order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.decode import json_variant
from tidepool.operators.changes import DIFF, emit, expand_copies
from tidepool.operators.envelopes import TOMBSTONE, envelope_upsert
from tidepool.operators.ordering import DEFAULT_SPAN


@dataclass(frozen=True)
class Field:
    """One replicated column: output name, JSON field name and Spark type."""

    name: str
    source: str | None = None
    type: str = "string"

    @property
    def path(self) -> str:
        return "$['" + (self.source or self.name).replace("'", "\\'") + "']"


def table_changes(feed: DataFrame, source_db: str | None, schema: str, table: str) -> DataFrame:
    """The changes of one upstream table (the filter reaches the Parquet scan)."""
    cond = (F.col("schema_name") == schema) & (F.col("table_name") == table)
    if source_db is not None:
        cond = cond & (F.col("source_db") == source_db)
    return feed.where(cond)


def image_columns(image: Column, fields: Sequence[Field]) -> list[Column]:
    """Typed columns from a JSON row image; fields that are absent or do not convert are null."""
    v = json_variant(image)
    return [F.try_variant_get(v, f.path, f.type).alias(f.name) for f in fields]


def image_struct(image: Column, fields: Sequence[Field]) -> Column:
    return F.struct(*image_columns(image, fields))


def cdc_replicate(changes: DataFrame, key: Sequence[Field], fields: Sequence[Field], position: str = "lsn") -> DataFrame:
    """Keyed replica: per key (from ``after``, else ``before``) the change with the highest position.

    A delete (``op = 'd'``) removes the key; it is kept as a tombstone while
    reducing, so an older change that arrives later cannot revive the key.
    Redelivered changes are identical rows and do not alter the result.
    One grouped ``max_by`` with partial aggregation.
    """
    state = envelope_upsert(replica_records(changes, key, fields, position), [k.name for k in key], order=["_pos"])
    return state.withColumnRenamed("_pos", f"last_{position}")


def replica_records(changes: DataFrame, key: Sequence[Field], fields: Sequence[Field], position: str = "lsn") -> DataFrame:
    """Each change as a keyed record: key (from ``after``, else ``before``), ``_pos``, tombstone, after fields."""
    key_cols = [
        F.coalesce(
            F.try_variant_get(json_variant("after"), k.path, k.type),
            F.try_variant_get(json_variant("before"), k.path, k.type),
        ).alias(k.name)
        for k in key
    ]
    return changes.select(
        *key_cols,
        F.col(position).alias("_pos"),
        (F.col("op") == "d").alias(TOMBSTONE),
        *image_columns(F.col("after"), fields),
    )


def cdc_replicate_increment(
    state: DataFrame,
    changes: DataFrame,
    key: Sequence[Field],
    fields: Sequence[Field],
    applied: int | None,
    position: str = "lsn",
) -> tuple[DataFrame, int | None]:
    """Bring a stored keyed replica up to date with the changes after position ``applied``.

    ``state`` is a replica as ``cdc_replicate`` writes it (key, fields and
    ``last_<position>``); ``applied`` is the highest position already applied
    (deletes included), stored beside it.  Only changes past ``applied`` are
    read (the filter reaches the scan); stored rows join them as records at
    their own position, so per key the highest position wins and a delete
    removes the key.  Returns the new state and the new applied position.
    """
    names = [k.name for k in key]
    newer = changes if applied is None else changes.where(F.col(position) > F.lit(applied))
    stored = state.select(*names, F.col(f"last_{position}").alias("_pos"), F.lit(False).alias(TOMBSTONE),
                          *[f.name for f in fields])
    merged = envelope_upsert(stored.unionByName(replica_records(newer, key, fields, position)), names, order=["_pos"])
    reached = newer.agg(F.max(position)).first()[0]
    if reached is None or (applied is not None and applied > reached):
        reached = applied
    return merged.withColumnRenamed("_pos", f"last_{position}"), reached


CHANGE_OPS = ("r", "c", "u", "d")


def change_rejects(feed: DataFrame, keys: dict[tuple[str, str, str], Sequence[Field]]) -> DataFrame:
    """Feed rows whose change cannot be applied as sent, with the first failing check.

    Checks, in order: ``unknown_op`` (op not r, c, u or d); ``missing_after``
    (a read, insert or update without an after image); ``missing_before`` (an
    update or delete without its before image); ``bad_after`` / ``bad_before``
    (an image that is not a JSON object); ``missing_key`` (a keyed table,
    listed in ``keys`` by ``(source_db, schema, table)``, whose key is absent
    from both images).  Output: lsn, source_db, schema_name, table_name, op,
    reason; one row per distinct change.  Checks are row-local, so only
    rejected rows reach the de-duplicating shuffle.
    """
    after, before = json_variant("after"), json_variant("before")

    def is_object(text: str) -> Column:
        return F.col(text).rlike(r"^\s*\{") & json_variant(text).isNotNull()

    key_missing = F.lit(False)
    for (db, schema, table), key in keys.items():
        in_table = (F.col("source_db") == db) & (F.col("schema_name") == schema) & (F.col("table_name") == table)
        absent = [F.coalesce(F.try_variant_get(after, k.path, k.type), F.try_variant_get(before, k.path, k.type)).isNull()
                  for k in key]
        any_absent = absent[0]
        for a in absent[1:]:
            any_absent = any_absent | a
        key_missing = F.when(in_table, any_absent).otherwise(key_missing)
    op = F.col("op")
    reason = (
        F.when(op.isNull() | ~op.isin(*CHANGE_OPS), "unknown_op")
        .when(op.isin("r", "c", "u") & F.col("after").isNull(), "missing_after")
        .when(op.isin("u", "d") & F.col("before").isNull(), "missing_before")
        .when(F.col("after").isNotNull() & ~is_object("after"), "bad_after")
        .when(F.col("before").isNotNull() & ~is_object("before"), "bad_before")
        .when(key_missing, "missing_key")
    )
    return (
        feed.select("lsn", "source_db", "schema_name", "table_name", "op", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def signed_rows(changes: DataFrame, fields: Sequence[Field], position: str = "lsn", keep: Sequence[str] = ()) -> DataFrame:
    """Each change as signed whole rows: ``r``/``c`` +after, ``d`` -before, ``u`` -before and +after.

    A change without that image adds or removes nothing.  ``keep`` names change
    columns (such as ``commit_ts``) carried to every row.
    """
    minus = [*image_columns(F.col("before"), fields), F.lit(-1).cast("long").alias(DIFF)]
    plus = [*image_columns(F.col("after"), fields), F.lit(1).cast("long").alias(DIFF)]
    out = emit(changes, [F.col(position).alias("_lsn"), *keep],
               [(F.col("op").isin("d", "u") & F.col("before").isNotNull(), minus), (F.col("op").isin("r", "c", "u") & F.col("after").isNotNull(), plus)])
    return out.select(*[f.name for f in fields], "_lsn", *keep, DIFF)


def keyless_counts(changes: DataFrame, fields: Sequence[Field], position: str = "lsn") -> DataFrame:
    """The distinct rows of a keyless table with the number ``_n`` of copies that remain.

    Changes apply in the order of their positions, and removing a copy that is
    not there does nothing.  So the copies left are the sum of a row's signs,
    less the lowest that the sum ever was below zero.  Signs are summed per row
    and range of positions first, which keeps a frequent row spread over tasks.
    Changes must be distinct by position.
    """
    names = [f.name for f in fields]
    signed = signed_rows(changes, fields, position).withColumn("_range", F.floor(F.col("_lsn") / F.lit(DEFAULT_SPAN)))
    within = Window.partitionBy(*names, "_range").orderBy("_lsn", DIFF).rowsBetween(Window.unboundedPreceding, 0)
    ranges = signed.withColumn("_sum", F.sum(DIFF).over(within)).groupBy(*names, "_range").agg(F.sum(DIFF).alias("_total"), F.min("_sum").alias("_low"))
    earlier = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lows = ranges.withColumn("_low", F.col("_low") + F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    return lows.groupBy(*names).agg((F.sum("_total") - F.least(F.min("_low"), F.lit(0))).alias("_n")).where(F.col("_n") > 0)


def cdc_replicate_keyless(changes: DataFrame, fields: Sequence[Field], position: str = "lsn") -> DataFrame:
    """Keyless replica as a multiset: identical rows repeat as often as they remain (see ``keyless_counts``)."""
    return expand_copies(keyless_counts(changes, fields, position), "_n", spread=True).select(*[f.name for f in fields])


def route_tables(spark: SparkSession, feed: DataFrame, tables: Sequence[tuple] | None = None) -> DataFrame:
    """Tag each change with its target table; changes of unlisted tables are dropped.

    ``tables`` lists ``(schema, table)`` or ``(schema, table, local_name)``;
    the local name defaults to the upstream table name.  The mapping has one
    row per configured table and is broadcast, so changes stay where they are
    read and no task gets all changes of a table.  With
    ``tables=None`` every table of the feed is replicated (all tables), each
    under its upstream table name, with no join at all.
    """
    if tables is None:
        return feed.withColumn("target", F.col("table_name"))
    rows = [(t[0], t[1], t[2] if len(t) > 2 and t[2] else t[1]) for t in tables]
    mapping = spark.createDataFrame(rows, "schema_name string, table_name string, target string")
    return feed.join(F.broadcast(mapping), ["schema_name", "table_name"], "inner")


def write_routed(routed: DataFrame, path: str) -> None:
    """Write each target as its own folder (``path/target=<name>``); ``path`` must not exist yet."""
    routed.write.mode("errorifexists").partitionBy("target").parquet(path)


def apply_table_set(spark: SparkSession, routed_added: DataFrame, tables: Sequence[str], path: str) -> int:
    """Load newly added tables and commit the new table set; return the set's version.

    ``tables`` is the whole new set of target names.  Targets not in the
    previous set are new: their rows (``routed_added``, with a ``target``
    column) are written once under ``path/data/load=<version>``.  The set is
    committed as the next version of ``path/_tables`` with, per target, the
    load that holds it, so tables in both sets keep pointing at their
    existing files and a dropped table simply leaves the set.  Nothing
    already written is replaced or deleted.
    """
    from tidepool.streaming.batches import committed_attempts, write_batch_once

    versions = committed_attempts(spark, f"{path}/_tables")
    version = max(versions) + 1 if versions else 0
    previous = {r["target"]: r["load"] for r in spark.read.parquet(versions[max(versions)]).collect()} if versions else {}
    new = [t for t in tables if t not in previous]
    if new:
        write_routed(routed_added.where(F.col("target").isin(new)), f"{path}/data/load={version}")
    entries = [(t, previous.get(t, version)) for t in tables]
    write_batch_once(spark.createDataFrame(entries, "target string, load bigint"), f"{path}/_tables", version)
    return version


def read_table_set(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every table in the newest committed table set (``target`` plus the table's columns).

    The set has one row per configured table, so it is read on the driver and
    names exactly the folders to scan.
    """
    from tidepool.streaming.batches import committed_attempts

    versions = committed_attempts(spark, f"{path}/_tables")
    if not versions:
        raise FileNotFoundError(f"no committed table set under {path}")
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f"{path}/data/load={r['load']}/target={r['target']}"
               for r in spark.read.parquet(versions[max(versions)]).collect()]
    folders = [f for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f))]
    if not folders:
        raise FileNotFoundError(f"the table set under {path} holds no rows")
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("load")


def difference(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows with no match on the right, duplicates kept; a null never matches."""
    cond = None
    for c in on:
        e = left[c] == right[c]
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti")


def table_list(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """The configured tables, one row each, broadcast to whatever they are joined with."""
    return F.broadcast(spark.createDataFrame([tuple(t[:2]) for t in tables], "schema_name string, table_name string"))


def backfill_plan(spark: SparkSession, old: Sequence[tuple[str, str]], new: Sequence[tuple[str, str]]):
    """The tables to load in full (in ``new`` only) and to retire (in ``old`` only), as two frames."""
    o, n = table_list(spark, old), table_list(spark, new)
    return F.broadcast(difference(n, o, ["schema_name", "table_name"])), F.broadcast(difference(o, n, ["schema_name", "table_name"]))


def feed_progress(feed: DataFrame) -> DataFrame:
    """Per upstream database: the largest position applied, distinct changes, last commit time."""
    return feed.groupBy("source_db").agg(
        F.max("lsn").alias("max_lsn"),
        F.count_distinct("lsn").alias("changes"),
        F.max("commit_ts").alias("last_commit"),
    )


def transaction_sizes(feed: DataFrame) -> DataFrame:
    """Per transaction: distinct changes, distinct tables touched, first and last position, commit time."""
    return feed.groupBy("tx_id").agg(
        F.count_distinct("lsn").alias("changes"),
        F.count_distinct(F.concat_ws(".", "source_db", "schema_name", "table_name")).alias("tables"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max("commit_ts").alias("commit_ts"),
    )


def db_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Load an upstream table over JDBC in ``num_partitions`` parallel range splits.

    The split bounds come from one ``min``/``max`` query run by the database;
    every split is then read by its own task.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
        .options(**props).load().first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None or hi is None:
        return reader.load()
    return (
        reader.option("partitionColumn", split_column).option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1).option("numPartitions", num_partitions).load()
    )
