"""Continuous jobs: keyed upserts, verified webhook ingestion, windowed sensor statistics
and a keyed sink table, all restartable from their checkpoints.

Each job is a Structured Streaming query whose output goes through
``foreachBatch`` to a repeat-safe batch folder (see ``batches``).  Keyed
state lives in the streaming state store: per key only the winning record
(tombstones included, so an older record arriving later cannot revive a
deleted key).  For large key counts configure the RocksDB state store
provider on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.changes import BATCH, DIFF, emit
from tidepool.operators.envelopes import TOMBSTONE
from tidepool.streaming.batches import committed_attempts, latest_snapshot, read_batches, write_batch_once, write_snapshot_once


def _start(df: DataFrame, mode: str, checkpoint: str, handler: Callable, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(**trigger) if trigger else w.trigger(availableNow=True)
    return w.start()


def keyed_upsert_stream(
    decoded: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    tombstone: str = TOMBSTONE,
) -> StreamingQuery:
    """Maintain the latest record per key from a stream, writing each batch's updated keys.

    ``decoded`` is a streaming frame with key, order, tombstone and payload
    columns.  A streaming ``max_by`` aggregate in update mode emits, per
    micro-batch, the current winner of every key the batch touched.
    """
    row = F.struct(F.col(tombstone), *[F.col(c) for c in payload], *[F.col(c).alias(f"_o_{c}") for c in order])
    latest = decoded.groupBy(*key).agg(F.max_by(row, F.struct(*order)).alias("_w")).select(*key, "_w.*")
    return _start(latest, "update", checkpoint, lambda df, bid: write_batch_once(df, target, bid), trigger)


def upsert_changes_stream(
    decoded: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    tombstone: str = TOMBSTONE,
) -> StreamingQuery:
    """Changes of a keyed upsert state, per micro-batch: old row retracted, new row inserted.

    Each batch is reduced to its latest record per key (a grouped ``max_by``,
    so a hot key costs one row), then joined on the key with the stored state
    as of the previous batch (``target/state``, keyed batch folders).  A key
    whose batch record is newer than its stored one gets a state row, and,
    when its visible row changes, a ``-1`` row for the old value and a ``+1``
    row for the new one in ``target/changes`` (with ``_batch``).  An older
    record arriving late changes nothing; a tombstone retracts the old row.
    A replayed batch reads the same prior state and writes nothing twice.

    Each batch reads the stored state (newest snapshot plus later batches), so
    run ``compact(spark, target + "/state", key)`` regularly to keep that read
    to one snapshot and a few batch folders.  The state calls its tombstones
    ``_deleted``, which compaction keeps: an older record may still arrive.
    """
    key, order, payload = list(key), list(order), list(payload)
    order_fields = [f"_o_{c}" for c in order]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        row = F.struct(F.col(tombstone), *[F.col(c) for c in payload], *[F.col(c).alias(f"_o_{c}") for c in order])
        winners = batch.groupBy(*key).agg(F.max_by(row, F.struct(*order)).alias("_w")).select(*key, "_w.*")
        prior = latest_rows(spark, f"{target}/state", key, upto=batch_id - 1) if batch_id > 0 else None
        prior = spark.createDataFrame([], winners.schema) if prior is None else prior.withColumnRenamed("_deleted", tombstone)
        p = prior.select(*key, F.struct(*[F.col(c) for c in [tombstone, *payload, *order_fields]]).alias("_p"))
        j = winners.join(p, key, "left")
        newer = F.col("_p").isNull() | (F.struct(*[F.col(c) for c in order_fields])
                                        > F.struct(*[F.col(f"_p.{c}") for c in order_fields]))
        j = j.where(newer).persist()
        write_batch_once(j.drop("_p").withColumnRenamed(tombstone, "_deleted"), f"{target}/state", batch_id)
        old_live = F.col("_p").isNotNull() & ~F.col(f"_p.{tombstone}")
        new_live = ~F.col(tombstone)
        same = old_live & new_live & F.struct(*[F.col(f"_p.{c}") for c in payload]).eqNullSafe(
            F.struct(*[F.col(c) for c in payload]))
        old_side = [*[F.col(f"_p.{c}").alias(c) for c in payload], F.lit(-1).cast("long").alias(DIFF)]
        new_side = [*[F.col(c) for c in payload], F.lit(1).cast("long").alias(DIFF)]
        changes = emit(j, [*key, F.lit(batch_id).cast("long").alias(BATCH)],
                       [(old_live & ~same, old_side), (new_live & ~same, new_side)])
        write_batch_once(changes, f"{target}/changes", batch_id)
        j.unpersist()

    return _start(decoded, "append", checkpoint, handle, trigger)


def latest_rows(spark: SparkSession, target: str, key: Sequence[str], upto: int | None = None,
                version: str | None = None) -> DataFrame | None:
    """Latest written row per key: the newest snapshot plus the committed batches after it.

    Rows are kept as written (tombstone rows included); ``upto`` stops at a
    batch id.  Where the rows carry a ``version`` (``_batch`` if there is such a
    column), the highest one of a key wins, in whatever order the batches came.  One scan of the snapshot and the
    later batches, one grouped ``max_by``.
    """
    snap = latest_snapshot(spark, target)
    if snap is not None and upto is not None and snap[0] > upto:
        snap = None
    after = snap[0] if snap else None
    later = read_batches(spark, target, after=after, upto=upto)
    if snap is None and later is None:
        return None
    rows = spark.read.parquet(snap[1]).withColumn("batch_id", F.lit(snap[0]).cast("long")) if snap else None
    if later is not None:
        rows = later if rows is None else rows.unionByName(later)
    version = version or (BATCH if BATCH in rows.columns else None)
    cols = [c for c in rows.columns if c not in (*key, "batch_id")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*([version] if version else []), "batch_id")).alias("_w")).select(*key, "_w.*")


def compact(spark: SparkSession, target: str, key: Sequence[str], tombstone: str | None = TOMBSTONE) -> int | None:
    """Write a snapshot of the latest row per key up to the newest committed batch; return that batch id.

    Deleted keys (``tombstone`` true) are left out of the snapshot where every
    later batch row is a key's current winner, so that no older record can come
    back.  Rows with a version of their own (``_batch``) may arrive in any order,
    so their deleted keys stay, as do those of rows without that column.  Earlier batches stay where they are; readers skip them.  Running
    it again before new batches commit writes nothing.
    """
    batches = committed_attempts(spark, target)
    if not batches:
        return None
    upto = max(batches)
    snap = latest_snapshot(spark, target)
    if snap is not None and snap[0] >= upto:
        return snap[0]
    rows = latest_rows(spark, target, key, upto=upto)
    if tombstone in rows.columns and BATCH not in rows.columns:
        rows = rows.where(~F.col(tombstone))
    write_snapshot_once(rows, target, upto)
    return upto


def read_keyed_upsert(spark: SparkSession, target: str, key: Sequence[str], tombstone: str = TOMBSTONE,
                      version: str | None = None) -> DataFrame:
    """The current state written by ``keyed_upsert_stream``: latest row per key, tombstones removed."""
    latest = latest_rows(spark, target, key, version=version)
    if latest is None:
        raise FileNotFoundError(f"no committed batches under {target}")
    return latest.where(~F.col(tombstone)).drop(tombstone)


def dedup_verify_stream(
    requests: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Verified ingestion: each request id once (streaming deduplication), accepted rows and
    rejects written per batch to ``target/accepted`` and ``target/rejects``.

    Every request id seen stays in the state store, so a retry is dropped
    however late it comes.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        v = verify(df).persist()
        write_batch_once(v.where(F.col("reason").isNull()).drop("reason"), f"{target}/accepted", batch_id)
        write_batch_once(v.where(F.col("reason").isNotNull()), f"{target}/rejects", batch_id)
        v.unpersist()

    return _start(requests.dropDuplicates(["request_id"]), "append", checkpoint, handle, trigger)


def windowed_stats_stream(
    readings: DataFrame,
    identity: Sequence[str],
    group: Sequence[str],
    time_col: str,
    value: str,
    target: str,
    checkpoint: str,
    window: str = "hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count, average, minimum and maximum of ``value`` per group and event-time window.

    Records are deduplicated on ``identity`` first; each batch writes the new
    values of the groups it changed.  No record is dropped as late; every
    window and identity stays in state.
    """
    agg = readings.dropDuplicates(list(identity)).groupBy(*group, F.date_trunc(window, time_col).alias(window)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(value).alias(f"avg_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    )
    return _start(agg, "update", checkpoint, lambda df, bid: write_batch_once(df, target, bid), trigger)


def read_latest_groups(spark: SparkSession, target: str, group: Sequence[str]) -> DataFrame:
    """Latest written values per group from an update-mode aggregate's snapshot and batch folders."""
    latest = latest_rows(spark, target, group)
    if latest is None:
        raise FileNotFoundError(f"no committed batches under {target}")
    return latest


def upserts_from_changes(changes: DataFrame, key: Sequence[str], value: Sequence[str]) -> DataFrame:
    """Per key, its row after the last batch of ``changes`` in this frame (null row when deleted), and that batch."""
    row = F.struct(*[F.col(c) for c in value])
    per_batch = changes.groupBy(*key, BATCH).agg(F.max(F.when(F.col(DIFF) > 0, row)).alias("_after"))
    latest = per_batch.groupBy(*key).agg(F.max_by(F.struct("_after"), BATCH)["_after"].alias("_after"), F.max(BATCH).alias(BATCH))
    return latest.select(*key, BATCH, *[F.col("_after")[c].alias(c) for c in value], F.col("_after").isNull().alias(TOMBSTONE))


def sink_table_stream(
    changes: DataFrame,
    key: Sequence[str],
    value: Sequence[str],
    target: str,
    checkpoint: str,
    commit_interval: str = "10 seconds",
    once: bool = False,
) -> StreamingQuery:
    """Upsert a stream of keyed changes into a table, committing on an interval.

    The table is created on the first commit.  Each commit holds the upserted
    rows of the keys it touched (deletes as tombstones); readers take the
    row of the highest ``_batch`` per key (``read_keyed_upsert`` with that
    version), so change batches may arrive in any order.  Replaying a committed batch
    writes nothing.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch_once(upserts_from_changes(df, key, value), target, batch_id)

    trigger = {"availableNow": True} if once else {"processingTime": commit_interval}
    return _start(changes, "append", checkpoint, handle, trigger)
