"""Sinks: turning ``changes`` into published messages and keeping sink tables.

* ``sink_upsert``: per (batch, key) one message, the new value or null for a delete.
* ``sink_debezium``: per (batch, key) one before/after envelope.
* ``sink_snapshot``: the consolidated state as of a batch, then later changes.
* ``key_violations`` / ``assert_unique_key``: a sink key must be unique.
* ``sink_headers``, ``sink_partition_by``: message headers and output partitions.
* ``sink_cutover``: switch a sink to another relation from a batch on.
* ``write_log``: write messages in log shape, to Kafka or to a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.encode import json_of_struct
from tidepool.operators.changes import BATCH, DIFF, consolidate, expand_copies

COMPRESSIONS = ("none", "gzip", "snappy", "lz4", "zstd")


def _has_map(t: T.DataType) -> bool:
    if isinstance(t, T.MapType):
        return True
    if isinstance(t, T.ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, T.StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False


def _group_key(df: DataFrame, k: str) -> Column:
    """A groupable form of a key column: a map by its entries in key order, other nested keys by JSON."""
    t = df.schema[k].dataType
    if isinstance(t, T.MapType) and not _has_map(t.valueType):
        return F.array_sort(F.map_entries(F.col(k)))
    if _has_map(t):
        return F.to_json(F.col(k))
    return F.col(k)


def _key_text(df: DataFrame, k: str) -> Column:
    """Key text after grouping: scalars as text, a map (grouped by sorted entries) or other nested key as JSON."""
    t = df.schema[k].dataType
    if isinstance(t, T.MapType) and not _has_map(t.valueType):
        return F.to_json(F.map_from_entries(F.col(k)))
    if isinstance(t, (T.StructType, T.ArrayType)) and not _has_map(t):
        return F.to_json(F.col(k))
    return F.col(k).cast("string")


def _pick(cond: Column, row: Column, orderable: bool) -> Column:
    """The row of a (batch, key) group meeting ``cond``; deterministic even for map-valued rows."""
    chosen = F.when(cond, row)
    return F.max(chosen) if orderable else F.max_by(chosen, F.when(cond, F.to_json(row)))


def _sides(changes: DataFrame, key: Sequence[str], value: Sequence[str]):
    row = F.struct(*[F.col(c) for c in value])
    orderable = not any(_has_map(changes.schema[c].dataType) for c in value)
    return changes.groupBy(BATCH, *[_group_key(changes, k).alias(k) for k in key]).agg(
        _pick(F.col(DIFF) < 0, row, orderable).alias("_before"),
        _pick(F.col(DIFF) > 0, row, orderable).alias("_after"),
    )


def sink_upsert(changes: DataFrame, key: Sequence[str], value: Sequence[str] | None = None) -> DataFrame:
    """Upsert messages: per (batch, key) the inserted row as JSON, or a null value for a delete.

    ``changes`` must be consolidated per batch (changes that cancel emit
    nothing).  Output: ``_batch``, ``key`` (the key columns as text, joined by
    ``,`` when several), ``value``.
    """
    key = list(key)
    value = list(value or [c for c in changes.columns if c not in (BATCH, DIFF)])
    s = _sides(changes, key, value)
    return s.select(
        F.col(BATCH),
        F.concat_ws(",", *[_key_text(changes, k) for k in key]).alias("key"),
        json_of_struct(F.col("_after")).alias("value"),
    )


def sink_debezium(changes: DataFrame, key: Sequence[str] | None = None, value: Sequence[str] | None = None) -> DataFrame:
    """Before/after envelopes: per (batch, key) the retracted row and the inserted row as JSON.

    Without a key, every unit of change is its own message with a null key:
    a retracted copy carries only ``before``, an inserted copy only
    ``after``.  ``changes`` must be consolidated per batch.  The copies of a
    row changed many times over are built by many tasks (``expand_copies``
    with ``spread``).
    """
    value = list(value or [c for c in changes.columns if c not in (BATCH, DIFF)])
    if not key:
        row = json_of_struct(F.struct(*[F.col(c) for c in value]))
        units = changes.where(F.col(DIFF) != 0).select(
            BATCH, *value, F.abs(DIFF).alias("_units"), (F.col(DIFF) < 0).alias("_retract"))
        copies = expand_copies(units, "_units", spread=True)
        return copies.select(
            F.col(BATCH), F.lit(None).cast("string").alias("key"),
            F.when(F.col("_retract"), row).alias("before"), F.when(~F.col("_retract"), row).alias("after"),
        )
    key = list(key)
    s = _sides(changes, key, value)
    return s.select(
        F.col(BATCH),
        F.concat_ws(",", *[_key_text(changes, k) for k in key]).alias("key"),
        json_of_struct(F.col("_before")).alias("before"),
        json_of_struct(F.col("_after")).alias("after"),
    )


def sink_snapshot(snapshot_state: DataFrame, later_changes: DataFrame, snapshot: bool = True) -> DataFrame:
    """Start a sink with the state as of a point (``_batch`` 0, ``_diff`` +1), then later changes.

    ``later_changes`` are re-labelled batch 1 and consolidated.  With
    ``snapshot=False`` only the later changes are sent.
    """
    cols = snapshot_state.columns
    later = consolidate(later_changes.select(*cols, DIFF)).select(*cols, F.lit(1).cast("long").alias(BATCH), DIFF)
    if not snapshot:
        return later
    first = snapshot_state.select(*cols, F.lit(0).cast("long").alias(BATCH), F.lit(1).cast("long").alias(DIFF))
    return first.unionByName(later)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count (nulls count as values)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


class KeyViolation(ValueError):
    pass


def assert_unique_key(df: DataFrame, key: Sequence[str], enforced: bool = True) -> DataFrame:
    """Fail before publishing when ``key`` is not unique, unless the key is marked not enforced.

    Runs one aggregate job and checks whether any violation exists (a bounded
    ``limit(1)`` probe, not a collection of the rows).
    """
    if enforced and key_violations(df, key).limit(1).count() > 0:
        raise KeyViolation(f"sink key {list(key)} is not unique")
    return df


def sink_headers(df: DataFrame, column: str, alias: str = "headers") -> DataFrame:
    """Turn a map into an array of (key, bytes value), sorted by key; text values as UTF-8, bytes as they are."""
    raw = isinstance(df.schema[column].dataType.valueType, T.BinaryType)
    entries = F.transform(
        F.map_entries(F.col(column)),
        lambda e: F.struct(e["key"].alias("key"), (e["value"] if raw else F.encode(e["value"], "UTF-8")).alias("value")),
    )
    return df.withColumn(alias, F.array_sort(entries))


def sink_partition_by(df: DataFrame, expr: Column | str, partitions: int, alias: str = "partition") -> DataFrame:
    """Output partition = the expression modulo ``partitions``, non-negative; null goes to 0."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    return df.withColumn(alias, F.coalesce(F.pmod(e, F.lit(partitions)), F.lit(0)).cast("int"))


def sink_cutover(old: DataFrame, new: DataFrame, at_batch: int) -> DataFrame:
    """Point a sink at another relation: old changes before ``at_batch``, new changes from it on.

    No snapshot of the new relation is sent; schemas must match.
    """
    return old.where(F.col(BATCH) < at_batch).unionByName(new.where(F.col(BATCH) >= at_batch))


def write_log(
    messages: DataFrame,
    path: str,
    topic: str,
    value: Column | str = "value",
    key: Sequence[str] | None = None,
    compression: str = "zstd",
    fmt: str = "parquet",
    mode: str = "errorifexists",
) -> None:
    """Publish messages in log shape (key, value, topic); with no key columns the key is null.

    ``fmt="kafka"`` writes to a broker (``path`` is the bootstrap servers) with
    ``kafka.compression.type``; otherwise a folder of files is written with the
    same codec where the format supports it: a new folder, or ``mode="append"``
    to add files to an existing one (nothing already there is replaced).
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError("mode must be errorifexists or append")
    if compression not in COMPRESSIONS:
        raise ValueError(f"compression must be one of {COMPRESSIONS}")
    v = F.col(value) if isinstance(value, str) else value
    k = F.concat_ws(",", *[F.col(c).cast("string") for c in key]).cast("binary") if key else F.lit(None).cast("binary")
    out = messages.select(k.alias("key"), v.cast("string").alias("value"), F.lit(topic).alias("topic"))
    if fmt == "kafka":
        (out.selectExpr("key", "CAST(value AS BINARY) AS value", "topic").write.format("kafka")
         .option("kafka.bootstrap.servers", path).option("kafka.compression.type", compression).save())
        return
    codec = {"none": "uncompressed"}.get(compression, compression)
    out.write.mode(mode).option("compression", codec).format(fmt).save(path)
