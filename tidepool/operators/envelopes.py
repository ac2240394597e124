"""Envelopes: how decoded records become inserts, updates and deletes of a state.

* ``envelope_none``: every record is appended; nothing is updated or deleted.
* ``envelope_upsert``: the latest record per key wins; a tombstone deletes the key.
* ``envelope_debezium``: like upsert, on the ``after`` image of a before/after envelope.
* ``upsert_inline_errors``: like upsert, but a latest record that failed to decode
  yields a row with an error column instead of being skipped.

All of them are one grouped aggregate (``max_by`` over the ordering), which
Spark runs with partial aggregation on the map side, and which Structured
Streaming runs unchanged in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import latest_per_key

TOMBSTONE = "_tombstone"


def envelope_none(decoded: DataFrame, tombstone: str = TOMBSTONE) -> DataFrame:
    """Append-only: keep every decoded record that is not a tombstone."""
    if tombstone in decoded.columns:
        return decoded.where(~F.col(tombstone)).drop(tombstone)
    return decoded


def upsert_latest(
    decoded: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("offset", "partition"),
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """The latest record per key, tombstones included (so a replay cannot revive a key)."""
    key = list(key)
    payload = [c for c in (payload or decoded.columns) if c not in key]
    return latest_per_key(decoded, key, list(order), payload)


def envelope_upsert(
    decoded: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("offset", "partition"),
    tombstone: str = TOMBSTONE,
) -> DataFrame:
    """Current state: per key the record with the greatest ``order``; a tombstone deletes.

    ``decoded`` holds the key columns, the ordering columns, the payload and a
    boolean ``tombstone`` column.  Records whose value failed to decode must be
    removed beforehand (see ``upsert_inline_errors`` to keep them).
    Null keys are rejected: they are dropped here and belong in quarantine.
    """
    key = list(key)
    keyed = decoded
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    latest = upsert_latest(keyed, key, order)
    return latest.where(~F.col(tombstone)).drop(tombstone)


def envelope_debezium(
    decoded: DataFrame,
    key: Sequence[str],
    after_fields: Sequence[str],
    order: Sequence[str] = ("offset", "partition"),
    after: str = "_after",
    tombstone: str = TOMBSTONE,
) -> DataFrame:
    """Apply before/after envelopes: the latest record's ``after`` image per key.

    ``after`` is a struct column holding the decoded after-image; a null
    ``after`` or a tombstone deletes the key.
    """
    flagged = decoded.withColumn(tombstone, F.col(tombstone) | F.col(after).isNull())
    state = envelope_upsert(flagged, key, order, tombstone)
    rest = [c for c in state.columns if c != after]
    return state.select(*rest, *[F.col(after)[f].alias(f) for f in after_fields])


def upsert_inline_errors(
    decoded: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ("offset", "partition"),
    error: str = "error",
    tombstone: str = TOMBSTONE,
) -> DataFrame:
    """Upsert where the winning record may be a decoding failure.

    ``decoded`` carries an ``error`` text column (null when the value decoded);
    its payload columns are null on error rows.  A later good record replaces
    an error row and a later bad record replaces a good row.
    """
    return envelope_upsert(decoded, key, order, tombstone)
