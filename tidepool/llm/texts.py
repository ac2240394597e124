"""Shared pieces of the text operators: per-document scans in Arrow batches and whole-row filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}
SLICE = 512  # documents turned into Python objects at a time


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def record_batch(columns: dict[str, str], values: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, ARROW[k]) for v, k in zip(values, columns.values(), strict=True)], names=list(columns))


def scan_texts(docs: DataFrame, columns: dict[str, str], start: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """One row per document: ``doc_id`` and the ``columns`` that the scanner returns for its text.

    ``start`` runs once per task and returns the scanner, so that a task
    prepares its tables once.  Only ``doc_id`` and ``text`` are read, whatever
    other columns ``docs`` has; rows with a null id keep it.
    """
    out = {"doc_id": "long", **columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = [scan(text) for text in part.column(1).to_pylist()]
                yield record_batch(out, [part.column(0), *zip(*rows, strict=True)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ddl(out))


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text the judge accepts."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                yield part.filter(pa.array([accept(text) for text in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def change_texts(docs: DataFrame, start: Callable[[], Callable[[str | None], str | None]]) -> DataFrame:
    """``docs`` with every text replaced by what the editor returns for it; ``n_chars``, where there is one, follows."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edit = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                texts = pa.array([edit(text) for text in part.column(at).to_pylist()], part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays([texts if k == at else c for k, c in enumerate(part.columns)], schema=part.schema)

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def text_digest(text: str) -> Column:
    """SHA-256 of a text column's UTF-8 bytes, as binary; null for null."""
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per key and its number of ``rows``.

    Groups with more than a thousandth of all rows, of which there are fewer than
    a thousand, are broadcast.  The rows of all others are shuffled by key, where
    none of them can fill a task.  Both frames are read twice, so they should be
    written tables.  Rows whose key has no group are left out.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * 1000 > total
    large = F.broadcast(groups.where(is_large))
    rest = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(groups.where(~is_large), key))
