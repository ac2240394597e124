"""Short codes for vectors: product quantisation with ball k-means.

Vectors are cut into equal parts, and every part is replaced by the number of
its nearest entry in that position's codebook.  Entries and the parts assigned
to them are balls.  A part at distance d from its entry can only be nearer to
entries within 2 d of that entry, so

* entries farther away than twice the ball's radius are no neighbours of it,
* parts within half the distance to the nearest neighbour, the stable core, keep
  their entry without a comparison, and so do balls that did not move among
  neighbours that did not move,
* the others lie in rings, from the inside out, and each ring is compared with
  the neighbours within its own reach only.

All numbers are whole and all distances squared, so the results are those of
comparing every part with every entry, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import ddl
from tidepool.session import written_copy

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
RING = 32  # parts of a ball that are compared at once, sorted by distance
LARGEST = 1 << 27  # squared distances of larger components do not fit in 64 bits
EXACT = 1 << 22  # up to here, products and sums of doubles are exact, which multiply faster


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and the rows of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class Balls:
    """The codebook of one position, and its predecessor, from which the parts' present entries come."""

    def __init__(self, entries: np.ndarray, before: np.ndarray | None):
        self.entries, self.moved = entries, None if before is None else (entries != before).any(1)
        self.gaps = squared(entries, entries)
        self.order = np.argsort(self.gaps, axis=1, kind="stable")

    def assign(self, parts: np.ndarray, present: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part, the lower number on ties, and its squared distance."""
        if present is None:
            present = squared(parts, self.entries).argmin(1)
            return present, ((parts - self.entries[present]) ** 2).sum(1)
        nearest, distance = present.copy(), ((parts - self.entries[present]) ** 2).sum(1)
        by_ball = np.lexsort((distance, present))
        balls, starts = np.unique(present[by_ball], return_index=True)
        for ball, members in zip(balls.tolist(), np.split(by_ball, starts[1:]), strict=True):
            near = self.order[ball]
            reach = self.gaps[ball, near]
            neighbours = near[: np.searchsorted(reach, 4 * distance[members[-1]], "right")]
            if not self.moved[ball] and not self.moved[neighbours].any():
                continue
            others = reach[near != ball]
            core = np.searchsorted(4 * distance[members], others[0], "left") if len(others) else len(members)
            outside = members[core:]
            for ring in (outside[k : k + RING] for k in range(0, len(outside), RING)):
                rivals = np.sort(near[: np.searchsorted(reach, 4 * distance[ring[-1]], "right")])
                to_rivals = squared(parts[ring], self.entries[rivals])
                best = to_rivals.argmin(1)
                nearest[ring], distance[ring] = rivals[best], to_rivals[np.arange(len(ring)), best]
        return nearest, distance


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of lists of equal length as rows of numbers."""
    column = batch.column(batch.schema.get_field_index(name))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def assign_batches(batches: Iterator[pa.RecordBatch], books: np.ndarray, before: np.ndarray | None, kind: type) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with its rows' entries, one column per position, and their squared distances."""
    balls = [Balls(book.astype(kind), None if before is None else before[k].astype(kind)) for k, book in enumerate(books)]
    for batch in batches:
        if batch.num_rows:
            parts = np.split(numbers(batch, "components").astype(kind), len(books), axis=1)
            present = [None] * len(books) if before is None else numbers(batch, "codes").T
            found = [ball.assign(part, now) for ball, part, now in zip(balls, parts, present, strict=True)]
            yield batch, *(np.stack(x, axis=1).astype(np.int64) for x in zip(*found, strict=True))


def list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), pa.array(rows.ravel()))


def whole_vectors(vectors: DataFrame, column: str, parts: int) -> tuple[DataFrame, int]:
    """``vectors`` with ``components``, each vector's numbers times 1024, rounded down; and the size of the largest.

    Left out are vectors that are null or empty, hold nulls or numbers that are
    not finite, or have another length than most.
    """
    fits = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(fits & (F.size(column) > 0)).withColumn("components", F.transform(column, lambda x: F.floor(x.cast("double") * SCALE)))
    reach = F.max(F.greatest(F.array_max("components"), -F.array_min("components")))
    lengths = whole.groupBy(F.size("components").alias("length")).agg(F.count("*").alias("n"), reach.alias("reach"))
    length, _, largest = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0, 0)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if largest > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} have no exact squared distance")
    return whole.where(F.size("components") == length), largest


def next_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts, rounded down; entries without parts stay.

    Tasks add up their own parts first; what reaches the driver has the size of the codebooks.
    """
    n_parts, n_entries, width = books.shape
    names = ["count", *(f"sum{k}" for k in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, 1 + width), np.int64)
        for batch in batches:
            if batch.num_rows:
                codes = numbers(batch, "codes") + np.arange(n_parts) * n_entries
                parts = numbers(batch, "components").reshape(-1, width)
                order = np.argsort(codes, axis=None, kind="stable")
                used, starts = np.unique(codes.ravel()[order], return_index=True)
                sums[used, 0] += np.diff([*starts, codes.size])
                sums[used, 1:] += np.add.reduceat(parts[order], starts, axis=0)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T)], names=["entry", *names])

    parts = rows.select("components", "codes").mapInArrow(run, ddl(dict.fromkeys(["entry", *names], "long")))
    totals = parts.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    new = books.reshape(-1, width).copy()
    counts, *sums = (totals[n].to_numpy() for n in names)
    new[totals["entry"].to_numpy()] = np.stack(sums, axis=1) // counts[:, None]
    return new.reshape(books.shape)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The code of every vector, how far its entries are from it, that error summed over equal labels, and the codebooks' digest.

    Codebooks start as the parts of the ``entries`` smallest ids (at most 256;
    fewer vectors make fewer entries) and are improved in so many ``rounds`` over
    all vectors.  ``code`` has two hex digits per part.  Rows that
    ``whole_vectors`` leaves out have no code; repeated rows each have one, and
    null labels count as one label.
    """
    rows, largest = whole_vectors(vectors, vector_column, parts)
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"), "components")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).collect()
    if not first:
        zero = F.lit(0).cast("long")
        return rows.select("vec_id", F.lit("").alias("code"), zero.alias("error"), zero.alias("label_error"), F.lit("").alias("codebooks_sha256"))
    kind = np.float64 if largest <= EXACT else np.int64
    books, before = np.stack(np.split(np.array([r.components for r in first], np.int64), parts, axis=1)), None
    label = rows.schema["label"].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for batch, codes, _ in assign_batches(batches, books, before, kind):
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], list_array(codes)], names=["vec_id", "label", "components", "codes"])

    def measured(batches: Iterator[pa.RecordBatch], books: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for batch, codes, distances in assign_batches(batches, books, before, kind):
            names = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(names), pa.array(distances.sum(1))], names=["vec_id", "label", "code", "error"])

    for _ in range(rounds):
        rows = written_copy(rows.mapInArrow(partial(coded, books=books, before=before), f"vec_id long, label {label}, components array<long>, codes array<long>"), "vector_codes")
        books, before = next_books(rows, books), books
    final = written_copy(rows.mapInArrow(partial(measured, books=books, before=before), f"vec_id long, label {label}, code string, error long"), "vector_errors")
    by_label = written_copy(final.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors").withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return final.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
