"""Pack documents into fixed-length training sequences with as few sequences as possible.

The plan is made on the histogram of lengths, which has at most ``capacity``
entries however many documents there are, by linear grouping:

1. Long pieces, ordered by length, fall into groups of equal cardinality, and
   every length is rounded up to its group's largest.
2. With these few sizes, fill sequences by configurations: the largest size
   left and the multiset of others that leaves the least room, found by a
   subset-sum over bit sets and repeated as often as the counts allow.
3. Actual pieces take the places of the rounded sizes.
4. Short pieces go, longest first, where they leave the least room.

Pieces of one length are interchangeable, so the plan speaks of ranks among
the pieces of a length, and Spark gives every piece its rank and place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import SLICE, ddl, record_batch
from tidepool.llm.tokens import encoder
from tidepool.session import written_copy

GROUPS = 4096
PIECE = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the end id, cut where longer than ``capacity``: full pieces, with the rest in front.

    Null and empty texts give one piece with the end id alone.  ``with_ids``
    adds the ids of each piece as little-endian unsigned 32-bit bytes.
    """
    end = end_id.to_bytes(4, "little")
    columns = PIECE | ({"ids": "binary"} if with_ids else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part, rows = batch.slice(at, SLICE), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(text) + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        own = ids[4 * a : 4 * b]
                        rows.append((doc_id, k, a, b - a, zlib.crc32(own), *([own] if with_ids else [])))
                yield record_batch(columns, list(zip(*rows, strict=True)))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ddl(columns))


def fullest(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """Size index to copies: the multiset within ``counts`` whose sum comes closest to ``room`` from below."""
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for k, size in enumerate(sizes):
        if counts[k] and size <= room:
            steps.append((k, sums))
            for _ in range(min(counts[k], room // size)):
                sums |= sums << size & mask
            if sums >> room:
                break
    left, chosen = sums.bit_length() - 1, {}
    for k, before in reversed(steps):
        while not before >> left & 1:
            chosen[k] = chosen.get(k, 0) + 1
            left -= sizes[k]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, n, first sequence, offset): the n pieces of that length from that rank on go, one each, to consecutive sequences."""
    small = capacity // 16
    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > small]
    quota = max(1, -(-sum(n for _, n in large) // groups))
    grouped: list[deque] = []
    room = 0
    for length, n in large:
        rank = 0
        while n:
            if not room:
                grouped.append(deque())
                room = quota
            take = min(n, room)
            grouped[-1].append((length, rank, take))
            rank, n, room = rank + take, n - take, room - take
    sizes, left = [g[0][0] for g in grouped], [sum(n for _, _, n in g) for g in grouped]

    runs: list[tuple[int, int, int, int, int]] = []
    open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, n)
    rooms: list[int] = []
    used = 0

    def leave(room: int, first: int, n: int) -> None:
        if room:
            if not open_by_room[room]:
                insort(rooms, room)
            open_by_room[room].append((first, n))

    for g, size in enumerate(sizes):
        while left[g]:
            left[g] -= 1
            slots = fullest(sizes[g:], left[g:], capacity - size)
            left[g] += 1
            config = {g + k: n for k, n in slots.items()}
            config[g] = config.get(g, 0) + 1
            times = min(left[k] // n for k, n in config.items())
            taken = [_take(grouped[k], times) for k, n in config.items() for _ in range(n)]
            for k, n in config.items():
                left[k] -= n * times
            done = 0
            while done < times:  # as far as every place has pieces of one length
                n, offset = min(run[0][2] for run in taken), 0
                for run in taken:
                    length, rank, count = run[0]
                    runs.append((length, rank, n, used, offset))
                    offset += length
                    if count == n:
                        run.popleft()
                    else:
                        run[0] = (length, rank + n, count - n)
                leave(capacity - offset, used, n)
                used, done = used + n, done + n

    for length in sorted((x for x in counts if x <= small), reverse=True):
        rank, n = 0, counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-n // (capacity // length))
                leave(capacity, used, new)
                used += new
                continue
            room = rooms[at]
            first, held = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            take = min(n, held)
            if held > take:
                leave(room, first + take, held - take)
            runs.append((length, rank, take, first, capacity - room))
            leave(room - length, first, take)
            rank, n = rank + take, n - take
    return runs


def _take(group: deque, n: int) -> deque:
    """The group's next ``n`` pieces as runs of one length."""
    out = deque()
    while n:
        length, rank, count = group.popleft()
        take = min(n, count)
        out.append((length, rank, take))
        if count > take:
            group.appendleft((length, rank + take, count - take))
        n -= take
    return out


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; rows need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    The pieces are written once, so that every later step, also after a lost
    executor, sees the same rows.  Ranks among equal lengths are counted in
    salted parts: a length that a third of all pieces share is no single
    task's work.  Repeated rows are packed as often as they occur.
    """
    stored = written_copy(pieces.drop("sequence_id", "offset"), "pieces")
    salts = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = stored.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    parts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    counts = {length: n for length, n in parts.groupBy("length").agg(F.sum("_n")).collect()}
    if bad := [x for x in counts if x is None or not 0 < x <= capacity]:
        raise ValueError(f"lengths must lie between 1 and {capacity}: {bad[:5]}")
    plan = sorted(plan_sequences(counts, capacity))
    lengths, ranks, _, firsts, offsets = np.array(plan, np.int64).reshape(-1, 5).T
    keys = lengths << 46 | ranks

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    own = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", *[c for c in ("start", "ids_crc32") if c in stored.columns])) - 1
    ranked = salted.withColumn("_own", own).join(parts.select("length", "_salt", before.alias("_before")), ["length", "_salt"])
    names = stored.columns
    ranked = ranked.select(*names, (F.col("_own") + F.col("_before")).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(len(names)).to_numpy(zero_copy_only=False)
            length = batch.column(names.index("length")).to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.searchsorted(keys, length << 46 | rank, "right") - 1
            sequence = firsts[at] + rank - ranks[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sequence), pa.array(offsets[at])], schema=batch.schema)

    return ranked.mapInArrow(place, ranked.schema)
