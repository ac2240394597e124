"""Remove long passages that occur more than once in a corpus, found with a sampled suffix array.

Every byte belongs to a string of ``length`` bytes for each place where one
starts.  Sorting all of them would move the corpus many times over, so strings
that follow each other share one suffix, which starts at their anchor: the
place with the smallest hash among the first bytes of the string.  Equal
strings have the same anchor, wherever they are.

1. Anchors whose leading bytes are unique are dropped; strings around anchors
   that agree in full are repeated.  Only hashes move for this.
2. The rest, mostly the edges of repeated passages, is range-partitioned by
   leading bytes with sampled splitters, so that equal ones share a bucket and
   no comparison crosses a boundary.  A bucket sorts the suffixes by multikey
   quicksort, and what stands before the anchors likewise; the common prefixes
   of neighbours then say exactly which strings are equal.
3. Leading bytes too frequent for one comparison, as around a passage that much
   of the corpus has, are left out of 2.  Their strings are counted by hash, each
   for itself, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import SLICE, ddl, record_batch
from tidepool.session import written_copy

LENGTH = 200
REACH = 150  # an anchor lies among the first bytes of its string
BLOCK = 1 << 18  # bytes whose hashes a task holds at a time
RECORDS = 50_000  # suffixes after which a comparison ends with its leading bytes; more frequent ones are not sorted
ANCHORS = {"doc_id": "long", "text_key": "long", "first": "long", "n": "int", "at": "int", "head": "long", "whole": "long"}


def _text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def block_anchors(pieces: list[bytes], length: int, reach: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, first string, number of strings, anchor): runs of strings of a piece that share an anchor."""
    data = b"".join(pieces)
    hashes = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    smallest = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while have < reach:
        more = min(have, reach - have)
        smallest = np.minimum(smallest[:-more], smallest[more:])
        have += more
    anchors = (smallest & np.uint64((1 << 24) - 1)).astype(np.int64)
    start = 0
    for k, piece in enumerate(pieces):
        own = anchors[start : start + len(piece) - length + 1]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        yield from zip([k] * len(firsts), firsts.tolist(), np.diff(firsts, append=len(own)).tolist(), (own[firsts] - start).tolist(), strict=True)
        start += len(piece)


def anchored(docs: DataFrame, length: int, reach: int) -> DataFrame:
    """A row for each run of strings with one anchor: its place, and hashes of the leading bytes and of the whole run."""
    common = length - reach + 1  # bytes from the anchor on that all of its strings have

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[tuple]) -> pa.RecordBatch:
            rows = []
            for k, first, n, anchor in block_anchors([piece for *_, piece in held], length, reach):
                doc_id, key, start, piece = held[k]
                head = xxhash.xxh3_64_intdigest(piece[anchor : anchor + common])
                whole = xxhash.xxh3_64_intdigest(piece[first : first + n - 1 + length], anchor - first)
                rows.append((doc_id, key, start + first, n, anchor - first, head - 2**63, whole - 2**63))
            return record_batch(ANCHORS, list(zip(*rows, strict=True)))

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for doc_id, key, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True):
                    raw = text.encode()
                    for start in range(0, len(raw) - length + 1, BLOCK):
                        held.append((doc_id, key, start, raw[start : start + BLOCK + length - 1]))
                        size += len(held[-1][-1])
                        if size >= BLOCK:
                            yield flush(held)
                            held, size = [], 0
        if held:
            yield flush(held)

    return _columns(docs).select("doc_id", _text_key().alias("text_key"), "text").mapInArrow(run, ddl(ANCHORS))


def multikey_order(strings: np.ndarray) -> np.ndarray:
    """Order of the rows of a byte matrix: quicksort by eight bytes at a time, and only rows that tie so far go on."""
    digits = strings.view(">u8").astype(np.uint64)
    order, tied = np.arange(len(strings)), np.zeros(len(strings), np.int64)
    open_ = np.arange(len(strings))  # places in the order whose rows still tie with a neighbour
    for k in range(digits.shape[1]):
        rows = order[open_]
        own = np.lexsort((digits[rows, k], tied[open_]))
        order[open_], digit = rows[own], digits[rows[own], k]
        new = np.ones(len(open_), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (np.diff(tied[open_]) != 0)
        tied[open_] = open_[new][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        if not len(open_):
            break
    return order


def _padded(strings: list[bytes], width: int) -> np.ndarray:
    width = -(-width // 8) * 8
    return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)


def _neighbours(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order, and the common prefix of each row with the one before it."""
    order = multikey_order(strings)
    ranked = strings[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return order, np.concatenate([[-1], common])


def equal_strings(before: list[bytes], after: list[bytes], low: np.ndarray, high: np.ndarray, length: int) -> list[np.ndarray]:
    """For each suffix the offsets, from ``low`` to ``high``, at which its string equals another suffix's.

    The string at an offset has that many bytes of ``before`` the anchor and
    the rest of ``after``.
    """
    n = len(before)
    right, rights = _neighbours(_padded(after, length))
    left, lefts = _neighbours(_padded([s[::-1] for s in before], max(1, *map(len, before))))
    found: list[list] = [[] for _ in range(n)]
    one, other = np.empty(n, np.int64), np.empty(n, np.int64)
    for offset in range(int(low.min()), int(high.max()) + 1):
        members = np.flatnonzero((low <= offset) & (offset <= high))
        if len(members) < 2:
            continue
        one[right] = np.cumsum(rights < length - offset)
        other[left] = np.cumsum(lefts < offset) if offset else 0
        keys = one[members] * (n + 1) + other[members]
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        for k in members[order[np.append(same, False) | np.append(False, same)]].tolist():
            found[k].append(offset)
    return [np.array(x, np.int64) for x in found]


def _joined(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Join on document: a null id equals a null id, and rows with an id and a text in common are alike."""
    b = b.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    return a.join(b, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), how).drop("_doc_id", "_text_key")


def repeated_strings(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Spans of repeated strings among the ``pending`` runs of ``texts`` with frequent leading bytes."""
    common = length - reach + 1
    rows = {"doc_id": "long", "text_key": "long", "start": "long", "alone": "boolean", "head": "long", "string": "long"}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, digest = zstandard.ZstdDecompressor().decompress, xxhash.xxh3_64_intdigest
        out: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                for doc_id, key, packed, pending in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True):
                    raw = unpack(packed) if any(pending[4::5]) else b""
                    for first, n, offset, alone, frequent in zip(*[iter(pending)] * 5, strict=True):
                        if frequent:
                            head = digest(raw[first + offset : first + offset + common]) - 2**63
                            out += [(doc_id, key, start, bool(alone), head, digest(raw[start : start + length]) - 2**63) for start in range(first, first + n)]
                        if len(out) >= RECORDS:
                            yield record_batch(rows, list(zip(*out, strict=True)))
                            out = []
        if out:
            yield record_batch(rows, list(zip(*out, strict=True)))

    strings = texts.select("doc_id", "text_key", "packed", "pending").mapInArrow(cut, ddl(rows))
    repeated = strings.groupBy("head", "string").agg(F.count("*").alias("times")).where("times > 1").select("head", "string")
    repeated = written_copy(repeated, "repeated_strings")  # so that a frequent string can be split in the join
    return strings.where("alone").join(repeated, ["head", "string"]).select("doc_id", "text_key", "start", (F.col("start") + length).alias("end"))


def repeated_edges(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Spans of repeated strings among the other ``pending`` runs of ``texts``."""
    common = length - reach + 1
    rows = {"doc_id": "long", "text_key": "long", "first": "long", "n": "long", "alone": "boolean", "head": "binary", "before": "binary", "after": "binary"}
    spans = {"doc_id": "long", "text_key": "long", "start": "long", "end": "long"}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                out = []
                for doc_id, key, packed, pending in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True):
                    raw = unpack(packed)
                    for first, n, offset, alone, frequent in zip(*[iter(pending)] * 5, strict=True):
                        anchor = first + offset
                        if not frequent:
                            out.append((doc_id, key, first, n, bool(alone), raw[anchor : anchor + common], raw[first:anchor], raw[anchor : first + n - 1 + length]))
                if out:
                    yield record_batch(rows, list(zip(*out, strict=True)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[tuple]) -> pa.RecordBatch:
            high = np.array([len(r[6]) for r in held])
            equal = equal_strings([r[6] for r in held], [r[7] for r in held], high - np.array([r[3] for r in held]) + 1, high, length)
            out = []
            for (doc_id, key, first, _, alone, _, before, _), offsets in zip(held, equal, strict=True):
                if alone and len(offsets):
                    starts = first + len(before) - offsets[::-1]
                    for part in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                        out.append((doc_id, key, int(part[0]), int(part[-1]) + length))
            return record_batch(spans, list(zip(*out, strict=True)) or [[]] * 4)

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(held) >= RECORDS and row[5] != held[-1][5]:
                    yield flush(held)
                    held = []
                held.append(row)
        if held:
            yield flush(held)

    suffixes = texts.select("doc_id", "text_key", "packed", "pending").mapInArrow(cut, ddl(rows))
    return suffixes.repartitionByRange("head").sortWithinPartitions("head").mapInArrow(compare, ddl(spans))


def remove_repeats(docs: DataFrame, length: int = LENGTH, reach: int = REACH, with_text: bool = False, records: int = RECORDS) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and the digest of what is left.

    Removed is each byte of a string of ``length`` bytes that also starts
    somewhere else in the corpus, in the same document or another; overlaps
    count, and strings never cross documents.  Every row of ``docs`` is a
    document, so a long text in two equal rows goes from both.  Null texts are
    empty.  ``with_text`` adds what is left as ``kept``, in bytes.  Leading bytes
    with more than ``records`` anchors are too frequent to be sorted in one task.
    """
    anchors = written_copy(anchored(docs, length, reach), "anchors")
    heads = anchors.groupBy("head").agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed")).where("times > 1")
    heads = written_copy(heads.select("head", "mixed", (F.col("mixed") & (F.col("times") > records)).alias("frequent")), "shared_heads")  # a join of two plain scans lets Spark split a frequent head
    shared = written_copy(anchors.join(heads, "head"), "shared_anchors")
    place = F.xxhash64("doc_id", "text_key", "first")  # one of the equal runs stands for all in comparisons
    wholes = shared.where("mixed").groupBy("head", "whole").agg(F.count("*").alias("times"), F.min(place).alias("sample"))
    wholes = written_copy(wholes, "shared_runs")  # likewise for a frequent run
    mixed = shared.where("mixed").join(wholes, ["head", "whole"])
    end = F.col("first") + F.col("n") - 1 + length
    sure = shared.where("not mixed").select("doc_id", "text_key", "first", "n", "at", "frequent", F.lit(True).alias("sure"), F.lit(False).alias("open"))
    sure = sure.union(mixed.select("doc_id", "text_key", "first", "n", "at", "frequent", F.col("times") > 1, (F.col("times") == 1) | (place == F.col("sample"))))
    # Sets, because rows with an id and a text in common have the same runs.
    flat = lambda condition, *columns: F.flatten(F.collect_set(F.when(condition, F.array(*[c.cast("long") for c in columns]))))
    by_document = sure.groupBy("doc_id", "text_key").agg(
        flat(F.col("sure"), F.col("first"), end).alias("spans"),
        flat(F.col("open"), F.col("first"), F.col("n"), F.col("at"), ~F.col("sure"), F.col("frequent")).alias("pending"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield record_batch({"doc_id": "long", "text_key": "long", "packed": "binary"}, [*batch.columns[:2], [compress(t.encode()) for t in batch.column(2).to_pylist()]])

    own = _columns(docs).select("doc_id", _text_key().alias("text_key"), "text")
    packed = own.where(F.octet_length("text") >= length).mapInArrow(pack, "doc_id long, text_key long, packed binary")
    texts = written_copy(_joined(packed, by_document), "repeating_texts")
    edges = repeated_edges(texts.where(F.size("pending") > 0), length, reach)
    if not heads.where("frequent").isEmpty():
        edges = edges.union(repeated_strings(texts.where(F.size("pending") > 0), length, reach))
    edges = edges.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("edges"))
    removed = {"doc_id": "long", "text_key": "long", "n_removed": "long", "n_spans": "long", "digest": "string", "left": "binary"}

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                out = []
                for doc_id, key, packed, spans, edges in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True):
                    raw, spans = unpack(packed), spans + (edges or [])
                    left, done, n_spans = [], 0, 0
                    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
                        if start > done or not n_spans:
                            left.append(raw[done:start])
                            n_spans += 1
                        done = max(done, end)
                    left = b"".join([*left, raw[done:]])
                    out.append((doc_id, key, len(raw) - len(left), n_spans, hashlib.sha256(left).hexdigest(), left if with_text else None))
                yield record_batch(removed, list(zip(*out, strict=True)))

    cleaned = _joined(texts.select("doc_id", "text_key", "packed", "spans"), edges, "left").mapInArrow(strip, ddl(removed))
    cleaned = cleaned.dropDuplicates(["doc_id", "text_key"])  # equal rows have equal results
    whole = own.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole"), *([F.col("text").cast("binary").alias("text")] if with_text else []))
    out = _joined(whole, cleaned, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"), *([F.coalesce("left", "text").alias("kept")] if with_text else []),
    )
    return out
