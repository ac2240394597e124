"""Group documents whose sets of word shingles are nearly the same, with MinHash in tensored bands.

Two small collections of hashes are made per document, each hash from two
minima.  A table's key combines one hash of either collection, so that 8 + 8
hashes give 64 tables.  Two documents that are 85 % alike meet in at least one
table with a chance of 0.9999.  Whoever meets is compared on full sets:

1. Documents with equal sets are one node.
2. Every node is compared with the first node that it meets.
3. Linked nodes form components.  Where a table entry still holds nodes of
   several components, each is compared with the node of the entry whose
   shingles are the most common, which in a group of edited copies is the text
   they come from.
4. What is left across components is compared if a link is possible at all: two
   sets that are alike enough share one of their rarest shingles, early enough
   in either set.

Nothing is compared within a component, so a large group of copies costs two
comparisons for each, and no partner is ever dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import SLICE, ddl, record_batch
from tidepool.session import written_copy

HASHES, MINIMA = 8, 2  # of a collection, of a hash
#: Byte to byte: A-Z to a-z, ASCII white space to a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
PIECE = 1 << 16  # bytes hashed at a time, or one longer word
BASE = 0x9E3779B97F4A7C15
ODD = np.uint64(BASE)
FACTORS = np.random.default_rng(20).integers(1, 2**63, (2 * HASHES * MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(2)
def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def _word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit polynomial hash of each word between spaces, wherever it stands."""
    data = np.frombuffer(raw + b" ", np.uint8)
    size = max(PIECE + 1, len(data))
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    sums = np.cumsum((data + np.uint64(1)) * _powers(size, BASE)[: len(data)])
    hashes = (sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * _powers(size, pow(BASE, -1, 2**64))[starts]
    return (hashes ^ hashes >> np.uint64(32)) * ODD


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; fewer words are one run; none give an empty set.

    Words are runs without ASCII white space, A-Z lower-cased.
    """
    raw, parts, at = (text or "").encode().translate(NORMAL), [], 0
    while at < len(raw):
        end = len(raw)
        if end - at > PIECE:
            end = raw.rfind(b" ", at, at + PIECE) + 1 or raw.find(b" ", at) + 1 or end
        parts.append(_word_hashes(raw[at:end]))
        at = end
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = (total ^ hashes[k : k + len(total)]) * ODD
        total ^= total >> np.uint64(29)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def collections(shingles: np.ndarray) -> np.ndarray:
    """The hashes of both collections, one after the other."""
    minima = np.full(len(FACTORS), np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 1 << 14):
        minima = np.minimum(minima, (FACTORS * shingles[at : at + (1 << 14)]).min(1))
    parts = minima.reshape(-1, MINIMA)
    out = np.zeros(len(parts), np.uint64)
    for k in range(MINIMA):
        out = (out ^ parts[:, k]) * ODD
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def overlap(x: np.ndarray, y: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def row_key() -> Column:
    """A number for each row, in random order; it must be written before it is used twice."""
    return F.xxhash64(F.monotonically_increasing_id())


def signed(docs: DataFrame, width: int) -> DataFrame:
    """Per ``row`` of documents: size and digest of its set, the hash collections, and the text, compressed."""
    columns = {"row": "long", "doc_id": "long", "n_shingles": "long", "set": "binary", "hashes": "array<long>", "packed": "binary"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part, rows = batch.slice(at, SLICE), []
                for text in part.column(2).to_pylist():
                    own = shingle_set(text, width)
                    rows.append((len(own), hashlib.md5(own.tobytes()).digest(), collections(own), pack(text.encode())) if len(own) else (0, None, None, None))
                yield record_batch(columns, [part.column(0), part.column(1), *zip(*rows, strict=True)])

    return docs.select("row", F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ddl(columns))


def similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets' intersection has at least ``percent`` of the union's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress

        @lru_cache(512)
        def held(packed: bytes) -> np.ndarray:
            return shingle_set(unpack(packed).decode(), width)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part, mask = batch.slice(at, SLICE), []
                for one, other in zip(*(part.column(k).to_pylist() for k in (2, 3)), strict=True):
                    x, y = held(one), held(other)
                    both = overlap(x, y)
                    mask.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))

    one = texts.select(F.col("node").alias("a"), F.col("packed").alias("one"))
    other = texts.select(F.col("node").alias("b"), F.col("packed").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(run, "a long, b long")


def rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The shingles of each node, rarest first, as far as one of them must be in any set that is alike enough.

    ``place`` counts from 0 over all shingles of the node, ``spread`` is the
    number of nodes with the shingle, and ``common`` its mean over the node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for node, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = shingle_set(unpack(packed).decode(), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), x)) for x in (node, len(own))] + [pa.array(own)], names=["node", "n", "shingle"])

    rows = texts.select("node", "packed").mapInArrow(run, "node long, n long, shingle long")
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("spread")), "shingle")
    own = Window.partitionBy("node")
    rows = rows.withColumns({"place": F.row_number().over(own.orderBy("spread", "shingle")) - 1, "common": F.avg("spread").over(own)})
    return rows.where((F.col("n") - F.col("place")) * 100 >= F.col("n") * percent)


def possible_links(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components whose sets can be alike enough, given their first shingle in common.

    What comes before it in either set is not in the other.  The smaller set
    must hold more than half of what both have together, so fewer of its
    shingles need to be looked up.
    """
    rare = rare.where("spread > 1").select("shingle", "component", F.struct("n", "node").alias("own"), (F.col("n") - F.col("place")).alias("rest"))
    small = rare.where(F.col("rest") * (100 + percent) >= F.col("own.n") * 2 * percent)
    large = rare.withColumnsRenamed({"component": "other", "own": "larger", "rest": "most"})
    enough = F.least("rest", "most") * (100 + percent) >= (F.col("own.n") + F.col("larger.n")) * percent
    pairs = small.join(large, "shingle").where((F.col("own") < F.col("larger")) & (F.col("component") != F.col("other")) & enough)
    return pairs.select(F.col("own.node").alias("a"), F.col("larger.node").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with one node that stands for its ``component``.

    Every node moves to the smallest among itself and its neighbours and the
    links follow, until none is left.  Node numbers must be in random order;
    long chains then shrink by a factor each time.  Each step is written.
    """
    labels = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = written_copy(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "component_moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            onward = moves.withColumnsRenamed({"node": "component", "to": "next"})
            labels = labels.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        labels = written_copy(labels, "component_labels")
        moved = links.join(moves.withColumnsRenamed({"node": "a", "to": "c"}), "a").join(moves.withColumnsRenamed({"node": "b", "to": "d"}), "b")
        links = written_copy(moved.where("c != d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "component_links")
        if links.isEmpty():
            return labels


def set_components(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Each distinct ``set`` of the signed ``rows`` with its ``component``, and the smallest ``doc_id`` that has it as ``first_id``."""
    sets = rows.where("set is not null")
    nodes = written_copy(sets.groupBy("set").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "set_nodes")
    own = sets.select(F.col("row").alias("node"), "hashes").join(nodes.select("node"), "node", "left_semi")
    half = F.slice("hashes", 1, HASHES), F.slice("hashes", HASHES + 1, HASHES)
    keys = F.flatten(F.transform(half[0], lambda x, i: F.transform(half[1], lambda y, j: F.xxhash64(i, j, x, y))))
    entries = own.select("node", F.explode(keys).alias("key"))
    met = entries.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    entries = written_copy(entries.join(met.select("key", "hub"), "key"), "shared_entries")
    texts = sets.select(F.col("row").alias("node"), "packed").join(entries.select("node").distinct(), "node", "left_semi")
    texts = written_copy(texts, "candidate_texts")

    pairs = entries.groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("b")).where("a != b")
    links = written_copy(similar(pairs, texts, width, percent), "links")
    labels = components(links)
    component = F.coalesce("component", "node").alias("component")
    held = entries.join(labels, "node", "left").select("key", "node", component)
    mixed = held.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    held = written_copy(held.join(mixed.select("key"), "key").select("key", "node"), "mixed_entries")
    if not held.isEmpty():
        open_texts = texts.join(held.select("node").distinct(), "node", "left_semi")
        rare = written_copy(rarest_shingles(open_texts, width, percent), "rarest_shingles")
        middle = held.join(rare.where("place = 0").select("node", "common"), "node")
        middle = middle.groupBy("key").agg(F.max(F.struct("common", "node")).alias("middle"))
        pairs = held.join(middle, "key").groupBy(F.col("node").alias("a")).agg(F.max("middle").alias("middle"))
        found = similar(pairs.select("a", F.col("middle.node").alias("b")).where("a != b"), texts, width, percent)
        links = links.union(written_copy(found, "links"))
        rare = rare.join(components(links), "node", "left").withColumn("component", component)
        links = links.union(written_copy(similar(possible_links(rare, percent), texts, width, percent), "links"))
        labels = components(links)

    return nodes.join(labels, "node", "left").withColumn("component", component)


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: the size of its shingle set, its component and whether it is the one to keep.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between sets with at least ``percent`` of their union in common.  Documents
    without words are linked with nothing.  Rows that share a ``doc_id`` count
    as the same document if they share a text; rows without an id can be
    grouped, and are kept only where their component has no id at all.
    """
    rows = written_copy(signed(docs.select(row_key().alias("row"), "doc_id", "text"), width), "signed")
    whole = set_components(rows, width, percent)
    firsts = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = whole.join(firsts, "component").select("set", "component_id")
    result = rows.select("doc_id", "n_shingles", "set").join(named, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns as they are.

    The row with the smallest ``doc_id`` stays, or any if none has an id.  Rows
    are told apart by keys of their own, so ids may be missing or shared.  Rows
    without words are linked with nothing and stay.
    """
    keyed = written_copy(docs.select(row_key().alias("row"), F.struct("*").alias("document")), "keyed_documents")
    rows = written_copy(signed(keyed.select("row", "document.doc_id", "document.text"), width), "signed")
    choice = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    firsts = rows.where("set is not null").groupBy("set").agg(choice)
    firsts = firsts.join(set_components(rows, width, percent), "set").groupBy("component").agg(F.min("first").alias("first"))
    stay = firsts.select("first.row").union(rows.where("set is null").select("row"))
    return keyed.join(stay, "row", "left_semi").select("document.*")
