"""Corpora as flat token files: unsigned ids one after another, with 64-bit document offsets.

A folder holds one file per partition, in ascending ``doc_id`` order.  Each file is

    ids              of all its documents, each document closed by the end id
    int64  doc_ids   [n], NO_ID where the id is null
    int64  ends      [n], ids up to and with the document's end id, from the file's start
    int64  n, width
    id               the end id once more

all little-endian.  An id takes ``width`` bytes: two if the vocabulary allows, else four.  The ids come first, so that a trainer can map a file and
read ids by position.  Positions in the whole corpus are a file's base plus
the position in the file; the bases are prefix sums over the files' totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.texts import SLICE, ddl, record_batch
from tidepool.llm.tokens import encoder

NO_ID = -(2**63)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids into a new ``folder``, by ascending ``doc_id``.

    Each row is a document, repeated ids included; null and empty texts have
    only the end id; rows with a null id come first.  Spark's text writer puts
    the end id after every row as its separator, so files are committed task
    by task, on any storage, and a lost executor's files are written again.
    """

    width = 2 if max(end_id + 1, Tokenizer.from_file(tokenizer).get_vocab_size()) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, sizes = encoder(tokenizer), [], []
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = [encode(text) for text in part.column(1).to_pylist()]
                ids += [NO_ID if i is None else i for i in part.column(0).to_pylist()]
                sizes += [len(row) // 4 + 1 for row in rows]
                yield record_batch({"ids": "binary"}, [[np.frombuffer(row, "<u4").astype(f"<u{width}").tobytes() for row in rows]])
        if ids:
            index = np.concatenate([np.array(ids, "<i8"), np.cumsum(sizes, dtype="<i8"), np.array([len(ids), width], "<i8")])
            yield record_batch({"ids": "binary"}, [[index.tobytes()]])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "ids binary")
    (ordered.select(F.col("ids").cast("string").alias("value")).write
        .option("lineSep", end_id.to_bytes(width, "little").decode("latin-1")).option("encoding", "ISO-8859-1")
        .option("compression", "none").option("maxRecordsPerFile", 0).text(folder))


class TokenFile:
    """One token file, mapped from ``path`` or held as ``content``."""

    def __init__(self, path: str, content: bytes | None = None):
        self.raw = np.frombuffer(content, np.uint8) if content is not None else np.memmap(unquote(urlparse(path).path), np.uint8, "r")
        number = lambda end: int.from_bytes(self.raw[-end - 8 : -end].tobytes(), "little")
        self.width = next(w for w in (2, 4) if number(w) == w)
        self.n = number(self.width + 8)
        end = len(self.raw) - self.width - 16
        index = np.frombuffer(self.raw[end - 16 * self.n : end].tobytes(), "<i8")
        self.doc_ids, self.ends = index[: self.n], index[self.n :]
        self.total = int(self.ends[-1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        return self.raw[self.width * start : self.width * end].view(f"<u{self.width}")


def part_number(path: str) -> int:
    """The number that Spark gave a file's partition; names do not sort by it beyond 99,999."""
    return int(path.rsplit("/", 1)[-1].split("-")[1])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The written files; their bytes come along only where tasks can't map them by a local path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    local = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file"
    return files.select("path", F.lit(None).cast("binary").alias("content") if local else "content")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a folder: its place in the corpus, its size and the CRC-32 of its ids as 32-bit numbers.

    ``start`` counts the ids of all documents before it.  ``with_ids`` adds
    the ids themselves as an array.  The driver holds one number per file.
    """
    files = _files(spark, folder)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                yield record_batch({"path": "string", "total": "long"}, [[path], [TokenFile(path, content).total]])

    sizes = sorted(map(tuple, files.mapInArrow(totals, "path string, total long").collect()), key=lambda file: part_number(file[0]))
    bases = dict(zip([path for path, _ in sizes], accumulate((n for _, n in sizes), initial=0), strict=False))
    columns = {"doc_id": "long", "start": "long", "n_tokens": "long", "ids_crc32": "long"} | ({"ids": "array<long>"} if with_ids else {})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                file = TokenFile(path, content)
                starts = np.concatenate([[0], file.ends[:-1]])
                for at in range(0, file.n, SLICE):
                    spans = list(zip(starts[at : at + SLICE].tolist(), file.ends[at : at + SLICE].tolist(), strict=True))
                    ids = [None if i == NO_ID else i for i in file.doc_ids[at : at + SLICE].tolist()]
                    values = [ids, [bases[path] + a for a, _ in spans], [b - a for a, b in spans], [zlib.crc32(file.tokens(a, b).astype("<u4")) for a, b in spans]]
                    yield record_batch(columns, values + ([[file.tokens(a, b).tolist() for a, b in spans]] if with_ids else []))

    return files.mapInArrow(documents, ddl(columns))
