"""Token alignment: how two tokenizers cut the same texts, and which of their ids go together.

Texts are shuffled by their full text, so that each distinct one is encoded and
aligned once, however many documents hold it.  Its pairs of ids count as often
as the text occurs.  The measures then go back to the documents by digest.

Both tokenizers cut a text before a space that follows a visible character, so
it is encoded word by word, and words that a task has met before are looked up.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm.texts import SLICE, ddl, join_groups, record_batch, text_digest
from tidepool.llm.tokens import TextEncoder
from tidepool.session import written_copy

CUT = re.compile(r"(?<=\S) ")  # a space after a visible character
KNOWN_WORDS = 100_000
LONGEST_KNOWN = 64  # characters of a word that is worth remembering
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
TEXT_COLUMNS = {"digest": "binary", "copies": "long", **dict.fromkeys(COUNTS, "long"), "groups_sha256": "string", "links": "array<long>"}


def byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes: visible Latin-1 as itself, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Aligns texts between a byte-level BPE file (side A) and a sentencepiece model (side B).

    Side A encodes the text after one space, which side B adds by itself.
    Names of special tokens inside a text are plain text.
    """

    def __init__(self, bytes_file: str, pieces_file: str):
        self.a, self.b = TextEncoder(bytes_file), SentencePieceProcessor(model_file=pieces_file)
        letters = byte_characters()
        self.a_bytes = {i: bytes(letters[c] for c in token) for token, i in Tokenizer.from_file(bytes_file).get_vocab(with_added_tokens=False).items()}
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_size = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        # Each id as text with what follows it: a comma, or the end of its side of a group.
        self.a_text, self.b_text = (np.array([[f"{i}{after}" for i in range(len(sizes))] for after in ends], "S") for sizes, ends in ((self.a_size, ",|"), (self.b_size, ",;")))
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}  # words known before the last ones filled the memory

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def keeps(self, words: list[str], a: list[bytes], b: list[list[int]]) -> bool:
        """Whether the ids of both sides have exactly the bytes of the words, each after a space."""
        whole = " ".join(["", *words]).encode()
        return (b"".join(map(self.a_bytes.__getitem__, array("I", b"".join(a)))) == whole
                and b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(b))) == whole)

    def encoded(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of A and of B of each word after a space; None if a tokenizer does not keep its bytes."""
        a = list(map(self.a.word, words))
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(words, num_threads=1)]
        pairs = list(zip(a, [array("I", ids).tobytes() for ids in b], strict=True))
        if self.keeps(words, a, b):
            return pairs
        return [pair if self.keeps([word], [one], [other]) else None for word, one, other, pair in zip(words, a, b, pairs, strict=True)]

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The groups of a text as ``a1,a2|b1;a3|b2``, and its links, one for each group.

        Both sides have the same bytes, so a group ends where tokens of both end.
        """
        to_a, to_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.zeros((2, to_a[-1] + 1), bool)
        ends[0, to_a] = ends[1, to_b] = True
        cut_a, cut_b = ends[1, to_a], ends[0, to_b]
        last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
        b_before, a_before = np.concatenate([[0], last_b + 1]), last_a + 1
        parts = np.empty(len(a) + len(b), self.a_text.dtype)
        parts[np.arange(len(a)) + b_before[np.cumsum(cut_a) - cut_a]] = self.a_text[cut_a.view("i1"), a]
        parts[np.arange(len(b)) + a_before[np.cumsum(cut_b) - cut_b]] = self.b_text[cut_b.view("i1"), b]
        return parts.tobytes().replace(b"\0", b"")[:-1], a[last_a].astype("i8") * len(self.b_bytes) + b[last_b]

    def __call__(self, text: str) -> tuple[int, int, int, int, str, np.ndarray]:
        """Numbers of ids of A and B, of groups and links, the groups' digest, and the links; a text without tokens has none."""
        words = CUT.split(text) if text else []
        if len(self.known) > KNOWN_WORDS:
            self.before, self.known = self.known, {}
        new = set(words).difference(self.known)
        self.known |= {word: self.before[word] for word in new if word in self.before}
        new = list(new.difference(self.before))
        self.known.update(zip(new, self.encoded(new), strict=True))
        found = list(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del self.known[word]
        if not found or None in found:
            return 0, 0, 0, 0, "", np.empty(0, "i8")
        a, b = (np.frombuffer(b"".join(ids), "u4") for ids in zip(*found, strict=True))
        groups, links = self.groups(a, b)
        return len(a), len(b), len(links), len(links), hashlib.sha256(groups).hexdigest(), links


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """The worker's aligner for two files; later tasks of the same worker find its known words."""
    if (bytes_file, pieces_file) not in _aligners:
        _aligners.clear()
        _aligners[bytes_file, pieces_file] = Aligner(bytes_file, pieces_file)
    return _aligners[bytes_file, pieces_file]


def forget_aligner() -> None:
    """Free the worker's memory of words, which may serve other tasks."""
    _aligners.clear()


def aligned_texts(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """One written row per distinct text that is neither null nor empty: copies, counts, the groups' digest, and its links.

    A link is the number ``a * size of B's vocabulary + b``.  Links take about
    two bytes each in the file, as their column has a dictionary.
    """
    texts = docs.select(F.col("text").cast("string")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(bytes_file, pieces_file)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                yield record_batch(TEXT_COLUMNS, [part.column(0), part.column(1), *zip(*map(align, part.column(2).to_pylist()), strict=True)])

    return written_copy(texts.select(text_digest("text"), "copies", "text").mapInArrow(run, ddl(TEXT_COLUMNS)), "aligned_texts")


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus.

    The bytes of one id end with the bytes of the other, so there are at most as
    many pairs as the tokens of both vocabularies have bytes, twice over for
    pieces that stand for single bytes, whatever the size of the corpus.
    """
    return texts.select(F.explode("links").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("n"))


def align_documents(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Every document's numbers of ids, groups and links, and how common its links are.

    ``n_best`` counts links that are the commonest of their B id, ties included;
    ``count_sum`` adds up how often each link occurs in the corpus.  Null and
    empty texts, and texts whose bytes a tokenizer does not keep, have zeros and
    an empty ``groups_sha256``.  Repeated rows each count as a document.
    """
    texts = aligned_texts(docs, bytes_file, pieces_file)
    counts = pair_counts(texts).orderBy("pair").toArrow()
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    b_ids = pairs % SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, n)
    tables = docs.sparkSession.sparkContext.broadcast((pairs, n, n == highest[b_ids]))
    columns = {k: v for k, v in TEXT_COLUMNS.items() if k != "links"} | {"n_best": "long", "count_sum": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_aligner()
        pairs, n, is_best = tables.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                *same, links = batch.slice(at, SLICE).columns
                found, ends = np.searchsorted(pairs, links.flatten().to_numpy()), np.cumsum([0, *links.value_lengths().to_pylist()])
                sums = [np.concatenate([[0], np.cumsum(table[found])])[ends] for table in (is_best, n)]
                yield record_batch(columns, [*same, *map(np.diff, sums)])

    measures = written_copy(texts.mapInArrow(run, ddl(columns)), "text_measures")
    ids = written_copy(docs.select(F.col("doc_id").cast("long"), text_digest("text").alias("digest"), (F.col("text") != "").alias("has_text")), "document_digests")
    names = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
    with_text = join_groups(ids.where("has_text"), measures, "digest", "copies").select("doc_id", *names)
    without = ids.where("has_text IS NOT TRUE").select("doc_id", *[F.lit(0).cast("long").alias(c) for c in names[:-1]], F.lit("").alias(names[-1]))
    return with_text.unionByName(without)
