"""Find benchmark questions and answers in documents with one Aho-Corasick automaton.

Texts are normalised to words of letters and digits with A-Z lower-cased.  An
item's windows are its runs of ten consecutive words, or all its words if it
has fewer; the automaton holds every window of every item and reads each
document once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import SLICE, ddl, keep_texts, record_batch

WINDOW = 10
BLOCK_CHARS = 4_000_000  # of item text in one automaton: some hundred MB in a worker
#: Byte to byte: A-Z to a-z, other ASCII characters than letters and digits to a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split(b" ") if text else []


def _line(text: str) -> tuple[int, str]:
    """Number of words, and the words with single spaces between and around them, one character a byte."""
    words = [w for w in normal_words(text) if w]
    return len(words), (b" " + b" ".join(words) + b" ").decode("latin-1")


def item_windows(items: list[tuple], window: int = WINDOW) -> dict[str, list[str]]:
    """Window to the ids of the items that have it; an item without an id is matched but never listed."""
    found: dict[str, set] = defaultdict(set)
    for item_id, text in items:
        words = [w.decode("latin-1") for w in normal_words(text) if w]
        for at in range(max(1, len(words) - window + 1) if words else 0):
            found[f" {' '.join(words[at : at + window])} "].update([] if item_id is None else [str(item_id)])
    return {k: sorted(v) for k, v in found.items()}


def _automaton(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, items in windows.items():
        automaton.add_word(window, (len(window), items))
    automaton.make_automaton()
    return automaton


def item_blocks(items: DataFrame, window: int = WINDOW) -> list[dict[str, list[str]]]:
    """The items' windows in blocks of bounded size, however large the benchmark is; one block for most."""
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    return [item_windows([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()], window) for k in range(n)]


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Union of spans of a line, each from the space before its first word to the one after its last."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1] - 1:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside windows, the ``items`` found, and ``spans``.

    ``spans`` are the maximal runs of hit words as start and end code points
    of the original text, flat.  Null and empty texts have no words.  Every
    row of ``docs`` is a document; repeated benchmark rows count once.
    """
    blocks = item_blocks(items, window)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast("array<long>").alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    carried = {"doc_id": "long", "text": "string", "spans": "array<long>", "items": "array<string>"}
    result = {"doc_id": "long", "n_words": "long", "n_hit": "long", "items": "array<string>", "spans": "array<long>"}

    def scanner(windows: dict[str, list[str]], last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(windows) if windows else None
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    out = []
                    for doc_id, text, flat, found in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns), strict=True):
                        n, line = _line(text or "")
                        flat, found = flat or [], set(found or ())
                        for end, (size, ids) in automaton.iter(line) if automaton else ():
                            flat += [end + 1 - size, end + 1]
                            found.update(ids)
                        if not last:
                            out.append((doc_id, text, flat, sorted(found)))
                            continue
                        spans = merged(list(zip(flat[::2], flat[1::2], strict=True)))
                        ranges = [(first := line.count(" ", 0, a), first + line.count(" ", a, b) - 1) for a, b in spans]
                        out.append((doc_id, n, sum(b - a for a, b in ranges), sorted(found), _places(text, ranges)))
                    yield record_batch(result if last else carried, list(zip(*out, strict=True)))

        return run

    for k, windows in enumerate(blocks):
        last = k == len(blocks) - 1
        rows = rows.mapInArrow(scanner(windows, last), ddl(result if last else carried))
    return rows


def _places(text: str, ranges: list[tuple[int, int]]) -> list[int]:
    """Ranges of word numbers as code points of the original text, flat."""
    if not ranges:
        return []
    raw = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    return [len(raw[:at].decode()) for a, b in ranges for at in (words[a][0], words[b - 1][1])]


def without_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    for windows in item_blocks(items, window):
        if windows:
            def start(windows=windows):
                automaton = _automaton(windows)
                return lambda text: next(automaton.iter(_line(text or "")[1]), None) is None

            docs = keep_texts(docs, start)
    return docs
