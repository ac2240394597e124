"""Find e-mail addresses, IP addresses, card numbers and phone numbers, by patterns and by a trained tagger.

The patterns give sure spans.  A character-level BiLSTM with a CRF adds what
the patterns miss: addresses with a spelled-out or spaced ``@``, IP addresses
with guarded dots, card numbers with other separators, and phone numbers
without ``+``.  Such forms are written into stretches of the corpus, where their
places are known, and the tagger is trained on those beside the patterns' own
matches.  It reads overlapping windows around every digit and ``@`` or its
spelling, without which a text has no data of these kinds.  Each window is decoded for itself; where windows
disagree, the span that lies deepest inside its window stands.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tagger import Tagger, encode_window
from tidepool.llm.texts import SLICE, ddl, record_batch

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
TRAIN_TEXTS = 600  # stretches of documents that the tagger is trained on
WRITTEN = 1800  # forms beyond the patterns that are written into them
BATCH = 2048  # windows decoded at a time
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of each kind from left to right without overlaps within a kind, by start and kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:  # from each @ outwards, so that long runs of letters are read once
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, 0, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    digits = lambda s: "".join(c for c in s if "0" <= c <= "9")
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def windows_of(text: str) -> list[int]:
    """Starts of overlapping windows that hold every trigger with at least a quarter of a window around it."""
    starts = {m.start() // STRIDE * STRIDE + d for m in TRIGGER.finditer(text) for d in (-STRIDE, 0)}
    return sorted(max(0, s + STRIDE // 2) for s in starts) if starts else []


def window_tags(spans: list[Span], start: int) -> np.ndarray:
    tags = np.zeros(WINDOW, np.int64)
    for a, kind, b in spans:
        if a < start + WINDOW and b > start:
            tags[max(0, a - start) : b - start] = 2 * kind + 2
            if a >= start:
                tags[a - start] = 2 * kind + 1
    return tags


def other_form(rng: random.Random) -> tuple[int, str]:
    """A made-up value in a form that the patterns miss, and its kind."""
    kind = rng.randrange(len(KINDS))
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwyz", k=rng.randint(3, 9)))
    if kind == 0:
        name = word() + rng.choice(["", ".", "_"]) + rng.choice([word(), digits(2)])
        return kind, name + rng.choice([" @ ", " (at) ", "(at)", " [at] ", "[at]"]) + word() + rng.choice([".", " (dot) ", "(dot)", "[dot]"]) + rng.choice(["com", "org", "net", "example", "de"])
    if kind == 1:
        return kind, rng.choice(["[.]", "(.)"]).join(str(rng.randrange(256)) for _ in range(4))
    if kind == 2:
        number = digits(15)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return kind, rng.choice([".", "/", "_"]).join(number[k : k + 4] for k in range(0, 16, 4))
    shape = rng.choice(["0### #######", "0##/########", "(###) ###-####", "###-###-####", "###.###.####", "00## ### #######"])
    return kind, "".join(digits(1) if c == "#" else c for c in shape)


def write_form(text: str, rng: random.Random) -> tuple[str, Span]:
    """``text`` with such a value between two of its words, and where it is."""
    kind, value = other_form(rng)
    at = rng.choice([m.end() for m in re.finditer(" ", text)] or [0])
    return f"{text[:at]}{value} {text[at:]}", (at, kind, at + len(value))


def train_tagger(texts: list[str], label: Callable[[str], list[Span]] = pattern_spans) -> Tagger | None:
    """A tagger for the spans that ``label`` gives in ``texts`` and for forms written into them; None without texts."""
    if not texts:
        return None
    rng, codes, tags = random.Random(0), [], []
    for text in texts[:TRAIN_TEXTS]:
        for start in windows_of(text)[:4]:
            codes.append(encode_window(text[start : start + WINDOW], WINDOW))
            tags.append(window_tags(label(text), start))
    for _ in range(WRITTEN):
        text, span = write_form(rng.choice(texts), rng)
        start = max(0, span[0] - rng.randrange(WINDOW))
        spans = [s for s in label(text) if s[2] <= span[0] or span[2] <= s[0]]
        codes.append(encode_window(text[start : start + WINDOW], WINDOW))
        tags.append(window_tags([*spans, span], start))
    return Tagger(len(KINDS)).fit(np.array(codes), np.array(tags))


def tagged_spans(tags: np.ndarray, start: int, size: int, last: bool) -> list[tuple[int, Span]]:
    """Spans of one window with their distance to its nearer edge; those cut off by an edge inside the text are left to other windows."""
    out, at = [], 0
    tags = tags[:size].tolist()
    while at < len(tags):
        if tags[at] % 2:
            end = at + 1
            while end < len(tags) and tags[end] == tags[at] + 1:
                end += 1
            depth = min(at if start else size, size if last else size - end)
            if depth:
                out.append((depth, (start + at, tags[at] // 2, start + end)))
            at = end
        else:
            at += 1
    return out


def plausible(text: str, span: Span) -> bool:
    """What a span of its kind can't do without."""
    start, kind, end = span
    part = text[start:end]
    digits = "".join(c for c in part if "0" <= c <= "9")
    if kind == 0:
        return bool(SPELLED.fullmatch(part))
    return len(digits) >= (0, 4, 13, 9)[kind] and not any(c.isalpha() for c in part) and (kind != 2 or passes_luhn(digits))


def reconciled(text: str, sure: list[Span], guesses: list[tuple[int, Span]]) -> list[Span]:
    """All sure spans, and the deepest guesses that overlap neither them nor each other."""
    spans = list(sure)
    for _, guess in sorted(guesses, key=lambda g: (-g[0], g[1])):
        if plausible(text, guess) and all(guess[2] <= a or b <= guess[0] for a, _, b in spans):
            spans.append(guess)
    return sorted(spans)


def sample_labelled(docs: DataFrame) -> list[str]:
    """Stretches of up to ``TRAIN_TEXTS`` documents around their first digit or @."""
    text = F.col("text").cast("string")
    near = F.substring(text, F.greatest(F.lit(1), F.regexp_instr(text, F.lit("[0-9@]")) - 200), F.lit(600))
    return [r[0] for r in docs.where(text.rlike("[0-9@]")).select(near).limit(TRAIN_TEXTS).collect()]


def _text_of(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per document: pattern matches by kind, their digest, and the ``spans`` of patterns and tagger as ``kind:start:end``.

    Null texts are empty and have none.  Every row of ``docs`` is searched in full.
    """
    columns = {"doc_id": "long"} | {f"n_{kind}": "long" for kind in KINDS} | {"base_sha256": "string", "spans": "string"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [text if text and TRIGGER.search(text) else "" for text in part.column(1).to_pylist()]
                sure = [pattern_spans(text) for text in texts]
                places = [(k, start) for k, text in enumerate(texts) for start in windows_of(text)] if tagger else []
                guesses: list[list] = [[] for _ in texts]
                for first in range(0, len(places), BATCH):
                    own = places[first : first + BATCH]
                    found = tagger.decode(np.array([encode_window(texts[k][s : s + WINDOW], WINDOW) for k, s in own]))
                    for (k, start), tags in zip(own, found, strict=True):
                        if tags.any():
                            size = min(WINDOW, len(texts[k]) - start)
                            guesses[k] += tagged_spans(tags, start, size, start + size == len(texts[k]))
                spans = [reconciled(*x) for x in zip(texts, sure, guesses, strict=True)]
                counts = [[sum(s[1] == kind for s in own) for own in sure] for kind in range(len(KINDS))]
                yield record_batch(columns, [part.column(0), *counts, [hashlib.sha256(_text_of(s).encode()).hexdigest() for s in sure], [_text_of(s) for s in spans]])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ddl(columns))
