"""Rule-based quality filter that runs as a cascade: cheap rules that reject much come first.

A rule says when a text is rejected.  Its cost and how much it rejects are
estimated on a sample, the rules are ordered by rejections per cost, and a
text is judged until the first rule rejects it.  The order changes the time a
run takes, never a verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import keep_texts, scan_texts

SAMPLE = 1000  # texts on which costs and rejections are estimated
SPACES, SYMBOLS, CAPITALS, SMALL = b" \t\n\r\x0b\x0c", b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
ASCII = bytes(range(128))
WINDOW = 5


class TextFacts:
    """Counts of one text, each made when a rule first asks for it.  Words are runs without ASCII white space; null is the empty text."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()

    def _among(self, characters: bytes) -> int:
        return len(self.raw) - len(self.raw.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self._among(SPACES)

    @cached_property
    def n_symbols(self) -> int:
        return self._among(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of five words that the text has at least twice."""
        words = self.words
        windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
        if len(set(windows)) == len(windows):
            return 0
        times, total, end = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                total += at + WINDOW - max(at, end)
                end = at + WINDOW
        return total

    @cached_property
    def beyond_ascii(self) -> str:
        return self.raw.translate(None, ASCII).decode()

    @cached_property
    def capitals(self) -> int:
        return self._among(CAPITALS)

    @cached_property
    def small(self) -> int:
        return self._among(SMALL)

    @cached_property
    def n_upper(self) -> int:
        """Upper-case letters of all scripts."""
        return self.capitals + sum(map(str.isupper, self.beyond_ascii))

    @cached_property
    def n_letters(self) -> int:
        """Letters of all scripts, also of those without upper and lower case."""
        return self.capitals + self.small + sum(map(str.isalpha, self.beyond_ascii))


#: Rule name to what it rejects.  Whole-number comparisons keep the limits exact.
RULES: dict[str, Callable[[TextFacts], bool]] = {
    "few_words": lambda t: t.n_words < 10,
    "repeated_passages": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated_lines": lambda t: 100 * t.n_dup_lines > 30 * len(t.lines),
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "shouting": lambda t: 2 * t.n_upper > t.n_letters,
}
BASE_RULES = ("few_words", "repeated_passages")


def cascade(texts: list[str | None], rules: dict[str, Callable[[TextFacts], bool]] = RULES) -> list[str]:
    """Rule names by rejections per second on the sample texts, ties by name."""
    scores = []
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sum(bool(rejects(TextFacts(text))) for text in texts)
        scores.append((-rejected / (time.perf_counter() - began + 1e-9), name))
    return [name for _, name in sorted(scores)]


def sample_texts(docs: DataFrame, n: int = SAMPLE) -> list[str | None]:
    """At most ``n`` texts to estimate on, long ones cut: they only set the order of rules."""
    rows = docs.select(F.left(F.col("text").cast("string"), F.lit(20_000)).alias("text"))
    return [r.text for r in rows.sample(0.2, seed=7).limit(n).collect()]


def accepted(facts: TextFacts, order: list[str]) -> bool:
    return not any(RULES[name](facts) for name in order)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether the base rules reject it, and whether all rules keep it.

    Null and empty texts have no words, so they are rejected.  Every row of
    ``docs`` gets its verdict, repeated ids included.
    """
    order = cascade(sample_texts(docs))
    rest = [name for name in order if name not in BASE_RULES]

    def scan(text: str | None) -> tuple:
        t = TextFacts(text)
        failed = any(RULES[name](t) for name in BASE_RULES)
        return t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, not failed and accepted(t, rest)

    counts = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "long")
    return scan_texts(docs, counts | {"base_failed": "boolean", "kept": "boolean"}, lambda: scan)


def keep_quality(docs: DataFrame) -> DataFrame:
    """The documents that every rule accepts, with all their columns; each is judged only until a rule rejects it."""
    order = cascade(sample_texts(docs))
    return keep_texts(docs, lambda: lambda text: accepted(TextFacts(text), order))
