"""Find credentials in texts: one combined automaton reads every byte once for all rules.

A rule is a head, as in ``password=``, followed by the longest run of a
character class with at least a given length.  The combined automaton only has
to tell whether any rule can match at all; the few texts where one can are
then searched rule by rule, leftmost match first, without overlaps within a
rule.  A run that is too short is passed over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidepool.llm.automata import Automaton, parse
from tidepool.llm.texts import change_texts, scan_texts


class Rule(NamedTuple):
    kind: str
    head: str
    run: str  # a character class
    least: int  # characters of the run
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("payment", "[rs]k_live_", "[A-Za-z0-9]", 16),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0a\x0d\x20]", 40),
)
BASE_KINDS = ("assign", "access", "hex")
ENOUGH = 12  # characters of a run without a head after which the combined automaton stops counting


@cache
def _machines(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, bytes]]]:
    heads = [parse(r.head, r.any_case) for r in rules]
    runs = [parse(r.run) for r in rules]
    combined = Automaton([("cat", [h, *[run] * (1 if r.head else min(r.least, ENOUGH))]) for r, h, run in zip(rules, heads, runs, strict=True)], anywhere=True)
    singles = []
    for head, run in zip(heads, runs, strict=True):
        members = run[1][0][1][0][1]
        singles.append((Automaton([head], anywhere=False), bytes(c in members for c in range(256))))
    return combined, singles


def secret_finder(rules: tuple[Rule, ...] = RULES) -> Callable[[str | None], list[tuple[int, int, int]]]:
    """A function from a text to its matches (start, number of the rule, end), in code points, by start and rule."""
    combined, singles = _machines(rules)
    classes, start = combined.classes, combined.start
    final = len(combined.step)  # once a rule can match, the automaton stays here
    step = [final if s in combined.accepts else s for s in combined.step] + [final] * combined.width

    def find(text: str | None) -> list[tuple[int, int, int]]:
        raw = (text or "").encode()
        state = start
        for c in raw.translate(classes):
            state = step[state + c]
        if state != final:
            return []
        found = []
        possible, state = set(), start
        for c in raw.translate(classes):
            state = combined.step[state + c]
            if state in combined.accepts:
                possible |= combined.accepts[state]
        for k in sorted(possible):
            found += [(a, k, b) for a, b in _matches(raw, rules[k].least, *singles[k])]
        if not text.isascii():
            found = [(len(raw[:a].decode()), k, len(raw[:b].decode())) for a, k, b in found]
        return sorted(found)

    return find


def _matches(raw: bytes, least: int, head: Automaton, members: bytes) -> list[tuple[int, int]]:
    """Matches of one rule from left to right; one whose run is too short is dropped, and the search goes on behind it."""
    data, runs, found, at = raw.translate(head.classes), raw.translate(members), [], 0
    starts = bytes(head.step[head.start + c] != head.dead for c in range(head.width)) if head.start not in head.accepts else None
    first = data.translate(starts.ljust(256, b"\0")) if starts else runs
    while (at := first.find(1, at)) >= 0:
        body = head.longest(data, at) if starts else at
        if body < 0 or body == len(runs) or not runs[body]:
            at += 1
            continue
        end = runs.find(0, body)
        end = len(runs) if end < 0 else end
        if end - body >= least:
            found.append((at, end))
        at = end
    return found


def spans_text(spans: list[tuple[int, int, int]], kinds: list[str]) -> str:
    return ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: matches of each base rule, a digest of theirs, and the ``spans`` of all rules as ``kind:start:end``.

    Null and empty texts have no secrets.  Every row of ``docs`` is scanned.
    """
    kinds = [r.kind for r in RULES]

    def start():
        find = secret_finder()

        def scan(text: str | None) -> tuple:
            spans = find(text)
            base = [s for s in spans if kinds[s[1]] in BASE_KINDS]
            return *(sum(kinds[s[1]] == kind for s in base) for kind in BASE_KINDS), hashlib.sha256(spans_text(base, kinds).encode()).hexdigest(), spans_text(spans, kinds)

        return scan

    return scan_texts(docs, {f"n_{kind}": "long" for kind in BASE_KINDS} | {"base_sha256": "string", "spans": "string"}, start)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by its rule's name in brackets; overlapping ones become one."""

    def start():
        find = secret_finder()

        def edit(text: str | None) -> str | None:
            out, at = [], 0
            for first, k, end in find(text):
                if first >= at:
                    out += [text[at:first], f"[{RULES[k].kind}]"]
                at = max(at, end)
            return "".join([*out, text[at:]]) if out else text

        return edit

    return change_texts(docs, start)
