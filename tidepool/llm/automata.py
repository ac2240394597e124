"""Deterministic automata over bytes from regular expressions: subset construction, then minimisation.

Supported are literals, ``\\xNN`` and escaped characters, classes with ranges,
groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
"""

from __future__ import annotations

from collections import defaultdict

Tree = tuple


def parse(pattern: str, any_case: bool = False) -> Tree:
    """Expression tree: ("set", bytes), ("cat", parts), ("or", parts), ("maybe" | "many", part)."""
    at = 0

    def character() -> int:
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "\\":
            c = pattern[at]
            at += 1
            if c == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
        return ord(c)

    def folded(found: set[int]) -> Tree:
        if any_case:
            found |= {ord(x) for c in found if chr(c).isalpha() for x in (chr(c).lower(), chr(c).upper())}
        return "set", frozenset(found)

    def atom() -> Tree:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inner = choice()
            at += 1
            return inner
        if pattern[at] == "[":
            at, found = at + 1, set()
            while pattern[at] != "]":
                first = last = character()
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at += 1
                    last = character()
                found |= set(range(first, last + 1))
            at += 1
            return folded(found)
        return folded({character()})

    def sequence() -> Tree:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = atom()
            while at < len(pattern) and pattern[at] in "?*+{":
                sign, at = pattern[at], at + 1
                if sign == "{":
                    end = pattern.index("}", at)
                    part, at = ("cat", [part] * int(pattern[at:end])), end + 1
                else:
                    part = {"?": ("maybe", part), "*": ("many", part), "+": ("cat", [part, ("many", part)])}[sign]
            parts.append(part)
        return "cat", parts

    def choice() -> Tree:
        nonlocal at
        parts = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(sequence())
        return "or", parts

    return choice()


class Automaton:
    """Minimal transition arrays of several expressions at once.

    ``step[state + classes[byte]]`` is the next state; states are offsets into
    the array.  ``accepts`` maps a state to the numbers of the expressions
    that end there.  With ``anywhere`` matches may start at every byte;
    otherwise only at the first, and ``dead`` is the state without a way on.
    """

    def __init__(self, trees: list[Tree], anywhere: bool):
        moves: list[list[tuple[frozenset, int]]] = []
        free: list[list[int]] = []

        def new() -> int:
            moves.append([])
            free.append([])
            return len(moves) - 1

        def build(tree: Tree, start: int) -> int:
            kind, part = tree
            if kind == "cat":
                for x in part:
                    start = build(x, start)
                return start
            end = new()
            if kind == "set":
                moves[start].append((part, end))
            elif kind == "or":
                for x in part:
                    free[build(x, start)].append(end)
            else:
                inner = new()
                free[start] += [inner, end]
                free[build(part, inner)].append(inner if kind == "many" else end)
                if kind == "many":
                    free[inner].append(end)
            return end

        root = new()
        ends = {build(tree, root): k for k, tree in enumerate(trees)}

        by_byte = [frozenset((s, k) for s, own in enumerate(moves) for k, (chars, _) in enumerate(own) if c in chars) for c in range(256)]
        kinds = {x: k for k, x in enumerate(dict.fromkeys(by_byte))}
        self.classes = bytes(kinds[x] for x in by_byte)
        self.width = len(kinds)

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for s in free[todo.pop()]:
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return frozenset(s for s in seen if moves[s] or s in ends)

        again = {root} if anywhere else set()
        subsets = {closed({root}): 0}
        table: list[list[int]] = []
        for subset in (order := list(subsets)):
            row = []
            for kind in kinds:
                to = closed({moves[s][k][1] for s, k in kind if s in subset} | again)
                if to not in subsets:
                    subsets[to] = len(subsets)
                    order.append(to)
                row.append(subsets[to])
            table.append(row)

        marks = [frozenset(ends[s] for s in subset if s in ends) for subset in order]
        block = _numbered(marks)
        while True:  # split states apart until the states of a block go to the same blocks
            finer = _numbered([(block[s], *(block[t] for t in row)) for s, row in enumerate(table)])
            if max(finer) == max(block):
                break
            block = finer
        self.step = [0] * (self.width * (max(block) + 1))
        self.accepts: dict[int, frozenset[int]] = {}
        for s, row in enumerate(table):
            own = block[s] * self.width
            self.step[own : own + self.width] = [block[t] * self.width for t in row]
            if marks[s]:
                self.accepts[own] = marks[s]
        self.start = block[0] * self.width
        self.dead = next((s for s in range(0, len(self.step), self.width) if s not in self.accepts and set(self.step[s : s + self.width]) == {s}), None)

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that starts at ``at``, or -1; ``data`` holds byte classes."""
        step, accepts, state, end = self.step, self.accepts, self.start, -1
        for k in range(at, len(data)):
            state = step[state + data[k]]
            if state in accepts:
                end = k + 1
            elif state == self.dead:
                break
        return end


def _numbered(keys: list) -> list[int]:
    numbers: dict = defaultdict(lambda: len(numbers))
    return [numbers[k] for k in keys]
