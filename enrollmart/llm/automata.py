"""Byte automata for sets of regular expressions.

Patterns are compiled in three steps: a small nondeterministic automaton by
structure, subset construction over classes of bytes that no pattern tells
apart, and minimisation by partition refinement.  The result is a table of
transitions, so matching costs one look-up for each byte however many
patterns there are.

The syntax is that of ``re`` for ASCII patterns, limited to literals, ``\\``
escapes of single characters, ``\\xHH``, classes, groups, ``(?i:...)``,
``|``, ``*``, ``+``, ``?`` and ``{n}``.
"""

from __future__ import annotations

from collections import defaultdict


class _Parser:
    """Builds automaton fragments (start, end) while reading a pattern from left to right."""

    def __init__(self) -> None:
        self.empty: dict[int, list[int]] = defaultdict(list)  # state -> states reached without input
        self.steps: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, pattern: str) -> tuple[int, int]:
        self.text, self.at, self.fold = pattern, 0, False
        made = self.choice()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return made

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            a, b = self.sequence()
            self.empty[start].append(a)
            self.empty[b].append(end)
            if self.peek() != "|":
                return start, end
            self.take()

    def sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self.peek() and self.peek() not in "|)":
            begun = self.at
            a, b = self.item()
            if self.peek() == "{":
                close = self.text.index("}", self.at)
                times, after = int(self.text[self.at + 1 : close]), close + 1
                for _ in range(times - 1):
                    self.at = begun
                    c, d = self.item()
                    self.empty[b].append(c)
                    b = d
                self.at = after
            elif self.peek() and self.peek() in "*+?":
                sign, c, d = self.take(), self.state(), self.state()
                self.empty[c].append(a)
                self.empty[b].append(d)
                if sign != "+":
                    self.empty[c].append(d)
                if sign != "?":
                    self.empty[b].append(a)
                a, b = c, d
            self.empty[end].append(a)
            end = b
        return start, end

    def item(self) -> tuple[int, int]:
        if self.peek() == "(":
            self.take()
            outer = self.fold
            if self.text.startswith("?i:", self.at):
                self.at, self.fold = self.at + 3, True
            made = self.choice()
            self.fold = outer
            if self.take() != ")":
                raise ValueError(f"a group is not closed in {self.text!r}")
            return made
        chars = self.bracket() if self.peek() == "[" else {self.char()}
        if self.fold:
            chars = {ord(x) for c in chars for x in (chr(c).lower(), chr(c).upper())}
        start, end = self.state(), self.state()
        self.steps[start].append((frozenset(chars), end))
        return start, end

    def char(self) -> int:
        c = self.take()
        if c != "\\":
            return ord(c)
        c = self.take()
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def bracket(self) -> set[int]:
        self.take()
        chars: set[int] = set()
        while self.peek() != "]":
            low = high = self.char()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.char()
            chars.update(range(low, high + 1))
        self.take()
        return chars


class Automaton:
    """A minimal deterministic automaton over bytes for several patterns at once.

    ``rows[state][byte]`` is the next state and ``accepts[state]`` has bit i
    set when pattern i matches up to here. State 0 is the start. An anchored
    automaton stops in the state ``dead``; one that is not anchored finds
    matches that begin anywhere and has no such state (-1).
    """

    def __init__(self, patterns: list[str], anchored: bool) -> None:
        parser = _Parser()
        made = [parser.add(p) for p in patterns]
        ends = {end: 1 << i for i, (_, end) in enumerate(made)}

        def closed(states) -> frozenset[int]:
            seen, todo = set(states), list(states)
            while todo:
                for s in parser.empty.get(todo.pop(), ()):
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return frozenset(s for s in seen if s in parser.steps or s in ends)

        sets = {chars for steps in parser.steps.values() for chars, _ in steps}
        kinds: dict[tuple[bool, ...], int] = {}
        sorts = [kinds.setdefault(tuple(b in chars for chars in sets), len(kinds)) for b in range(256)]
        samples = [sorts.index(k) for k in range(len(kinds))]

        first = closed([start for start, _ in made])
        number, todo, table = {first: 0}, [first], []
        for now in todo:
            row = []
            for byte in samples:
                after = closed([to for s in now for chars, to in parser.steps.get(s, ()) if byte in chars])
                if not anchored:
                    after |= first
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            table.append(row)
        accepts = [sum({ends[s] for s in now if s in ends}) for now in todo]
        block, count = accepts, 0
        while len(set(block)) > count:
            count = len(set(block))
            names: dict[tuple, int] = {}
            block = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(table)]
        self.rows: list[list[int]] = [[]] * count
        self.accepts = [0] * count
        for s, row in enumerate(table):
            if not self.rows[block[s]]:
                self.rows[block[s]] = [block[row[sort]] for sort in sorts]
                self.accepts[block[s]] = accepts[s]
        self.dead = next((s for s, row in enumerate(self.rows) if not self.accepts[s] and set(row) == {s}), -1)

    def linked(self) -> list:
        """The table as rows that hold the next rows themselves, with the accept bits at index 256."""
        rows: list[list] = [[] for _ in self.rows]
        for row, after, bits in zip(rows, self.rows, self.accepts):
            row.extend(rows[t] for t in after)
            row.append(bits)
        return rows[0]

    def longest(self, data: bytes, at: int) -> int:
        """The end of the longest match that starts at ``at``, or -1."""
        state, end = 0, -1
        for i in range(at, len(data)):
            state = self.rows[state][data[i]]
            if state == self.dead:
                break
            if self.accepts[state]:
                end = i + 1
        return end
