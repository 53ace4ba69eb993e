"""Rules compiled to deterministic automata over bytes.

A pattern may hold characters, ``\\xNN`` and other escapes, classes, groups,
``|`` and the counts ``? * + {m} {m,} {m,n}``. Patterns are about ASCII: a
character beyond it never matches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

#: Alternatives, each a sequence of parts; a part is (least, most or None, bytes or Alternatives).
Alternatives = list[list[tuple[int, int | None, "frozenset[int] | Alternatives"]]]
_COUNT = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
_CHARACTER = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|(.)", re.S)


def parse(pattern: str, any_case: bool = False) -> Alternatives:
    """The structure of a pattern."""
    at = 0

    def character() -> int:
        nonlocal at
        code, escaped, plain = (m := _CHARACTER.match(pattern, at)).groups()
        at = m.end()
        return int(code, 16) if code else ord({"n": "\n", "t": "\t", "r": "\r"}.get(escaped, escaped or plain))

    def members() -> frozenset[int]:
        nonlocal at
        if pattern[at] != "[":
            return frozenset([character()])
        at, found = at + 1, set()
        while pattern[at] != "]":
            first = last = character()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = character()
            found.update(range(first, last + 1))
        at += 1
        return frozenset(found)

    def alternatives() -> Alternatives:
        nonlocal at
        result: Alternatives = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                result.append([])
                continue
            if pattern[at] == "(":
                at += 1
                part = alternatives()
                at += 1
            else:
                part = members()
                if any_case:
                    part = frozenset(ord(x) for b in part for x in {chr(b).lower(), chr(b).upper()})
            least, most = 1, 1
            if m := _COUNT.match(pattern, at):
                at = m.end()
                least = int(m[1]) if m[1] else int(m[0] == "+")
                most = 1 if m[0] == "?" else int(m[3]) if m[3] else least if m[1] and not m[2] else None
            result[-1].append((least, most, part))
        return result

    return alternatives()


class _Machine:
    """A nondeterministic automaton: moves on bytes, and free moves."""

    def __init__(self) -> None:
        self.on: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.on.append([])
        self.free.append([])
        return len(self.on) - 1

    def add(self, alternatives: Alternatives, start: int, backward: bool) -> int:
        """Add a path from ``start`` for each alternative; returns the state where they end."""
        end = self.state()
        for sequence in alternatives:
            at = start
            for least, most, part in reversed(sequence) if backward else sequence:
                for _ in range(least):
                    at = self._one(part, at, backward)
                if most is None:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self._one(part, loop, backward)].append(loop)
                    at = loop
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.free[at].append(after)
                        at = self._one(part, at, backward)
                    self.free[at].append(after)
                    at = after
            self.free[at].append(end)
        return end

    def _one(self, part, at: int, backward: bool) -> int:
        if not isinstance(part, frozenset):
            inner = self.state()
            self.free[at].append(inner)
            return self.add(part, inner, backward)
        after = self.state()
        self.on[at].append((part, after))
        return after

    def closed(self, states: set[int]) -> frozenset[int]:
        """The states with all that free moves reach."""
        todo = list(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in states]
            states.update(new)
            todo += new
        return frozenset(states)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + kinds[byte]]`` is the next state; ``accepts`` has a bit for each pattern.

    Bytes that no state tells apart are of one kind. A state is the place of its
    row in ``moves``; the start is 0. States from ``first_accepting`` on accept;
    ``dead`` is the state that no byte leaves and that accepts nothing, or -1.
    """

    kinds: bytes
    moves: tuple[int, ...]
    accepts: dict[int, int]
    first_accepting: int
    dead: int

    def longest(self, data: bytes, at: int) -> int:
        """Where the longest match that starts at ``at`` ends, or -1."""
        state, found, moves, kinds = 0, -1, self.moves, self.kinds
        for at in range(at, len(data)):
            state = moves[state + kinds[data[at]]]
            if state == self.dead:
                break
            if state >= self.first_accepting:
                found = at + 1
        return found


def compile_patterns(patterns: list[Alternatives], *, anywhere: bool = False, backward: bool = False) -> Automaton:
    """One automaton for all patterns, by subset construction and minimisation.

    With ``anywhere`` a match may begin at any byte, and a state tells which
    patterns have a match that ends there. With ``backward`` the automaton
    reads a text from its end, so that "ends" is where the match begins.
    """
    machine = _Machine()
    start = machine.state()
    ends = []
    for p in patterns:
        own = machine.state()
        machine.free[start].append(own)
        ends.append(machine.add(p, own, backward))
    begin = machine.closed({start})
    number, todo, rows = {begin: 0}, [begin], []
    for states in todo:
        reached: list[set[int]] = [set() for _ in range(256)]
        for s in states:
            for members, after in machine.on[s]:
                for b in members:
                    reached[b].add(after)
        row, known = [], {}
        for r in reached:
            key = frozenset(r)
            if key not in known:
                subset = machine.closed(r | {start} if anywhere else r)
                if subset not in number:
                    number[subset] = len(todo)
                    todo.append(subset)
                known[key] = number[subset]
            row.append(known[key])
        rows.append(row)
    accepts = np.array([sum(1 << i for i, e in enumerate(ends) if e in s) for s in todo])
    return _minimised(np.array(rows), accepts)


def _minimised(moves: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no text tells apart: split groups until all members move alike."""
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer.ravel()
    one_of = np.unique(group, return_index=True)[1]
    # Accepting states last, and the start first among its kind.
    order = sorted(range(len(one_of)), key=lambda g: (accepts[one_of[g]] > 0, g != group[0]))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    moves, accepts = place[group[moves[one_of[order]]]], accepts[one_of[order]]
    if place[group[0]] != 0:
        raise ValueError("a pattern matches the empty text")
    columns, kinds = np.unique(moves, axis=1, return_inverse=True)
    width = columns.shape[1]
    stuck = [s for s in range(len(order)) if accepts[s] == 0 and (moves[s] == s).all()]
    return Automaton(kinds.ravel().astype(np.uint8).tobytes(), tuple((columns * width).ravel().tolist()),
                     {s * width: int(a) for s, a in enumerate(accepts)},
                     int((accepts == 0).sum()) * width, stuck[0] * width if stuck else -1)
