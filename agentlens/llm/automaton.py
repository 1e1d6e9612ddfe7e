"""Regular expressions of several rules as one deterministic automaton over bytes.

A rule's pattern may use literals, `\\` before any sign, `[...]` with ranges, `(...)`, `|`, `?`, `*`, `+`, `{n}` and `{n,}`.
It finds the leftmost longest match, then goes on behind it. A match must not hold a whole match of the same rule that
starts later before its own shortest end; patterns that begin with a keyword or are one class of signs don't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    any_case: bool = False
    #: Says whether a match counts; one that doesn't still takes its place in the text.
    valid: Callable[[bytes], bool] = field(default=lambda _: True)


class _Graph:
    """A nondeterministic automaton: edges that read a byte of a set, and free ones."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.read: list[tuple[frozenset[int], int] | None] = []

    def node(self, read: tuple[frozenset[int], int] | None = None, free: list[int] | None = None) -> int:
        self.free.append(free or [])
        self.read.append(read)
        return len(self.free) - 1

    def around(self, nodes: frozenset[int]) -> frozenset[int]:
        todo, seen = list(nodes), set(nodes)
        while todo:
            new = [x for x in self.free[todo.pop()] if x not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)

    def add(self, tree: tuple, then: int, back: bool) -> int:
        """Put a pattern before the node `then`, from its last sign to its first if `back`; returns where it starts."""
        kind, *parts = tree
        if kind == "set":
            return self.node(read=(parts[0], then))
        if kind == "all":
            for part in parts if back else reversed(parts):
                then = self.add(part, then, back)
            return then
        if kind == "any":
            return self.node(free=[self.add(part, then, back) for part in parts])
        part, least, most = parts
        if most is None:
            loop = self.node(free=[then])
            self.free[loop].append(self.add(part, loop, back))
            then = loop
        for _ in range((most or least) - least):
            then = self.node(free=[then, self.add(part, then, back)])
        for _ in range(least):
            then = self.add(part, then, back)
        return then


def parse(pattern: str, any_case: bool = False) -> tuple:
    """The pattern as a tree of ("set", bytes), ("all", ...), ("any", ...) and ("times", part, least, most)."""
    signs, at = pattern, 0

    def one() -> int:
        nonlocal at
        at += 2 if signs[at] == "\\" else 1
        return ord(signs[at - 1])

    def some(values: set[int]) -> tuple:
        text = bytes(values)
        return "set", frozenset({*text, *text.lower(), *text.upper()} if any_case else values)

    def choice() -> tuple:
        nonlocal at
        found = [sequence()]
        while at < len(signs) and signs[at] == "|":
            at += 1
            found.append(sequence())
        return found[0] if len(found) == 1 else ("any", *found)

    def sequence() -> tuple:
        found = []
        while at < len(signs) and signs[at] not in "|)":
            found.append(repeated(atom()))
        return "all", *found

    def atom() -> tuple:
        nonlocal at
        if signs[at] == "(":
            at += 1
            found = choice()
            at += 1
            return found
        if signs[at] != "[":
            return some({one()})
        at, values = at + 1, set()
        while signs[at] != "]":
            first = last = one()
            if signs[at] == "-" and signs[at + 1] != "]":
                at += 1
                last = one()
            values.update(range(first, last + 1))
        at += 1
        return some(values)

    def repeated(part: tuple) -> tuple:
        nonlocal at
        sign = signs[at : at + 1]
        if sign and sign in "?*+":
            at += 1
            return "times", part, int(sign == "+"), 1 if sign == "?" else None
        if sign == "{":
            least, comma, _ = signs[at + 1 : signs.index("}", at)].partition(",")
            at = signs.index("}", at) + 1
            return "times", part, int(least), None if comma else int(least)
        return part

    return choice()


class Automaton:
    """Transition arrays for some rules, by subset construction and minimisation.

    With `search`, a match may start anywhere, and two more letters for each rule stop it and start it anew, so that it
    can skip the rest of its match while the other rules go on. They only mean anything where the rule's match ends, and
    where it is stopped. `steps[state + code]` is the next state, and states from `first_end` on are those in which a match
    of the rules in `ends[state]` ends.
    """

    def __init__(self, rules: list[Rule], search: bool, back: bool = False):
        graph, starts, last, own = _Graph(), [], {}, []
        for i, rule in enumerate(rules):
            first = len(graph.free)
            end = graph.node()
            last[end] = i
            start = graph.add(parse(rule.pattern, rule.any_case), end, back)
            if search:
                start, again = graph.node(free=[start]), frozenset(range(256))
                graph.read[start] = again, start
            starts.append(start)
            own.append(frozenset(range(first, len(graph.free))))
        sets = sorted({x[0] for x in graph.read if x}, key=sorted)
        kinds: dict[tuple, int] = {}
        self.codes = bytes(kinds.setdefault(tuple(b in x for x in sets), len(kinds)) for b in range(256))
        self.width = len(kinds)
        reads = [[k for k, x in enumerate(sets) if present[k]] for present in kinds]
        code_of = {x: [c for c, read in enumerate(reads) if k in read] for k, x in enumerate(sets)}

        around = cache(graph.around)  # most states lead on to a few sets of nodes
        begin = around(frozenset(starts))
        numbers, todo, table = {begin: 0}, [begin], []
        while todo:
            nodes, todo = todo, []
            for state in nodes:
                to: list[set[int]] = [set() for _ in range(self.width)]
                for read in filter(None, map(graph.read.__getitem__, state)):
                    for c in code_of[read[0]]:
                        to[c].add(read[1])
                after = [around(frozenset(x)) for x in to]
                if search:
                    after += [state - x if end in state else state for x, end in zip(own, last, strict=True)]
                    after += [state if x in state else state | around(frozenset({x})) for x in starts]
                for x in after:
                    if x not in numbers:
                        numbers[x] = len(numbers)
                        todo.append(x)
                table.append([numbers[x] for x in after])
        ends = [tuple(sorted(last[x] for x in state if x in last)) for state in numbers]
        self._minimise(np.array(table), ends)

    def _minimise(self, table: np.ndarray, ends: list[tuple[int, ...]]) -> None:
        """Merge the states that no further letters tell apart; those where a match ends get the highest numbers."""
        order = {x: i for i, x in enumerate(sorted(set(ends)))}  # () comes first
        block, count = np.array([order[x] for x in ends]), len(order)
        while True:
            _, first, finer = np.unique(np.c_[block, block[table]], axis=0, return_index=True, return_inverse=True)
            block = finer.ravel()
            if len(first) == count:
                break
            count = len(first)
        rows = block[table[first]]
        self.start = int(block[0]) * self.width
        self.steps: list[int] = (rows[:, : self.width] * self.width).ravel().tolist()
        self.switches: list[list[int]] = (rows[:, self.width :] * self.width).tolist()
        self.ends = [ends[x] for x in first]
        self.first_end = next((i for i, x in enumerate(self.ends) if x), len(self.ends)) * self.width
        self.rows = self._rows(rows[:, : self.width].tolist()) if rows.shape[1] > self.width else []
        dead = [i for i, x in enumerate(self.ends) if not x and (rows[i, : self.width] == i).all()]
        self.dead = dead[0] * self.width if dead else -1

    def _rows(self, table: list[list[int]]) -> list[list]:
        """For each state a list of the next states' lists, with None for those in which a match ends, and last its own number.

        A search takes a step with one look-up in it.
        """
        rows: list[list] = [[] for _ in table]
        for i, (row, to) in enumerate(zip(rows, table, strict=True)):
            row += [None if self.ends[x] else rows[x] for x in to] + [i * self.width]
        return rows

    def longest(self, signs: Iterator[int]) -> int:
        """The length of the longest match that starts with the first of the signs."""
        state, steps, found = self.start, self.steps, 0
        for i, c in enumerate(signs, 1):
            state = steps[state + c]
            if state >= self.first_end:
                found = i
            elif state == self.dead:
                break
        return found


class Scanner:
    """Finds the matches of all rules in one pass over a text."""

    def __init__(self, rules: list[Rule]):
        self.rules, self.all = rules, Automaton(rules, search=True)
        self.onward = [Automaton([x], search=False) for x in rules]
        self.backward = [Automaton([x], search=False, back=True) for x in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and rule number of all valid matches, sorted."""
        codes, width, steps, first_end = text.translate(self.all.codes), self.all.width, self.all.steps, self.all.first_end
        state, at, found, rows = self.all.start, 0, [], self.all.rows
        view, passed, waiting = memoryview(text), [0] * len(self.rules), []
        while True:
            stop = waiting[0][0] if waiting else len(codes)
            rest = iter(codes[at:stop] if at or stop < len(codes) else codes)
            row = rows[state // width]
            for code in rest:
                after = row[code]
                if after is None:
                    state = steps[row[-1] + code]
                    break
                row = after
            else:
                state = row[-1]
            at = stop - rest.__length_hint__()
            if state >= first_end:
                for rule in self.all.ends[state // width]:
                    onward, backward = self.onward[rule], self.backward[rule]
                    start = at - backward.longest(map(backward.codes.__getitem__, reversed(view[passed[rule] : at])))
                    end = start + onward.longest(map(onward.codes.__getitem__, view[start:]))
                    if self.rules[rule].valid(text[start:end]):
                        found.append((start, end, rule))
                    passed[rule] = end
                    heappush(waiting, (end, rule))
                    state = self.all.switches[state // width][rule]
            elif at == len(codes):
                return sorted(found, key=lambda x: (x[0], x[2]))
            while waiting and waiting[0][0] == at:
                state = self.all.switches[state // width][len(self.rules) + heappop(waiting)[1]]
