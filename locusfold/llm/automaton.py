"""Generalised suffix automaton over sequences of numbers.

A state stands for all substrings of the sequences that end in the same places;
``length`` is its longest one and ``link`` the state of the longest suffix that
ends in further places too. Most states have one transition (``symbol`` to
``after``); the rest of a branching state's transitions are in ``more``. All of
it is flat arrays and one small dictionary, so it travels to tasks as plain data.
"""

from __future__ import annotations

from array import array


class Automaton:
    def __init__(self):
        self.length, self.link = array("i", [0]), array("i", [-1])
        self.symbol, self.after, self.more = array("i", [-1]), array("i", [-1]), {}

    def step(self, state: int, symbol: int) -> int:
        """The state after ``symbol``, or -1."""
        if self.symbol[state] == symbol:
            return self.after[state]
        return self.more[state].get(symbol, -1) if state in self.more else -1

    def _point(self, state: int, symbol: int, to: int) -> None:
        if self.symbol[state] in (symbol, -1):
            self.symbol[state], self.after[state] = symbol, to
        else:
            self.more.setdefault(state, {})[symbol] = to

    def _add(self, length: int, like: int | None = None) -> int:
        new = len(self.length)
        self.length.append(length)
        self.link.append(-1 if like is None else self.link[like])
        self.symbol.append(-1 if like is None else self.symbol[like])
        self.after.append(-1 if like is None else self.after[like])
        if like in self.more:
            self.more[new] = dict(self.more[like])
        return new

    def _exactly(self, before: int, symbol: int) -> int:
        """The state whose longest substring is that of ``before`` plus ``symbol``, parted from a longer one if need be."""
        found = self.step(before, symbol)
        if self.length[found] == self.length[before] + 1:
            return found
        part = self._add(self.length[before] + 1, like=found)
        self.link[found] = part
        while before >= 0 and self.step(before, symbol) == found:
            self._point(before, symbol, part)
            before = self.link[before]
        return part

    def add(self, sequence: list[int]) -> int:
        """Take in a sequence; return the state of the whole of it."""
        last = 0
        for symbol in sequence:
            if self.step(last, symbol) >= 0:
                last = self._exactly(last, symbol)
                continue
            new, before = self._add(self.length[last] + 1), last
            while before >= 0 and self.step(before, symbol) < 0:
                self._point(before, symbol, new)
                before = self.link[before]
            self.link[new] = self._exactly(before, symbol) if before >= 0 else 0
            last = new
        return last
