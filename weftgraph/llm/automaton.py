"""A generalised suffix automaton over word sequences."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """All word runs of a set of items, with the runs that count as a leak.

    ``scan`` follows a text through the automaton and always knows the longest
    run ending at the current word that occurs in some item. A run counts once
    it has ``window`` words, or ``coverage`` of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int, coverage: float = 1.0):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.leaks: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            self._mark(name, words, min(window, max(1, -int(-coverage * len(words) // 1))))
        # The longest suffix of each state (itself included) that has leaks.
        self.leak_at = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.leak_at[state] = state if state in self.leaks else self.leak_at[self.link[state]]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state that holds exactly ``parent``'s longest run plus ``word``."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        clone = self._copy(child, self.length[parent] + 1)
        self.link[child] = clone
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new = len(self.next) - 1
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _mark(self, name: str, words: list[bytes], size: int) -> None:
        state = length = 0
        for word in words:
            state, length = self.next[state][word], length + 1
            if length > size:
                length = size
            while self.length[self.link[state]] >= length:
                state = self.link[state]
            if length == size:
                self.leaks.setdefault(state, {}).setdefault(size, set()).add(name)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Leaked word intervals (end exclusive, merged) and the items found."""
        step, link, length, leak_at = self.next, self.link, self.length, self.leak_at
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, start=1):
            then = step[state].get(word)
            while then is None and state:
                state = link[state]
                matched = length[state]
                then = step[state].get(word)
            if then is None:
                continue
            state, matched = then, matched + 1
            leak = leak_at[state]
            while leak:
                for size, names in self.leaks[leak].items():
                    if size <= matched:
                        found |= names
                        start = at - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, at))
                leak = leak_at[link[leak]]
        return spans, found
