"""Suffix automaton over words, for matching statistics against reference text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of consecutive words of the sequences added to it."""

    def __init__(self) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(following)
        return len(self._length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs that end at ``state`` plus ``word`` a state of their own."""
        copy = self._state(self._length[state] + 1, self._link[target], dict(self._next[target]))
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def add(self, words: Sequence[bytes]) -> None:
        """Add a sequence; runs never reach across sequences."""
        last = 0
        for word in words:
            known = self._next[last].get(word)
            if known is not None:
                fits = self._length[known] == self._length[last] + 1
                last = known if fits else self._split(last, word, known)
                continue
            new = self._state(self._length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                target = self._next[state][word]
                fits = self._length[target] == self._length[state] + 1
                self._link[new] = target if fits else self._split(state, word, target)
            last = new

    def matching_statistics(self, words: Sequence[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known run that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            following = self._next[state].get(word)
            if following is None:
                length = 0
            else:
                state = following
                length += 1
            yield length
