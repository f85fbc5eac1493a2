"""Lists of different lengths, kept as one flat array and one array of lengths."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flat positions of the spans ``starts[i] .. starts[i] + lengths[i] - 1``, span after span."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class SpanCache(dict):
    """Remembers one list of numbers for each distinct word, so each word is worked out once.

    ``work_out`` gets the new words and returns their lists as (flat values, lengths).
    The cache starts afresh once it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, work_out: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        super().__init__()
        self.work_out, self.limit = work_out, limit
        self.fresh: list[bytes] = []
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.values = self.starts = self.lengths = None

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(word)
        self[word] = len(self)
        return len(self) - 1

    def lists(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all words of each text, joined: (flat values, values per text)."""
        if len(self) > self.limit:
            self.forget()
        split: list[bytes] = []
        ends = [0]
        for text in texts:
            split += (text or b"").split()
            ends.append(len(split))
        words = np.fromiter(map(self.__getitem__, split), np.int64, len(split))
        if self.fresh or self.values is None:
            values, lengths = self.work_out(self.fresh)
            self.fresh = []
            if self.values is None:
                self.values, self.lengths = values, lengths
            else:
                self.values = np.concatenate((self.values, values))
                self.lengths = np.concatenate((self.lengths, lengths))
            self.starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[words]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        return self.values[positions(self.starts[words], lengths)], np.diff(sums[ends])
