"""Words of many texts as flat NumPy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13.
No Python string is made per word: a batch of texts becomes one array of 64-bit
word hashes plus the number of words of each text.  Equal words have equal hashes
in every batch, process and machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# _KEEP[n] keeps the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Text is hashed in blocks of about this many bytes, which bounds the memory.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class WordBatch:
    """``hashes`` of all words in order; text ``i`` owns words ``starts[i]:starts[i + 1]``.

    ``begin`` and ``end`` are the words' byte positions in ``data``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and each text's offsets; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, lane: int = 0) -> WordBatch:
    """Split texts into words and hash each; ``lane`` picks one of two independent hashes."""
    data, bounds = text_bytes(texts)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    # Texts touch each other in the buffer: a word also ends where its text ends.
    change = solid[1:] != solid[:-1]
    inner = np.unique(bounds[1:-1])
    glued = inner[solid[inner] & solid[inner + 1]] if len(data) else inner[:0]
    edges = np.flatnonzero(change)
    begin = np.sort(np.concatenate((edges[::2], glued)))
    end = np.sort(np.concatenate((edges[1::2], glued)))
    starts = np.searchsorted(begin, bounds)
    return WordBatch(_hash_spans(data, begin, end, lane), starts, begin, end, data)


def _hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lane: int) -> np.ndarray:
    """Hash byte spans eight bytes at a time, all spans at once."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    loads = np.ndarray((len(data) + 1,), np.uint64, padded, strides=(1,))
    size = end - begin
    hashes = mix(size.astype(np.uint64) + np.uint64(lane * 1000 + 1))
    live, at = slice(None), begin
    while len(at):
        left = end[live] - at
        hashes[live] = mix(hashes[live] ^ (loads[at] & _KEEP[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at = at[more] + 8
    return hashes


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices whose ``column`` holds about ``size`` bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def double(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of runs of ``2 * length`` words from those of ``length`` words, by first word.

    Runs near the end wrap past the last word; callers mask those that leave their text.
    """
    return hashes * np.uint64(0xD6E8FEB86659FD93 + 2 * length) + np.roll(hashes, -length)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word, wrapping like ``double``."""
    if length == 1:
        return hashes
    half = window_hashes(hashes, length // 2)
    whole = double(half, length // 2)
    return whole if length % 2 == 0 else whole * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, 1 - length)


def inside(starts: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether the run of ``length`` words from it stays within its text."""
    last = np.repeat(starts[1:], np.diff(starts))
    return np.arange(len(last)) + length <= last
