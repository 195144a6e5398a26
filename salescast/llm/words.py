"""Words of many texts at once, as NumPy arrays over one UTF-8 buffer.

A word is a run of bytes other than space and the controls tab to carriage return. These
separators are single bytes in UTF-8, so cutting the encoded text never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words as a regular expression over characters.
WORD_SEPARATORS = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BLOCK = 1 << 20  # bytes hashed at a time, so that temporary arrays stay small
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers


class Words:
    """Word positions of a batch of texts: word k is ``data[starts[k]:ends[k]]``.

    The words of text i have the numbers ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        space = _IS_SPACE[data]
        breaks = np.zeros(len(data) + 1, dtype=bool)
        breaks[offsets] = True
        before = breaks[:-1].copy()
        before[1:] |= space[:-1]
        after = breaks[1:].copy()
        after[:-1] |= space[1:]
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(~space & after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes in every batch."""
        out = np.empty(len(self), dtype=np.uint64)
        k = 0
        while k < len(self):
            at = self.starts[k]
            stop = max(k + 1, int(np.searchsorted(self.ends, at + _BLOCK, side="right")))
            size = int(self.ends[stop - 1] - at)
            up, down = _powers_of_base(max(size, _BLOCK))
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[self.data[at : at + size]] * up[:size], out=sums[1:])
            s, e = self.starts[k:stop] - at, self.ends[k:stop] - at
            out[k:stop] = mix((sums[e] - sums[s]) * down[s])
            k = stop
        return out


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text begins; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``most_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop
