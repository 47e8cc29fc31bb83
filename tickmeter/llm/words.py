"""Words and five-word shingles of Arrow text columns, as NumPy arrays.

Unless a caller says otherwise, a word is a run of characters other than the
blank and U+0009 to U+000D, with A-Z lower-cased.  All functions work on the UTF-8 bytes of a whole batch at
once, so a worker never runs Python code per word.  NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Kinds of bytes: a word holds bytes of one kind, and kind 0 belongs to no word.
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0


class Words(NamedTuple):
    """Words of a batch; those of text i are rows ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the MurmurHash3 finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_slices(column: pa.Array, max_bytes: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, rows) of about ``max_bytes`` each.

    A longer text makes a slice of its own; no text is cut.
    """
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(len(column), max(stop, start + 1))
        yield start, column.slice(start, stop - start)
        start = stop


def find_words(column: pa.Array, kinds: np.ndarray = SPACED) -> Words:
    """Locate the words of every text in a column slice; ``kinds`` maps each byte to its kind."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, dtype=np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    data = _LOWER[data]
    kind = np.concatenate([kinds[data], np.zeros(1, dtype=np.uint8)])
    changes = np.ones(len(kind), dtype=bool)
    changes[1:] = kind[1:] != kind[:-1]
    changes[bounds] = True
    edges = np.flatnonzero(changes)
    inner = np.flatnonzero(kind[edges])
    starts, ends = edges[inner], edges[np.minimum(inner + 1, len(edges) - 1)]
    return Words(np.searchsorted(starts, bounds), starts, ends, data)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word that depends on the word's bytes alone."""
    n = len(words.data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=total[1:])
    value = (total[words.ends] - total[words.starts]) * _powers(_BASE_INVERSE, n + 1)[words.starts]
    return mix(value + (words.ends - words.starts).astype(np.uint64))


def shingle_hashes(offsets: np.ndarray, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and their offsets by text.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(offsets[:-1] - out[:-1], runs) + np.arange(out[-1])
    last = np.repeat(offsets[1:], runs)
    value = np.zeros(len(first), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        at = first + k
        value = value * np.uint64(_BASE) + np.where(at < last, padded[at], np.uint64(k + 1))
    return mix(value), out
