"""Words of many texts at once, as numpy arrays over one shared byte buffer.

Splitting and hashing run over whole Arrow string columns instead of one
Python object per word. A word is a maximal run of bytes outside a separator
set; every separator is ASCII, so working on UTF-8 bytes gives the same words
as working on characters. Hashes are 64-bit and depend on the bytes alone, so
every task of every job computes the same hash for the same word.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is not a digit or a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    return tuple(
        np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64))
    )


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ np.uint64(seed * _BASE % 2**64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a run of texts.

    ``data`` holds the texts' bytes, each text followed by one line feed;
    ``start`` and ``end`` are byte positions of each word, ``text_word[i]`` is
    the index of text i's first word (with one more entry for the end), and
    ``text_byte`` likewise for bytes.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACES, lower: bool = False):
        text = pa.large_string()
        joined = pc.binary_join_element_wise(
            pc.fill_null(texts.cast(text), ""), pa.scalar("", text), pa.scalar("\n", text)
        )
        _, offsets, data = joined.buffers()
        n = len(joined)
        bounds = np.frombuffer(offsets, dtype=np.int64, count=n + 1 + joined.offset)[joined.offset :]
        raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if n else np.zeros(0, np.uint8)
        self.text_byte = bounds - bounds[0] if n else np.zeros(1, np.int64)
        table = np.arange(256, dtype=np.uint8)
        if lower:
            table[ord("A") : ord("Z") + 1] += 32
            raw = table[raw]
        self.data = raw
        inside = np.ones(256, dtype=np.int8)
        inside[list(separators)] = 0
        word = np.empty(len(raw) + 1, dtype=np.int8)
        word[0] = 0
        inside.take(raw, out=word[1:])
        flips = np.flatnonzero(word[1:] != word[:-1])
        self.start, self.end = flips[0::2], flips[1::2]
        self.text_word = np.searchsorted(self.start, self.text_byte)

    def __len__(self) -> int:
        return len(self.start)

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.text_word)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_word) - 1), self.per_text())

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of as many of its first bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        up, down = _powers(1 << max(20, int(len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=sums[1:])
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        return mix((sums[end] - sums[self.start]) * down[self.start])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes; entry i covers words i to i + size - 1."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    runs, width, total, covered = words, 1, None, 0
    while True:  # runs of 1, 2, 4, ... words are joined by the binary digits of size
        if size & width:
            total = runs if total is None else _join(total, runs[covered:])
            covered += width
        if covered == size:
            return total[: len(words) - size + 1]
        runs, width = _join(runs, runs[width:]), 2 * width


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left[: len(right)] * _LEFT + right[: len(left)] * _RIGHT
    return both ^ (both >> np.uint64(29))


def text_windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``size`` words that lies inside one text."""
    runs = window_hashes(hashes, size)
    last = np.repeat(words.text_word[1:], words.per_text())[: len(runs)]
    start = np.flatnonzero(np.arange(len(runs)) + size <= last)
    return start, runs[start]


def in_slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each, to bound memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    place = np.cumsum(lengths + 1) // size
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
