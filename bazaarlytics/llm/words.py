"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  UTF-8 never uses those byte values inside a longer
character, so words are found on the raw bytes.  Each word gets a 64-bit polynomial
hash read off one running sum, which costs a few numpy passes whatever the length and
number of words.  Texts are taken in blocks of bounded size, so memory does not depend
on the size of a record batch; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# Patterned ranges longer than this can agree in the running sum modulo 2**64, so they get a digest instead.
LONG_BYTES = 256

_U = np.uint64
_BASE = 0x9E3779B97F4A7C13  # odd, so that its powers can be divided out again
_SEED = 20_240_229

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalising permutation of 64-bit values (splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    return np.random.default_rng(_SEED).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0..n and those of its inverse modulo 2**64."""
    up = np.full(n + 1, _U(_BASE))
    down = np.full(n + 1, _U(pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class TextBlock:
    """Some consecutive texts: their bytes, and where each text begins and ends."""

    first_row: int
    data: np.ndarray  # uint8
    bounds: np.ndarray  # int64, one more than texts

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``[start, end)``."""
        size = max(BLOCK_BYTES, 1 << int(len(self.data)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_codes()[self.data] * up[: len(self.data)], out=total[1:])
        found = mix((total[end] - total[start]) * down[start])
        for k in np.flatnonzero(end - start > LONG_BYTES).tolist():
            found[k] = int.from_bytes(blake2b(self.data[start[k] : end[k]], digest_size=8).digest(), "little")
        return found


@dataclass
class Words:
    """The words of a block: byte ranges, hashes, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # int64, one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a text column into blocks of at most ``block_bytes``, a text at least."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextBlock(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words, and each text's range of words.

    Texts lie side by side in a block without white space between them, so a text's
    first byte always begins a word of its own.
    """
    inside = ~_SPACE[block.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = block.bounds[:-1][np.diff(block.bounds) > 0]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, block.bounds)


def hashed_words(block: TextBlock, lower: bool = False) -> Words:
    """Find and hash a block's words, A-Z as a-z if ``lower``."""
    start, end, bounds = find_words(block)
    source = TextBlock(0, LOWER[block.data], block.bounds) if lower else block
    return Words(start, end, source.hashes(start, end), bounds)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text of each.

    The run at word ``i`` is kept at its place, so the second result also tells the
    first word: it is the sorted list of positions.
    """
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = run * _U(_BASE) + words.hash[k : k + n]
    room = np.repeat(words.bounds[1:], words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= room)
    return mix(run[at]), at
