"""Vectorised word work on Arrow text columns.

The operators that read whole texts do so in `mapInArrow` tasks. These helpers cut the arriving batches into pieces
of a few megabytes, find every word of a piece at once and hash words and runs of words with numpy, so that no Python
statement runs per word and memory follows the piece, not the table.

Words are runs of bytes of one class. Both classes below treat every byte of a non-ASCII character alike, so working
on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Anything but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """The words of a piece: `data[start:end]` holds a word's bytes; row r has words `first[r]` to `first[r + 1]`."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, start: int, end: int) -> str:
        """Words `start` to `end`, joined by one space."""
        data = self.data
        return b" ".join(
            [data[a:b].tobytes() for a, b in zip(self.start[start:end].tolist(), self.end[start:end].tolist())]
        ).decode()


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds at most `most` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes, padded by eight, and the offsets of its rows; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    out = np.zeros(size + 8, np.uint8)
    if size:
        found = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        out[:size] = _LOWER[found] if lower else found
    return out, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values that crosses no row bound."""
    size = len(inside)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < size]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def find_words(column: pa.Array, kind: np.ndarray, lower: bool = False) -> Words:
    """Every word of the column's texts: the longest runs of bytes of the given class."""
    data, offsets = text_bytes(column, lower)
    start, end = runs(kind[data[: len(data) - 8]], offsets)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(_BASE)
    x ^= x >> np.uint64(29)
    x *= _STEP
    x ^= x >> np.uint64(32)
    return x


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each non-empty span of the padded bytes."""
    if not len(start):
        return np.zeros(0, np.uint64)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    salt = 1 + 1000003 * seed
    value = eights[start] & _LOW_BYTES[np.minimum(8, length)]
    value ^= np.uint64(salt * int(_STEP) % (1 << 64))
    total = mix(value)
    long = np.flatnonzero(length > 8)
    if len(long):
        parts = (length[long] - 1) >> 3
        first = np.cumsum(parts) - parts
        part = np.arange(1, int(parts.sum()) + 1) - np.repeat(first, parts)
        at = np.repeat(start[long], parts) + 8 * part
        value = eights[at] & _LOW_BYTES[np.minimum(8, np.repeat(end[long], parts) - at)]
        value ^= (part + salt).astype(np.uint64) * _STEP
        total[long] += np.add.reduceat(mix(value), first)
    total += length.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return mix(total)


def hash_words(words: Words, seed: int = 0) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end, seed)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` consecutive word hashes, by doubling; row bounds are the caller's to respect."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    done, total, block, size = 0, None, hashes, 1
    while True:
        if length & size:
            if total is None:
                total = block
            else:
                count = len(hashes) - done - size + 1
                total = total[:count] * np.uint64(pow(_BASE, size, 1 << 64)) + block[done : done + count]
            done += size
        if done == length:
            return mix(total.copy())
        block = block[: len(block) - size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


def within_rows(words: Words, length: int) -> np.ndarray:
    """The words at which a run of `length` words starts that ends in the same row."""
    last = np.repeat(words.first[1:], words.counts) - length
    at = np.arange(len(words.start))
    return at[at <= last]


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in any of the spans."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
