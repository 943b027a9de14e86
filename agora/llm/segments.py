"""Words, lines and shingles of many texts at once, as numpy arrays.

Texts arrive as Arrow columns. Their UTF-8 bytes lie one after the other in
one buffer, so words and lines are found, hashed and compared for hundreds of
texts in one numpy call. A very long text forms a chunk of its own; nothing
is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 1 << 12
LONG_BYTES = 256
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


class Segments(NamedTuple):
    """Words or lines: the text each belongs to, and its byte range in the chunk."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def chunks(column: pa.Array) -> Iterator[Chunk]:
    """The texts of an Arrow string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, rows)
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(chunk: Chunk, separators: bytes = WHITE_SPACE) -> Segments:
    """Longest runs of bytes that are not ``separators`` (ASCII), in order."""
    letter = np.ones(256, bool)
    letter[list(separators)] = False
    inside = letter[chunk.data]
    edges = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    closing = edges[1:] - 1
    ends[closing] = inside[closing]
    start = np.flatnonzero(begins)
    return Segments(_text_of(chunk, start), start, np.flatnonzero(ends) + 1)


def lines(chunk: Chunk) -> Segments:
    """The pieces between line feeds; every text has at least one."""
    feeds = np.flatnonzero(chunk.data == 10)
    text = _text_of(chunk, feeds)
    start = np.concatenate([chunk.offsets[:-1], feeds + 1])
    end = np.concatenate([feeds, chunk.offsets[1:]])
    owner = np.concatenate([np.arange(chunk.size), text])
    # The n-th start of a text meets its n-th end.
    by_start = np.lexsort((start, owner))
    by_end = np.lexsort((end, np.concatenate([text, np.arange(chunk.size)])))
    return Segments(owner[by_start], start[by_start], end[by_end])


def _text_of(chunk: Chunk, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(chunk.offsets, at, "right") - 1


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length + 1, _BASE, np.uint64)
    down = np.full(length + 1, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hashes(data: np.ndarray, segments: Segments) -> np.ndarray:
    """A 64-bit hash of each segment's bytes, the same in every process.

    Different long segments can be made to have equal sums, whatever the base,
    so those of ``LONG_BYTES`` or more go through blake2b.
    """
    length = len(data)
    up, down = _powers(max(CHUNK_BYTES, 1 << max(0, length - 1).bit_length()))
    sums = np.zeros(length + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:length], out=sums[1:])
    size = (segments.end - segments.start).astype(np.uint64)
    found = mixed((sums[segments.end] - sums[segments.start]) * down[segments.start] + size)
    for k in np.flatnonzero(size >= LONG_BYTES).tolist():
        text = data[segments.start[k] : segments.end[k]].tobytes()
        found[k] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
    return found


def windows(text: np.ndarray, word_hash: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``width`` words that lies in one text."""
    count = len(word_hash) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = word_hash[:count].copy()
    for k in range(1, width):
        rolled = rolled * np.uint64(_BASE) + word_hash[k : k + count]
    first = np.flatnonzero(text[:count] == text[width - 1 :])
    return first, mixed(rolled[first])


def per_text(chunk: Chunk, text: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sums by text, as whole numbers."""
    return np.bincount(text, weights, minlength=chunk.size).astype(np.int64)


def tagged(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Text number and the top 52 bits of a hash in one sortable key."""
    return (text.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12))
