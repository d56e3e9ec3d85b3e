"""Whole columns of text as NumPy byte arrays: words, spans and 64-bit hashes without a Python string per word.

Arrow hands Python workers each string column as one UTF-8 buffer with offsets. The helpers here
split that buffer into words and hash them in vectorised steps, which costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds the temporary arrays.
CHUNK_BYTES = 400_000

_rng = np.random.default_rng(20_240_817)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _rng.integers(0, 2**64, 1 << 16, dtype=np.uint64) | np.uint64(1)
_BLOCK = _rng.integers(0, 2**64, 1 << 16, dtype=np.uint64) | np.uint64(1)
_BLOCK[0] = 1  # short spans hash alike with and without long ones beside them
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]

#: Bytes 0x20 and 0x09 to 0x0D separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Texts:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of text i; ``first`` is its row."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; NULL counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + chunk_bytes, "right")) - 1)
        j = min(j, n)
        yield Texts(raw[at[i] : at[j]], at[i : j + 1] - at[i], i)
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans that lie one after another in ``data``; equal bytes give equal hashes.

    The hash is a sum of random byte values times random place values, so no chosen order of the
    bytes cancels out. ``fold_case`` treats A-Z as a-z.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.cumsum(lengths)
    begin = ends - lengths
    place = np.arange(ends[-1], dtype=np.int64)
    where = place + np.repeat(starts - begin, lengths)
    place -= np.repeat(begin, lengths)
    terms = (_LOWER if fold_case else _BYTE)[data[where]]
    terms *= _PLACE[place & 0xFFFF]
    if lengths.max() > 1 << 16:
        terms *= _BLOCK[(place >> 16) & 0xFFFF]
    return mix(np.add.reduceat(terms, begin) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_spans(texts: Texts, separates: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the words of all texts, and the text each lies in; ``separates`` marks the bytes between words."""
    n = len(texts.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~separates[texts.data]
    edge = np.zeros(n + 1, bool)  # where a text begins, a word can't go on
    edge[texts.offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    return starts, ends - starts, np.searchsorted(texts.offsets, starts, "right") - 1


def combined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long hash arrays, depending on their order."""
    h = parts[0]
    for x in parts[1:]:
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + x)
    return h
