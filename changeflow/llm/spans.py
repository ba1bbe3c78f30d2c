"""Words of many texts at once, as byte spans with 64-bit hashes.

Text reaches the workers as Arrow columns: one buffer of UTF-8 bytes and the offsets of
its texts.  The functions here work on these buffers with numpy, so no text is turned
into Python strings.  Every byte of a non-ASCII character is 0x80 or more, so tables
over the 256 byte values can state any word pattern that treats non-ASCII characters
alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the working arrays take about 40 times as much.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the byte values inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes that are not a space, tab, line feed, vertical tab, form feed or carriage return.
NOT_BLANK = ~byte_table((0x20, 0x20), (0x09, 0x0D))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    if len(_powers[base]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


@dataclass
class Chunk:
    """Some whole texts of a column: rows ``first`` to ``last`` (exclusive) and their bytes."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a text column into runs of whole texts; a longer text makes a chunk of its own.  Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, last, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Spans of the words of a chunk in text order; ``per_text`` has each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray


def words(
    chunk: Chunk, in_word: np.ndarray, fold: np.ndarray | None = None, breaks: tuple[np.ndarray, np.ndarray] | None = None
) -> Words:
    """Longest runs of ``in_word`` bytes, hashed after ``fold`` maps their bytes.

    ``breaks``, two byte tables, also starts a word between a byte of the first and one of the second.
    """
    data = chunk.data if fold is None else fold[chunk.data]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = in_word[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:n]
    before[chunk.bounds] = False
    if breaks is not None and n:
        before[1:n] &= ~(breaks[0][data[:-1]] & breaks[1][data[1:]])
    start = np.flatnonzero(inside & ~before)
    # A word ends where the next byte is outside, or begins another word or text.
    goes_on = np.zeros(n + 1, bool)
    goes_on[:n] = (inside & before)[1:]
    end = np.flatnonzero(inside & ~goes_on) + 1
    return Words(start, end, span_hashes(prefix_sums(data), start, end), np.searchsorted(start, chunk.bounds))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a polynomial over the bytes, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(sums))[start])
