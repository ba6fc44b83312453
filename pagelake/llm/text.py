"""Vectorised tokenising of text columns inside Arrow tasks.

Texts are handled as one UTF-8 buffer with document offsets. Every function
works on a block of whole documents, so memory follows the block (a few MB, or
one document if that is longer), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_set(ranges: list[tuple[int, int]]) -> np.ndarray:
    """True for every byte outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Words split at white space: space and the control characters from tab to carriage return.
SPACE_WORDS = _byte_set([(0x20, 0x20), (0x09, 0x0D)])
#: Words of letters and digits; every character beyond ASCII counts as a letter.
ALNUM_WORDS = _byte_set([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i below size."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` gets the hash of any byte span."""
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length()) + 1
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_CODES[data] * _powers(size)[0][: len(data)], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes."""
    size = max(BLOCK_BYTES, 1 << int(len(sums) - 1).bit_length()) + 1
    return mix((sums[ends] - sums[starts]) * _powers(size)[1][starts])


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each document; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole documents of about ``size`` bytes, or one longer document, each."""
    for batch in batches:
        data, offsets = buffer_of(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
            end = min(end, start + BLOCK_ROWS)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each document's range of words.

    Words never cross documents; ``in_word`` says which bytes belong to words.
    """
    inside = in_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and each document's range of words."""
    data = _LOWER[data]
    starts, ends, ranges = word_spans(data, offsets, in_word)
    return span_hashes(prefix_codes(data), starts, ends), ranges


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words, also across documents."""
    count = max(0, len(words) - length + 1)
    grams = np.full(count, length, dtype=np.uint64)
    for shift in range(length):
        grams = grams * _BASE + words[shift : shift + count]
    return mix(grams)


def ranges_to_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integers of the ranges [start, start + length)."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(total, dtype=np.int64) + shift
