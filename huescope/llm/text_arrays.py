"""Words and hashes of many texts at once, as NumPy arrays over their UTF-8 bytes.

Texts arrive as Arrow columns.  They are handled in blocks of a few hundred
kilobytes, so memory does not depend on the batch size, and no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), dtype=np.uint64)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def powers(n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << max(n, BLOCK_BYTES).bit_length()
        _powers = np.ones((2, size), dtype=np.uint64)
        _powers[0, 1:], _powers[1, 1:] = _BASE, _INVERSE
        np.multiply.accumulate(_powers, axis=1, out=_powers)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of a byte array, the empty one first."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * powers(len(data) + 1)[0, :len(data)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes give equal hashes wherever they stand."""
    return (prefixes[ends] - prefixes[starts]) * powers(len(prefixes))[1, starts]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as ``first row, bytes, offsets``; a null is an empty text.

    A block holds at most ``BLOCK_BYTES`` unless a single text is longer.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the words: longest runs of word bytes within a text."""
    inside = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[(offsets < len(data))]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = offsets[offsets > 0] - 1
    last[borders] = inside[borders]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed(span_hashes(prefix_hashes(data), starts, ends))


def shingle_hashes(words: np.ndarray, owner: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words of one text, with the text numbers.

    A text with fewer words, but not none, gives one shingle of all its words.
    """
    if not len(words):
        return words, owner
    count = np.bincount(owner)
    place = np.arange(len(words)) - (np.cumsum(count) - count)[owner]
    starts = np.flatnonzero((place + length <= count[owner]) | (place == 0))
    padded = np.append(words, np.zeros(length, dtype=np.uint64))
    texts = np.append(owner, np.full(length, -1))
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(length):
        same = texts[starts + i] == owner[starts]
        total = total * np.uint64(_BASE) + np.where(same, padded[starts + i], np.uint64(i))
    return mixed(total), owner[starts]
