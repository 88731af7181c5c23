"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the memory of a task. A longer text is taken alone.
CHUNK_BYTES = 1 << 20
#: An odd factor for polynomial hashes modulo 2**64, and its inverse.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: A random value for each byte, so that no two bytes are related; A-Z have those of a-z.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of the values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts and its hash, lower-casing A-Z."""
    edge = np.diff(np.concatenate(([True], IS_SPACE[data], [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), out=sums[1:])
    return start, mixed((sums[end] - sums[start]) * powers(INVERSE, len(data) + 1)[start])


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle of them all; a text without words,
    or null, has none. Words are runs of bytes other than ASCII white space.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        # A space after each text keeps words from running into the next text.
        part = np.insert(data[ends[first]:ends[last]], ends[first + 1:last + 1] - ends[first], 0x20)
        at = ends[first:last + 1] - ends[first] + np.arange(last - first + 1)
        start, hashes = word_hashes(part)
        bounds = np.searchsorted(start, at)
        n = max(len(hashes) - words + 1, 0)
        rolled = np.full(n, words, np.uint64)
        for k in range(words):
            rolled = mixed(rolled * np.uint64(FACTOR) + hashes[k:n + k])
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= words:
                yield np.unique(rolled[low:high - words + 1])
            elif high > low:
                one = np.full(1, high - low, np.uint64)
                for k in range(low, high):
                    one = mixed(one * np.uint64(FACTOR) + hashes[k:k + 1])
                yield one
            else:
                yield np.zeros(0, np.uint64)
        first = last
