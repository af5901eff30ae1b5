"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow's UTF-8 buffers.

Words are runs of bytes other than space and U+0009-000D; ASCII capitals count as small letters. No
Python string is made, and the buffer is worked through in blocks, so the memory needed does not
depend on the length of a text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _block_powers(base: np.uint64, count: int) -> np.ndarray:
    return powers(base, count)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def _in_words(part: np.ndarray) -> np.ndarray:
    """Which bytes are not white space."""
    return (part != 0x20) & (part - np.uint8(0x09) > 4)


def _blocks(data: np.ndarray):
    """Cut the buffer into blocks that end at white space."""
    start = 0
    while start < len(data):
        stop = start + BLOCK_BYTES
        while stop < len(data):
            gaps = np.flatnonzero(~_in_words(data[stop:stop + BLOCK_BYTES]))
            if len(gaps):
                stop += int(gaps[0])
                break
            stop += BLOCK_BYTES
        yield start, min(stop, len(data))
        start = stop


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column's texts in order, and each text's offset among them."""
    data, offsets = text_bytes(column)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, stop in _blocks(data):
        part = data[start:stop]
        inside = _in_words(part)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        texts = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        first[texts] = inside[texts]
        begins = np.flatnonzero(first)
        if not len(begins):
            continue
        # A word's hash is a polynomial of its bytes: a difference of running sums over the block, shifted
        # to the word's own start. White space counts as zero.
        size = 1 << max(12, (len(part) - 1).bit_length())
        small = part + (part - np.uint8(ord("A")) < 26) * np.uint8(32)
        sums = np.append(np.cumsum((small + np.uint8(1)) * inside * _block_powers(BASE, size)[:len(part)]), np.uint64(0))
        bounds = sums[begins - 1]
        hashes.append(mix((np.append(bounds[1:], sums[len(part) - 1]) - bounds) * _block_powers(INVERSE, size)[begins]))
        places.append(begins + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def runs_of_words(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of each text, and each text's offset among them.

    A text with fewer words, but at least one, gives one hash of its whole sequence.
    """
    counts = np.diff(offsets)
    n_runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n_runs)])
    starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n_runs)
    left = np.repeat(offsets[1:], n_runs) - starts
    padded = np.append(words, np.zeros(length, np.uint64))
    total = np.zeros(len(starts), np.uint64)
    for k, power in enumerate(powers(BASE, length)):
        total += np.where(k < left, padded[starts + k], np.uint64(0)) * power
    return mix(total, length), out_offsets
