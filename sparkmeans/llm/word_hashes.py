"""Hashes of words and word sequences, computed for whole Arrow batches at once.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, with
A-Z read as a-z. Its hash is a polynomial over its bytes modulo 2^64, which
prefix sums yield for all words of a block together. Equal words have equal
hashes; different ones collide about once in 2^64 pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


VALUES = mix(np.arange(1, 257, dtype=np.uint64))
VALUES[65:91] = VALUES[97:123]


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hash_block(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``; ``cuts`` are places where a text begins."""
    word = ~WHITE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    begins[cuts] = word[cuts]
    inner = cuts[cuts > 0]
    ends[inner - 1] = word[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    size = max(BLOCK, 1 << int(len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * _powers(BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * _powers(INVERSE, size)[first]), first


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (and, last, their number).

    Null texts have no words. Work goes on in blocks of about 0.5 MB, cut between texts or, in a
    longer text, at white space.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    hashes, firsts = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + BLOCK, end)
        if stop < end:
            text = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if text > at:
                stop = text
            else:
                while stop < end and not WHITE[data[stop]] and stop not in offsets:
                    stop += 1
        inside = offsets[(offsets >= at) & (offsets < stop)] - at
        found, first = _hash_block(data[at:stop], np.unique(np.append(inside, 0)))
        hashes.append(found)
        firsts.append(first + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on; the last size - 1 have none."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : i + len(total)]
    return mix(total + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    words, starts = word_hashes(texts)
    shingles = sequence_hashes(words, size)
    sets = []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if end - begin >= size:
            sets.append(np.unique(shingles[begin : end - size + 1]))
        else:
            sets.append(sequence_hashes(words[begin:end], end - begin) if end > begin else shingles[:0])
    return sets
