"""Hashed word shingles of many texts at a time, with array operations instead of loops over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = [9, 10, 11, 12, 13, 32]
#: Bytes of text that are worked on together.
STEP = 1 << 20
_random = np.random.default_rng(20240229)
#: A random number for each byte.
BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, but capitals A to Z have the number of their small letter.
VALUES = BYTES.copy()
VALUES[65:91] = VALUES[97:123]
BASE = int(_random.integers(2**61, 2**62)) * 4 + 3
SPACES = np.zeros(256, bool)
SPACES[SPACE_BYTES] = True


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = powers(BASE, n), powers(pow(BASE, -1, 2**64), n)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The same numbers with every bit spread over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as UTF-8 bytes in a row, and where each one starts, with the end of the last.
    Missing texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts between ``offsets``, and how many words come before each text."""
    offsets = offsets - offsets[0]
    word = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1
    up, down = Powers.first(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * up[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words. A text of fewer words has
    one shingle of all of them, and none if it has no words."""
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP, "right")) - 1)
        words, first = word_hashes(data[offsets[at]:offsets[to]], offsets[at:to + 1])
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        whole = sum((padded[i:i + len(words)] * factors[i] for i in range(width)), np.zeros(len(words), np.uint64))
        whole = mixed(whole)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(whole[a:b - width + 1])
            else:
                short = sum(int(w) * int(m) for w, m in zip(words[a:b], factors)) + int(b - a)
                yield mixed(np.array([short % 2**64][:int(b - a)], np.uint64))
        at = to
