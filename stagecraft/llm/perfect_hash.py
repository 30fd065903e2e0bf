"""Minimal perfect hashing of sets of 64-bit keys with numpy.

``n`` keys get the numbers 0 to ``n - 1``, each once, from about four bits a
key. Keys are hashed into a bit array twice their number; a key that is alone
at its bit is done, the others go on to the next, smaller array. A key's number
is the number of set bits before its own. A key outside the set gets -1 or the
number of another key, so callers compare it with the key of that number.
"""

from __future__ import annotations

import struct

import numpy as np

from stagecraft.llm.words import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers the keys of a fixed set without gaps."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct ``keys`` (unsigned 64-bit)."""
        sizes, words = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = _places(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(words))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        out = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = start + _places(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            out[left[here]] = self.before[at[here] >> 6] + np.bitwise_count(below)
            left, start = left[~here], start + size
        return out

    def to_bytes(self) -> bytes:
        return struct.pack(f"<q{len(self.sizes)}q", len(self.sizes), *self.sizes) + self.words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = struct.unpack_from("<q", data)[0]
        return cls(list(struct.unpack_from(f"<{n}q", data, 8)), np.frombuffer(data, "<u8", offset=8 + 8 * n))
