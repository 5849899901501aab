"""A minimal perfect hash over 64-bit keys, as plain numpy arrays.

Keys are placed level by level: on each level a key claims one bit of a table twice as large
as the number of keys left, and keys that collide go on to the next level. The rank of a
key's bit among all set bits is its number, from 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

SPREAD = 2
ODD = np.uint64(0x9E3779B97F4A7C15)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * ODD
    mixed ^= mixed >> np.uint64(32)
    mixed *= ODD
    mixed ^= mixed >> np.uint64(29)
    return mixed % np.uint64(size)


class MinimalHash:
    """Numbers ``n`` distinct keys from 0 to n - 1; other keys get some number or -1."""

    def __init__(self, bits: bytes, sizes: list[int]):
        self.sizes = sizes
        self.words = np.frombuffer(bits, dtype=np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)])

    @staticmethod
    def build(keys: np.ndarray) -> tuple[bytes, list[int]]:
        """The bit table and the level sizes for distinct ``keys``."""
        levels, sizes = [], []
        while len(keys):
            size = -(-SPREAD * len(keys) // 64) * 64
            at = _positions(keys, len(sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return (np.concatenate(levels).tobytes() if levels else b""), sizes

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, dtype=np.int64)
        left, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = _positions(keys[left], level, size) + np.uint64(offset)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self.before[word] + np.bitwise_count(below)
            found[left[hit]] = rank[hit]
            left, offset = left[~hit], offset + size
        return found
