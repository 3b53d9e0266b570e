"""Minimal perfect hash function for 128-bit keys, using about 3.5 bits per key.

Implements the construction from Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets" (2017). Keys are hashed into a bit array. Keys without a collision set their bit, and the rest
move to a smaller array at the next level. A key's slot is its rank: the number of set bits before its own.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_KEY = 2
_ONE = np.uint64(1)


class PerfectHash(NamedTuple):
    """Minimal perfect hash, stored as the concatenated bit arrays of all levels and their sizes in bits."""

    bits: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from one or more distinct keys, each a row of two 64-bit integers."""
        levels = []
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<i8")
        return cls(bits, np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n indexed keys to a unique slot in [0, n). Unknown keys get an arbitrary slot in that range."""
        bits = self.bits.view(np.uint64)
        popcounts = np.bitwise_count(bits).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_idx, bit_idx = np.divmod(
                level_offset + _places(keys[pending], level, size), 64
            )
            bit_mask = _ONE << bit_idx.astype(np.uint64)
            is_set = bits[word_idx] & bit_mask != 0
            slots[pending[is_set]] = (
                word_ranks[word_idx]
                + np.bitwise_count(bits[word_idx] & (bit_mask - _ONE))
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    first, second = keys.astype(np.uint64).T
    return (
        _splitmix64(_splitmix64(first + np.uint64(level)) ^ second) % np.uint64(size)
    ).astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
