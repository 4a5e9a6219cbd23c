"""A minimal perfect hash over a fixed set of byte strings.

Every string of the set has a slot of its own and no slot stays free, so counts
need no more than an array. Strings are placed in levels: those that meet no
other at their place of a level keep it, the rest go on to the next. One bit a
place tells whether it is taken, and the number of taken ones before it is the
slot. The strings are stored by slot, so that others are recognised as strangers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from .words import mix

PLACES_PER_STRING = 2
MOST_LEVELS = 200


def _digests(strings: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), dtype=np.uint64).reshape(-1, 2)


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(digests[:, 0] + np.uint64(level) * digests[:, 1]) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    def __init__(self, strings: Sequence[bytes]):
        """``strings`` are distinct."""
        digests, left = _digests(strings), np.arange(len(strings))
        self.sizes: list[int] = []
        words, slots = [], []
        while len(left):
            if len(self.sizes) == MOST_LEVELS:
                raise ValueError("the strings are not distinct")
            size = -(-PLACES_PER_STRING * len(left) // 64) * 64
            places = _places(digests[left], len(self.sizes), size)
            alone = np.bincount(places, minlength=size)[places] == 1
            taken = np.zeros(size, dtype=np.uint8)
            taken[places[alone]] = 1
            words.append(np.packbits(taken, bitorder="little").view(np.uint64))
            slots.append(left[alone][np.argsort(places[alone])])
            left = left[~alone]
            self.sizes.append(size)
        self.taken = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.taken), dtype=np.int64) - np.bitwise_count(self.taken)
        self.strings = pa.array(strings, pa.large_binary()).take(pa.array(np.concatenate(slots) if slots else np.zeros(0, np.int64)))

    def __len__(self) -> int:
        return len(self.strings)

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """The slot of each string, -1 for those that are not in the set."""
        slots, left, begin = np.full(len(strings), -1), np.arange(len(strings)), 0
        digests = _digests(strings)
        for level, size in enumerate(self.sizes):
            places = begin + _places(digests[left], level, size)
            word, bit = self.taken[places >> 6], (places & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            smaller = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[here]] = (self.before[places >> 6] + smaller)[here]
            left = left[~here]
            begin += size
        hit = np.flatnonzero(slots >= 0)
        same = pc.equal(self.strings.take(pa.array(slots[hit])), pa.array(strings, pa.large_binary()).take(pa.array(hit)))
        slots[hit[~same.to_numpy(zero_copy_only=False)]] = -1
        return slots
