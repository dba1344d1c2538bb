"""A minimal perfect hash over a fixed set of byte strings, with vectorized lookups."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import hash_strings, splitmix64


class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` using the hash-and-displace algorithm.

    Keys are hashed into ``n`` buckets. In descending order of size, each bucket is assigned a seed
    that maps its keys to free slots. Single-key buckets take the remaining slots, which are encoded
    as negative seeds. A lookup costs one hash, one seed read and one comparison.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._seeds = np.zeros(len(keys), np.int32)
        hashes = hashes[np.argsort(self._bucket(hashes))]
        buckets = self._bucket(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(hashes[bucket_sizes == size].reshape(-1, size), is_free)
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
        self._key_numbers = np.argsort(self.slots(keys))
        self._keys = keys.take(self._key_numbers)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. Strings that are not keys map to arbitrary slots."""
        hashes = hash_strings(strings)
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(
            seeds < 0,
            ~seeds,
            self._bucket(splitmix64(hashes + seeds.astype(np.uint64))),
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the original key array, or -1 if it is not a key."""
        slots = self.slots(strings)
        is_key = pc.equal(self._keys.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self._key_numbers[slots], -1)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _displace(self, pending_hashes: np.ndarray, is_free: np.ndarray) -> None:
        """Assign collision-free seeds to buckets of equal size. ``pending_hashes`` has one row per bucket."""
        for seed in count():
            if not len(pending_hashes):
                return
            slots = self._bucket(splitmix64(pending_hashes + seed))
            slot_counts = np.bincount(slots.ravel())
            can_place = (is_free[slots] & (slot_counts[slots] == 1)).all(axis=1)
            is_free[slots[can_place]] = False
            self._seeds[self._bucket(pending_hashes[can_place, 0])] = seed
            pending_hashes = pending_hashes[~can_place]
