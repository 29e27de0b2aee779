"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm.

Keys are hashed into small groups. Each group gets a *pilot*: a seed that maps all its keys to free
slots or, for a single key, the bitwise complement of its slot. The n keys fill exactly n slots, and
a lookup reads only one pilot. See Belazzougui et al., "Hash, Displace, and Compress" (2009).
"""

from itertools import count

import numpy as np

from meterflow.llm.batches import run_starts

PILOT = np.dtype("<i4")

_KEYS_PER_GROUP = 2


def pilot_count(n_keys: int) -> int:
    """Return the number of pilots needed for `n_keys` keys."""
    return n_keys // _KEYS_PER_GROUP + 1


def hash_to_groups(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's group, which is its index into the pilot array."""
    return _seeded_hash(keys, 0, pilot_count(n_keys))


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given one pilot per key. An unknown key maps to another key's slot."""
    return np.where(pilots < 0, ~pilots, _seeded_hash(keys, pilots, n_keys))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map each key to a unique slot. Keys must be distinct."""
    n_keys = len(keys)
    if len(run_starts(np.sort(keys))) < n_keys:
        raise ValueError("The keys of a perfect hash must be distinct")
    pilots = np.zeros(pilot_count(n_keys), PILOT)
    groups = hash_to_groups(keys, n_keys)
    order = np.argsort(groups, kind="stable")
    keys, groups = keys[order], groups[order]
    group_sizes = np.bincount(groups)[groups]
    is_occupied = np.zeros(n_keys, bool)
    # Place the largest groups first, while most slots are free. Same-size groups try seeds together.
    for size in range(group_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(group_sizes == size).reshape(-1, size)
        seeds = count(1)
        while len(pending):
            seed = next(seeds)
            slots = _seeded_hash(keys[pending], seed, n_keys)
            _, inverse_indices, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            is_unique = slot_counts[inverse_indices].reshape(slots.shape) == 1
            is_collision_free = (is_unique & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pilots[groups[pending[is_collision_free, 0]]] = seed
            pending = pending[~is_collision_free]
    pilots[groups[group_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots


def _seeded_hash(
    keys: np.ndarray, seeds: np.ndarray | int, n_buckets: int
) -> np.ndarray:
    # Constants are from the SplitMix64 generator.
    mixed = (
        keys.astype(np.uint64)
        + np.atleast_1d(seeds).astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return ((mixed ^ mixed >> 31) % n_buckets).astype(np.int64)
