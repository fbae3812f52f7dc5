"""Cuckoo filters over arrays of 128-bit keys.

A filter answers "maybe held" or "surely not held" with two bytes a key, and
unlike a Bloom filter it can forget a key again.  A filter is a list of layers:
when the last layer has no room for a batch of keys, a new one is added, so
growth never loses a key and needs no look at the keys held before.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.8
MAX_KICKS = 200


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key's 16-bit tag (never 0) and its two buckets; buckets is a power of two."""
    words = keys.view("<u8").reshape(-1, 2)
    tags = np.maximum(words[:, 0] & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
    first = ((words[:, 0] >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
    return tags, first, _other(first, tags, buckets)


def _other(bucket: np.ndarray, tags: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ ((tags.astype(np.int64) * 0x5BD1E995) & (buckets - 1))


def _put(table: np.ndarray, tags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fill free slots of the buckets `at`; returns which tags found no place."""
    waiting = np.ones(len(tags), dtype=bool)
    for slot in range(SLOTS):
        open_ = np.flatnonzero(waiting & (table[at, slot] == 0))
        _, one_each = np.unique(at[open_], return_index=True)
        taken = open_[one_each]
        table[at[taken], slot] = tags[taken]
        waiting[taken] = False
    return waiting


def _insert(table: np.ndarray, keys: np.ndarray) -> bool:
    tags, first, second = _places(keys, len(table))
    left = _put(table, tags, first)
    tags, at = tags[left], second[left]
    for kick in range(MAX_KICKS):
        left = _put(table, tags, at)
        tags, at = tags[left], at[left]
        if not len(tags):
            return True
        # Swap one tag per full bucket and send what it pushed out to its other bucket.
        _, one_each = np.unique(at, return_index=True)
        slot = kick % SLOTS
        pushed = table[at[one_each], slot].copy()
        table[at[one_each], slot] = tags[one_each]
        tags[one_each] = pushed
        at[one_each] = _other(at[one_each], pushed, len(table))
    return False


def add(layers: list[bytes], keys: np.ndarray) -> list[bytes]:
    """Hold each key once more.  keys: array of 16-byte values ('V16' or 'S16')."""
    if not len(keys):
        return layers
    if layers:
        table = np.frombuffer(layers[-1], dtype=np.uint16).reshape(-1, SLOTS).copy()
        if np.count_nonzero(table) + len(keys) <= FULL * table.size and _insert(table, keys):
            return [*layers[:-1], table.tobytes()]
    buckets = 1 << max(4, int(np.ceil(np.log2(len(keys) / FULL / SLOTS))) + 1)
    while True:
        table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        if _insert(table, keys):
            return [*layers, table.tobytes()]
        buckets *= 2


def holds(layers: list[bytes], keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; never false for a held key."""
    found = np.zeros(len(keys), dtype=bool)
    for layer in layers:
        table = np.frombuffer(layer, dtype=np.uint16).reshape(-1, SLOTS)
        tags, first, second = _places(keys, len(table))
        found |= ((table[first] == tags[:, None]) | (table[second] == tags[:, None])).any(axis=1)
    return found


def remove(layers: list[bytes], keys: np.ndarray) -> list[bytes]:
    """Forget each key once.  Only keys that were added may be removed."""
    out = []
    for layer in layers:
        table = np.frombuffer(layer, dtype=np.uint16).reshape(-1, SLOTS).copy()
        tags, first, second = _places(keys, len(table))
        left = np.ones(len(keys), dtype=bool)
        # Keys with equal tags in one bucket leave one by one.
        while left.any():
            before = int(left.sum())
            for at in (first, second):
                for slot in range(SLOTS):
                    hit = np.flatnonzero(left & (table[at, slot] == tags))
                    _, one_each = np.unique(at[hit], return_index=True)
                    gone = hit[one_each]
                    table[at[gone], slot] = 0
                    left[gone] = False
            if int(left.sum()) == before:
                break
        keys = keys[left]
        out.append(table.tobytes())
    return out
