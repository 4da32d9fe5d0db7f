"""A minimal perfect hash over a fixed set of byte strings.

``n`` keys occupy exactly the slots 0 to n-1.  Keys fall into small groups by
one part of their hash; every group stores a displacement that sends its keys
to free slots.  A lookup is two array reads for any number of probes at once,
followed by comparing the key stored in the slot, since other strings also
land somewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from tripflow.llm.text_blocks import mix

_KEYS_PER_GROUP = 4
_TRIES = np.arange(1, 257, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def digests(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


class PerfectHash:
    """``slots(digests(probes))`` gives each probe's slot; equal keys are an error."""

    def __init__(self, keys: Sequence[bytes]):
        hashed = digests(keys)
        if len(np.unique(hashed)) != len(hashed):
            raise ValueError("keys must be distinct")
        self.size = len(keys)
        self.groups = max(1, self.size // _KEYS_PER_GROUP)
        # A displacement of -s-1 stands for slot s itself (groups of one key).
        self.displacement = np.zeros(self.groups, dtype=np.int64)
        group = hashed % np.uint64(self.groups)
        members = np.split(hashed[np.argsort(group, kind="stable")],
                           np.cumsum(np.bincount(group.astype(np.int64),
                                                 minlength=self.groups))[:-1])
        free = np.ones(self.size, dtype=bool)
        largest_first = sorted(range(self.groups), key=lambda g: -len(members[g]))
        for g in largest_first:
            if len(members[g]) < 2:
                break
            first = np.uint64(0)
            while True:
                slots = self._displaced(members[g][None, :], first + _TRIES[:, None])
                ordered = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    row = int(fits.argmax())
                    self.displacement[g] = int(first + _TRIES[row])
                    free[slots[row]] = False
                    break
                first += np.uint64(len(_TRIES))
        single = [g for g in largest_first if len(members[g]) == 1]
        self.displacement[single] = -np.flatnonzero(free)[:len(single)] - 1

    def _displaced(self, hashed: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(hashed + displacement * _STEP) % np.uint64(self.size)).astype(np.int64)

    def slots(self, hashed: np.ndarray) -> np.ndarray:
        if not self.size:
            return np.zeros(len(hashed), dtype=np.int64)
        moved = self.displacement[(hashed % np.uint64(self.groups)).astype(np.int64)]
        return np.where(moved < 0, -moved - 1, self._displaced(hashed, moved.astype(np.uint64)))
