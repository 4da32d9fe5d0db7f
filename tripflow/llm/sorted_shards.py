"""Sorted number tables built by Spark tasks and read through memory maps.

Tasks pack what they count into sorted runs, one row for each part of the key
range.  A shuffle brings the runs of a part together, where they are merged,
equal keys summed, and written as plain arrays into a folder that all machines
mount.  Every worker can then map the arrays it needs, and the pages are shared
by all processes of a machine and belong to no process's heap.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa

RUN_SCHEMA = "part INT, keys BINARY, numbers BINARY"
_NAMES = ["part", "keys", "numbers"]


def mounted_path(folder: str) -> str:
    """Plain path of a folder URI; workers map files, so it has to be mounted everywhere."""
    parts = urlsplit(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder} cannot be mapped into memory; name a folder that is mounted "
                         "on all machines")
    return parts.path


def sorted_runs(part: np.ndarray, keys: np.ndarray, numbers: np.ndarray,
                kind: type = np.uint32) -> pa.RecordBatch:
    """One row per part from ascending ``keys``, whose parts ascend too.

    ``numbers`` has a value or a row for each key.  A run's own counts always fit
    into 32 bits; sums over runs are wider.
    """
    edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, int)
    ends = np.append(edges[1:], len(part))
    numbers = numbers.astype(kind)
    return pa.RecordBatch.from_arrays(
        [pa.array(part[edges].astype(np.int32)),
         pa.array([keys[a:b].tobytes() for a, b in zip(edges, ends)], pa.binary()),
         pa.array([numbers[a:b].tobytes() for a, b in zip(edges, ends)], pa.binary())],
        names=_NAMES)


def gathered_parts(batches: Iterator[pa.RecordBatch], width: int,
                   kind: type = np.uint32) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys in order and their numbers, for each part of rows sorted by part."""
    part, keys, numbers = None, [], []

    def gather():
        together = np.concatenate(keys)
        order = np.argsort(together, kind="stable")   # quick, as the runs are sorted already
        return part, together[order], np.concatenate(numbers)[order]

    for batch in batches:
        for row_part, row_keys, row_numbers in zip(*[c.to_pylist() for c in batch.columns]):
            if row_part != part and keys:
                yield gather()
                keys, numbers = [], []
            part = row_part
            keys.append(np.frombuffer(row_keys, np.uint64))
            numbers.append(np.frombuffer(row_numbers, kind).reshape(-1, width))
    if keys:
        yield gather()


def merged_parts(batches: Iterator[pa.RecordBatch], width: int,
                 kind: type = np.uint32) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``gathered_parts``, with each key once and its numbers summed."""
    for part, keys, numbers in gathered_parts(batches, width, kind):
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield part, keys[first], np.add.reduceat(numbers.astype(np.int64), first, axis=0)


def hash_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of each hash when their whole range is cut evenly."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def counted_runs(found: list[tuple[np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Runs of hashes with the sum of their counts."""
    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate([n for _, n in found]), minlength=len(keys))
    return sorted_runs(hash_parts(keys, parts), keys, counts)


def write_part(folder: str, part: int, **arrays: np.ndarray) -> None:
    """Write a part's arrays whole or not at all, so a repeated task does no harm."""
    for name, values in arrays.items():
        target = os.path.join(folder, f"{part:012d}.{name}")
        written = f"{target}.{uuid.uuid4().hex}"
        values.tofile(written)
        os.replace(written, target)


class SortedShards:
    """The parts in a folder as one sorted table; ``columns`` gives the arrays' types."""

    def __init__(self, folder: str, **columns: type):
        self.folder = folder
        self.columns = columns
        self.parts = sorted(int(name[:12]) for name in os.listdir(folder) if name.endswith(".keys"))
        sizes = [os.path.getsize(os.path.join(folder, f"{part:012d}.keys")) // 8
                 for part in self.parts]
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._maps: dict = {}
        self.firsts = np.array([self._map(i, "keys")[0] for i in range(len(self.parts))], np.uint64)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def expect(self, parts: int) -> SortedShards:
        """This table, or an error if it lacks some of the ``parts`` that tasks have written."""
        if len(self.parts) != parts:
            raise ValueError(f"tasks wrote {parts} parts below {self.folder}, but {len(self.parts)} can "
                             "be seen here; name a folder that all machines share")
        return self

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_maps": {}}

    def _map(self, index: int, name: str) -> np.ndarray:
        if (index, name) not in self._maps:
            kind = np.uint64 if name == "keys" else self.columns[name]
            path = os.path.join(self.folder, f"{self.parts[index]:012d}.{name}")
            self._maps[index, name] = np.memmap(path, dtype=kind, mode="r")
        return self._maps[index, name]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each of the ascending ``keys``, -1 for those that are not there."""
        rows = np.full(len(keys), -1, dtype=np.int64)
        edges = np.append(np.searchsorted(keys, self.firsts), len(keys))
        for i in np.flatnonzero(edges[1:] > edges[:-1]):
            wanted, own = keys[edges[i]:edges[i + 1]], self._map(i, "keys")
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            rows[edges[i]:edges[i + 1]] = np.where(own[at] == wanted, at + self.starts[i], -1)
        return rows

    def take(self, name: str, rows: np.ndarray) -> np.ndarray:
        """Values of a column at ascending ``rows``."""
        out = np.zeros(len(rows), dtype=self.columns[name])
        edges = np.searchsorted(rows, self.starts)
        for i in np.flatnonzero(edges[1:] > edges[:-1]):
            out[edges[i]:edges[i + 1]] = self._map(i, name)[rows[edges[i]:edges[i + 1]]
                                                            - self.starts[i]]
        return out

    def values(self, name: str, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Values of a column for keys in any order, ``default`` for those that are not there."""
        distinct, at = np.unique(keys, return_inverse=True)
        rows = self.find(distinct)
        found = np.zeros(len(distinct), dtype=self.columns[name])
        found[rows >= 0] = self.take(name, rows[rows >= 0])
        return np.where((rows >= 0)[at], found[at], default)
