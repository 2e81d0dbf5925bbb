"""A cuckoo filter on numpy arrays that adds and removes many keys per call."""

from __future__ import annotations

import numpy as np

from feederflow.llm.hashing import mix64

SLOTS = 4


class CuckooFilter:
    """Approximate set of 64-bit hashes: 16-bit fingerprints, four to a bucket.

    A hash that was added is always found. One that was not is found with a
    chance of about 1 in 8,000. Fingerprints that find no place within
    ``MOVES`` rounds of displacement go to ``spill``, which is searched too.
    """

    MOVES = 200

    def __init__(self, cells: np.ndarray, spill: np.ndarray):
        self.cells, self.spill = cells, spill

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), np.empty(0, np.uint64))

    @classmethod
    def from_bytes(cls, cells: bytes, spill: bytes) -> CuckooFilter:
        return cls(np.frombuffer(cells, np.uint16).reshape(-1, SLOTS).copy(), np.frombuffer(spill, np.uint64).copy())

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.cells.tobytes(), self.spill.tobytes()

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix64(mark.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        one = (hashes & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return mark, one, self._other(one, mark)

    @staticmethod
    def _name(mark: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """One number for a fingerprint and its pair of buckets."""
        return (np.minimum(one, two).astype(np.uint64) << np.uint64(16)) | mark

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(hashes)
        found = ((self.cells[one] == mark[:, None]) | (self.cells[two] == mark[:, None])).any(axis=1)
        return found | np.isin(self._name(mark, one, two), self.spill) if len(self.spill) else found

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Add distinct hashes; return which seemed to be there before."""
        known = self.holds(hashes)
        mark, one, two = self._places(hashes)
        _, first = np.unique(self._name(mark, one, two), return_index=True)
        again = np.ones(len(hashes), bool)
        again[first] = False
        todo = np.flatnonzero(~(known | again))
        mark, bucket, tried = mark[todo], one[todo], np.zeros(len(todo), bool)
        chance = np.random.default_rng(len(hashes))
        for _ in range(self.MOVES):
            if not len(mark):
                return known | again
            _, turn = np.unique(bucket, return_index=True)
            rows = self.cells[bucket[turn]]
            free = rows == 0
            room = free.any(axis=1)
            put, slot = turn[room], free[room].argmax(axis=1)
            self.cells[bucket[put], slot] = mark[put]
            full = turn[~room]
            push = full[tried[full]]
            if len(push):  # both buckets are full: take a random occupant's place
                slot = chance.integers(0, SLOTS, len(push))
                out = self.cells[bucket[push], slot]
                self.cells[bucket[push], slot] = mark[push]
                mark[push] = out
            bucket[full] = self._other(bucket[full], mark[full])
            tried[full] = True
            stay = np.ones(len(mark), bool)
            stay[put] = False
            mark, bucket, tried = mark[stay], bucket[stay], tried[stay]
        self.spill = np.append(self.spill, self._name(mark, bucket, self._other(bucket, mark)))
        return known | again

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes, each of which was added as a new one."""
        for mark, one, two in zip(*self._places(hashes), strict=True):
            for bucket in (one, two):
                at = np.flatnonzero(self.cells[bucket] == mark)
                if len(at):
                    self.cells[bucket, at[0]] = 0
                    break
            else:
                name = self._name(mark[None], one[None], two[None])
                at = np.flatnonzero(self.spill == name)
                self.spill = np.delete(self.spill, at[:1])
