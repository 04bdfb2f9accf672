"""Wavelet matrix: a sequence of token ids as succinct bit planes.

Plane by plane, from the highest bit on, the ids are parted into those with a 0 and those with a 1,
each part in order. With counts of ones kept per block, any id, the number of times it occurs
before a place, and the place of its n-th occurrence are found from the planes alone.
"""

from __future__ import annotations

import numpy as np

#: Bits for which one count of ones is kept.
BLOCK = 512


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray]) -> None:
        """``planes`` are packed bits, highest bit first."""
        self.length = length
        self.planes = planes
        self.ones_before = []
        for plane in planes:
            padded = np.zeros(-(-max(length, 1) // BLOCK) * BLOCK // 8, np.uint8)
            padded[:len(plane)] = plane
            ones = np.bitwise_count(padded.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
            self.ones_before.append(np.r_[0, np.cumsum(ones)])
        self.zeros = [length - int(ones[-1]) for ones in self.ones_before]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for shift in range(bits - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(int(len(ids)), planes)

    def decode(self) -> np.ndarray:
        """The whole sequence, by undoing the partings from the last plane up."""
        ids = np.zeros(self.length, np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            merged = np.empty_like(ids)
            merged[~ones] = ids[:zeros]
            merged[ones] = ids[zeros:] | np.uint32(1 << shift)
            ids = merged
        return ids

    def _ones(self, level: int, place: int) -> int:
        """Ones of the plane before the place."""
        block, plane = place // BLOCK, self.planes[level]
        inside = np.unpackbits(plane[block * BLOCK // 8:(place + 7) // 8], count=place - block * BLOCK)
        return int(self.ones_before[level][block]) + int(inside.sum())

    def access(self, place: int) -> int:
        """The id at the place."""
        value = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, place)
            bit = self._ones(level, place + 1) - ones
            value = value << 1 | bit
            place = self.zeros[level] + ones if bit else place - ones
        return value

    def rank(self, token: int, place: int) -> int:
        """How often the token occurs before the place."""
        start = 0
        if token >> len(self.planes):
            return 0
        for level in range(len(self.planes)):
            before, until = self._ones(level, start), self._ones(level, place)
            if token >> len(self.planes) - 1 - level & 1:
                start, place = self.zeros[level] + before, self.zeros[level] + until
            else:
                start, place = start - before, place - until
        return place - start

    def count(self, token: int) -> int:
        return self.rank(token, self.length)

    def select(self, token: int, number: int) -> int:
        """The place of the token's occurrence with this number, from 0."""
        if not 0 <= number < self.count(token):
            raise IndexError(f"token {token} has no occurrence {number}")
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            if self.rank(token, middle) <= number:
                low = middle
            else:
                high = middle
        return low
