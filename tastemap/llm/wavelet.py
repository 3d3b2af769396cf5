"""Wavelet matrix over token ids: succinct bit-planes with access, rank and select.

Plane by plane from the highest bit, the ids are stably parted into zeros and
ones. Any id can then be read, counted or located from the planes alone,
without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

# Bits between two stored counts of ones.
BLOCK = 512


class WaveletMatrix:
    """``n`` ids in ``levels`` bit-planes; ``zeros[k]`` is how many zeros plane k has."""

    def __init__(self, n: int, planes: np.ndarray, ranks: np.ndarray, zeros: np.ndarray):
        self.n, self.planes, self.ranks, self.zeros = n, planes, ranks, zeros
        self.levels = len(zeros)

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >> levels:
            raise ValueError(f"id {int(ids.max())} does not fit {levels} bit-planes")
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        width = -(-len(ids) // BLOCK) * BLOCK // 8
        planes = np.zeros((levels, width), np.uint8)
        zeros = np.zeros(levels, np.int64)
        for k in range(levels):
            ones = ids & ids.dtype.type(1 << (levels - 1 - k)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[k, : len(packed)] = packed
            zeros[k] = len(ids) - int(np.count_nonzero(ones))
            # Taking by position is several times faster than by a mask.
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        blocks = np.bitwise_count(planes.reshape(levels, -1, BLOCK // 8)).sum(axis=2, dtype=np.int64)
        ranks = np.zeros((levels, blocks.shape[1] + 1), np.uint32)
        ranks[:, 1:] = np.cumsum(blocks, axis=1)
        return cls(len(ids), planes, ranks, zeros)

    def to_bytes(self) -> tuple[bytes, bytes, list[int]]:
        return self.planes.tobytes(), self.ranks.astype("<u4").tobytes(), self.zeros.tolist()

    @classmethod
    def from_bytes(cls, n: int, planes: bytes, ranks: bytes, zeros: list[int]) -> WaveletMatrix:
        levels = len(zeros)
        return cls(
            n,
            np.frombuffer(planes, np.uint8).reshape(levels, -1),
            np.frombuffer(ranks, "<u4").reshape(levels, -1),
            np.asarray(zeros, np.int64),
        )

    def _ones(self, k: int, position: int) -> int:
        """Ones in plane k before a position."""
        block = position // BLOCK
        begin, end = block * (BLOCK // 8), position // 8
        count = int(self.ranks[k, block]) + int(np.bitwise_count(self.planes[k, begin:end]).sum())
        if position % 8:
            count += (int(self.planes[k, end]) & ((1 << position % 8) - 1)).bit_count()
        return count

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.n:
            raise IndexError(position)
        value = 0
        for k in range(self.levels):
            bit = self.planes[k, position // 8] >> (position % 8) & 1
            ones = self._ones(k, position)
            position = int(self.zeros[k]) + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        for k in range(self.levels):
            a, b = self._ones(k, begin), self._ones(k, end)
            if token >> (self.levels - 1 - k) & 1:
                begin, end = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id stands in [begin, end)."""
        if token >> self.levels:
            return 0
        first, last = self._range(token, begin, self.n if end is None else end)
        return last - first

    def _select(self, k: int, bit: int, nth: int) -> int:
        """Position of the nth (from 0) bit of that value in plane k."""
        before = self.ranks[k].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[k, block * (BLOCK // 8) : (block + 1) * (BLOCK // 8)], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def locate(self, token: int, nth: int) -> int:
        """Position of the nth (from 0) occurrence of an id."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        position = self._range(token, 0, self.n)[0] + nth
        for k in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - k) & 1
            position = self._select(k, bit, position - int(self.zeros[k]) * bit)
        return position

    def ids(self) -> np.ndarray:
        """The whole sequence, undoing the partings from the lowest plane up."""
        values = np.zeros(self.n, np.uint16 if self.levels <= 16 else np.uint32)
        for k in reversed(range(self.levels)):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[: self.zeros[k]]
            above[np.flatnonzero(ones)] = values[self.zeros[k] :] | values.dtype.type(1 << (self.levels - 1 - k))
            values = above
        return values.astype(np.uint32)
