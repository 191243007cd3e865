"""Rising number sequences in near-minimal space, with direct access to every entry."""

from __future__ import annotations

import struct

import numpy as np

#: First value, number of entries, low bits of each.
HEADER = "<qIB"
#: One in so many set bits has its place written down, so a lookup reads only a short stretch.
SAMPLED = 256
BITS_SET = [n.bit_count() for n in range(256)]


def pack(values: np.ndarray) -> bytes:
    """Elias-Fano form of integers that never fall; repeats are allowed.

    The low bits of every entry stand side by side. The high parts form a bit
    string in which entry i sets the bit at (high part + i), so it takes about two
    bits an entry, whatever the numbers are.
    """
    count = len(values)
    if not count:
        return struct.pack(HEADER, 0, 0, 0)
    first = int(values[0])
    rest = values.astype(np.int64).astype(np.uint64) - np.uint64(first % (1 << 64))
    width = max(0, (int(rest[-1]) // count).bit_length() - 1)
    low = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    set_at = (rest >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(set_at[-1]) + 1, np.uint8)
    high[set_at] = 1
    packed = (np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high))
    return struct.pack(HEADER, first, count, width) + set_at[::SAMPLED].astype("<u4").tobytes() + b"".join(packed)


class Rising:
    """Reads a packed sequence: one entry by ``[i]``, or everything by ``all()``."""

    def __init__(self, packed: bytes) -> None:
        self.first, self.count, self.width = struct.unpack_from(HEADER, packed)
        samples = -(-self.count // SAMPLED)
        size = struct.calcsize(HEADER)
        low = size + 4 * samples
        self.samples = np.frombuffer(packed, "<u4", samples, size)
        high = low + -(-self.count * self.width // 8)
        self.low, self.high = packed[low:high], packed[high:]

    def __len__(self) -> int:
        return self.count

    def select(self, i: int) -> int:
        """Place of the set bit number ``i`` (from 0) among the high parts."""
        at = int(self.samples[i // SAMPLED])
        left = i % SAMPLED
        byte, value = at // 8, self.high[at // 8] >> at % 8 << at % 8
        while (found := BITS_SET[value]) <= left:
            left -= found
            byte += 1
            value = self.high[byte]
        for _ in range(left):
            value &= value - 1
        return byte * 8 + (value & -value).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        bit = i * self.width
        low = int.from_bytes(self.low[bit // 8:(bit + self.width + 7) // 8], "little") >> bit % 8
        return self.first + ((self.select(i) - i) << self.width | low & (1 << self.width) - 1)

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.width, bitorder="little")
        low = bits.reshape(self.count, self.width) @ (np.int64(1) << np.arange(self.width, dtype=np.int64))
        return self.first + (high << self.width | low)
