"""Elias-Fano coding of sorted numbers, with a search for many values at once."""

from __future__ import annotations

import tempfile

import numpy as np

_WORD = 64


def mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a memory-mapped file that goes when the array does."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


def _pack(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of each value one after the other, in 64-bit words."""
    rows = -(-len(values) // _WORD)
    lanes = np.zeros(rows * _WORD, dtype=np.uint64)
    lanes[: len(values)] = values & np.uint64((1 << bits) - 1)
    lanes = lanes.reshape(rows, _WORD)
    words = np.zeros((rows, bits + 1), dtype=np.uint64)
    for lane in range(_WORD):
        word, shift = divmod(lane * bits, _WORD)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > _WORD:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(_WORD - shift)
    return np.append(words[:, :bits].ravel(), np.uint64(0))


class EliasFano:
    """Distinct sorted 64-bit numbers: packed low bits, and high bits in unary.

    Zero number ``h`` of the unary part stands after the ones of all values
    whose high bits are at most ``h``; a directory counts the zeros before
    each word of it.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.bits = min(63, max(1, (top // max(1, self.size)).bit_length() - 1))
        self.low = mapped(_pack(values, self.bits))
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        self.buckets = (top >> self.bits) + 1
        unary = np.zeros(-(-(self.size + self.buckets) // _WORD) * _WORD, dtype=np.uint8)
        unary[high + np.arange(self.size)] = 1
        self.high = mapped(np.packbits(unary, bitorder="little").view(np.uint64))
        zeros = _WORD - np.bitwise_count(self.high).astype(np.int64)
        self.directory = mapped(np.cumsum(zeros) - zeros)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Low bits of the values at the positions ``at``."""
        first = at * self.bits
        word, shift = first >> 6, (first & 63).astype(np.uint64)
        value = self.low[word] >> shift
        above = self.low[word + 1] << (np.uint64(_WORD - 1) - shift) << np.uint64(1)
        return (value | above) & np.uint64((1 << self.bits) - 1)

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits than ``bucket``."""
        zero = np.maximum(bucket - 1, 0)
        word = np.searchsorted(self.directory, zero, side="right") - 1
        left = zero - self.directory[word]  # zeros to pass in this word
        rest, place = ~self.high[word], np.zeros(len(word), dtype=np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = lower <= left
            left -= np.where(beyond, lower, 0)
            place += np.where(beyond, half, 0)
            rest = np.where(beyond, rest >> np.uint64(half), rest)
        return np.where(bucket > 0, word * _WORD + place - zero, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1 if its successor is another one."""
        result = np.full(len(values), -1, dtype=np.int64)
        bucket = values >> np.uint64(self.bits)
        live = np.flatnonzero(bucket < np.uint64(self.buckets)) if self.size else result[:0]
        bucket = bucket[live].astype(np.int64)
        at, end = self._before(bucket), self._before(bucket + 1)
        low = values[live] & np.uint64((1 << self.bits) - 1)
        last = end.copy()
        while (wide := np.flatnonzero(at < end)).size:  # halve what is left of each bucket
            middle = (at[wide] + end[wide]) // 2
            smaller = self[middle] < low[wide]
            at[wide[smaller]] = middle[smaller] + 1
            end[wide[~smaller]] = middle[~smaller]
        inside = np.flatnonzero(at < last)
        found = inside[self[at[inside]] == low[inside]]
        result[live[found]] = at[found]
        return result
