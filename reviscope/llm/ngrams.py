"""Hashes of word sequences, and filters of fixed size that hold sets of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Odd multipliers that spread the bits of a hash.
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class WordHashes(dict):
    """XXH64 of each word, computed once; 0 for the full stop between pieces."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest
        if len(self) > 300_000:
            self.clear()
        self[word] = value = 0 if word == b"." else xxh64_intdigest(word) | 1
        return value


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose upper bits depend on all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * FACTORS[0]
    return (hashes ^ (hashes >> np.uint64(29))) * FACTORS[2]


def ngrams(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the places at which a phrase starts and the phrases' hashes."""
    whole, rolling = words != 0, words.copy()
    for size in range(1, longest + 1):
        if size > 1:
            rolling = rolling[:-1] * FACTORS[1] + words[size - 1:]
            whole = whole[:-1] & (words[size - 1:] != 0)
        places = np.flatnonzero(whole)
        yield size, places, mixed(rolling[places])


def part_and_key(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part (a power of two of them) that a hash belongs to, and the 32 bits after it, which tell it apart there."""
    upper = hashes >> np.uint64(33 - parts.bit_length())
    return (upper >> np.uint64(32)).astype(np.int64), upper.astype(np.uint32)


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as the low bytes of all, then the next bytes: those of small numbers shrink well."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    """The numbers of :func:`planes`."""
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]


def filter_bits(keys: np.ndarray, turn: int, slice_bits: int) -> np.ndarray:
    """One of the three bits of each key within its part's slice of a filter."""
    return ((keys.astype(np.uint64) * FACTORS[turn]) >> np.uint64(24)).astype(np.int64) % slice_bits


def filter_slice(keys: np.ndarray, slice_bits: int) -> bytes:
    """The slice of a filter that holds the keys of one part."""
    bits = np.zeros(slice_bits, bool)
    for turn in range(3):
        bits[filter_bits(keys, turn, slice_bits)] = True
    return np.packbits(bits).tobytes()


def in_filter(hashes: np.ndarray, bits: np.ndarray, parts: int) -> np.ndarray:
    """Places of the hashes that a filter holds; a few others may be among them."""
    part, keys = part_and_key(hashes, parts)
    left, slice_bits = np.arange(len(hashes)), len(bits) // parts * 8
    for turn in range(3):
        at = part[left] * slice_bits + filter_bits(keys[left], turn, slice_bits)
        left = left[bits[at >> 3] & (128 >> (at & 7)).astype(np.uint8) != 0]
    return left


def filter_of(hashes: DataFrame, parts: int, size: int) -> np.ndarray:
    """Filter of ``size`` bytes of the column ``hash``; each task makes the slices of its parts."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            part, keys = part_and_key(batch.column(0).to_numpy().view(np.uint64), parts)
            for p in np.unique(part).tolist():
                held.setdefault(p, []).append(keys[part == p])
        slices = [filter_slice(np.concatenate(k), size // parts * 8) for k in held.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array(slices, pa.binary())],
                                         names=["part", "bits"])

    part = F.shiftrightunsigned("hash", 65 - parts.bit_length()) if parts > 1 else F.lit(0)
    return joined_slices(hashes.select("hash").repartition(part).mapInArrow(fill, "part int, bits binary"), parts, size)


def joined_slices(slices: DataFrame, parts: int, size: int) -> np.ndarray:
    """A filter from its slices; parts without one hold nothing."""
    bits = np.zeros((parts, size // parts), np.uint8)
    for row in slices.collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)
