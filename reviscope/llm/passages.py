"""Repeated passages that begin or end within lines, found by winnowing over words.

Of all short word sequences in a passage of the least length, the one with the least
hash is a fingerprint, so two equal passages share one.  Only texts that share a
fingerprint have their passages compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviscope.llm.shared import utf8

STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2 ** 64)

#: A random number for each byte of a word; white space has 0.
VALUES = np.random.default_rng(0).integers(1, 2 ** 64, 256, np.uint64)
VALUES[list(b" \t\n\r\v\f")] = 0


@lru_cache
def first_powers(base: int) -> np.ndarray:
    """Enough powers for most texts."""
    return np.multiply.accumulate(np.array([1] + [base] * (2 ** 16 - 1), np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2 and so on, ``n`` in all, modulo 2 ** 64."""
    if n <= 2 ** 16:
        return first_powers(base)[:n]
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(STEP)
    return hashes ^ hashes >> np.uint64(29)


def hash_sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbours, from differences of running sums."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(STEP, len(hashes)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(BACK, max(len(sums) - size, 0)))


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours, from those of half as many and so on."""
    held = 1
    while held < size:
        step = min(held, size - held)
        values = np.minimum(values[:-step], values[step:])
        held += step
    return values


class Words(NamedTuple):
    """The words of a text: first byte, byte after the last, line, and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    hashes: np.ndarray


def read_words(text: bytes) -> Words:
    data = np.frombuffer(text, np.uint8)
    sums = VALUES[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(sums, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(starts, ends, starts, starts.astype(np.uint64))
    # White space adds nothing, so a word's sum is what is added from the end of the one before.
    sums *= powers(STEP, len(data))
    np.cumsum(sums, out=sums)
    hashes = sums[ends - 1]
    hashes[1:] -= hashes[:-1].copy()
    hashes *= powers(BACK, len(data))[starts]
    return Words(starts, ends, np.searchsorted(np.flatnonzero(data == 10), starts), mixed(hashes))


def print_size(least: int) -> int:
    """Words in a fingerprint, if passages have ``least``."""
    return least // 4 + 1


def fingerprints(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and last line of each fingerprint of a text."""
    size = print_size(least)
    if len(words.starts) < least:
        return (words.starts[:0],) * 3
    short = hash_sequences(words.hashes, size)
    held = least - size + 1
    chosen = np.zeros(len(short) + held - 1, np.uint64)
    chosen[held - 1:len(short)] = sliding_least(short, held)
    # A sequence is a fingerprint if it is the least of any passage around it, so of the greatest of these.
    at = np.flatnonzero(short == ~sliding_least(~chosen, held))
    return short[at].view(np.int64), words.lines[at], words.lines[at + size - 1]


def passages(text: bytes, gaps: np.ndarray, seeds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Hash, first byte and last byte of each ``least`` words in a row whose fingerprint is one of ``seeds``.

    ``gaps`` are sorted numbers of lines before which text was deleted; no passage reaches across.
    """
    words, size = read_words(text), print_size(least)
    n = len(words.starts) - least + 1
    if n < 1:
        return (words.starts[:0],) * 3
    prints = sliding_least(hash_sequences(words.hashes, size), least - size + 1)
    part = np.searchsorted(gaps, words.lines, "right")
    at = np.flatnonzero(np.isin(prints.view(np.int64), seeds) & (part[least - 1:] == part[:n]))
    return hash_sequences(words.hashes, least)[at].view(np.int64), words.starts[at], words.ends[at + least - 1] - 1


def repeated_prints(prints: DataFrame, key: str) -> DataFrame:
    """For each key ``seeds``, those of its values of ``print`` that occur more than once in all."""
    counted = prints.withColumn("n", F.count("*").over(Window.partitionBy("print")))
    return counted.filter("n > 1").groupBy(key).agg(F.collect_set("print").alias("seeds"))


def later_runs(found: DataFrame, key: str) -> DataFrame:
    """For each key ``repeats``, the ranges (first, last) of its runs that occur earlier.

    Earlier is what has the smaller key, or comes first in the same text.
    """
    so_far = Window.partitionBy("run").orderBy(key, "first", "last").rowsBetween(Window.unboundedPreceding, 0)
    later = found.withColumns({"origin": F.first(key).over(so_far), "reach": F.first("last").over(so_far)})
    # Where a run overlaps its own first occurrence, only what lies beyond that is a repeat.
    first = F.when(F.col("origin") == F.col(key), F.greatest("first", F.col("reach") + 1)).otherwise(F.col("first"))
    return (later.select(key, first.alias("first"), "last").filter("first <= last")
            .groupBy(key).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("repeats")))


def seeded_passages(docs: DataFrame, key: str, text_col: str, gaps_col: str, seeds_col: str, least: int) -> DataFrame:
    """The passages around the fingerprints in ``seeds_col``, a row each."""
    schema = T.StructType([docs.schema[key], *[T.StructField(n, T.LongType()) for n in ("run", "first", "last")]])

    def rows(owners: pa.Array, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        return pa.RecordBatch.from_arrays([owners.take(pa.array(owner)), *(
            pa.array(np.concatenate(f), pa.int64()) for f in zip(*found))], names=schema.names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for i, text in enumerate(utf8(batch.column(1))):
                gaps, seeds = (batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in (2, 3))
                found.append(passages(text, gaps, seeds, least))
                held += len(found[-1][0])
                if held > 50_000 or i == batch.num_rows - 1:
                    yield rows(batch.column(0).slice(i + 1 - len(found)), found)
                    found, held = [], 0

    return docs.select(key, text_col, gaps_col, seeds_col).mapInArrow(find, schema)


def cut_ranges(text: bytes, gaps: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[str, np.ndarray]:
    """The text without ranges of bytes and the spaces after them, and the lines that lost words.

    Ranges come sorted and may overlap.  Lines are numbered as before the deletions at ``gaps``.
    """
    reach = np.maximum.accumulate(last)
    new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1] + 1]))
    first, last = first[new], reach[np.append(new[1:], len(reach)) - 1]
    left, at = [], 0
    for a, b in zip(first.tolist(), last.tolist()):
        # A range that follows its own first occurrence starts with the white space between them.
        left.append(text[at:b + 1 - len(text[a:b + 1].lstrip())])
        at = b + 1
        while text[at:at + 1] == b" ":
            at += 1
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    lines = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(
        np.searchsorted(breaks, first), np.searchsorted(breaks, last))]))
    return b"".join([*left, text[at:]]).decode(), lines + np.searchsorted(gaps, lines, "right")


def without_passages(text: Column, gaps: Column, repeats: Column) -> Column:
    """``text`` without the ranges of bytes in ``repeats``, and ``lines``, the lines they were in."""

    @F.arrow_udf("struct<text: string, lines: array<bigint>>")
    def cut(text: pa.Array, gaps: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for i, value in enumerate(utf8(text)):
            if repeats[i].is_valid:
                first, last = (k.to_numpy(zero_copy_only=False) for k in repeats[i].values.flatten())
                rows.append(cut_ranges(value, gaps[i].values.to_numpy(zero_copy_only=False), first, last))
            else:
                rows.append((text[i].as_py(), []))
        texts, lines = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(lines, pa.list_(pa.int64()))],
                                          names=["text", "lines"])

    # Called non-deterministic, it runs once for each text, and later filters on its results come after it.
    return cut.asNondeterministic()(text, gaps, repeats)
