"""Near-duplicate texts by SimHash fingerprints, with pigeonring filtering.

A 64-bit fingerprint is a ring of four segments.  If two fingerprints differ in at
most three bits, then from some segment on, one segment differs in none, two in at
most one and three in at most two bits: the shares of the whole budget.  The first
two conditions form a join key; the third prunes what is left before all bits are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope.llm.components import connected_components
from reviscope.llm.shared import LOWER, read_table, stored, utf8

MAX_BITS = 3


def simhash(text: bytes, size: int = 3) -> int:
    """Fingerprint of a UTF-8 text: bits set in more than half of its shingles' XXH64 hashes.

    A text of fewer than ``size`` words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest
    words = text.translate(LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 100_000):
        part = words[i:i + 100_000 + size - 1]
        hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in zip(*(part[k:] for k in range(size)))],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, size) for t in utf8(texts)], np.uint64).view(np.int64))

    return of(text)


def ring_keys(print_: Column) -> Column:
    """Join keys of a fingerprint: each pair of neighbouring segments, and the pair with one more bit set in the second.

    Fingerprints equal in the first segment and at most one bit apart in the second share a key.
    """
    keys = []
    for i in range(4):
        first = F.shiftrightunsigned(print_, 16 * i).bitwiseAND(0xFFFF)
        second = F.shiftrightunsigned(print_, 16 * ((i + 1) % 4)).bitwiseAND(0xFFFF)
        base = F.lit(i << 32).bitwiseOR(F.shiftleft(first, 16)).bitwiseOR(second)
        keys += [base] + [F.when(second.bitwiseAND(1 << k) == 0, base.bitwiseOR(F.lit(1 << k))) for k in range(16)]
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def links_in_run(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together what is linked among many fingerprints, at most one for each."""
    rest, links = prints, []
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count(rest ^ one) <= MAX_BITS
            frontier += list(rest[near])
            links += [(one, other) for other in rest[near]]
            rest = rest[~near]
    return links


def links_by_key(batches: Iterator[pa.RecordBatch], many: int = 32) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come sorted by key."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(np.append(starts, len(keys)))
        found = [pair for s, n in zip(starts[lengths > many], lengths[lengths > many])
                 for pair in links_in_run(prints[s:s + n])]
        pairs = [np.array(found, np.uint64).reshape(-1, 2)]
        small = np.repeat((lengths > 1) & (lengths <= many), lengths)
        keys, prints = keys[small], prints[small]
        turn = (keys >> 32).astype(np.uint64) * np.uint64(16)
        ring = (prints >> turn) | (prints << ((np.uint64(64) - turn) % np.uint64(64)))
        for step in range(1, many):
            same = np.flatnonzero(keys[step:] == keys[:-step]) if len(keys) > step else []
            if not len(same):
                break
            apart = ring[same] ^ ring[same + step]
            near = np.bitwise_count(apart & np.uint64(0xFFFFFFFFFFFF)) <= MAX_BITS * 3 // 4
            near[near] = np.bitwise_count(apart[near]) <= MAX_BITS
            pairs.append(np.stack([prints[same[near]], prints[same[near] + step]], 1))
        both = np.unique(np.concatenate(pairs), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield links(keys, prints)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Equal fingerprints are one node, so copies cost nothing beyond their own rows.
    Null texts count as empty.  Null ids are returned but never name a component.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint(F.col(text_col), size).alias("fingerprint")), "prints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "nodes")
    keyed = nodes.select(F.explode(ring_keys(F.col("fingerprint"))).alias("key"), "fingerprint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(links_by_key, "a long, b long")
    roots = connected_components(links)
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(placed.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
