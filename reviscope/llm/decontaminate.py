"""Benchmark passages inside documents, found with a distributed positional index.

Documents are indexed in shards of bounded size.  A shard keeps, for every term,
the sorted positions at which it occurs; shards are rows of a stored table, so an
index is written once, is read in parallel and survives lost executors.  A test
window is searched by intersecting the offset-adjusted position lists of its
terms, rarest first, which ends at once for most windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reviscope.llm.shared import read_table, stored, utf8

#: A-Z become lower case; digits, a-z and bytes of non-ASCII characters stay; all else parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class _Codes(dict):
    """Numbers terms in order of first use."""

    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        return code


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shard_words: int = 1_000_000, gap: int = 64) -> DataFrame:
    """Positional inverted index of all documents, one row per shard.

    A shard closes once it holds ``shard_words`` words, so its size is bounded by
    that and one document.  Positions run through the shard; ``gap`` unused
    positions after each document keep matches inside one document.  Null texts
    are documents without words; null and repeated ids are kept as they are.
    """
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("starts", T.BinaryType()),
        T.StructField("lengths", T.BinaryType()), T.StructField("terms", T.BinaryType()),
        T.StructField("ends", T.BinaryType()), T.StructField("positions", T.BinaryType())])

    def row(ids: list, parts: list[np.ndarray], terms: dict) -> pa.RecordBatch:
        lengths = np.array([len(p) for p in parts], np.int32)
        starts = np.concatenate([[0], np.cumsum(lengths[:-1] + gap)]).astype(np.int32)
        codes = np.concatenate(parts)
        places = np.arange(len(codes), dtype=np.int32) + np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths).astype(np.int32)
        order = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(terms))).astype(np.int32)
        blobs = [starts, lengths, None, ends, places[order]]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(arrow_id))]
            + [pa.array([b" ".join(terms) if b is None else b.tobytes()], pa.binary())
               for b in blobs], names=schema.names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, terms, held = [], [], _Codes(), 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = words_of(text)
                ids.append(key)
                parts.append(np.fromiter(map(terms.__getitem__, words), np.int32, len(words)))
                held += len(words) + gap
                if held >= shard_words:
                    yield row(ids, parts, terms)
                    ids, parts, terms, held = [], [], _Codes(), 0
        if ids:
            yield row(ids, parts, terms)

    return docs.select(id_col, text_col).mapInArrow(index, schema)


def find_window(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a window whose i-th term has the positions ``lists[i]``.

    Each term may lie up to ``slack`` words from its place.  Returns the starts,
    and for each whether every term lies exactly in its place.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[order[0]] - order[0]
    exact = np.ones(len(starts), bool)
    for i in order[1:]:
        if not len(starts):
            break
        places, wanted = lists[i], starts + i
        at = np.searchsorted(places, wanted)
        after = places[np.minimum(at, len(places) - 1)]
        distance = np.minimum(np.abs(after - wanted),
                              np.abs(wanted - places[np.maximum(at - 1, 0)]))
        near = distance <= slack
        starts, exact = starts[near], exact[near] & (distance[near] == 0)
    return starts, exact


def search_index(index: DataFrame, items: list[tuple[str | None, bytes]], window: int = 13,
                 slack: int = 2) -> DataFrame:
    """Where the windows of ``items`` (id, UTF-8 text) occur in indexed documents.

    Returns one row per document: its place in the index, id and ``n_words``, the
    word ranges ``spans`` (start, end) that lie in an exact occurrence of a window,
    the ``items`` with such windows, and ``near_items``, whose windows occur with
    each word at most ``slack`` places off.  An item shorter than a window is one
    window; an item without words occurs nowhere.  Null item ids are not listed,
    but their words count.
    """
    id_type = index.schema["ids"].dataType.elementType
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType())]))
    schema = T.StructType([
        T.StructField("shard", T.StringType()), T.StructField("doc", T.IntegerType()),
        T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType()),
        T.StructField("spans", span), T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("near_items", T.ArrayType(T.StringType()))])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])
    queries = index.sparkSession.sparkContext.broadcast(
        [(key, words) for key, text in items if (words := words_of(text))])

    def search_shard(row: dict) -> pa.RecordBatch:
        codes = {t: i for i, t in enumerate(row["terms"].split(b" "))}
        starts, lengths, ends, positions = (
            np.frombuffer(row[k], np.int32) for k in ("starts", "lengths", "ends", "positions"))
        spans = [[] for _ in starts]
        found, near = [set() for _ in starts], [set() for _ in starts]
        for key, words in queries.value:
            have = [codes.get(w) for w in words]
            size = min(window, len(words))
            lists = [None if c is None else positions[ends[c - 1] if c else 0:ends[c]]
                     for c in have]
            missing = [i for i, x in enumerate(lists) if x is None]
            for i in range(len(words) - size + 1):
                while missing and missing[0] < i:
                    missing.pop(0)
                if missing and missing[0] < i + size:
                    continue
                places, exact = find_window(lists[i:i + size], slack)
                for place, whole in zip(places, exact):
                    doc = int(np.searchsorted(starts, place + size // 2, "right")) - 1
                    near[doc].add(key)
                    if whole:
                        found[doc].add(key)
                        at = int(place - starts[doc])
                        spans[doc].append((at, at + size))
        listed = lambda sets: [sorted(x for x in s if x is not None) for s in sets]
        merged = [merge_spans(s) for s in spans]
        return pa.RecordBatch.from_pydict({
            "shard": [row["shard"]] * len(starts), "doc": np.arange(len(starts), dtype=np.int32),
            "doc_id": row["ids"], "n_words": lengths.astype(np.int64),
            "spans": [[{"start": a, "end": b} for a, b in s] for s in merged],
            "items": listed(found), "near_items": listed(near)}, schema=arrow)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield search_shard(batch.slice(i, 1).to_pylist()[0])

    # A shard is named by a digest of its ids and positions, the same in every pass over the index.
    named = index.withColumn("shard", F.sha2(F.concat(
        F.to_json(F.struct("ids")).cast("binary"), "lengths", "ends", "positions"), 256))
    return named.mapInArrow(search, schema)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted union of ranges (start, end)."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str,
                block_chars: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in blocks of about ``block_chars`` characters, read one partition at a time."""
    block, held = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator()
    for key, text in rows:
        block.append((key, (text or "").encode()))
        held += len(text or "") + 1
        if held >= block_chars:
            yield block
            block, held = [], 0
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", window: int = 13, slack: int = 2,
                   block_chars: int = 20_000_000) -> DataFrame:
    """One row per document with the benchmark passages it holds.

    The benchmark is searched in blocks of ``block_chars`` characters, so that what
    is sent to the executors has a fixed bound; the index is built once for all of
    them.  Columns: those of :func:`search_index` without the place in the index,
    and ``n_hit``, the number of the document's words inside exact matches.
    """
    index = stored(build_index(docs, id_col, text_col, gap=window + 2 * slack + 1), "index")
    parts = [search_index(index, block, window, slack)
             for block in item_blocks(benchmark, item_id_col, item_text_col, block_chars)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part.filter(F.size("near_items") > 0))
        merge = F.udf(lambda s: merge_spans([(x.start, x.end) for part in s for x in part]),
                      found.schema["spans"].dataType)
        united = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        found = (found.groupBy("shard", "doc")
                 .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                      merge(F.collect_list("spans")).alias("spans"),
                      united("items"), united("near_items")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.drop("shard", "doc").withColumn("n_hit", hit)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
