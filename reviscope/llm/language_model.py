"""Text scores from a weighted backoff automaton over words.

Each word leads to a state, arcs carry the next word, and a failure arc leads from each
state to the one without history.  With c the times a word was read in training and c'
those with a given next word, the arc to that word gives (1 - new) * c' / (c + few), and
the failure arc passes on the rest, so the weights of a state sum to one.

The automaton grows with the corpus and is never in one place.  Documents are coded
in blocks of bounded size.  Each block sends the arcs that its words can use, packed and
cut by hash, gets back their counts in all blocks, and then reads its texts once from
left to right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reviscope.llm.language import held_out
from reviscope.llm.shared import LOWER, read_table, stored, utf8

#: The end of a text, which no word equals.
END = b"\n"


class _Words(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def code_blocks(docs: DataFrame, id_col: str, text_col: str, held_col: str, block_words: int) -> DataFrame:
    """Documents as word numbers, in blocks that close after ``block_words`` words.

    A row holds a block's number of words, ids, held-out flags and text lengths, its
    words in order, and the hash of each different word.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("size", T.LongType()),
                           T.StructField("ids", T.ArrayType(id_type)),
                           T.StructField("held", T.ArrayType(T.BooleanType()))]
                          + [T.StructField(b, T.BinaryType()) for b in ("lengths", "codes", "hashes")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from xxhash import xxh64_intdigest
        block = TaskContext.get().partitionId() << 32
        ids, held, texts, words, size = [], [], [], _Words(), 0

        def row() -> pa.RecordBatch:
            values = [np.array([len(t) for t in texts], np.int32), np.concatenate(texts),
                      np.array([xxh64_intdigest(w) for w in words], np.uint64)]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([size]), pa.array([ids], pa.list_(to_arrow_type(id_type))), pa.array([held])]
                + [pa.array([zstandard.compress(v.tobytes())], pa.binary()) for v in values], names=schema.names)

        for batch in batches:
            for key, text, out in zip(batch.column(0).to_pylist(), utf8(batch.column(1)),
                                      batch.column(2).to_pylist()):
                read = text.translate(LOWER).split()
                read.append(END)
                ids.append(key)
                held.append(out)
                texts.append(np.fromiter(map(words.__getitem__, read), np.int32, len(read)))
                size += len(read)
                if size >= block_words:
                    yield row()
                    block += 1
                    ids, held, texts, words, size = [], [], [], _Words(), 0
        if ids:
            yield row()

    return docs.select(id_col, text_col, held_col).mapInArrow(code, schema)


class Block(NamedTuple):
    """A block's texts and the arcs they use: its words, then its word pairs, each numbered in turn."""

    lengths: np.ndarray
    codes: np.ndarray
    inner: np.ndarray  #: places that have a word before them
    pair_at: np.ndarray  #: arc from that word to the one at each of these places
    arcs: np.ndarray  #: hash of each arc, even for single words and odd for pairs
    counts: np.ndarray  #: how often the block's training texts have each arc


def read_block(row: dict) -> Block:
    import zstandard
    lengths, codes, words = (np.frombuffer(zstandard.decompress(row[name]), kind) for name, kind in
                             (("lengths", np.int32), ("codes", np.int32), ("hashes", np.uint64)))
    train = np.repeat(~np.array(row["held"], bool), lengths)
    inner = np.ones(len(codes), bool)
    inner[np.cumsum(lengths) - lengths] = False
    inner = np.flatnonzero(inner)
    pairs, pair_at = np.unique(codes[inner - 1].astype(np.int64) << 32 | codes[inner], return_inverse=True)
    hashes = words[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + words[pairs & 0xFFFFFFFF]
    one = np.uint64(1)
    return Block(lengths, codes, inner, pair_at + len(words), np.concatenate([words & ~one, hashes | one]),
                 np.concatenate([np.bincount(codes, train, len(words)), np.bincount(pair_at, train[inner], len(pairs))]))


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as steps, first all lowest bytes, so that the empty highest ones compress well."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_hashes(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def send_arcs(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's arcs and their counts by increasing hash, cut into ``parts`` ranges of hashes."""
    width = np.uint64((2 ** 64 - 1) // parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = read_block(row)
                order = np.argsort(block.arcs)
                arcs, counts = block.arcs[order], block.counts[order].astype(np.int32)
                part = (arcs // width).astype(np.int64)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                for at in range(0, len(starts), 1000):
                    cuts = list(zip(starts[at:at + 1000], [*starts[at + 1:at + 1001], len(arcs)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[starts[at:at + 1000]]), pa.array([row["block"]] * len(cuts)),
                         pa.array([pack_hashes(arcs[a:b]) for a, b in cuts]),
                         pa.array([counts[a:b].tobytes() for a, b in cuts])],
                        names=["part", "block", "arcs", "counts"])

    return blocks.mapInArrow(send, "part long, block long, arcs binary, counts binary")


def add_counts(sent: pa.Table) -> pa.Table:
    """For each block the counts of its arcs over all blocks, from the rows of one range of hashes.

    The first row also has the number of different words in training texts, and of all their words.
    """
    import zstandard
    arcs = [unpack_hashes(x) for x in sent.column("arcs").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.int32) for x in sent.column("counts").to_pylist()])
    different, which = np.unique(np.concatenate(arcs), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)
    words = totals[(different & np.uint64(1) == 0) & (totals > 0)]
    replies = np.split(totals[which], np.cumsum([len(a) for a in arcs])[:-1])
    rest = [0] * (len(arcs) - 1)
    return pa.table({"part": sent.column("part"), "block": sent.column("block"),
                     "totals": [zstandard.compress(r.tobytes()) for r in replies],
                     "types": [len(words), *rest], "words": [int(words.sum()), *rest]})


def score_texts(docs: DataFrame, held_col: str, id_col: str = "doc_id", text_col: str = "text",
                block_words: int = 1_500_000, part_words: int = 500_000, new: float = 0.4,
                few: float = 10.0) -> DataFrame:
    """Log10 probability of every text, learned from rows where ``held_col`` is false.

    Words are lower-cased (A-Z); the end of a text counts as a word, and a null text
    is just that end.  ``base_score`` uses single words with half a count added to
    each, and one more for all unknown words; ``score`` is the automaton's.  ``new`` is
    the share of words that follow a frequent word for the first time, and a word read
    ``few`` times is trusted half as much as a frequent one.
    """
    blocks = stored(code_blocks(docs, id_col, text_col, held_col, block_words), "blocks")
    n_all = blocks.agg(F.sum("size")).first()[0] or 0
    totals = stored(send_arcs(blocks, n_all // part_words + 1).groupBy("part").applyInArrow(
        add_counts, "part long, block long, totals binary, types long, words long"), "totals")
    n_types, n_words = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "words")]).first()

    id_type = docs.schema[id_col].dataType
    columns = {"doc_id": id_type, "held_out": T.BooleanType(), "n_tokens": T.LongType(), "n_known": T.LongType(),
               "train_tokens": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    schema = T.StructType([T.StructField(k, v) for k, v in columns.items()])
    arrow = pa.schema([(k, to_arrow_type(v)) for k, v in columns.items()])

    def traverse(block: pa.Table, totals: pa.Table) -> pa.Table:
        import zstandard
        if not block.num_rows:
            return arrow.empty_table()
        row = block.to_pylist()[0]
        block = read_block(row)
        counts = np.empty(len(block.arcs))
        counts[np.argsort(block.arcs)] = np.concatenate([
            np.frombuffer(zstandard.decompress(x), np.int64)
            for x in totals.sort_by("part").column("totals").to_pylist()])
        seen = counts[block.codes]
        alone = (seen + 0.5) / (n_words + 0.5 * (n_types + 1))
        chance = alone.copy()
        before = seen[block.inner - 1]
        chance[block.inner] = ((1 - new) * counts[block.pair_at]
                               + (few + new * before) * alone[block.inner]) / (before + few)
        starts = np.cumsum(block.lengths) - block.lengths
        add = lambda values: np.add.reduceat(values, starts)
        return pa.Table.from_arrays([pa.array(a, f.type) for a, f in zip(
            [row["ids"], row["held"], block.lengths.astype(np.int64), add((seen > 0).astype(np.int64)),
             np.full(len(starts), n_words), add(np.log10(alone)), add(np.log10(chance))], arrow)], schema=arrow)

    return blocks.groupBy("block").cogroup(totals.select("block", "part", "totals").groupBy("block")).applyInArrow(
        traverse, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", held_out("doc_id", 5).alias("held_out")), "held_out")
