"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates are ordered along a Hilbert curve, so that rows near each other mostly
share a block, and written as Parquet blocks that carry the least and greatest value
of each dimension.  Interval arithmetic on these zone maps bounds the scores that any
row of a block can reach with an anchor.  Only blocks whose bounds meet the anchor's
windows of scores are read and scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviscope.llm.shared import stored

BLOCK = "part int, ids binary, labels binary, vectors binary, low array<long>, high array<long>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of coordinates below 2^bits) on the Hilbert curve, as packed bits.

    Each level of the cube is turned and mirrored into the frame of the level above,
    after which a Gray code numbers its corners in curve order.
    """
    axes = cells.T.astype(np.uint8).copy()
    for level in range(bits - 1, 0, -1):
        lower = np.uint8((1 << level) - 1)
        for axis in axes:
            set_ = (axis >> level & 1).astype(bool)
            swapped = np.where(set_, 0, (axes[0] ^ axis) & lower).astype(np.uint8)
            axes[0] ^= np.where(set_, lower, swapped)
            axis ^= swapped
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, np.uint8((1 << level) - 1), np.uint8(0))
    axes ^= turn
    planes = [axes >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, in the fastest type that holds them."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return ((products(up, low[None]) + products(down, high[None]))[:, 0],
            (products(up, high[None]) + products(down, low[None]))[:, 0])


@dataclass
class Anchors:
    """A batch of anchors, and for each the score windows (``least`` to ``most``) to fill."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    wanted: int

    def scan(self, blocks: Iterator[dict]) -> tuple[np.ndarray, ...]:
        """Anchor, window, score and id of the best rows of some blocks, ``wanted`` for each window.

        Once a window is full, its lowest score is the least that a further row needs.
        """
        held = [np.zeros(0, np.int64)] * 4
        floor = self.least.copy()
        for block in blocks:
            lowest, highest = bounds(self.vectors, np.array(block["low"]), np.array(block["high"]))
            meets = np.flatnonzero((highest >= floor.min(1)) & (lowest <= self.most.max(1)))
            ids, labels = (np.frombuffer(block[k], np.int64) for k in ("ids", "labels"))
            vectors = np.frombuffer(block["vectors"], self.vectors.dtype).reshape(len(ids), -1)
            for i in range(0, len(meets), 1024):
                part = meets[i:i + 1024]
                scores = products(self.vectors[part], vectors)
                row, place = np.nonzero((scores >= floor[part].min(1)[:, None])
                                        & (scores <= self.most[part].max(1)[:, None]))
                fits = (self.labels[part][row] == labels[place]) == self.same_label
                fits &= self.ids[part][row] != ids[place]
                row, place = row[fits], place[fits]
                if len(row):
                    held = self.best(held, part[row], scores[row, place], ids[place], floor)
        return tuple(held)

    def best(self, held: list[np.ndarray], rows: np.ndarray, scores: np.ndarray, ids: np.ndarray,
             floor: np.ndarray) -> list[np.ndarray]:
        """What stays of ``held`` and new rows; raises the ``floor`` of full windows."""
        kept = []
        for k in range(self.least.shape[1]):
            fits = (scores >= floor[rows, k]) & (scores <= self.most[rows, k])
            old = held[1] == k
            row, score, id_ = (np.concatenate([a[old], b[fits]]) for a, b in
                               zip((held[0], held[2], held[3]), (rows, scores, ids)))
            order = np.lexsort((id_, -score, row))
            row, score, id_ = row[order], score[order], id_[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            full = rank == self.wanted - 1
            floor[row[full], k] = score[full]
            top = rank < self.wanted
            kept.append((row[top], np.full(top.sum(), k), score[top], id_[top]))
        return [np.concatenate(c) for c in zip(*kept)]


def best_rows(blocks: DataFrame, anchors: Anchors) -> DataFrame:
    """``anchor`` (place in the batch), ``slot`` (window), ``score`` and ``id`` of the best rows of all blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in shared.value.scan(rows)],
                                         names=["anchor", "slot", "score", "id"])

    found = blocks.mapInArrow(find, "anchor long, slot long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= anchors.wanted)


def parts_in_reach(blocks: DataFrame, anchors: Anchors) -> list[int]:
    """Parts of the candidates with a block whose bounds meet a window; reads only the zone maps."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        for batch in batches:
            near = []
            for low, high in zip(batch.column("low").to_pylist(), batch.column("high").to_pylist()):
                lowest, highest = bounds(a.vectors, np.array(low), np.array(high))
                near.append(bool(((highest[:, None] >= a.least) & (lowest[:, None] <= a.most)).any()))
            yield batch.select(["part"]).filter(pa.array(near, pa.bool_()))

    return [r.part for r in blocks.select("part", "low", "high").mapInArrow(meet, "part int").distinct().collect()]


def whole_numbers(vectors: DataFrame, precision: int, size: int, spread: float, kind: str) -> DataFrame:
    """Rows with components as whole multiples of 1/``precision`` (numpy type ``kind``) and their place on the curve."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("vector")
            lengths = np.diff(parts.offsets.to_numpy())
            whole = np.zeros((batch.num_rows, size), kind)
            whole[np.arange(size) < lengths[:, None]] = np.floor(parts.flatten().to_numpy() * float(precision))
            cells = np.clip(np.floor(whole / spread) + 2, 0, 3)
            texts = [pa.array([r.tobytes() for r in rows], pa.binary()) for rows in (whole, hilbert_keys(cells, 2))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *texts],
                                             names=["id", "label", "vector", "curve"])

    return vectors.mapInArrow(convert, "id long, label long, vector binary, curve binary")


def candidate_blocks(rows: DataFrame, copies: int, size: int, kind: str, block: int) -> DataFrame:
    """Blocks of candidates along the Hilbert curve, with their zone maps, in one folder per part.

    Of rows equal in vector and label only the ``copies`` smallest ids can ever be
    among an anchor's best, so the others are left out before they are shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, batch.num_rows, block):
                some = batch.slice(i, block)
                vectors = np.frombuffer(b"".join(some.column("vector").to_pylist()), kind).reshape(-1, size)
                ids, labels = (some.column(k).to_numpy() for k in ("id", "label"))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": vectors.tobytes(),
                    "low": vectors.min(0).tolist(), "high": vectors.max(0).tolist()}], schema=pa.schema([
                        ("part", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()),
                        ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))

    alike = F.dense_rank().over(Window.partitionBy("vector", "label").orderBy("id"))
    few = rows.withColumn("place", alike).where(F.col("place") <= copies).dropDuplicates(["vector", "label", "id"])
    few = few.drop("place")
    return stored(few.repartitionByRange("curve").sortWithinPartitions("curve").mapInArrow(pack, BLOCK), "blocks", "part")


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   precision: int = 256, block: int = 2048, batch: int = 50_000) -> DataFrame:
    """Hard negatives of each positive of each anchor.

    A row's score is its inner product with the anchor, over components in whole
    multiples of 1/``precision``.  An anchor's positives are its ``positives`` best other
    rows of the same label; a positive's negatives are the ``negatives`` best rows of
    other labels that score from ``low`` to ``high`` percent of it.  Higher scores come
    first, ties by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, a null vector or a null or non-finite component take
    no part; shorter vectors count as filled up with zeros.  Repeated rows count once.
    Rows that share an id but differ otherwise are separate candidates and anchors, but never each other's.
    Anchors go to the executors in batches of about ``batch``, so a broadcast has a fixed bound.
    """
    spark = vectors.sparkSession
    value = F.transform(vector_col, lambda x: x.cast("double"))
    real = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        value.alias("vector"), is_anchor.alias("is_anchor")).dropna(subset=["id", "label", "vector"]).where(real)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) / F.greatest(F.size("vector"), F.lit(1))
    size, largest, square, count = rows.agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.avg(square),
        F.count_if("is_anchor")).first()
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count or not size:
        return spark.createDataFrame([], kind)
    spread = max(square ** 0.5 * precision, 1e-9)
    whole = next(k for k in ("int16", "int32", "int64") if largest * precision + 1 <= np.iinfo(k).max or k == "int64")
    convert = lambda df: whole_numbers(df.select("id", "label", "vector"), precision, size, spread, whole)
    blocks = candidate_blocks(convert(rows), max(positives + 1, negatives), size, whole, block)
    chosen = rows.where("is_anchor")
    batches, found = -(-count // batch), []
    for k in range(batches):
        some = convert(chosen.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k)).distinct().toArrow()
        ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
        points = np.frombuffer(b"".join(some["vector"].to_pylist()), whole).reshape(-1, size)
        open_ = np.full((len(ids), 1), 2 ** 62)
        best = best_rows(blocks, Anchors(ids, labels, points, -open_, open_, True, positives)).toArrow()
        anchor, place, score = (best[c].to_numpy() for c in ("anchor", "rank", "score"))
        # Windows without a positive are empty: their least score is above their greatest.
        least, most = np.full((len(ids), positives), 2 ** 62), np.full((len(ids), positives), -2 ** 62)
        least[anchor, place - 1], most[anchor, place - 1] = -(-low * score // 100), high * score // 100
        windows = Anchors(ids, labels, points, least, most, False, negatives)
        near = blocks.where(F.col("part").isin(parts_in_reach(blocks, windows)))
        negative = best_rows(near, windows)
        of = spark.createDataFrame(pa.table({
            "anchor": anchor, "slot": place.astype(np.int64) - 1, "anchor_id": ids[anchor],
            "positive_id": best["id"], "positive_score": score}))
        found.append(stored(negative.join(F.broadcast(of), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
