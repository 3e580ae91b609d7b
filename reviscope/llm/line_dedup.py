"""Removal of passages that repeat earlier text, found by winnowing over line hashes.

Of each shortest run of lines with enough words, the line with the least hash is a
fingerprint.  Two texts that share such a run therefore share a fingerprint.  Lines
whose fingerprints occur more than once are extended to all runs around them, and
every run but its first occurrence is deleted.  What is left goes through the same steps
word by word, for passages that begin or end within a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviscope.llm.passages import (fingerprints, later_runs, read_words, repeated_prints, seeded_passages,
                                    without_passages)
from reviscope.llm.shared import read_table, stored, utf8, with_key


def runs(words: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Shortest runs (start, end) with ``least`` words from each start, and up to each end."""
    found, start, held = set(), 0, 0
    for end, n in enumerate(words, 1):
        held += n
        while held >= least:
            found.add((start, end))
            if held - words[start] < least:
                break
            held -= words[start]
            start += 1
    end = held = 0
    for start, n in enumerate(words):
        while end < len(words) and held < least:
            held += words[end]
            end += 1
        if held < least:
            break
        found.add((start, end))
        held -= n
    yield from sorted(found)


def winnow(hashes: np.ndarray, words: list[int], least: int) -> list[int]:
    """Places of the lines with the least hash of each run; of equal ones the last."""
    order = [(-h, i) for i, h in enumerate(hashes.tolist())]
    return sorted({max(order[a:b])[1] for a, b in runs(words, least)})


def hash_lines(docs: DataFrame, key: str, text_col: str, least: int) -> DataFrame:
    """Hashes, places and word counts of each text's lines, and its fingerprints of lines and of words.

    Fingerprints of words come with the first and last line that they touch.  Lines without words are passed over; white space around a line doesn't count.
    """
    schema = T.StructType([docs.schema[key], *[T.StructField(n, T.ArrayType(T.LongType()))
                                               for n in ("hashes", "places", "words", "prints",
                                                         "word_prints", "from", "to")]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        for batch in batches:
            rows = []
            for text in utf8(batch.column(1)):
                found = read_words(text)
                counts = np.bincount(found.lines).tolist()
                lines = [(i, n, line) for i, (n, line) in enumerate(zip(counts, text.split(b"\n"))) if n]
                hashes = np.array([xxh64_intdigest(line.strip()) for _, _, line in lines], np.uint64).view(np.int64)
                words = [n for _, n, _ in lines]
                rows.append((hashes, [i for i, _, _ in lines], words, hashes[winnow(hashes, words, least)],
                             *fingerprints(found, least)))
            columns = [pa.array(c, pa.list_(pa.int64())) for c in (zip(*rows) if rows else [()] * 7)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select(key, text_col).mapInArrow(read, schema)


def runs_around(lines: DataFrame, key: str, least: int) -> DataFrame:
    """All runs that hold a line of ``seeds``, with a hash of their lines."""
    schema = T.StructType([lines.schema[key], *[T.StructField(n, T.LongType()) for n in ("run", "first", "last")]])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        for batch in batches:
            rows, owner = [], []
            for i, (hashes, places, words, seeds) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                line = np.array(hashes, np.int64)
                seen = np.concatenate([[0], np.cumsum(np.isin(line, seeds))])
                for a, b in runs(words, least):
                    if seen[b] > seen[a]:
                        rows.append((xxh64_intdigest(line[a:b].tobytes()), places[a], places[b - 1]))
                        owner.append(i)
            found = np.array(rows, object).reshape(-1, 3)
            hashed = pa.array(found[:, 0].astype(np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), hashed,
                 *(pa.array(found[:, k].astype(np.int64)) for k in (1, 2))], names=schema.names)

    return lines.select(key, "hashes", "places", "words", "seeds").mapInArrow(extend, schema)


def find_repeats(docs: DataFrame, key: str, text_col: str, least: int) -> DataFrame:
    """For each text that repeats earlier text: ``repeats``, ranges (first, last) of its lines, or null.

    ``seeds`` are the fingerprints of words outside these lines that occur more than once, or null.
    """
    lines = stored(hash_lines(docs, key, text_col, least), "lines")
    seeds = repeated_prints(lines.select(key, F.explode("prints").alias("print")), key)
    repeats = stored(later_runs(runs_around(lines.join(seeds, key), key, least), key), "repeats")
    prints = F.arrays_zip("word_prints", "from", "to")
    outside = F.filter(prints, lambda p: ~F.exists(
        "repeats", lambda r: (r["first"] <= p["to"]) & (r["last"] >= p["from"])))["word_prints"]
    left = lines.select(key, "word_prints", "from", "to").join(repeats, key, "left").select(
        key, F.explode(F.when(F.col("repeats").isNull(), F.col("word_prints")).otherwise(outside)).alias("print"))
    return repeats.join(repeated_prints(left, key), key, "full")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50,
                 removed_col: str = "removed_lines") -> DataFrame:
    """``docs`` without passages of ``least`` words or more that occur earlier.

    Runs of whole lines go first, with their lines.  Then passages that begin or end within
    a line go, wherever lines break; none reaches across a place where lines were deleted.
    Documents are in the order of their ids.  All columns are kept, and
    ``removed_col``, which must be a new name, lists the numbers of the lines that were deleted
    or lost words.  Null and short texts stay as they are; rows equal in id and text count as one document.
    """
    if removed_col in docs.columns:
        raise ValueError(f"the documents already have a column {removed_col}")
    keyed, key = with_key(docs, id_col, text_col)
    repeats, seeds, gaps, passages = (f"{key} {name}" for name in ("repeats", "seeds", "gaps", "passages"))
    found = stored(find_repeats(keyed.select(key, text_col), key, text_col, least), "found")
    found = found.withColumnsRenamed({"repeats": repeats, "seeds": seeds})

    def without_lines(found: DataFrame, how: str) -> DataFrame:
        """``docs`` without repeated lines; of the lines left, ``gaps`` are those that follow deleted ones."""
        removed = F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(
            repeats, lambda r: F.sequence(r["first"], r["last"]))))), F.expr("CAST(array() AS array<bigint>)"))
        cut = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.exists(
            repeats, lambda r: i.between(r["first"], r["last"]))), "\n")
        return keyed.join(found, key, how).withColumns({removed_col: removed, text_col: F.when(
            F.col(repeats).isNull(), F.col(text_col)).otherwise(cut)}).withColumn(
            gaps, F.transform(removed_col, lambda line, i: line - i))

    seeded = without_lines(found.filter(F.col(seeds).isNotNull()), "inner")
    later = later_runs(seeded_passages(seeded, key, text_col, gaps, seeds, least), key)
    left = without_lines(found.join(later.withColumnRenamed("repeats", passages), key, "left"), "left")
    # Only texts with repeated passages are sent to be cut.
    text = F.when(F.col(passages).isNotNull(), F.col(text_col))
    left = left.withColumn(passages, without_passages(text, F.col(gaps), F.col(passages))).withColumns({
        text_col: F.coalesce(F.col(passages)["text"], F.col(text_col)),
        removed_col: F.array_sort(F.array_union(removed_col, F.col(passages)["lines"]))})
    # With the id taken from the key, a table of ids and texts is shuffled once for both uses.
    return left.withColumn(id_col, F.col(key)["id"]).select(*docs.columns, removed_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return drop_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
