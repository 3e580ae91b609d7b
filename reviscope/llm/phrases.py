"""Phrases whose words occur together far more often than apart, found in a few passes.

The first passes hash words, then pairs of words, then longer phrases, each without those that
hold a rare word or pair, and deal the hashes out over parts.  Each part is summed up by
Misra-Gries summaries, which merge in any order.  A summary may hold more counters than its
mass divided by the threshold, and what it takes off all counters together stays below the
threshold.  No phrase that reaches the threshold can therefore be lost.  The last pass counts
the survivors exactly, as text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviscope.llm.ngrams import (WordHashes, filter_slice, from_planes, in_filter, joined_slices, mixed, ngrams,
                                  planes)
from reviscope.llm.shared import LOWER, read_table, stored, utf8

#: Characters between pieces become full stops, which no word contains.
PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else LOWER[b] for b in range(256))
UNKNOWN = "und"


def numbered_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """For each lower-case word of a text its place in the list of different words, with full stops between pieces."""
    spaced = text.translate(PIECES).replace(b".", b" . ").strip()
    found = pc.ascii_split_whitespace(pa.array([spaced], pa.large_string())).flatten().dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.cast(pa.large_binary()).to_pylist()


def by_language(batches: Iterator[pa.RecordBatch], chars: int = 6_000_000) -> Iterator[dict[str, bytes]]:
    """Texts of each language, a full stop after each; about ``chars`` bytes of text are held at once."""
    groups, held = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            groups[lang] += text, b"."
            held += len(text)
            if held > chars:
                yield {lang: b"".join(texts) for lang, texts in groups.items()}
                groups, held = defaultdict(list), 0
    if groups:
        yield {lang: b"".join(texts) for lang, texts in groups.items()}


def hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Word hashes of many texts at a time, with 0 between pieces and texts."""
    known = WordHashes()
    for texts in by_language(batches):
        numbered = ((lang, *numbered_words(text)) for lang, text in texts.items())
        yield np.concatenate([hashed_words(words, lang, known)[ids] for lang, ids, words in numbered])


def hashed_words(words: list[bytes], lang: str, known: WordHashes) -> np.ndarray:
    """Word hashes that differ between languages; 0 between pieces."""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return np.where(hashes, hashes ^ np.uint64(known[lang.encode() + b" "] & ~1), np.uint64(0))


def merge_summary(held: tuple[np.ndarray, np.ndarray, int], hashes: np.ndarray, counts: np.ndarray,
                  capacity: int, threshold: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A Misra-Gries summary (hashes, counts, what was taken off) with more counts merged in.

    Beyond ``capacity`` counters, as much is taken off each as leaves about that many.
    All that is ever taken off stays below ``threshold``, whatever the capacity.
    """
    keys, at = np.unique(np.concatenate([held[0], hashes]), return_inverse=True)
    total = np.bincount(at, np.concatenate([held[1], counts]), len(keys)).astype(np.int64)
    taken = held[2]
    if len(keys) > capacity:
        off = min(int(np.partition(total, -capacity - 1)[-capacity - 1]), threshold - 1 - taken)
        keys, total, taken = keys[total > off], total[total > off] - off, taken + off
    return keys, total, taken


def without_rare(words: np.ndarray, bits: np.ndarray, parts: int) -> np.ndarray:
    """Word hashes with 0, as between pieces, for words that the filter doesn't hold."""
    kept = np.zeros_like(words)
    places = np.flatnonzero(words)
    places = places[in_filter(mixed(words[places]), bits, parts)]
    kept[places] = words[places]
    return kept


def without_rare_pairs(words: np.ndarray, bits: np.ndarray, parts: int) -> np.ndarray:
    """Word hashes with a 0 put between neighbours whose pair the filter doesn't hold."""
    _, (_, places, pairs) = ngrams(words, 2)
    apart = np.ones(len(words), bool)
    apart[places[in_filter(pairs, bits, parts)]] = False
    return np.insert(words, np.flatnonzero(apart) + 1, 0)


def surviving_phrases(docs: DataFrame, threshold: int, shortest: int, longest: int, parts: int, size: int,
                      frequent: np.ndarray | None = None) -> np.ndarray:
    """Filter of ``size`` bytes with every phrase that may reach ``threshold``; each part makes its slice.

    ``docs`` has a language and a text; ``parts`` is a power of two.  Phrases have ``shortest`` to
    ``longest`` words.  ``frequent`` is the filter of single words, and of pairs if phrases are
    longer: phrases with another word or pair can't reach the threshold.
    """
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(1, parts, dtype=np.uint64) << np.uint64(32)
        for words in hashed_texts(batches):
            words = words if shared is None else without_rare(words, shared.value, parts)
            words = words if shortest < 3 else without_rare_pairs(words, shared.value, parts)
            # The upper bits tell the part, the next 32 the phrase; rare collisions only let more survive.
            found = np.concatenate([h for n, _, h in ngrams(words, longest) if n >= shortest])
            hashes, counts = np.unique(found >> np.uint64(33 - parts.bit_length()), return_counts=True)
            cuts = np.searchsorted(hashes, starts)
            hashes, counts = (np.split(c.astype(np.uint32), cuts) for c in (hashes, counts))
            full = [i for i, h in enumerate(hashes) if len(h)]
            # Sorted keys are sent as steps from one to the next.
            steps = [planes(np.diff(hashes[i], prepend=np.uint32(0))) for i in full]
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int32()), pa.array(steps, pa.binary()),
                pa.array([planes(counts[i]) for i in full], pa.binary())], names=["part", "steps", "counts"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(c[i].as_py() for c in batch.columns) for batch in batches for i in range(batch.num_rows))
        for part, some in groupby(rows, key=lambda row: row[0]):
            held, mass, waiting, size_ = (np.zeros(0, np.uint32), np.zeros(0, np.int64), 0), 0, [], 0
            for _, steps, counts in chain(some, [(part, b"", None)]):
                if counts is not None:
                    waiting.append((np.cumsum(from_planes(steps), dtype=np.uint32), from_planes(counts)))
                    mass += int(waiting[-1][1].sum(dtype=np.int64))
                    size_ += len(waiting[-1][0])
                # Merging as much as is held each time keeps the work in proportion to the mass.
                if waiting and (counts is None or size_ > max(len(held[0]), 500_000)):
                    held = merge_summary(held, *map(np.concatenate, zip(*waiting)), 8 * mass // threshold + 1000,
                                         threshold)
                    waiting, size_ = [], 0
            left = held[0][held[1] + held[2] >= threshold]
            bits = filter_slice(left, size // parts * 8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits])], names=["part", "bits"])

    dealt = docs.mapInArrow(deal, "part int, steps binary, counts binary")
    slices = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(sum_up, "part int, bits binary")
    return joined_slices(slices, parts, size)


def distinct_phrases(ids: np.ndarray, words: list[bytes], hashes: np.ndarray, bits: np.ndarray, longest: int,
                     parts: int) -> Iterator[tuple[int, dict[bytes, int]]]:
    """For each length, how often each phrase in the filter occurs.

    ``ids`` are the places in ``words`` of the words of a text, and ``hashes`` their hashes.
    A phrase is told by the number of its start, itself a phrase one word shorter, and that of its last
    word.  A phrase whose start isn't in the filter can't reach the threshold and is left out.
    """
    start = np.zeros(len(ids), np.int64)
    for size, places, found in ngrams(without_rare(hashes, bits, parts), longest):
        held = start[places] >= 0
        places = places[held][in_filter(found[held], bits, parts)]
        _, first, number, times = np.unique(start[places] << 32 | ids[places + size - 1], return_index=True,
                                            return_inverse=True, return_counts=True)
        start = np.full(len(ids), -1)
        start[places] = number
        spelt = ids[places[first][:, None] + np.arange(size)].tolist()
        yield size, {b" ".join([words[i] for i in phrase]): n for phrase, n in zip(spelt, times.tolist())}


def count_phrases(docs: DataFrame, bits: np.ndarray, longest: int, parts: int) -> DataFrame:
    """Exact counts per language of the phrases in the filter, and of all its words as the empty phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def batch_of(lang: str, size: int, found: dict[bytes, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()),
            pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
            names=["lang", "size", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for lang, text in chain.from_iterable(texts.items() for texts in by_language(batches)):
            ids, words = numbered_words(text)
            hashes = hashed_words(words, lang, known)[ids]
            yield batch_of(lang, 0, {b"": np.count_nonzero(hashes)})
            for size, found in distinct_phrases(ids, words, hashes, shared.value, longest, parts):
                yield batch_of(lang, size, found)

    return docs.mapInArrow(count, "lang string, size int, phrase string, f long").groupBy(
        "lang", "size", "phrase").agg(F.sum("f").alias("f"))


def words_between(phrase: Column, first: Column | int, count: Column | int) -> Column:
    """``count`` words of a phrase from the given one (from 1)."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", threshold: int = 30,
                 longest: int = 4, best: int = 2000, inside: int = 80, part_bytes: int = 16_000_000,
                 filter_bytes: int = 1 << 26) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language, by how far their words stick together.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases don't
    reach over cuts.  A phrase that occurs ``a`` times, of at least ``threshold``, may be
    parted after any word, into parts that occur ``l`` and ``r`` times.  Its ``score`` is
    2,000,000 a / (l + r), rounded down, at the cut where that is least.  A phrase is left
    out if a longer one around it occurs at least ``inside`` percent as often.  ``n`` counts
    all words of the language.

    Null texts count as empty, a null language as ``und``, and repeated rows as often
    as they occur.  Ties go to the more frequent phrase, then to byte order.  The filter of
    surviving phrases has at most ``filter_bytes``; where that is tight, more rare phrases are
    counted in the last pass, and the result stays the same.
    """
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN))
    docs = docs.select(language.alias("lang"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(0, (total // part_bytes).bit_length())
    size = min(filter_bytes, max(parts * 64, 1 << (total // 64).bit_length()))
    bits = surviving_phrases(docs, threshold, 1, 1, parts, max(size, parts))
    for shortest, most in ((2, 2), (3, longest)):
        if shortest <= most:
            bits = bits | surviving_phrases(docs, threshold, shortest, most, parts, max(size, parts), bits)
    counted = count_phrases(docs, bits, longest, parts)
    counts = stored(counted.where((F.col("f") >= threshold) | (F.col("size") == 0)), "phrases")
    known = counts.where("size > 0").select("lang", "phrase", "f")
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = phrases.withColumn("k", cut).withColumns({
        "left": words_between(F.col("phrase"), 1, F.col("k")),
        "right": words_between(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    exact = F.expr("(2000000 * CAST(a AS DECIMAL(25, 0))) div (CAST(l AS DECIMAL(25, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").withColumn("short", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("short") + 1)))
    around = longer.groupBy("lang", words_between(F.col("phrase"), F.col("start"), F.col("short")).alias("phrase")).agg(
        F.max("a").alias("around"))
    exactly = lambda c: F.col(c).cast("decimal(25,0)")
    covered = F.coalesce(100 * exactly("around") >= inside * exactly("a"), F.lit(False))
    kept = scored.join(around, ["lang", "phrase"], "left").where(~covered)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return top.join(words, "lang").select(
        "lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
