"""Personal data in texts: well-known formats, and identifiers found by the words before them.

E-mail and IP addresses, card and phone numbers that match a strict format are the
seeds.  The last two or three words before a seed are a pattern, such as "reach me on".
Patterns and the values that follow them form a graph.  A pattern is trusted as far as
it leads to known values whenever it occurs, a value as far as its patterns are
trusted.  Values that gain enough trust count as known in the next round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviscope.llm.ngrams import WordHashes, filter_of, in_filter, ngrams
from reviscope.llm.shared import LOWER, read_table, stored, utf8

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit or @, and groups of digits that follow it.
VALUE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[(]?[0-9][0-9()-]*(?![^\s.,;:!?)]))*")
EDGES = " \t.,;:!?\"'()[]{}<>=*|"
#: Words of patterns: lower case, without punctuation but - _ @ #; the end of a line is a word.
CONTEXT = bytes(10 if b == 10 else b if b > 127 or chr(b).isalnum() or b in b"-_@#" else 32 for b in LOWER)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, each found from its @, so that long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """Kind (place in ``KINDS``), start and end of all values in a strict format, leftmost first for each kind."""
    found = [(0, a, b) for a, b in emails(text)]
    if re.search("[0-9]", text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def other_values(text: str, known: list[tuple[int, int, int]], least: int = 5, most: int = 64) -> Iterator[tuple[int, int]]:
    """Spans that look like identifiers, with @ or at least ``least`` digits, and touch no known span."""
    taken = iter(sorted((a, b) for _, a, b in known))
    a, b = next(taken, (len(text), len(text)))
    for match in VALUE.finditer(text) if re.search("[0-9@]", text) else ():
        start = match.start() + max(match[0].rfind(":", 0, -1), match[0].rfind("=", 0, -1)) + 1
        value = text[start:match.end()]
        start += len(value) - len(value.lstrip(EDGES))
        value = value.strip(EDGES)
        while b <= start and a < len(text):
            a, b = next(taken, (len(text), len(text)))
        if len(value) <= most and start + len(value) <= a and ("@" in value[1:-1] or sum(map(str.isdigit, value)) >= least):
            yield start, start + len(value)


def context_words(text: bytes) -> list[bytes]:
    """Words that patterns are made of."""
    return text.translate(CONTEXT).replace(b"\n", b" # ").split()


def words_before(text: str, start: int, count: int) -> list[bytes]:
    """The last ``count`` words before a place."""
    reach = 40 * count
    while True:
        words = context_words(b"\n" * (start <= reach) + text[max(0, start - reach):start].encode(errors="replace"))
        if start <= reach or len(words) > count:
            return words[-count:]
        reach *= 4


def find_values(docs: DataFrame, longest: int) -> DataFrame:
    """``doc_id`` and ``mentions`` of each text: seeds, and other values with kind -1; each with its patterns."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("mentions", T.ArrayType(T.StructType([
        T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()), T.StructField("value", T.LongType()),
        T.StructField("patterns", T.ArrayType(T.LongType()))])))])
    item = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()),
                      ("patterns", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text, mentions = text.as_py() or "", []
                seeds = well_formed(text)
                for kind, start, end in seeds + [(-1, *s) for s in other_values(text, seeds)]:
                    value = re.sub(r"[^\w@]", "", text[start:end]).lower().encode(errors="replace")
                    words = np.array([known[w] for w in words_before(text, start, longest)], np.uint64)
                    ends = [h[-1] for size, _, h in ngrams(words, len(words)) if size > 1]
                    mentions.append({"kind": kind, "start": start, "end": end,
                                     "value": np.uint64(xxh64_intdigest(value)).astype(np.int64),
                                     "patterns": np.array(ends, np.uint64).view(np.int64)})
                rows.append(mentions)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(item))], names=["doc_id", "mentions"])

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def count_patterns(docs: DataFrame, patterns: DataFrame, longest: int, size: int) -> DataFrame:
    """How often each of some patterns occurs in all texts, whatever follows it."""
    parts = 64
    shared = docs.sparkSession.sparkContext.broadcast(filter_of(patterns, parts, size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()

        def counted(words: list[bytes]) -> pa.RecordBatch:
            hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            held = [h[in_filter(h, shared.value, parts)] for size, _, h in ngrams(hashes, longest) if size > 1]
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))],
                                              names=["pattern", "n"])

        words: list[bytes] = []
        for batch in batches:
            for text in utf8(batch.column(0)):
                # A text starts like a line, and no pattern reaches over its end.
                words += context_words(b"\n" + text)
                words.append(b".")
                if len(words) > 500_000:
                    yield counted(words)
                    words = []
        yield counted(words)

    return docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("total"))


def trusted_values(edges: DataFrame, totals: DataFrame, rounds: int, support: int, least: float) -> DataFrame:
    """``value`` and ``found_kind`` of unknown values that trusted patterns lead to.

    ``edges`` has ``pattern``, ``value``, ``kind`` (-1: unknown) and the number ``n`` of mentions.
    A pattern needs ``support`` different known values of a kind; its trust is the share
    of its occurrences that lead to one, weighed by their trust.  A value's trust is the
    chance that not all of its patterns are wrong.
    """
    seeds = edges.where("kind >= 0").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    unknown = edges.where("kind < 0").select("pattern", "value", "n").join(seeds, "value", "left_anti")
    edges, known, before = edges.select("pattern", "value", "n"), seeds, -1
    for _ in range(rounds):
        led = edges.join(known, "value").groupBy("pattern", "kind").agg(
            F.sum(F.col("n") * F.col("trust")).alias("led"), F.count_distinct("value").alias("values"))
        trusted = led.where(F.col("values") >= support).join(totals, "pattern").withColumn(
            "trust", F.least(F.col("led") / F.col("total"), F.lit(0.99))).where(F.col("trust") >= least / 2)
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        best = Window.partitionBy("value").orderBy(F.desc("trust"), "kind")
        values = (unknown.join(trusted.select("pattern", "kind", "trust"), "pattern").groupBy("value", "kind")
                  .agg((1 - doubt).alias("trust")).where(F.col("trust") >= least)
                  .withColumn("place", F.row_number().over(best)).where("place = 1").drop("place"))
        found = stored(values, "values")
        known, count = seeds.unionByName(found), found.count()
        if count == before or not count:
            break
        before = count
    return found.select("value", F.col("kind").alias("found_kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 3, rounds: int = 4,
                  support: int = 3, least: float = 0.7, filter_bytes: int = 1 << 22) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of each text: kind (place in ``KINDS``), start and end in characters.

    ``base`` holds the values in a strict format, ``spans`` also those found by context,
    which get the kind of the values that their patterns usually lead to.  Spans are
    sorted by kind and start.  Null texts count as empty; every row gives one row,
    repeated ones included, and repeats of a value add no support to a pattern.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(find_values(docs, longest).withColumn("row", F.monotonically_increasing_id()), "mentions")
    mentions = found.select("row", F.inline("mentions"))
    edges = stored(mentions.select("value", "kind", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "value", "kind").agg(F.count("*").alias("n")), "patterns")
    often = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    totals = stored(count_patterns(docs, often.select(F.col("pattern").alias("hash")), longest, filter_bytes), "totals")
    values = trusted_values(edges, totals, rounds, support, least)
    more = mentions.where("kind < 0").join(values, "value").groupBy("row").agg(
        F.collect_list(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("more"))
    span = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    base = F.array_sort(F.transform(F.filter("mentions", lambda m: m["kind"] >= 0), span))
    none = F.expr("CAST(array() AS array<struct<kind: int, start: int, end: int>>)")
    return found.join(more, "row", "left").select(
        "doc_id", base.alias("base"), F.array_sort(F.concat(base, F.coalesce("more", none))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
