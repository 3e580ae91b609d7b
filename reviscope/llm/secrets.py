"""Secrets in texts: known patterns, and strings too random to be words.

A window slides over each candidate string; the Shannon entropy of its characters
follows from counts that change by one character in and one out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope.llm.host_quality import bound
from reviscope.llm.shared import read_table

ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
#: Patterns by kind, in the order in which equal starts are listed.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
#: Character classes of candidate strings: characters, and bits per character that a window must reach.
CLASSES = {
    "hex": ("0123456789abcdef", 2.9),
    "upper-case hex": ("0123456789ABCDEF", 2.9),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.6),
}
#: Random-looking strings that aren't secret: UUIDs, example keys, runs without a digit or a letter.
ALLOWED = (r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
           r"|(?i:example)|^[^0-9]*$|^[^A-Za-z]*$")

#: Places where the kind of character changes within a word: random keys have one at over half of their
#: characters, words, paths and names with a date hardly any.
CHANGES = r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"

SPAN = "struct<start: int, rank: int, end: int, kind: string, text: string>"


def spans_of(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches with their places in code points, ends exclusive."""

    def place(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        state = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<{SPAN}>)").alias("spans"))

        def step(s: Column, i: Column) -> Column:
            start = s["at"] + F.length(F.get(gaps, i))
            match = F.get(found, i)
            end = start + F.length(match)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind).alias("kind"), match.alias("text")).cast(SPAN)
            return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), state, step, lambda s: s["spans"])

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), bound(parts, place)).otherwise(
        F.expr(f"CAST(array() AS array<{SPAN}>)"))


def highest_entropy(text: Column, characters: str, window: int) -> Column:
    """Largest entropy, in bits per character, of any ``window`` characters of a string."""
    weight = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    state = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def slide(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.get(codes, i - window)
            left = F.when(i >= window, F.get(s["counts"], old))
            after_out = s["sum"] + F.coalesce(weight(left - 1) - weight(left), F.lit(0.0))
            there = F.get(s["counts"], new) - F.when((i >= window) & (old == new), 1).otherwise(0)
            total = after_out + weight(there + 1) - weight(there)
            counts = F.transform(s["counts"], lambda c, k: c + (k == new).cast("int")
                                 - F.when(i >= window, (k == old).cast("int")).otherwise(0))
            least = F.when(i >= window - 1, F.least(s["least"], total)).otherwise(s["least"])
            return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), state, step,
                           lambda s: F.lit(math.log2(window)) - s["least"] / window)

    codes = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(characters)) - 1)
    return bound(codes, slide)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 window: int = 20) -> DataFrame:
    """Each document's secrets: ``base`` by pattern, ``random`` by entropy.

    A span has ``start``, ``end``, ``kind`` and ``text``.  Strings on the allow-list,
    words joined by marks, and what lies inside a span found by pattern aren't reported as random.  Null
    texts are empty; ids may be null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = [spans_of(text, p, kind, rank) for rank, (kind, p) in enumerate(PATTERNS.items())]
    base[0] = F.filter(base[0], lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= 6)
    candidates = spans_of(text, r"[A-Za-z0-9+/_-]{%d,}" % window, "entropy", len(PATTERNS))

    def is_random(span: Column) -> Column:
        string = span["text"]
        reaches = F.lit(False)
        for characters, least in CLASSES.values():
            own = F.translate(string, characters, "") == ""
            reaches = reaches | F.when(own, highest_entropy(string, characters, window) >= least
                                       ).otherwise(False)
        is_hex = F.translate(F.lower(string), CLASSES["hex"][0], "") == ""
        mixed = 10 * F.regexp_count(string, F.lit(CHANGES)) >= 3 * F.length(string)
        return F.when(string.rlike(ALLOWED) | ~(is_hex | mixed), False).otherwise(reaches)

    found = docs.select(F.col(id_col).alias("doc_id"), F.array_sort(F.concat(*base)).alias("base"),
                        candidates.alias("candidates"))
    inside = lambda span: F.exists("base", lambda b: (b["start"] <= span["start"]) & (span["end"] <= b["end"]))
    return found.select("doc_id", "base", F.filter(
        "candidates", lambda s: F.when(inside(s), False).otherwise(is_random(s))).alias("random"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in PATTERNS],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("base", "random"))).alias("spans"))
