"""Quality rules for whole hosts.

Each document is tested by simple rules.  A host's failure rates are shrunk
towards those of all hosts with a beta prior fitted to the hosts themselves, so
that a host with few documents isn't judged by chance, and the verdict on the
host is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope.llm.shared import read_table, stored

SPACES = r"[\x20\x09-\x0D]+"

#: What each document is tested for, from its counts.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 8) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more."""

    def covered(windows: Column) -> Column:
        numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda rows: F.filter(rows, lambda row, k: (
            F.get(rows, k - 1)["h"].eqNullSafe(row["h"]) | F.get(rows, k + 1)["h"].eqNullSafe(row["h"])))
        starts = F.array_sort(F.transform(bound(numbered, again), lambda row: row["i"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(
            starts, state,
            lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(size))).alias("n"), i.alias("last")),
            lambda s: s["n"])

    def count(list_: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(list_) - size + 1),
                              lambda i: F.xxhash64(F.slice(list_, i, size)))
        repeated = bound(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
        return F.when(F.size(list_) > size, repeated).otherwise(0)

    return bound(words, count)


def document_counts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Id, host and counts of each document; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = bound(F.array_remove(F.split(text, SPACES), ""), lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    line_counts = bound(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                        counted.alias("w"), line_counts.alias("l"), symbols.alias("n_symbols"))
    long = lambda name, *of: F.col(".".join([*of, name])).cast("long").alias(name)
    return found.select("doc_id", "host", long("n_words", "w"), long("word_chars", "w"),
                        long("n_symbols"), long("n_lines", "l"), long("n_dup_lines", "l"),
                        long("n_repeat_words", "w"))


def beta_prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """Parameters of the beta distribution that hosts' failure rates follow, by moments.

    ``hosts`` has ``n`` documents and ``rule`` failures per host.  Without two
    hosts or any failure there is nothing to fit, and the prior is flat.
    """
    k, n = F.col(rule), F.col("n")
    s = hosts.agg(F.sum(n).alias("n"), F.sum(n * n).alias("n2"), F.sum(k).alias("k"),
                  F.sum(k * k / n).alias("spread"), F.count("*").alias("hosts")).first()
    if s["hosts"] < 2 or not s["k"] or s["k"] == s["n"]:
        return 1.0, 1.0
    p = s["k"] / s["n"]
    chance = p * (1 - p)
    between = s["spread"] - s["n"] * p * p - chance * (s["hosts"] - 1)
    share = between / (chance * (s["n"] - s["n2"] / s["n"] - (s["hosts"] - 1)) or 1)
    weight = 1 / min(max(share, 1e-4), 0.5) - 1
    return p * weight, (1 - p) * weight


def host_verdicts(tested: DataFrame, rules: list[str], max_rate: float = 0.5) -> DataFrame:
    """Shrunk failure rates of each host, and ``host_ok`` unless one exceeds ``max_rate``."""
    hosts = stored(tested.filter("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules]), "hosts")
    rates = []
    for rule in rules:
        a, b = beta_prior(hosts, rule)
        rates.append(((F.col(rule) + a) / (F.col("n") + a + b)).alias(f"{rule}_rate"))
    found = hosts.select("host", *rates)
    return found.withColumn("host_ok", F.greatest(
        *[F.col(f"{r}_rate") for r in rules], F.lit(0.0)) <= max_rate)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Counts, failed rules and the verdict on its host for each document.

    Documents without a host are judged alone.  Repeated rows are counted and
    returned as often as they occur.
    """
    counts = document_counts(docs, id_col, text_col, host_col)
    tested = stored(counts.select("*", *[F.expr(r).alias(name) for name, r in RULES.items()]), "counts")
    verdicts = host_verdicts(tested, list(RULES), max_rate)
    return (tested.join(verdicts, "host", "left")
            .withColumn("host_ok", F.coalesce("host_ok", F.lit(True))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by their own words and by their host's record."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    failed = F.col("too_short") | F.col("repetitive")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         (~failed & F.col("host_ok")).alias("kept"), "host", "host_ok")
