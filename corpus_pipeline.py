"""A training corpus from raw documents: stages that each take and return documents.

Language identification, removal of repeated passages, one document of each group of
near-copies, removal of benchmark text, and packing into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope.llm.decontaminate import find_benchmark, is_contaminated
from reviscope.llm.language import UNKNOWN, fit_language, language
from reviscope.llm.line_dedup import drop_repeats
from reviscope.llm.packing import pack_documents
from reviscope.llm.shared import read_table, stored, with_key
from reviscope.llm.simhash import near_duplicates

#: Column of the repeated-lines stage that no table of documents has.
REMOVED = "lines removed by the repeated-lines stage"


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language: null texts, those without a letter and those in no learned language go.

    The languages are learned from ``lang``.  A text goes if it scores less than half of
    what any window set aside while learning does.  Without any labels every text with a letter stays.
    """
    network = fit_language(docs)
    if not network.labels:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language(F.col("text"), network)
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= network.least))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those left without a word go.

    Texts that were null or without a word before stay.  Rows equal in id and text count as one document.
    """
    left = drop_repeats(docs, removed_col=REMOVED).filter((F.size(REMOVED) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) \
        if "n_chars" in docs.columns else left.select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies; null and empty texts are one group.

    Of rows equal in id and text one stays.  Groups whose ids are all null have no first document and go.
    """
    keyed, key = with_key(docs, "doc_id", "text")
    groups = near_duplicates(keyed, key)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth; null and empty texts and repeats stay."""
    keyed, key = with_key(docs, "doc_id", "text")
    found = find_benchmark(keyed, read_table(spark, sf_dir, "benchmark"), key)
    tainted = found.filter(is_contaminated()).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(tainted, key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, with a piece for every row; null texts hold only the end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_languages),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
