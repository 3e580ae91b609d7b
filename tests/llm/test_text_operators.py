"""Operators on single documents, compared with plain versions."""

from __future__ import annotations

import os
import random
import string
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reviscope.llm import decontaminate, host_quality, language, packing, secrets

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def as_rows(frame, *columns):
    return sorted(map(tuple, frame.select("doc_id", *columns).collect()), key=repr)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 10 else "short", f"host{i % 9}") for i in range(900)]
    rows += [(5000, "short", "tiny"), (5001, good, "tiny"), (5002, good, None)]
    judged = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    hosts = dict(judged.select("host", "host_ok").distinct().collect())
    assert hosts == {"bad": False, "tiny": True, None: True} | {f"host{i}": True for i in range(9)}


def test_random_strings_are_told_from_words(spark):
    """Made-up strings: random keys are reported, paths and names aren't."""
    dice = random.Random(11)
    letters = string.ascii_letters + string.digits + "+/"
    keys = ["".join(dice.choices(letters, k=32)) for _ in range(100)]
    words = ["/blog/2024/03/how-to-bake-bread-at-home", "convert_utf8_string_to_bytes_buffer",
             "IMG-2023-07-14-holiday-beach-photo"]
    around = "sk-live-Zq8LrT2vXw9Kdeadbeef0123456789abcdef01QmZ7Tr"
    rows = list(enumerate([*keys, *words, around]))
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(bool(found[i].random) for i in range(100)) >= 95
    assert not any(found[i].random for i in (100, 101, 102))
    assert [s.text for s in found[103].random] == [around]


def test_upper_case_hex_keys(spark):
    """Random keys made up for the test."""
    import random
    rng = random.Random(3)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=n)) for n in (32, 40) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"see {key} here") for i, key in enumerate(keys)], "doc_id long, text string")
    found = {r.doc_id: [s.text for s in r.random] for r in secrets.find_secrets(docs).collect()}
    assert sum(found[i] == [key] for i, key in enumerate(keys)) >= 196


def test_entropy_of_windows(spark):
    import math
    from collections import Counter
    from pyspark.sql import functions as F
    texts = ["abcabcabc0123456789ffffffffffff", "0" * 25, "0123456789abcdef0123"]
    entropy = lambda w: -sum(c / 20 * math.log2(c / 20) for c in Counter(w).values())
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", secrets.highest_entropy(F.col("t"), "0123456789abcdef", 20)).collect()
    for text, value in rows:
        assert value == pytest.approx(max(entropy(text[i:i + 20]) for i in range(len(text) - 19)), abs=1e-9)


def test_benchmark_in_blocks_and_shards(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("documents", "benchmark"))
    whole = decontaminate.find_benchmark(docs, items)
    parts = decontaminate.find_benchmark(docs, items, block_chars=2000)
    columns = ("n_words", "n_hit", "items", "near_items", "spans")
    assert as_rows(whole, *columns) == as_rows(parts, *columns)


def test_near_phrase(spark):
    item = " ".join(f"t{i}" for i in range(13))
    docs = spark.createDataFrame([(1, item), (2, item.replace("t6", "t6 so")), (3, item[::-1])], "doc_id long, text string")
    found = decontaminate.find_benchmark(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert as_rows(found, "items", "near_items") == [(1, ["7"], ["7"]), (2, [], ["7"]), (3, [], [])]


@given(st.text(st.sampled_from("aesstrvmldéßŸİſƆ''..,-12²½ \n\t\xa0\x1f’€\u0301Σя中"), max_size=30))
@settings(deadline=None)
@example("<|endoftext|>DON'T 1's")
def test_encoder_agrees_with_the_tokenizer(text):
    encoder = packing.encoder(Path(TOKENIZER).read_text(encoding="utf-8"))
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def check_pieces(pieces, max_tokens, max_segments, max_loss):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length, p.loss_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at == max_tokens or at & (at - 1) == 0
        assert at <= max_tokens and len(parts) <= max_segments and sum(p[2] for p in parts) <= max_loss


def test_packing_keeps_all_limits(spark):
    rows = [(i, "question " * (i % 50), "answer " * (i * 7 % 90)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    pieces = packing.pack_documents(docs, TOKENIZER, prompt_col="prompt", max_tokens=256, max_segments=6,
                                    max_loss_tokens=160).collect()
    check_pieces(pieces, 256, 6, 160)
    assert sum(p.length for p in pieces) == sum(i % 50 + i * 7 % 90 + 1 for i in range(400))
    assert sum(p.loss_tokens for p in pieces) == sum(i * 7 % 90 + 1 for i in range(400))


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(docs, "doc_id").filter("held_out AND lang IS NOT NULL AND length(text) > 40").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
