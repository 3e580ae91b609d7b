"""Operators that compare documents with each other or with a model of all."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from reviscope.llm import components, language_model, licences, simhash


def reachable(prints: list[int], bits: int = 3) -> dict[int, int]:
    """Smallest linked fingerprint for each, by comparing all of them."""
    left, root = sorted(set(prints)), {}
    while left:
        queue = [left.pop(0)]
        start = queue[0]
        while queue:
            one = queue.pop()
            root[one] = start
            near = [p for p in left if (p ^ one).bit_count() <= bits]
            left = [p for p in left if p not in set(near)]
            queue += near
    return root


def test_links_of_close_fingerprints(spark):
    """A large cluster and single neighbours, around made-up fingerprints."""
    rng = random.Random(3)
    centre = [rng.getrandbits(64) for _ in range(300)]
    prints = set(centre)
    for c in centre:
        prints.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4]))))
    for _ in range(400):
        prints.add(centre[0] ^ sum(1 << b for b in rng.sample(range(12), 3)))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in prints], "p long")
    from pyspark.sql import functions as F
    links = (frame.select(F.explode(simhash.ring_keys(F.col("p"))).alias("key"), "p").repartition("key")
             .sortWithinPartitions("key").mapInArrow(simhash.links_by_key, "a long, b long"))
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    got, want = {}, {}
    for p, root in reachable(list(prints)).items():
        want.setdefault(root, set()).add(signed(p))
        got.setdefault(roots.get(signed(p), signed(p)), set()).add(signed(p))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1300)] + [(7, 7)]
    frame = spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(frame).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(1000, 1300)}


def test_blocks_do_not_change_scores(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "text", "doc_id % 5 = 0 held")
    one, many = ({r.doc_id: (r.score, r.base_score) for r in language_model.score_texts(
        docs, "held", block_words=n).collect()} for n in (10 ** 9, 3000))
    assert one.keys() == many.keys()
    assert all(one[k] == pytest.approx(many[k]) for k in one)


def test_pairs_tell_more_than_single_words(spark, sf001):
    scores = language_model.document_scores(spark, sf001).filter("held_out")
    total = scores.selectExpr("sum(score) AS score", "sum(base_score) AS base", "sum(n_tokens) AS n").first()
    assert total.score / total.n > total.base / total.n + 0.2


def test_licences(spark):
    """Made-up texts around notices."""
    rows = [(1, "Some words.\nReleased under the MIT License.\nMore."), (2, "It is licensed under CC BY-NC 4.0, so"),
            (3, "This file is licensed under the GNU General Public License, version 2. Then text."),
            (4, "He had a licence to fish."), (5, None), (6, ""), (None, "Licensed under the Apache License, Version 2.0."),
            (7, "\U0001F600 Released under the MIT License. Licensed under CC BY-SA 4.0."),
            (8, "Licensed under the Apache License, Version 1.1.")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = sorted(((r.doc_id, r.licence, dict(rows)[r.doc_id][r.start:r.end]) for r in licences.find_notices(docs).collect()), key=repr)
    assert found == sorted([
        (1, "MIT", "Released under the MIT License"), (1, "MIT", "Released under the MIT License"),
        (2, "CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
        (3, "GPL-2.0", "licensed under the GNU General Public License, version 2"),
        (7, "MIT", "Released under the MIT License"), (7, "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
        (None, "Apache-2.0", "Licensed under the Apache License, Version 2.0")], key=repr)


def test_every_notice_of_the_documents_is_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    notices = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
               "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."]
    want = sum((r.text or "").count(text) for r in docs.select("text").collect() for text in notices)
    assert licences.document_licences(spark, sf001).count() == want > 0
