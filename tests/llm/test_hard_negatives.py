"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviscope.llm.hard_negatives import bounds, hard_negatives, hilbert_keys


def plain(rows: list[tuple], is_anchor) -> list[tuple]:
    rows = sorted({(i, lab, tuple(math.floor(256 * x) for x in v)) for i, v, lab, *_ in rows
                   if i is not None and lab is not None and v is not None
                   and all(x is not None and math.isfinite(x) for x in v)})
    out = []
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r[1] == anchor[1])
                        for r in rows if r[0] != anchor[0])
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(anchor[0], positive, k, n, -p, -s) for k, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up(spark):
    """Clusters with many exact copies, ties, repeated rows, odd values and a clashing column."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=5) * 0.1 * (i % 4)], i % 3, 1)
            for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, 0.5], i % 5 // 4, 0) for i in range(300)]
    rows += rows[:20] + [(2000, None, 1, 0), (2010, [1.0, None], 1, 0), (2020, [float("nan")], 1, 0),
                         (2030, [float("inf")], 1, 0), (2040, [1.0], None, 0), (None, [1.0], 1, 0), (2050, [], 1, 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score int")


def test_equals_plain_search(spark, made_up):
    rows, frame = made_up
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, block=16, batch=30)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_equals_plain_search_on_given_vectors(spark, sf0001):
    frame = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()]
    found = hard_negatives(frame, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 100 == 0)


def test_no_rows(spark, made_up):
    assert hard_negatives(made_up[1].where("false"), F.lit(True)).count() == 0
    assert hard_negatives(made_up[1], F.lit(False)).count() == 0


def test_curve_visits_neighbours():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = [bytes(k) for k in hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(keys)
        path = cells[np.argsort(np.array(keys, object))]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_hold():
    rng = np.random.default_rng(1)
    points, anchors = rng.integers(-50, 50, (30, 4)), rng.integers(-50, 50, (20, 4))
    low, high = bounds(anchors, points.min(0), points.max(0))
    scores = anchors @ points.T
    assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
