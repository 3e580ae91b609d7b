"""Stretches of guidance against all possible splits, and confidence intervals against plain resampling."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviscope.operators.regimes import best_split
from reviscope.operators.intervals import sector_mean_interval
from reviscope.plans import jobs
from reviscope.plans.store import stored_flat_dataset


@settings(deadline=None)
@given(st.lists(st.integers(-1, 1), min_size=1, max_size=10), st.sampled_from([0.5, 1.0, 2.0, 4.0]))
def test_best_of_all_splits(scores, penalty):
    values, options = np.array(scores), []
    for k in range(len(scores)):
        for cuts in combinations(range(1, len(scores)), k):
            parts = np.split(values, cuts)
            options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), len(parts), [0, *cuts]))
    least = min(c for c, *_ in options)
    want = min((n, starts) for c, n, starts in options if c <= least + 1e-9)[1]
    assert best_split(values, penalty) == want
    assert best_split(-values, penalty) == want


def test_planted_turn_is_found():
    assert best_split(np.array([1] * 12 + [-1] * 9 + [1] * 15), 4.0) == [0, 12, 21]
    assert best_split(np.array([0] * 40), 4.0) == [0]


def test_stretches_cover_all_announcements(spark, sf001):
    rows = jobs.guidance_regimes(spark, sf001).toPandas().sort_values(["company_id", "stretch"])
    signals = jobs.normalize_metrics(spark, sf001).join(
        jobs.event_metrics(spark, sf001).selectExpr("metric_id AS id", "company_id", "announcement_date"), "id")
    dates = signals.where("announcement_date IS NOT NULL").select("company_id", "announcement_date").distinct().count()
    assert rows.announcements.sum() == dates
    same = rows.company_id.eq(rows.company_id.shift())
    assert (rows.first_date[same] > rows.last_date.shift()[same]).all() and (rows.stretch[~same] == 1).all()


def test_intervals_hold_plain_resampling(spark, sf001):
    flat = stored_flat_dataset(spark, sf001)
    got = {r.sector: r for r in sector_mean_interval(flat).collect()}
    rows = flat.where("window_days = 1 AND sector IS NOT NULL AND abnormal_return IS NOT NULL").select(
        "sector", "event_id", "abnormal_return").toPandas()
    rows["x"] = rows.abnormal_return.astype(float)
    dice = np.random.default_rng(4)
    assert set(got) == set(rows.sector)
    for sector, group in rows.groupby("sector"):
        events = group.groupby("event_id").x.agg(["sum", "count"]).to_numpy()
        assert got[sector].events == len(events) and abs(got[sector].avg_abnormal - group.x.mean()) < 1e-6
        if len(events) < 30:
            assert got[sector].low is None and got[sector].high is None
            continue
        draws = dice.multinomial(len(events), np.full(len(events), 1 / len(events)), 20_000) @ events
        means = draws[:, 0] / draws[:, 1]
        assert 0.01 < (means < got[sector].low).mean() < 0.04 and 0.96 < (means < got[sector].high).mean() < 0.99


def test_intervals_are_repeatable(spark, sf0001):
    flat = stored_flat_dataset(spark, sf0001)
    once, again = (sector_mean_interval(f, least=1).collect() for f in (flat, flat.repartition(7).orderBy("ticker")))
    assert once == again and once
