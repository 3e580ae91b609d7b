"""The model of reaction drivers against a plain least-squares solution in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from reviscope.operators.drivers import CATEGORIES, driver_rows, reaction_drivers, reaction_forecast_check
from reviscope.plans.store import stored_flat_dataset


def plain_ridge(rows) -> dict[str, tuple[float, int]]:
    """One column per feature, and the penalty as extra rows of a least-squares problem."""
    terms = ["intercept", "pct_change"] + sorted({f"{c}={v}" for c in CATEGORIES for v in rows[c]})
    x = np.array([[1.0, float(r["pct_change"])] + [float(r[t.split("=", 1)[0]] == t.split("=", 1)[1]) for t in terms[2:]]
                  for _, r in rows.iterrows()])
    y = rows.abnormal_return.astype(float).to_numpy()
    penalty = np.eye(len(terms))[1:]
    solution = np.linalg.lstsq(np.vstack([x, penalty]), np.append(y, np.zeros(len(penalty))), rcond=None)[0]
    return {t: (c, n) for t, c, n in zip(terms, solution, (x != 0).sum(0))}


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_drivers_equal_numpy(spark, request, table):
    flat = stored_flat_dataset(spark, request.getfixturevalue(table))
    got = {r.term: (r.coefficient, r.n) for r in reaction_drivers(flat).collect()}
    want = plain_ridge(driver_rows(flat).toPandas())
    assert got.keys() == want.keys()
    for term, (coefficient, n) in want.items():
        assert got[term] == (pytest.approx(coefficient, rel=1e-7, abs=1e-9), n), term


def test_no_rows_give_no_terms(spark, sf0001):
    assert reaction_drivers(stored_flat_dataset(spark, sf0001).limit(0)).count() == 0


def test_forecasts_learn_from_earlier_years_only(spark, sf001):
    flat = stored_flat_dataset(spark, sf001)
    rows = driver_rows(flat).where("announcement_date IS NOT NULL").toPandas()
    rows["year"] = [d.year for d in rows.announcement_date]
    want = []
    for year in sorted(set(rows.year))[1:]:
        old, new = rows[rows.year < year], rows[rows.year == year]
        model = {t: c for t, (c, _) in plain_ridge(old).items()}
        guess = [model["intercept"] + model["pct_change"] * float(r["pct_change"])
                 + sum(model.get(f"{c}={r[c]}", 0.0) for c in CATEGORIES) for _, r in new.iterrows()]
        y, mean = new.abnormal_return.astype(float), old.abnormal_return.astype(float).mean()
        want.append((year, len(old), len(new), ((y - guess) ** 2).mean() ** 0.5, ((y - mean) ** 2).mean() ** 0.5))
    got = [tuple(r) for r in reaction_forecast_check(flat).collect()]
    assert len(got) == len(want) > 2
    assert all(g == pytest.approx(w, rel=1e-7) for g, w in zip(got, want))
