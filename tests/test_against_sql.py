"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reviscope.plans import jobs
from reviscope.plans.oracle import available, reference_sql
from tests.conftest import duck_views
from tests.helpers import assert_same_rows

HELPERS = {"pair_returns", "checked_metrics", "aligned_days"}
NAMES = [n for n in available() if n not in HELPERS]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck.sql(reference_sql(name)).to_arrow_table().to_pandas()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", [
    "event_windows", "normalize_metrics", "full_dataset", "window_volatility", "announcement_overlaps",
    "guidance_history", "revision_label_check", "company_track_record",
    "market_model_study", "announcement_profile", "calendar_time_portfolio",
    "filing_time_reaction"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).toPandas()
    expected = duck_views(odd).sql(reference_sql(name)).to_arrow_table().to_pandas()
    assert_same_rows(got, expected)
