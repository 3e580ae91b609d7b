"""Digests of window inputs and searches of the display rows."""

from __future__ import annotations

import datetime as dt

import pytest

from reviscope.operators.reports import raw_data_search
from reviscope.operators.windows import window_inputs_digest

DAY = dt.date(2024, 3, 1)


def digests(spark, prices):
    events = spark.createDataFrame([(1, 7, DAY), (2, 8, DAY), (3, 9, DAY)],
                                   "id long, company_id long, announcement_date date")
    index = spark.createDataFrame([(1, "SPY", DAY, 5)], "id long, index_name string, trade_date date, close int")
    rows = [(i, company, DAY + dt.timedelta(day), close) for i, company, day, close in prices]
    prices = spark.createDataFrame(rows, "id long, company_id long, trade_date date, close int")
    return {r.company_id: r for r in window_inputs_digest(events, prices, index).collect()}


def test_digest_follows_only_rows_within_reach(spark):
    base = [(i, 7, i, 100 + i) for i in range(10)] + [(50 + i, 8, i, 100 + i) for i in range(10)]
    first = digests(spark, base)
    assert (first[7].price_rows, first[8].price_rows, first[9].price_rows) == (10, 10, 0)
    assert first[7].price_digest == first[8].price_digest != first[9].price_digest
    assert first[9].benchmark_rows == 1 and first[9].benchmark_digest == first[7].benchmark_digest
    assert digests(spark, base + [base[3], (98, 7, -1, 3), (99, 7, 35, 3)])[7] == first[7]
    assert digests(spark, base + [(99, 7, 34, 3)])[7].price_digest != first[7].price_digest


def test_search_meets_all_conditions(spark):
    rows = spark.createDataFrame(
        [("A", "Metals", 1.0, 5), ("B", "Retail", None, 5), ("C", None, 2.0, 5), ("D", "Energy", 3.0, 1)],
        "ticker string, sector string, pct_change double, window_days int")
    found = lambda *filters: sorted(r.ticker for r in raw_data_search(rows, filters).collect())
    assert found() == ["A", "B", "C", "D"]
    assert found(("sector", "contains", "al")) == ["A"]
    assert found(("sector", "!=", "Metals")) == ["B", "D"]
    assert found(("pct_change", ">", 1), ("pct_change", "<=", 3), ("window_days", "=", 5)) == ["C"]
    for wrong in (("colour", "=", 1), ("sector", "like", "x"), ("window_days", "contains", "5")):
        with pytest.raises(ValueError):
            found(wrong)
