"""Value tests on small rows built here, including edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from reviscope.functions import revisions as R
from reviscope.functions import tiers
from reviscope.operators import analytics as A
from reviscope.operators import windows as W
from reviscope.plans import event_study as ES

PAIR = "prior decimal(20,4), new decimal(20,4)"


def day(n: int) -> dt.date:
    return dt.date(2023, 1, n)


@pytest.mark.parametrize("prior,new,expected", [
    ("10", "11", "raised"), ("100", "150", "raised"), ("100", "100.6", "raised"),
    ("10", "9", "lowered"), ("100", "50", "lowered"), ("100", "99.4", "lowered"),
    ("10", "10", "reaffirmed"), ("10", "10.003", "reaffirmed"),
    (None, "10", None), ("10", None, None), (None, None, None),
    ("100", "100.5", "reaffirmed"), ("100", "99.5", "reaffirmed"), ("0", "0", "reaffirmed"),
    ("-10", "-10", "raised"), ("-10", "-10.04", "raised"), ("0", "1", "raised"),
    ("-10", "-10.05", "lowered"),
])
def test_classify_revision(spark, prior, new, expected):
    df = spark.createDataFrame([(D(prior) if prior else None, D(new) if new else None)], PAIR)
    got = df.select(R.classify_revision(F.col("prior"), F.col("new"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("prior,new,expected", [
    ("100", "110", D(10)), ("100", "90", D(-10)), ("50", "50", D(0)),
    ("0", "10", None), (None, "10", None), ("10", None, None), ("-10", "-5", D(50)),
    ("123.4567", "182.6482", D("47.9451")), ("123.4567", "64.2652", D("-47.9451")),
])
def test_percent_change(spark, prior, new, expected):
    df = spark.createDataFrame([(D(prior) if prior else None, D(new) if new else None)], PAIR)
    got = df.select(R.percent_change(F.col("prior"), F.col("new"))).first()[0]
    assert (got is None and expected is None) or got == expected


def _returns(spark, prices, events, index=None, horizons=(0, 1, 3, 5, 20)):
    p = spark.createDataFrame(prices, "id long, company_id long, trade_date date, close decimal(12,4)")
    e = spark.createDataFrame(events, "id long, company_id long, announcement_date date")
    b = spark.createDataFrame(index or [], "id long, index_name string, trade_date date, "
                                          "close decimal(12,4), daily_return decimal(10,6)")
    rows = W.pair_returns(e, p, b, horizons).collect()
    return {r["window_days"]: r for r in rows}


def test_repeated_bars_of_a_day_count_once(spark):
    first, second, third = (1, 1, day(2), D(100)), (2, 1, day(2), D(110)), (3, 1, day(3), D(120))
    got = _returns(spark, [second, first, first, third, second, first], [(1, 1, day(2))], horizons=(0, 1, 2, 3))
    assert [got[w]["stock_raw"] for w in range(4)] == [0, 10, 20, None]


def test_windows_pass_other_announcements_and_crowded_days(spark):
    days = [2] * 2 + [3] * 30 + [5] + [7] * 3
    prices = [(i, 1, day(d), D(100 + i)) for i, d in enumerate(days)]
    p = spark.createDataFrame(prices, "id long, company_id long, trade_date date, close decimal(12,4)")
    e = spark.createDataFrame([(n, 1, day(n)) for n in range(1, 9)],
                              "id long, company_id long, announcement_date date")
    got = {(r["announcement_date"].day, r["window_days"]): r["end_date"] and (r["end_date"].day, r["stock_raw"])
           for r in W.stock_returns_raw(e, p, horizons=(1, 3, 20)).collect()}
    for n in range(1, 9):
        start = next((i for i, d in enumerate(days) if d >= n), len(days))
        for w in (1, 3, 20):
            end = start + w
            change = D(w) * 100 / (100 + start)
            found = got[n, w]
            assert (found is None) == (end >= len(days)), (n, w)
            assert found is None or (found[0] == days[end] and abs(found[1] - change) < D("0.00001")), (n, w)


def test_stock_return_basic_and_too_few_rows(spark):
    got = _returns(spark, [(1, 1, day(2), D(100)), (2, 1, day(3), D(110))], [(1, 1, day(2))])
    assert got[1]["stock_raw"] == D(10)
    assert got[5]["stock_raw"] is None
    assert got[0]["stock_raw"] == D(0)


def test_stock_return_no_prices_and_zero_start(spark):
    got = _returns(spark, [(1, 2, day(2), D(5))], [(1, 1, day(1))])
    assert got[1]["stock_raw"] is None
    got = _returns(spark, [(1, 1, day(2), D(0)), (2, 1, day(3), D(10))], [(1, 1, day(2))])
    assert got[1]["stock_raw"] is None


def test_weekend_announcement_anchors_on_next_trading_day(spark):
    prices = [(1, 1, day(6), D(90)), (2, 1, day(9), D(100)), (3, 1, day(10), D(103))]
    got = _returns(spark, prices, [(1, 1, day(7))])
    assert got[0]["stock_raw"] == D(0)
    assert got[1]["stock_raw"] == D(3)


def test_calendar_cap_counts_from_announcement(spark):
    got = _returns(spark, [(1, 1, day(2), D(100)), (2, 1, day(17), D(110))], [(1, 1, day(2))])
    assert got[1]["stock_raw"] == D(10)
    got = _returns(spark, [(1, 1, day(2), D(100)), (2, 1, day(18), D(110))], [(1, 1, day(2))])
    assert got[1]["stock_raw"] is None


def test_benchmark_has_no_cap_and_is_anchored_independently(spark):
    prices = [(1, 1, day(17), D(100))]
    index = [(1, "SPY", day(17), D(400), None)]
    got = _returns(spark, prices, [(1, 1, day(2))], index)
    assert got[0]["stock_raw"] is None
    assert got[0]["bench_raw"] == D(0)
    assert got[0]["abnormal_raw"] is None
    prices = [(1, 1, day(2), D(100)), (2, 1, day(4), D(110))]
    index = [(1, "SPY", day(2), D(400), None), (2, "SPY", day(3), D(404), None),
             (3, "SPY", day(4), D(440), None)]
    got = _returns(spark, prices, [(1, 1, day(2))], index)
    assert (got[1]["stock_raw"], got[1]["bench_raw"], got[1]["abnormal_raw"]) == (D(10), D(1), D(9))


def test_rows_sharing_a_date_count_separately_in_id_order(spark):
    got = _returns(spark, [(1, 1, day(2), D(100)), (2, 1, day(2), D(105))], [(1, 1, day(2))])
    assert got[1]["stock_raw"] == D(5)


def test_repeated_price_rows_count_once(spark):
    prices = [(1, 1, day(2), D(100)), (1, 1, day(2), D(100)), (2, 1, day(3), D(120))]
    got = _returns(spark, prices, [(1, 1, day(2)), (1, 1, day(2))])
    assert got[1]["stock_raw"] == D(20)


def _study(spark, metrics, prices, index=None, events=None):
    m = spark.createDataFrame(metrics, "id long, event_id long, metric_type string, "
                              "prior_value decimal(20,4), new_value decimal(20,4), "
                              "prior_low decimal(20,4), prior_high decimal(20,4), "
                              "new_low decimal(20,4), new_high decimal(20,4), "
                              "revision_type string, pct_change decimal(10,4), "
                              "abs_change decimal(20,4), unit string")
    e = spark.createDataFrame(events or [(1, 1, day(2))],
                              "id long, company_id long, announcement_date date")
    p = spark.createDataFrame(prices, "id long, company_id long, trade_date date, close decimal(12,4)")
    b = spark.createDataFrame(index or [(1, "SPY", day(2), D(400), None),
                                        (2, "SPY", day(3), D(400), None)],
                              "id long, index_name string, trade_date date, close decimal(12,4), "
                              "daily_return decimal(10,6)")
    return ES.event_study(m, e, p, b)


def metric(i, prior=None, new=None, plo=None, phi=None, nlo=None, nhi=None, rt=None, pct=None,
           ab=None, event=1, kind="revenue"):
    def d(x):
        return None if x is None else D(x)
    return (i, event, kind, d(prior), d(new), d(plo), d(phi), d(nlo), d(nhi), rt, d(pct), d(ab),
            None)


def test_supplied_values_win(spark):
    study = _study(spark, [metric(1, "100", "110", rt="withdrawn")], [(1, 1, day(2), D(10))])
    row = study.normalized.first()
    assert row["revision_type"] == "withdrawn" and row["pct_change"] == D("10.0000")
    flags = {r["is_positive_revision"] for r in study.windows.collect()}
    assert flags == {False}


def test_midpoint_needs_both_bounds_and_rounds_once(spark):
    study = _study(spark, [metric(1, "1", nlo="1.0001", nhi="1.0002"),
                           metric(2, plo="1", new="5")], [(1, 1, day(2), D(10))])
    rows = {r["id"]: r for r in study.normalized.collect()}
    assert rows[1]["new_value"] == D("1.0002")
    assert rows[1]["abs_change"] == D("0.0002")
    assert rows[1]["pct_change"] == D("0.0150")
    assert rows[2]["prior_value"] is None and rows[2]["revision_type"] is None


def test_every_accepted_metric_has_five_windows(spark):
    study = _study(spark, [metric(1, "1", "2"), metric(2, "3", "3")], [(1, 1, day(2), D(10))])
    counts = {r["metric_id"]: r["count"] for r in study.windows.groupBy("metric_id").count().collect()}
    assert counts == {1: 5, 2: 5}


def test_window_overflow_rejects_metric_and_its_windows(spark):
    prices = [(1, 1, day(2), D(1)), (2, 1, day(3), D(101))]
    study = _study(spark, [metric(1, "1", "2")], prices)
    assert [tuple(r) for r in study.rejected.collect()] == [(1, "window_overflow")]
    assert study.windows.count() == 0 and study.normalized.count() == 0


def test_percent_change_overflow(spark):
    study = _study(spark, [metric(1, "0.0001", "1000")], [(1, 1, day(2), D(10))])
    assert [tuple(r) for r in study.rejected.collect()] == [(1, "pct_change_overflow")]


def test_cap_tiers(spark):
    caps = [("1e9",), ("2e9",), ("10e9",), ("200e9",), ("200000000001",), (None,)]
    df = spark.createDataFrame([(D(c) if c else None,) for (c,) in caps], "cap decimal(20,2)")
    got = [r[0] for r in df.select(tiers.cap_tier_order(F.col("cap"))).collect()]
    assert got == [1, 2, 2, 3, 4, 1]


FLAT = ("metric_id long, event_id long, ticker string, sector string, announcement_date date, "
        "metric_type string, revision_type string, pct_change decimal(10,4), window_days int, "
        "abnormal_return decimal(10,6), market_cap_usd decimal(20,2)")


def flat_rows(spark, rows):
    return spark.createDataFrame(rows, FLAT)


def test_magnitude_buckets_are_right_closed(spark):
    rows = [(i, i, "T", "S", day(2), "revenue", "raised", D(v), 1, D(0), None)
            for i, v in enumerate(["0", "2", "4", "5", "10"])]
    got = {r["pct_change"]: r for r in A.magnitude_bucket(flat_rows(spark, rows)).collect()}
    assert [got[v]["bucket"] for v in (0.0, 2.0, 4.0, 5.0, 10.0)] == [1, 1, 2, 3, 5]
    assert got[0.0]["lower"] == pytest.approx(-0.01)


def test_magnitude_bucket_of_constant_input(spark):
    rows = [(i, i, "T", "S", day(2), "revenue", "raised", D(5), 1, D(0), None) for i in range(2)]
    got = A.magnitude_bucket(flat_rows(spark, rows)).collect()
    assert {r["bucket"] for r in got} == {3}
    edges = A.magnitude_bucket(flat_rows(spark, rows)).select("lower", "upper").first()
    assert edges["lower"] < 5 < edges["upper"]


def test_heatmap_cells(spark):
    rows = [(1, 1, "T", "a", day(2), "eps", "raised", None, 1, D(1), None),
            (2, 2, "T", "a", day(2), "eps", "lowered", None, 1, None, None),
            (3, 3, "T", "b", day(2), "eps", "raised", None, 1, D(2), None)]
    got = {r["sector"]: r for r in A.sector_heatmap(flat_rows(spark, rows)).collect()}
    assert (got["a"]["raised"], got["a"]["lowered"]) == (1.0, None)
    assert (got["b"]["raised"], got["b"]["lowered"]) == (2.0, 0.0)


def test_quartiles_interpolate_and_whiskers(spark):
    values = ["1", "2", "3", "4", "10", "20"]
    rows = [(i, i, "T", "S", day(2), "eps", "raised", None, 1, D(v), None)
            for i, v in enumerate(values)]
    got = A.window_distribution(flat_rows(spark, rows)).first()
    assert (got["q1"], got["median"], got["q3"]) == pytest.approx((2.25, 3.5, 8.5))
    # Upper fence 8.5 + 1.5 x 6.25 = 17.875, so 20 is an outlier.
    assert got["n"] == 6 and got["lower_whisker"] == 1.0
    assert got["upper_whisker"] == 10.0 and got["outliers"] == 1


def test_sector_groups_keep_all_null_returns_and_drop_null_sector(spark):
    rows = [(1, 1, "T", None, day(2), "eps", "raised", None, 1, D(1), None),
            (2, 2, "T", "a", day(2), "eps", "raised", None, 1, None, None),
            (3, 3, "T", "b", day(2), "eps", "raised", None, 1, D(2), None)]
    got = {r["sector"]: r for r in A.sector_reaction(flat_rows(spark, rows)).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["n"] == 0 and got["a"]["avg_abnormal"] is None
    assert got["b"]["std"] is None and got["b"]["median"] == 2.0


def test_kpis_keep_null_types_in_denominator(spark):
    rows = [(1, 1, "T", "S", day(2), "eps", "raised", None, 1, D(1), None),
            (2, 1, "T", "S", day(2), "eps", "lowered", None, 1, D(2), None),
            (3, 1, "T", "S", day(2), "eps", None, None, 1, None, None)]
    got = A.kpis(flat_rows(spark, rows)).first()
    assert got["pct_raised"] == pytest.approx(100 / 3)
    assert got["total_events"] == 1 and got["avg_day1_abnormal"] == pytest.approx(1.5)


def test_kpis_on_empty_table(spark):
    got = A.kpis(flat_rows(spark, [])).first()
    assert got["pct_raised"] == 0.0 and got["total_events"] == 0


def test_validation_names_the_failed_check(spark):
    from reviscope.operators import quality as Q
    rows = [(1, 1, "T", "S", day(2), "gross_margin", "raised", None, 1, D(1), None)]
    report = Q.validation_report(flat_rows(spark, rows))
    assert report.first()["passed"] is False
    with pytest.raises(Q.ValidationError, match="metric types"):
        Q.require_valid(report)
    with pytest.raises(Q.ValidationError, match="empty"):
        Q.require_valid(Q.validation_report(flat_rows(spark, [])))
