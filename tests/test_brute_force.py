"""Jobs without reference SQL, checked against plain pandas versions on the odd tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from reviscope.plans import jobs


def raw(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet").drop_duplicates("id")


def as_map(df: pd.DataFrame, key: str, col: str) -> dict:
    return {k: (None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
            for k, v in zip(df[key], df[col])}


def test_load_companies(spark, odd):
    got = jobs.load_companies(spark, odd).toPandas()
    c = raw(odd, "companies").copy()
    c["ticker"] = c["ticker"].str.strip().str.upper()
    first = c.groupby("ticker")["id"].transform("min")

    def reason(row, first_id):
        if first_id < row.id:
            return "ticker_duplicate"
        if len(row.ticker) > 10:
            return "ticker_length"
        name = (row["name"] or "").strip()
        if len(name) > 200:
            return "name_length"
        sector = (row.sector or "").strip() if isinstance(row.sector, str) else ""
        if len(sector) > 100:
            return "sector_length"
        exchange = row.exchange.strip() if isinstance(row.exchange, str) else ""
        if len(exchange) > 20:
            return "exchange_length"
        return None

    expected = {row.id: reason(row, f) for (_, row), f in zip(c.iterrows(), first)}
    assert as_map(got, "id", "reject_reason") == expected
    sectors = {r.id: (" ".join(w[:1].upper() + w[1:].lower() for w in r.sector.strip().split(" "))
                      if isinstance(r.sector, str) and r.sector.strip() else None)
               for r in c.itertuples()}
    assert as_map(got, "id", "sector") == sectors


def test_load_guidance_events(spark, odd):
    got = jobs.load_guidance_events(spark, odd).toPandas()
    e = raw(odd, "guidance_events")
    company_ids = set(raw(odd, "companies")["id"])
    canon = {"earnings_call": "earnings_call", "press_release": "press_release", "8-k": "8-K",
             "investor_day": "investor_day", "other": "other"}

    def conform(v):
        return canon.get(v.strip().lower().replace(" ", "_")) if isinstance(v, str) else None

    def reason(r):
        if pd.isna(r.announcement_date):
            return "announcement_date_null"
        if r.company_id not in company_ids:
            return "company_missing"
        if not pd.isna(r.fiscal_quarter) and not 1 <= r.fiscal_quarter <= 4:
            return "fiscal_quarter_range"
        if isinstance(r.source_type, str) and conform(r.source_type) is None:
            return "source_type_unknown"
        return None

    assert as_map(got, "id", "reject_reason") == {r.id: reason(r) for r in e.itertuples()}
    assert as_map(got, "id", "source_type") == {r.id: conform(r.source_type) for r in e.itertuples()}


def test_load_guidance_metrics(spark, odd):
    got = jobs.load_guidance_metrics(spark, odd).toPandas()
    m = raw(odd, "guidance_metrics")
    event_ids = set(raw(odd, "guidance_events")["id"])

    def reason(r):
        mt = r.metric_type.strip().lower() if isinstance(r.metric_type, str) else None
        rt = r.revision_type.strip().lower() if isinstance(r.revision_type, str) else None
        unit = r.unit.strip() if isinstance(r.unit, str) else ""
        if r.event_id not in event_ids:
            return "event_missing"
        if mt is None:
            return "metric_type_null"
        if mt not in ("revenue", "eps", "operating_margin"):
            return "metric_type_unknown"
        if rt is not None and rt not in ("raised", "lowered", "reaffirmed", "initiated",
                                         "withdrawn"):
            return "revision_type_unknown"
        if len(unit) > 20:
            return "unit_length"
        return None

    assert as_map(got, "id", "reject_reason") == {r.id: reason(r) for r in m.itertuples()}


def test_magnitude_bucket_matches_pandas_cut(spark, sf001):
    got = jobs.magnitude_bucket(spark, sf001).toPandas().sort_values("metric_id")
    cut = pd.cut(got["pct_change"], bins=5, labels=False) + 1
    assert list(got["bucket"]) == list(cut)


def test_raw_data_page_matches_pandas_sort(spark, sf001):
    rows = jobs.raw_data(spark, sf001).toPandas()
    page = jobs.raw_data_page(spark, sf001, sort_column="pct_change", descending=False,
                              page=3).toPandas()
    cols = list(rows.columns)
    # NULLs last on the sort column, then every column ascending with NULLs first.
    ordered = rows.assign(_null=rows["pct_change"].isna()).sort_values(
        ["_null", "pct_change"] + cols, na_position="first", kind="mergesort")
    ordered = ordered.sort_values(["_null", "pct_change"], na_position="last",
                                  kind="mergesort").drop(columns="_null")
    expected = ordered.iloc[75:100]
    assert list(page["row_number"]) == list(range(76, 76 + len(expected)))
    assert [tuple(map(str, r)) for r in page[cols].itertuples(index=False)] == \
        [tuple(map(str, r)) for r in expected[cols].itertuples(index=False)]


def test_compound_index_matches_cumulative_product(spark, odd):
    got = jobs.compound_index(spark, odd).toPandas()
    b = raw(odd, "benchmark_history").sort_values(["index_name", "trade_date", "id"])
    growth = 1 + b["daily_return"].astype(float).fillna(0.0)
    b = b.assign(level=450.0 * growth.groupby(b["index_name"]).cumprod())
    expected = dict(zip(b["id"], b["level"]))
    for i, level in zip(got["id"], got["level"]):
        assert level == pytest.approx(expected[i], rel=1e-9)


def test_approximate_quartiles_are_close_in_rank(spark, sf001):
    approx = jobs.window_distribution_approx(spark, sf001).toPandas()
    flat = jobs.full_dataset(spark, sf001).toPandas()
    for row in approx.itertuples():
        values = np.sort(flat.loc[flat["window_days"] == row.window_days, "abnormal_return"]
                         .dropna().astype(float).to_numpy())
        n = len(values)
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.nonzero(values == q)[0] + 1
            assert any(abs(r - math.ceil(n * p)) <= math.ceil(0.01 * n) for r in ranks)


def test_audit_constraints_primary_keys_and_orphans(spark, odd):
    got = jobs.audit_constraints(spark, odd).toPandas()
    for table in ("companies", "guidance_events", "guidance_metrics", "price_history"):
        full = pd.read_parquet(f"{odd}/{table}.parquet")
        counts = full.groupby("id").size()
        expected = {int(k): int(v) for k, v in counts[counts > 1].items()}
        rows = got[(got.table_name == table) & (got.rule == "primary_key")]
        assert dict(zip(rows.row_id.astype(int), rows.n.astype(int))) == expected
    events = raw(odd, "guidance_events")
    company_ids = set(raw(odd, "companies")["id"])
    orphans = set(events.loc[~events.company_id.isin(company_ids), "id"])
    rows = got[(got.table_name == "guidance_events") & (got.rule == "foreign_key")]
    assert set(rows.row_id) == orphans
    metrics = raw(odd, "guidance_metrics")
    bad = metrics.metric_type.notna() & ~metrics.metric_type.isin(["revenue", "eps", "operating_margin"])
    rows = got[(got.table_name == "guidance_metrics") & (got.rule == "enum")
               & (got.column_name == "metric_type")]
    assert set(rows.row_id) == set(metrics.loc[bad, "id"])
