"""Report views, coverage and saved runs against pandas over the flat table."""

from __future__ import annotations

import os
from glob import glob

import pandas as pd
import pytest

from reviscope.operators import reports
from reviscope.plans import event_study, jobs
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def flat(spark, sf001):
    rows = jobs.full_dataset(spark, sf001).toPandas()
    return rows.assign(x=rows.abnormal_return.astype(float), pct=rows["pct_change"].astype(float))


@pytest.fixture(scope="module")
def sectors(flat):
    return sorted(flat.sector.dropna().unique())[:3]


def chosen(flat, sectors, revision_type):
    rows = flat if not sectors else flat[flat.sector.isin(sectors)]
    return rows if revision_type in (None, "all") else rows[rows.revision_type == revision_type]


def box(rows):
    out = []
    for w, x in rows.groupby("window_days").x:
        q1, q2, q3 = x.quantile([0.25, 0.5, 0.75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        out.append((w, x.count(), q1, q2, q3, inside.min(), inside.max(), x.count() - len(inside)))
    return pd.DataFrame(out, columns=["window_days", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"])


@pytest.mark.parametrize("some, revision_type, metric_type", [
    (True, None, None), ([], "all", "eps"), (None, "raised", None), (True, "lowered", "revenue")])
def test_reactions(spark, sf001, flat, sectors, some, revision_type, metric_type):
    some = sectors if some is True else some
    rows = chosen(flat, some, revision_type)
    got = jobs.report_reactions(spark, sf001, some, revision_type, metric_type).toPandas()
    assert_same_rows(got, box(rows if metric_type is None else rows[rows.metric_type == metric_type]))


@pytest.mark.parametrize("window_days", [None, 0])
def test_revisions(spark, sf001, flat, sectors, window_days):
    rows = chosen(flat, sectors, "raised")
    got = jobs.report_revisions(spark, sf001, sectors, "raised", "eps", window_days).toPandas()
    points = rows[(rows.metric_type == "eps") & (rows.window_days == (1 if window_days is None else 0))].dropna(subset=["pct", "x"])
    columns = ["metric_id", "ticker", "revision_type", "pct_change", "abnormal_return"]
    want = points[["metric_id", "ticker", "revision_type", "pct", "x"]].set_axis(columns, axis=1)
    assert_same_rows(got[got.section == "points"][columns], want)
    boxes = box(rows)
    assert_same_rows(got[got.section == "box"][list(boxes.columns)], boxes)


@pytest.mark.parametrize("window_days", [None, 0])
def test_sectors(spark, sf001, flat, window_days):
    got = jobs.report_sectors(spark, sf001, [], "all", window_days).toPandas()
    rows = flat[flat.window_days == (1 if window_days is None else window_days)]
    means = rows.groupby("sector").x.mean().sort_values(ascending=False)
    assert list(got.sector) == list(means.index) and got.mean_abnormal.to_numpy() == pytest.approx(means.to_numpy())
    cells = rows.groupby(["sector", "revision_type"]).x.mean()
    for _, r in got.iterrows():
        assert r.raised == pytest.approx(cells.get((r.sector, "raised"), 0.0))


def test_overview(spark, sf001, flat, sectors):
    got = jobs.report_overview(spark, sf001, sectors, "all").toPandas()
    rows = chosen(flat, sectors, None)
    metrics = rows.drop_duplicates("metric_id")
    dated = metrics.dropna(subset=["announcement_date", "revision_type"])
    months = dated.groupby([dated.announcement_date.map(lambda d: f"{d:%Y-%m}"), "revision_type"]).size()
    assert dict(zip(zip(got.month, got.revision_type), got["count"])) == months.to_dict()
    types = metrics.revision_type.value_counts()
    assert all(r.type_count == types[r.revision_type] and r.type_share == pytest.approx(r.type_count / types.sum())
               for r in got.itertuples())
    assert set(got.total_events) == {rows.event_id.nunique()} and set(got.companies) == {rows.ticker.nunique()}
    assert got.pct_raised[0] == pytest.approx(100 * (metrics.revision_type == "raised").mean())
    assert got.avg_day1_abnormal[0] == pytest.approx(rows[rows.window_days == 1].x.mean())


def test_data_view(spark, sf001, flat, sectors):
    got = jobs.report_data(spark, sf001, sectors, "lowered")
    want = chosen(flat, sectors, "lowered")[list(reports.DISPLAY_COLUMNS)].drop_duplicates()
    assert got.count() == len(want)
    assert set(got.toPandas().sector) <= set(sectors) and {r.revision_type for r in got.collect()} == {"lowered"}


def test_magnitude_means(spark, sf001, flat):
    rows = flat[(flat.metric_type == "revenue") & (flat.window_days == 1)].dropna(subset=["pct"])
    bins = pd.cut(rows.pct, 5, labels=range(1, 6)).astype(int)
    want = rows.groupby(bins).x.agg(["mean", "count"])
    got = jobs.reaction_by_magnitude(spark, sf001).toPandas().set_index("bucket")
    assert got.avg_abnormal.to_dict() == pytest.approx(want["mean"].to_dict(), nan_ok=True)
    assert got.n.to_dict() == want["count"].to_dict()


def test_approximate_figures(spark, sf001, flat):
    got = jobs.sector_reaction_approx(spark, sf001).toPandas().set_index("sector")
    for sector, x in flat[flat.window_days == 1].groupby("sector").x:
        assert got.n[sector] == x.count() and got.avg_abnormal[sector] == pytest.approx(x.mean())
        middle, x = got["median"][sector], x.dropna()
        assert (x < middle).mean() <= 0.5 + 0.01 and (x <= middle).mean() >= 0.5 - 0.01
    exact, near = (job(spark, sf001).first() for job in (jobs.kpis, jobs.kpis_approx))
    assert near.total_events == pytest.approx(exact.total_events, rel=0.05)
    assert near.companies == pytest.approx(exact.companies, rel=0.05)
    assert (near.pct_raised, near.avg_day1_abnormal) == (exact.pct_raised, exact.avg_day1_abnormal)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_return_coverage(spark, request, table):
    folder = request.getfixturevalue(table)
    windows = jobs.event_windows(spark, folder).toPandas().merge(jobs.event_metrics(spark, folder).toPandas(), on="metric_id")
    pair = list(zip(windows.company_id, windows.announcement_date.map(str)))
    want = windows.assign(pair=pair, with_stock=[p if s is not None else None for p, s in zip(pair, windows.stock_return)])
    want = want.groupby("window_days").agg(
        windows=("pair", "size"), stock_non_null=("stock_return", "count"), benchmark_non_null=("benchmark_return", "count"),
        abnormal_non_null=("abnormal_return", "count"), pairs=("pair", "nunique"), pairs_with_stock=("with_stock", "nunique"))
    assert_same_rows(jobs.return_coverage(spark, folder).toPandas(), want.reset_index())


def test_saved_run(spark, sf0001, tmp_path):
    run, summary = event_study.run_event_study(spark, sf0001, str(tmp_path))
    assert {os.path.basename(p) for p in glob(f"{run}/*")} == {
        "checked_metrics", "normalized_metrics", "rejected_metrics", "event_windows", "run_summary"}
    read = lambda name: sorted(map(str, spark.read.parquet(f"{run}/{name}").collect()))
    for name, job in (("normalized_metrics", jobs.normalize_metrics), ("event_windows", jobs.event_windows),
                      ("rejected_metrics", jobs.rejected_metrics), ("run_summary", jobs.run_summary)):
        assert read(name) == sorted(map(str, job(spark, sf0001).collect()))
    counts = summary.first()
    assert (counts.metrics, counts.windows, counts.skipped) == tuple(
        len(read(n)) for n in ("normalized_metrics", "event_windows", "rejected_metrics"))


def test_documents_and_index_loads(spark, odd):
    raw = spark.read.parquet(f"{odd}/source_documents.parquet").toPandas().drop_duplicates("id").set_index("id")
    events = set(spark.read.parquet(f"{odd}/guidance_events.parquet").toPandas().id)
    got = jobs.load_source_documents(spark, odd).toPandas().set_index("id")
    assert len(got) == len(raw) and set(got.index) == set(raw.index)
    for i, r in got.iterrows():
        kind = (raw.doc_type[i] or "").strip() or None
        assert r.doc_type == kind
        assert r.reject_reason == ("event_missing" if raw.event_id[i] not in events
                                   else "doc_type_length" if len(kind or "") > 50 else None)
    raw = spark.read.parquet(f"{odd}/benchmark_history.parquet").dropDuplicates(["id"])
    got = jobs.load_benchmark_history(spark, odd)
    assert got.where("reject_reason IS NULL").drop("reject_reason").exceptAll(raw).count() == 0 and got.count() == raw.count()
