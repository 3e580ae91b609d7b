"""Physical-plan checks: no Python UDFs, no nested-loop or cartesian joins, pushed-down scans."""

from __future__ import annotations

import re

import pytest

from reviscope.plans import jobs
from reviscope.plans.event_study import study_from_tables
from reviscope.sources import schemas
from reviscope.sources.tables import EventTables, read_table, table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["event_windows", "normalize_metrics", "stock_return",
                                  "asof_price", "price_gaps", "audit_constraints"])
def test_no_python_or_pairwise_joins(spark, sf0001, name):
    studied = {"event_windows": "windows", "normalize_metrics": "normalized"}
    if name in studied:
        frame = getattr(study_from_tables(EventTables.from_dir(spark, sf0001)), studied[name])
    else:
        frame = getattr(jobs, name)(spark, sf0001)
    text = plan_text(frame)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_price_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.stock_return(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,company_id:bigint,trade_date:date,close:decimal(12,4)>" in text


def test_range_scan_pushes_company_and_dates(spark, sf0001):
    text = plan_text(jobs.series_range_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(company_id), IsNotNull(trade_date), EqualTo(company_id,7)" in text


def test_day_limit_runs_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.stock_return(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["asof_price", "duplicate_trade_dates"])
def test_no_hash_table_of_all_price_ids(spark, sf0001, name):
    assert "Aggregate(keys=[id#" not in plan_text(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["stock_return", "event_window_inputs_digest", "announcement_overlaps"])
def test_price_rows_are_read_and_dealt_out_once(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert len(re.findall(r"FileScan [^\n]*price_history\.parquet", text)) == 1


def test_approximate_counts_keep_no_sketch_per_metric(spark, sf0001):
    text = plan_text(jobs.kpis_approx(spark, sf0001))
    assert set(re.findall(r"keys=\[([^\]]*)\], functions=\[[^\n]*approx_count_distinct", text)) == {""}


def test_windows_need_no_documents_or_companies(spark, sf0001, tmp_path):
    for name in ("guidance_events", "guidance_metrics", "price_history", "benchmark_history"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    assert jobs.event_windows(spark, str(tmp_path)).count() > 0


def test_sector_reaction_opens_one_horizon(spark, sf0001):
    text = plan_text(jobs.sector_reaction(spark, sf0001))
    assert "PartitionFilters: [isnotnull(window_days" in text and "(window_days#" in text


def test_audit_scans_each_table_few_times(spark, sf0001):
    assert plan_text(jobs.audit_constraints(spark, sf0001)).count("FileScan") <= 16


def test_empty_tables_load_and_give_an_empty_flat_table(spark, sf0001, tmp_path):
    for name in schemas.RAW_TABLES:
        read_table(spark, sf0001, name).limit(0).write.parquet(table_path(str(tmp_path), name))
    for job in (jobs.load_price_history, jobs.load_companies, jobs.full_dataset, jobs.sector_reaction):
        assert job(spark, str(tmp_path)).count() == 0
