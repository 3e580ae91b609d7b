"""The windows merge classifies changes by key and studies again only what changed inputs reach."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from reviscope.operators.metrics import event_metrics
from reviscope.plans.event_study import study_from_tables
from reviscope.plans.merge import classify_changes, merge_windows, merged_windows
from reviscope.sources.schemas import EVENT_WINDOWS
from reviscope.sources.tables import EventTables


def windows(spark, rows):
    return spark.createDataFrame(
        [(m, w, D(s) if s else None, None, None, None, None) for m, w, s in rows], EVENT_WINDOWS)


def test_changes_by_key(spark):
    stored = windows(spark, [(1, 0, "1"), (1, 1, "2"), (2, 0, "5"), (3, 0, None)])
    current = windows(spark, [(1, 0, "1"), (1, 1, "2.5"), (3, 0, None), (4, 0, "7")])
    kinds = {(r["metric_id"], r["window_days"]): r["change"]
             for r in classify_changes(current, stored).collect()}
    assert kinds == {(1, 0): "same", (1, 1): "update", (2, 0): "delete", (3, 0): "same",
                     (4, 0): "insert"}
    merged = sorted(tuple(r[:3]) for r in merged_windows(current, stored).collect())
    assert merged == sorted(tuple(r[:3]) for r in current.collect())


def test_merge_into_empty_table(spark):
    current = windows(spark, [(1, 0, "1")])
    empty = spark.createDataFrame([], EVENT_WINDOWS)
    assert [r["change"] for r in classify_changes(current, empty).collect()] == ["insert"]


def merged(spark, tables, root):
    version = merge_windows(spark, tables, root)
    return [{tuple(r) for r in spark.read.parquet(f"{version}/{name}").collect()} for name in ("event_windows", "touched")]


def fresh(tables):
    return {tuple(r) for r in study_from_tables(tables).windows.collect()}


def test_merge_studies_only_what_changed(spark, sf0001, tmp_path):
    tables = EventTables.from_dir(spark, sf0001)
    root = str(tmp_path / "windows")
    windows_, touched = merged(spark, tables, root)
    assert windows_ == fresh(tables) and touched
    assert merged(spark, tables, root) == [windows_, set()]

    # One corrected close of the last third of a company's series.
    price = tables.prices.where("company_id <> 7 AND trade_date >= '2023-03-01'").orderBy("trade_date", "id").first()
    prices = tables.prices.withColumn("close", F.when(F.col("id") == price.id, F.col("close") + 1).otherwise(F.col("close")))
    corrected = EventTables(events=tables.events, metrics=tables.metrics, prices=prices, benchmarks=tables.benchmarks)
    reached = {r.metric_id for r in event_metrics(tables.metrics, tables.events).where(
        (F.col("company_id") == price.company_id)
        & F.lit(price.trade_date).between(F.col("announcement_date"), F.date_add("announcement_date", 34))).collect()}
    windows_, touched = merged(spark, corrected, root)
    assert windows_ == fresh(corrected) and {i for i, in touched} == reached

    # A metric goes, another changes, and the index is corrected on one day.
    gone, other = [r.id for r in tables.metrics.where("new_value IS NOT NULL").select("id").distinct().orderBy("id").limit(2).collect()]
    metrics = tables.metrics.where(F.col("id") != gone).withColumn(
        "new_value", F.when(F.col("id") == other, F.col("new_value") * 2).otherwise(F.col("new_value")).cast("decimal(20,4)"))
    index = tables.benchmarks.withColumn("close", F.when(
        F.col("trade_date") == "2022-06-15", F.col("close") + 1).otherwise(F.col("close")).cast("decimal(12,4)"))
    third = EventTables(events=tables.events, metrics=metrics, prices=prices, benchmarks=index)
    windows_, touched = merged(spark, third, root)
    assert windows_ == fresh(third) and {(gone,), (other,)} <= touched
    assert len(touched) < tables.metrics.count() / 4
