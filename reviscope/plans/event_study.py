"""The event-study batch job: normalise metrics, measure windows, save and count.

All outputs of one run go into one new run folder; the run summary is
written last and marks the run as complete, so a reader never picks up a
partial run, and a rerun after a stop simply writes a new complete run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope import CALENDAR_CAP_DAYS, DEFAULT_BENCHMARK, HORIZONS
from reviscope.operators import metrics as M
from reviscope.operators import windows as W
from reviscope.operators.dataset import full_dataset
from reviscope.sources.tables import (EventTables, distinct_by_id, fresh_dir, write_table)


@dataclass(frozen=True)
class EventStudy:
    """Lazy outputs of one event study over a set of tables."""

    checked: DataFrame
    """Candidate metrics with unrounded derived values, their returns and ``reject_reason``."""
    normalized: DataFrame
    """Accepted metrics, normalised and rounded to their stored types."""
    windows: DataFrame
    """One row per accepted metric and horizon."""
    rejected: DataFrame
    """``metric_id`` and ``reject_reason`` of each rejected metric."""
    events: DataFrame
    """One row per event id: ``event_id``, ``company_id``, ``announcement_date``."""
    returns: DataFrame
    """Unrounded returns per (company, announcement date, horizon)."""


def event_study(metrics: DataFrame, events: DataFrame, prices: DataFrame,
                benchmarks: DataFrame, horizons: Sequence[int] = HORIZONS,
                index_name: str = DEFAULT_BENCHMARK,
                cap_days: int = CALENDAR_CAP_DAYS) -> EventStudy:
    """Plan the whole study.  Nothing runs until an output is used.

    A metric is a candidate when its event exists.  It is rejected when a
    value it would store overflows its declared type.  Returns are measured
    once per (company, date) and joined as one row with all horizons; only the
    accepted metrics are expanded to their windows, after all joins.
    """
    ev = M.event_keys(events)
    derived = M.derive_revisions(M.candidate_metrics(metrics, events))
    returns = W.pair_returns(distinct_by_id(events), prices, benchmarks, horizons, index_name,
                             cap_days)
    checked = (derived.join(ev, "event_id", "left")
               .join(W.returns_by_pair(returns), ["company_id", "announcement_date"], "left")
               .withColumn("reject_reason", F.coalesce(
                   F.col("metric_reject"), F.when(F.col("pair_overflow"), F.lit("window_overflow")))))
    return outputs(checked, ev, returns, horizons)


def outputs(checked: DataFrame, events: DataFrame, returns: DataFrame,
            horizons: Sequence[int] = HORIZONS) -> EventStudy:
    """All outputs of a study from its checked metrics."""
    accepted = checked.where(F.col("reject_reason").isNull())
    rejected = (checked.where(F.col("reject_reason").isNotNull())
                .select(F.col("id").alias("metric_id"), "reject_reason"))
    windows = W.expand_returns(accepted, horizons).select(F.col("id").alias("metric_id"), *W.window_values())
    return EventStudy(checked, M.stored_metrics(accepted), windows, rejected, events, returns)


def study_from_tables(tables: EventTables, **params) -> EventStudy:
    return event_study(tables.metrics, tables.events, tables.prices, tables.benchmarks, **params)


def run_counts(events: DataFrame, checked: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row of run counts: events, accepted metrics, windows, rejected metrics.

    Counted in one pass over the checked metrics; each accepted one has a window per horizon.
    """
    ids = events.select("id").where(F.col("id").isNotNull()).distinct()
    accepted = F.col("reject_reason").isNull()
    flags = ids.select(F.lit("event").alias("kind")).unionByName(
        checked.select(F.when(accepted, "metric").otherwise("skipped").alias("kind")))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    return flags.agg(count("event").alias("events"), count("metric").alias("metrics"),
                     (count("metric") * len(horizons)).alias("windows"), count("skipped").alias("skipped"))


def run_event_study(spark: SparkSession, data_dir: str, output_root: str,
                    horizons: Sequence[int] = HORIZONS, index_name: str = DEFAULT_BENCHMARK,
                    cap_days: int = CALENDAR_CAP_DAYS) -> tuple[str, DataFrame]:
    """Run the study on the tables in ``data_dir`` and save it under ``output_root``.

    Writes ``checked_metrics``, then from it ``normalized_metrics``, ``rejected_metrics``,
    ``event_windows`` and finally ``run_summary`` into a new run folder.  Returns the folder and the summary as read back.
    """
    tables = EventTables.from_dir(spark, data_dir)
    study = study_from_tables(tables, horizons=horizons, index_name=index_name,
                              cap_days=cap_days)
    run_dir = fresh_dir(spark, output_root, "run")
    # The checked metrics carry all returns; every output is read off them.
    write_table(study.checked, f"{run_dir}/checked_metrics")
    study = outputs(spark.read.parquet(f"{run_dir}/checked_metrics"), study.events, study.returns, horizons)
    write_table(study.normalized, f"{run_dir}/normalized_metrics")
    write_table(study.rejected, f"{run_dir}/rejected_metrics")
    write_table(study.windows, f"{run_dir}/event_windows", sort_within=["metric_id", "window_days"])
    write_table(run_counts(tables.events, study.checked, horizons).coalesce(1), f"{run_dir}/run_summary")
    return run_dir, spark.read.parquet(f"{run_dir}/run_summary")


def flat_dataset_from_tables(tables: EventTables, **params) -> DataFrame:
    """The flat analysis table planned directly over raw tables."""
    accepted = study_from_tables(tables, **params).checked.where(F.col("reject_reason").isNull())
    return full_dataset(tables.companies, tables.events, accepted, params.get("horizons", HORIZONS))
