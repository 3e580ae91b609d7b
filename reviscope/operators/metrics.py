"""Normalisation of guidance metrics and the checks that reject a metric.

A metric row carries a prior and a new forecast, each as a point value
and/or a low-high range.  Normalising fills a missing point value with the
range midpoint and derives, only where the source left them empty, the
revision type, the percent change and the absolute change.  Supplied values
always win, even when they disagree with the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviscope.functions import revisions as R
from reviscope.sources.tables import distinct_by_id

NORMALIZED_COLUMNS = (
    "id", "event_id", "metric_type", "prior_value", "new_value", "prior_low", "prior_high",
    "new_low", "new_high", "revision_type", "pct_change", "abs_change", "unit",
)

REJECT_REASONS = ("pct_change_overflow", "value_overflow", "window_overflow")
"""Reasons a metric is rejected, in the order they are checked."""


def event_keys(events: DataFrame) -> DataFrame:
    """One row per event id with the columns the metric operators need."""
    return distinct_by_id(events).select(
        F.col("id").alias("event_id"), "company_id", "announcement_date")


def candidate_metrics(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """One row per metric id whose event exists; metrics of missing events drop out."""
    known = distinct_by_id(events).select(F.col("id").alias("event_id"))
    return distinct_by_id(metrics).join(known, "event_id", "left_semi")


def derive_revisions(metrics: DataFrame) -> DataFrame:
    """Add the unrounded filled and derived values and the overflow flags.

    Added columns: ``prior_full``, ``new_full`` (midpoint-filled),
    ``revision_out``, ``pct_full``, ``abs_full`` (supplied value, else the
    derived one) and ``metric_reject`` (the first metric-level reason, or
    NULL).  Derivations use the unrounded midpoints.
    """
    prior = R.range_midpoint(F.col("prior_value"), F.col("prior_low"), F.col("prior_high"))
    new = R.range_midpoint(F.col("new_value"), F.col("new_low"), F.col("new_high"))
    df = metrics.withColumns({
        "metric_type": R.conform_label(F.col("metric_type")),
        "revision_type": R.conform_label(F.col("revision_type")),
        "prior_full": prior,
        "new_full": new,
    })
    derived_pct = R.percent_change(F.col("prior_full"), F.col("new_full"))
    derived_abs = F.col("new_full") - F.col("prior_full")
    df = df.withColumns({
        "revision_out": F.coalesce(F.col("revision_type"),
                                   R.classify_revision(F.col("prior_full"), F.col("new_full"))),
        "pct_full": F.coalesce(F.col("pct_change").cast("decimal(38,4)"), derived_pct),
        "abs_full": F.coalesce(F.col("abs_change").cast("decimal(24,6)"), derived_abs),
    })

    def overflows(supplied: str, full: str, stored: str):
        return (F.col(supplied).isNull() & F.col(full).isNotNull()
                & F.col(full).try_cast(stored).isNull())

    pct_overflow = overflows("pct_change", "pct_full", "decimal(10,4)")
    value_overflow = (overflows("prior_value", "prior_full", "decimal(20,4)")
                      | overflows("new_value", "new_full", "decimal(20,4)")
                      | overflows("abs_change", "abs_full", "decimal(20,4)"))
    return df.withColumn(
        "metric_reject",
        F.when(pct_overflow, "pct_change_overflow").when(value_overflow, "value_overflow"))


def stored_values() -> list[Column]:
    """Values of a normalised metric, each rounded half away from zero to its declared scale."""
    return [
        F.col("prior_full").try_cast("decimal(20,4)").alias("prior_value"),
        F.col("new_full").try_cast("decimal(20,4)").alias("new_value"),
        F.col("revision_out").alias("revision_type"),
        F.col("pct_full").try_cast("decimal(10,4)").alias("pct_change"),
        F.col("abs_full").try_cast("decimal(20,4)").alias("abs_change"),
    ]


def stored_metrics(derived: DataFrame) -> DataFrame:
    """The normalised metric columns."""
    kept = ["id", "event_id", "metric_type", "prior_low", "prior_high", "new_low", "new_high", "unit"]
    return derived.select(*kept, *stored_values()).select(*NORMALIZED_COLUMNS)


def event_metrics(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Each metric with its event's company and announcement date (inner join)."""
    return (distinct_by_id(metrics)
            .select(F.col("id").alias("metric_id"), "event_id", "metric_type")
            .join(event_keys(events), "event_id")
            .select("metric_id", "event_id", "company_id", "announcement_date", "metric_type"))


def default_labels(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Fill a missing unit from the metric type and a missing fiscal year from the date."""
    ev = distinct_by_id(events).select(
        F.col("id").alias("event_id"), "fiscal_year", "announcement_date")
    return (distinct_by_id(metrics).join(ev, "event_id")
            .select(F.col("id").alias("metric_id"),
                    R.default_unit(F.col("unit"), F.col("metric_type")).alias("unit"),
                    F.coalesce(F.col("fiscal_year"),
                               F.year("announcement_date")).cast("int").alias("fiscal_year")))
