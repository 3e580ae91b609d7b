"""Guidance as a record: what stood when, who raises or cuts, and labels that disagree with values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviscope.functions import revisions as R
from reviscope.sources.tables import distinct_by_id

SERIES = ["company_id", "fiscal_year", "fiscal_quarter", "metric_type"]


def guidance_history(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """The forecast that stood for each company, fiscal period and metric, with its dates.

    A forecast is known once announced and loaded.  It stands until one that ranks
    higher (announced later, or on the same day with a larger id) is known; one that
    never stands gives no row.  What is known first is found within each announcement
    date and then over the dates, so a series of any size never meets in one task.
    """
    ev = distinct_by_id(events).where(F.col("announcement_date").isNotNull()).select(
        F.col("id").alias("event_id"), "company_id", "announcement_date", "fiscal_quarter",
        F.coalesce("fiscal_year", F.year("announcement_date")).alias("fiscal_year"),
        F.greatest("announcement_date", F.to_date("created_at")).alias("valid_from"))
    lines = distinct_by_id(metrics).where(F.col("metric_type").isNotNull()).select(
        "event_id", F.col("id").alias("metric_id"), R.conform_label(F.col("metric_type")).alias("metric_type"),
        R.range_midpoint(F.col("new_value"), F.col("new_low"), F.col("new_high"))
        .cast("decimal(20,4)").alias("new_value")).join(ev, "event_id")
    before = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*SERIES, "announcement_date").orderBy(F.desc("metric_id")).rowsBetween(*before)
    by_day = Window.partitionBy(*SERIES).orderBy(F.desc("announcement_date")).rowsBetween(*before)
    days = (lines.groupBy(*SERIES, "announcement_date").agg(F.min("valid_from").alias("known"))
            .select(F.struct(*SERIES, "announcement_date").alias("day"), F.min("known").over(by_day).alias("later")))
    ranked = lines.select("*", F.struct(*SERIES, "announcement_date").alias("day"),
                          F.min("valid_from").over(in_day).alias("same_day"))
    return (ranked.join(days, ranked["day"].eqNullSafe(days["day"]))
            .withColumn("valid_to", F.least("same_day", "later"))
            .where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
            .select(*SERIES, "metric_id", "new_value", "valid_from", "valid_to"))


def company_track_record(flat: DataFrame, events: DataFrame) -> DataFrame:
    """How often each company raised or cut, its current streak and its usual day-one reaction.

    An announcement date counts as raised or lowered if its metrics have just one of
    these types, as mixed with both, else as neither.
    """
    keys = ["company_id", "ticker", "company_name"]
    companies = distinct_by_id(events).select(F.col("id").alias("event_id"), "company_id")
    # A metric has one row at horizon 1, or a single row without a horizon.
    metrics = flat.where(F.col("window_days").isNull() | (F.col("window_days") == 1))
    kind = lambda name: F.count(F.when(F.col("revision_type") == name, 1)).alias(name)
    by_event = metrics.groupBy("event_id", "ticker", "company_name", "announcement_date").agg(
        F.count(F.lit(1)).alias("metrics"), kind("raised"), kind("lowered"),
        F.sum("abnormal_return").alias("total"), F.count("abnormal_return").alias("n"))
    by_date = by_event.join(companies, "event_id").groupBy(*keys, "announcement_date").agg(
        F.count(F.lit(1)).alias("events"), *[F.sum(c).alias(c) for c in ("metrics", "raised", "lowered", "total", "n")])
    up, down = F.col("raised") > 0, F.col("lowered") > 0
    signal = F.when(up & down, "mixed").when(up, "raised").when(down, "lowered").otherwise("neither")
    newest = (Window.partitionBy(*keys).orderBy(F.desc_nulls_last("announcement_date"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dated = F.col("announcement_date").isNotNull()
    return (by_date.withColumn("signal", F.when(dated, signal))
            .withColumn("last_signal", F.first("signal").over(newest))
            .withColumn("broken", F.max(F.col("signal") != F.col("last_signal")).over(newest))
            .groupBy(*keys).agg(
                *[F.sum(c).alias(c) for c in ("events", "metrics", "raised", "lowered")],
                F.try_divide(F.sum("total").cast("double"), F.sum("n")).alias("avg_day1_abnormal"),
                F.max("announcement_date").alias("last_announcement"), F.first("last_signal").alias("last_signal"),
                F.count(F.when(dated & ~F.col("broken"), 1)).alias("streak")))


def revision_label_check(metrics: DataFrame) -> DataFrame:
    """Metrics whose supplied revision type, percent or absolute change disagrees with their values.

    The band around an unchanged value is half a percent of the prior's size, whatever its sign.
    """
    col = F.col
    values = distinct_by_id(metrics).select(
        col("id").alias("metric_id"), R.conform_label(col("revision_type")).alias("revision_type"),
        "pct_change", "abs_change",
        R.range_midpoint(col("prior_value"), col("prior_low"), col("prior_high")).alias("prior"),
        R.range_midpoint(col("new_value"), col("new_low"), col("new_high")).alias("new"))
    change, band = col("new") - col("prior"), F.abs("prior") * F.lit(Decimal("0.005"))
    expected = values.where(change.isNotNull()).select(
        "*", F.when(change > band, "raised").when(change < -band, "lowered").otherwise("reaffirmed")
        .alias("expected_type"),
        R.percent_change(col("prior"), col("new")).cast("decimal(30,4)").alias("expected_pct"),
        change.cast("decimal(22,4)").alias("expected_abs"))
    pairs = [("revision_type", "expected_type"), ("pct_change", "expected_pct"), ("abs_change", "expected_abs")]
    differs = [F.coalesce(col(given) != col(right), F.lit(False)) for given, right in pairs]
    return expected.where(differs[0] | differs[1] | differs[2]).select(
        "metric_id", *[name for pair in pairs for name in pair])
