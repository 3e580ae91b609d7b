"""Aggregates over the flat analysis table.

Means are over metric rows: an event with three metrics counts three
times.  Rows with a NULL group key are left out of grouped results, while a
group whose returns are all NULL stays, with a count of 0.  Means of
decimal returns are taken on the exact decimals and then turned into
doubles, so they do not depend on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviscope.functions import tiers
from reviscope.operators.dataset import distinct_metrics
from reviscope.operators.quantiles import exact_percentiles, value_counts
from reviscope.operators.windows import expand_returns
from reviscope.sources.schemas import REVISION_TYPES

X = "abnormal_return"


def _mean(value: Column | None = None) -> Column:
    """Mean of a decimal column as a double: the exact sum over the count, NULL without values."""
    value = F.col(X) if value is None else value
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def _at_window(flat: DataFrame, window_days: int) -> DataFrame:
    return flat.where(F.col("window_days") == F.lit(int(window_days)))


def _one_row_join(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (broadcast, since it is one row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")


def revision_summary(flat: DataFrame) -> DataFrame:
    """Distinct events, metrics and tickers, and the first and last announcement date."""
    return flat.agg(
        F.countDistinct("event_id").alias("total_events"),
        F.countDistinct("metric_id").alias("total_metrics"),
        F.countDistinct("ticker").alias("total_companies"),
        F.min("announcement_date").alias("first_date"),
        F.max("announcement_date").alias("last_date"),
    )


def revision_distribution(flat: DataFrame) -> DataFrame:
    """Metrics per revision type and each type's share, largest first."""
    counts = (distinct_metrics(flat).where(F.col("revision_type").isNotNull())
              .groupBy("revision_type").agg(F.count(F.lit(1)).alias("count")))
    # One row per revision type: the total is a window over a handful of rows.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("share", F.col("count") / total)
            .orderBy(F.col("count").desc(), F.col("revision_type")))


def _reaction_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats = rows.groupBy(*keys).agg(
        _mean().alias("avg_abnormal"),
        F.stddev_samp(F.col(X).cast("double")).alias("std"),
        F.count(X).alias("n"))
    med = exact_percentiles(rows, keys, X, [0.5]).select(*keys, F.col("p0").alias("median"))
    return stats.join(med, list(keys), "left").select(
        *keys, "avg_abnormal", "median", "std", "n")


def sector_reaction(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Mean, exact median, sample deviation and count of abnormal returns per sector."""
    rows = _at_window(flat, window_days).where(F.col("sector").isNotNull())
    return (_reaction_stats(rows, ["sector"])
            .orderBy(F.col("avg_abnormal").desc_nulls_last(), F.col("sector")))


def sector_reaction_by_window(flat: DataFrame) -> DataFrame:
    """The sector statistics for every horizon at once."""
    rows = flat.where(F.col("sector").isNotNull() & F.col("window_days").isNotNull())
    return (_reaction_stats(rows, ["sector", "window_days"])
            .orderBy("sector", "window_days"))


def sector_reaction_approx(flat: DataFrame, window_days: int = 1,
                           accuracy: int = 10000) -> DataFrame:
    """Sector statistics with an approximate median (rank error at most n / accuracy)."""
    rows = _at_window(flat, window_days).where(F.col("sector").isNotNull())
    x = F.col(X).cast("double")
    return (rows.groupBy("sector").agg(
        _mean().alias("avg_abnormal"),
        F.percentile_approx(x, 0.5, accuracy).alias("median"),
        F.stddev_samp(x).alias("std"),
        F.count(X).alias("n"))
        .orderBy(F.col("avg_abnormal").desc_nulls_last(), F.col("sector")))


def magnitude_bucket(flat: DataFrame, metric_type: str = "revenue", window_days: int = 1,
                     bins: int = 5) -> DataFrame:
    """Equal-width, right-closed bins of percent change over its observed range.

    The lowest edge is lowered by a thousandth of the range so that the
    minimum falls inside the first bin; a constant input widens to a
    thousandth of its value on each side (0.001 around zero).
    """
    rows = (_at_window(flat, window_days)
            .where((F.col("metric_type") == F.lit(metric_type)) & F.col("pct_change").isNotNull())
            .select("metric_id", F.col("pct_change").cast("double").alias("pct_change"), X))
    bounds = rows.agg(F.min("pct_change").alias("_min"), F.max("pct_change").alias("_max"))
    spread = F.abs(F.col("_min")) / 1000
    lo = F.when(F.col("_min") < F.col("_max"), F.col("_min")).when(
        F.col("_min") == 0, F.lit(-0.001)).otherwise(F.col("_min") - spread)
    hi = F.when(F.col("_min") < F.col("_max"), F.col("_max")).when(
        F.col("_min") == 0, F.lit(0.001)).otherwise(F.col("_max") + F.abs(F.col("_max")) / 1000)
    bounds = bounds.select(lo.alias("_lo"), hi.alias("_hi"), (F.col("_min") < F.col("_max")).alias("_wide"),
                           (F.col("_max") - F.col("_min")).alias("_range"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    edges = F.transform(
        F.sequence(F.lit(0), F.lit(bins)),
        lambda i: F.when(i == bins, F.col("_hi")).otherwise(i * step + F.col("_lo")))
    edges = F.transform(
        edges, lambda e, i: F.when((i == 0) & F.col("_wide"), e - F.col("_range") / 1000)
        .otherwise(e))
    bucketed = _one_row_join(rows, bounds).withColumn("_edges", edges)
    interior = F.slice(F.col("_edges"), 2, bins - 1)
    bucket = F.size(F.filter(interior, lambda e: e < F.col("pct_change"))) + 1
    return bucketed.withColumn("bucket", bucket.cast("int")).select(
        "metric_id", "pct_change", "bucket",
        F.element_at("_edges", F.col("bucket")).alias("lower"),
        F.element_at("_edges", F.col("bucket") + 1).alias("upper"),
        X)


def reaction_by_magnitude(flat: DataFrame, metric_type: str = "revenue", window_days: int = 1,
                          bins: int = 5) -> DataFrame:
    """Mean abnormal return and count per non-empty magnitude bin."""
    return (magnitude_bucket(flat, metric_type, window_days, bins)
            .groupBy("bucket", "lower", "upper")
            .agg(_mean().alias("avg_abnormal"), F.count(X).alias("n"))
            .orderBy("bucket"))


def _with_tier(df: DataFrame) -> DataFrame:
    order = tiers.cap_tier_order(F.col("market_cap_usd"))
    return df.withColumn("tier_order", order).withColumn(
        "cap_tier", tiers.cap_tier_label(F.col("tier_order")))


def company_cap_tiers(companies: DataFrame) -> DataFrame:
    """Market-capitalisation tier of each company."""
    return _with_tier(companies.dropDuplicates(["id"]).select(
        F.col("id").alias("company_id"), "market_cap_usd")).select(
        "company_id", "market_cap_usd", "cap_tier", "tier_order")


def reaction_by_cap_tier(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Mean abnormal return and count per market-capitalisation tier."""
    return (_with_tier(_at_window(flat, window_days))
            .groupBy("cap_tier", "tier_order")
            .agg(_mean().alias("mean"), F.count(X).alias("count"))
            .orderBy("tier_order"))


def sector_cap_tier_reaction(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Mean abnormal return and count per sector and capitalisation tier."""
    rows = _at_window(flat, window_days).where(F.col("sector").isNotNull())
    return (_with_tier(rows).groupBy("sector", "cap_tier", "tier_order")
            .agg(_mean().alias("mean"), F.count(X).alias("count"))
            .orderBy("sector", "tier_order"))


def sector_mean_return(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Mean abnormal return per sector, ranked, with whether it is non-negative."""
    rows = _at_window(flat, window_days).where(F.col("sector").isNotNull())
    return (rows.groupBy("sector").agg(_mean().alias("mean_abnormal"))
            .withColumn("non_negative", F.coalesce(F.col("mean_abnormal") >= 0, F.lit(False)))
            .orderBy(F.col("mean_abnormal").desc_nulls_last(), F.col("sector")))


def _filter_optional(flat: DataFrame, metric_type: str | None,
                     revision_type: str | None) -> DataFrame:
    if metric_type is not None:
        flat = flat.where(F.col("metric_type") == F.lit(metric_type))
    if revision_type is not None:
        flat = flat.where(F.col("revision_type") == F.lit(revision_type))
    return flat


def box_statistics(rows: DataFrame, keys: Sequence[str] = ("window_days",)) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier count of abnormal returns per group.

    Quartiles interpolate at zero-based rank (n - 1) p.  Groups whose
    returns are all NULL keep a row with n = 0.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys).agg(F.count(X).alias("n"))
    quart = exact_percentiles(rows, keys, X, [0.25, 0.5, 0.75]).select(
        *keys, F.col("p0").alias("q1"), F.col("p1").alias("median"), F.col("p2").alias("q3"))
    fences = quart.select(
        *keys, "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # One row per group: adaptive execution broadcasts it when it is small.
    x = F.col(X).cast("double")
    whiskers = (value_counts(rows, keys, X).join(fences.select(*keys, "_lo", "_hi"), keys)
                .groupBy(*keys).agg(
                    F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
                    F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
                    F.sum(F.when((x < F.col("_lo")) | (x > F.col("_hi")), F.col("_m"))).alias("outliers")))
    return (counts.join(fences.select(*keys, "q1", "median", "q3"), keys, "left")
            .join(whiskers, keys, "left")
            .select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"))
            .orderBy(*keys))


def window_distribution(flat: DataFrame, metric_type: str | None = None,
                        revision_type: str | None = None) -> DataFrame:
    """Box statistics of abnormal returns per horizon, optionally for one metric and type."""
    rows = _filter_optional(flat, metric_type, revision_type).where(
        F.col("window_days").isNotNull())
    return box_statistics(rows, ["window_days"])


def window_distribution_approx(flat: DataFrame, metric_type: str | None = None,
                               revision_type: str | None = None,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of abnormal returns per horizon, with the exact count."""
    rows = _filter_optional(flat, metric_type, revision_type).where(
        F.col("window_days").isNotNull())
    q = F.percentile_approx(F.col(X).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("window_days").agg(F.count(X).alias("n"), q.alias("_q"))
            .select("window_days", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
            .orderBy("window_days"))


def revision_timeline(flat: DataFrame) -> DataFrame:
    """Metrics per announcement month ('yyyy-MM') and revision type."""
    rows = distinct_metrics(flat).where(
        F.col("revision_type").isNotNull() & F.col("announcement_date").isNotNull())
    return (rows.groupBy(F.date_format("announcement_date", "yyyy-MM").alias("month"),
                         "revision_type")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("month", "revision_type"))


def sector_heatmap(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Mean abnormal return by sector and revision type, one column per type.

    A cell is 0 when the sector has no rows of that type, and NULL when it
    has rows whose returns are all NULL.
    """
    rows = _at_window(flat, window_days).where(
        F.col("sector").isNotNull() & F.col("revision_type").isNotNull())
    cells = []
    for rt in REVISION_TYPES:
        is_rt = F.col("revision_type") == F.lit(rt)
        cells.append(F.when(F.count(F.when(is_rt, 1)) == 0, F.lit(0.0))
                     .otherwise(_mean(F.when(is_rt, F.col(X)))).alias(rt))
    return rows.groupBy("sector").agg(*cells).orderBy("sector")


def reaction_by_metric_revision(flat: DataFrame) -> DataFrame:
    """Mean abnormal return, count and metrics per metric type, revision type and horizon."""
    rows = flat.where(F.col("metric_type").isNotNull() & F.col("revision_type").isNotNull()
                      & F.col("window_days").isNotNull())
    return (rows.groupBy("metric_type", "revision_type", "window_days")
            .agg(_mean().alias("avg_abnormal"), F.count(X).alias("n"),
                 F.countDistinct("metric_id").alias("metrics"))
            .orderBy("metric_type", "revision_type", "window_days"))


def kpis(flat: DataFrame) -> DataFrame:
    """Events, companies, percent of metrics raised and mean day-one abnormal return."""
    raised = F.countDistinct(F.when(F.col("revision_type") == "raised", F.col("metric_id")))
    metrics = F.countDistinct("metric_id")
    return flat.agg(
        F.countDistinct("event_id").alias("total_events"),
        F.countDistinct("ticker").alias("companies"),
        F.when(metrics == 0, F.lit(0.0)).otherwise(100.0 * raised / metrics).alias("pct_raised"),
        _mean(F.when(F.col("window_days") == 1, F.col(X)))
        .alias("avg_day1_abnormal"))


def kpis_approx(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline figures with approximate distinct counts of events and companies.

    Metrics are counted exactly, in an aggregate of their own: beside an exact distinct count,
    every metric would carry the sketches of both approximate ones.
    """
    near = flat.agg(
        F.approx_count_distinct("event_id", rsd).alias("total_events"),
        F.approx_count_distinct("ticker", rsd).alias("companies"),
        _mean(F.when(F.col("window_days") == 1, F.col(X))).alias("avg_day1_abnormal"))
    metrics = (flat.where(F.col("metric_id").isNotNull()).groupBy("metric_id")
               .agg(F.max(F.col("revision_type") == "raised").alias("raised")))
    share = metrics.agg(F.when(F.count(F.lit(1)) == 0, F.lit(0.0))
                        .otherwise(100.0 * F.count_if("raised") / F.count(F.lit(1))).alias("pct_raised"))
    return _one_row_join(near, share).select("total_events", "companies", "pct_raised", "avg_day1_abnormal")


def return_coverage(checked: DataFrame) -> DataFrame:
    """Per horizon: windows, non-NULL returns, and (company, date) pairs with and without stock.

    ``checked`` are the metrics of a study with their returns.  Metrics of one pair share
    their returns, so they are counted before they are expanded to windows.
    """
    pairs = checked.where(F.col("reject_reason").isNull()).groupBy("company_id", "announcement_date").agg(
        F.count("*").alias("n"), F.first("returns").alias("returns"))
    there = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col("n")).otherwise(0))
    return expand_returns(pairs).groupBy("window_days").agg(
        F.sum("n").alias("windows"), there("stock_raw").alias("stock_non_null"),
        there("bench_raw").alias("benchmark_non_null"), there("abnormal_raw").alias("abnormal_non_null"),
        F.count("*").alias("pairs"), F.count("stock_raw").alias("pairs_with_stock")).orderBy("window_days")


def event_signal_reaction(checked: DataFrame) -> DataFrame:
    """Mean abnormal return, its deviation and t-value per announcement signal and horizon.

    ``checked`` are the metrics of a study with their returns.  An event counts once:
    as raised or lowered if it has metrics of just one of these types, as mixed with
    both, else as neither.
    """
    has = lambda kind: F.coalesce(F.max(F.col("revision_out") == kind), F.lit(False))
    events = checked.where(F.col("reject_reason").isNull()).groupBy("event_id").agg(
        has("raised").alias("up"), has("lowered").alias("down"),
        F.first("returns").alias("returns")).withColumn("id", F.col("event_id"))
    signal = (F.when(F.col("up") & F.col("down"), "mixed").when(F.col("up"), "raised")
              .when(F.col("down"), "lowered").otherwise("neither"))
    rows = expand_returns(events.withColumn("revision_out", signal)).select(
        F.col("revision_out").alias("signal"), F.col("window_days").cast("int").alias("window_days"),
        F.col("abnormal_raw").try_cast("decimal(10,6)").alias(X))
    x = F.col(X).cast("double")
    found = rows.groupBy("signal", "window_days").agg(
        F.count(F.lit(1)).alias("events"), F.count(X).alias("n"), _mean().alias("avg_abnormal"),
        F.when(F.count(X) > 1, F.stddev_samp(x)).alias("std"), (F.min(X) == F.max(X)).alias("same"),
        F.try_divide(F.count(F.when(x > 0, 1)), F.count(X)).alias("share_positive"))
    t = F.when((F.col("n") > 1) & ~F.col("same"), F.col("avg_abnormal") / (F.col("std") / F.sqrt("n")))
    return found.select("signal", "window_days", "events", "n", "avg_abnormal", "std",
                        t.alias("t_value"), "share_positive").orderBy("signal", "window_days")
