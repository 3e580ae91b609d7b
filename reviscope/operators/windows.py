"""Stock, benchmark and abnormal returns over event windows.

The reaction to an announcement is measured from the *anchor*, the first
trading row on or after the announcement date, to the row ``w`` places
later, for each horizon ``w``.  Returns are computed once per distinct
(company, announcement date) and shared by all metrics of those events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviscope import CALENDAR_CAP_DAYS, DEFAULT_BENCHMARK, HORIZONS
from reviscope.functions import revisions as R
from reviscope.operators.asof import forward_offsets, percent_return
from reviscope.sources.tables import distinct_by_id

RETURN_TYPE = "decimal(10,6)"
"""Declared type of a stored window return, in percent."""


def announcement_pairs(events: DataFrame) -> DataFrame:
    """Distinct (company_id, announcement_date) of events with a date."""
    return (events.select("company_id", "announcement_date")
            .where(F.col("announcement_date").isNotNull() & F.col("company_id").isNotNull())
            .distinct())


def announcement_dates(events: DataFrame) -> DataFrame:
    """Distinct non-NULL announcement dates."""
    return (events.select("announcement_date")
            .where(F.col("announcement_date").isNotNull()).distinct())


def _price_series(prices: DataFrame) -> DataFrame:
    return prices.select("id", "company_id", "trade_date", "close")


def _index_series(benchmarks: DataFrame, index_name: str) -> DataFrame:
    return (benchmarks.where(F.col("index_name") == F.lit(index_name))
            .select("id", "index_name", "trade_date", "close"))


def _date_probes(events: DataFrame, index_name: str) -> DataFrame:
    return announcement_dates(events).withColumn("index_name", F.lit(index_name))


def asof_price(events: DataFrame, prices: DataFrame) -> DataFrame:
    """For each (company, announcement date), the first price bar on or after the date."""
    found = forward_offsets(_price_series(prices), announcement_pairs(events), ["company_id"], "announcement_date", [0])
    return found.select("company_id", "announcement_date", "anchor_id", "anchor_date",
                        F.col("anchor_value").alias("anchor_close"))


def asof_benchmark(events: DataFrame, benchmarks: DataFrame,
                   index_name: str = DEFAULT_BENCHMARK) -> DataFrame:
    """For each announcement date, the first row of the index on or after it."""
    found = forward_offsets(_index_series(benchmarks, index_name), _date_probes(events, index_name),
                            ["index_name"], "announcement_date", [0])
    return found.select("announcement_date", F.col("anchor_id").alias("bench_id"),
                        F.col("anchor_date").alias("bench_date"),
                        F.col("anchor_value").alias("bench_close"))


def stock_returns_raw(events: DataFrame, prices: DataFrame,
                      horizons: Sequence[int] = HORIZONS,
                      cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Unrounded stock return per (company, announcement date, horizon).

    NULL without an anchor or end row, when the end row lies more than
    ``w + cap_days`` calendar days after the announcement, or when the
    anchor close is 0.
    """
    offs = forward_offsets(_price_series(prices), announcement_pairs(events), ["company_id"],
                           "announcement_date", horizons)
    in_reach = F.col("end_date") <= F.date_add("announcement_date",
                                               F.col("window_days") + F.lit(cap_days))
    return offs.select(
        "company_id", "announcement_date", "window_days", "end_date",
        F.when(in_reach, percent_return(F.col("anchor_value"), F.col("end_value")))
        .alias("stock_raw"))


def benchmark_returns_raw(events: DataFrame, benchmarks: DataFrame,
                          index_name: str = DEFAULT_BENCHMARK,
                          horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Unrounded index return per (announcement date, horizon); no calendar cap."""
    offs = forward_offsets(_index_series(benchmarks, index_name), _date_probes(events, index_name),
                           ["index_name"], "announcement_date", horizons)
    return offs.select("announcement_date", "window_days",
                       percent_return(F.col("anchor_value"), F.col("end_value"))
                       .alias("bench_raw"))


def stock_return(events: DataFrame, prices: DataFrame, horizons: Sequence[int] = HORIZONS,
                 cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Rounded forward stock return per (company, announcement date, horizon)."""
    raw = stock_returns_raw(distinct_by_id(events), prices, horizons, cap_days)
    return raw.select("company_id", "announcement_date", "window_days", "end_date",
                      F.col("stock_raw").try_cast("decimal(16,6)").alias("stock_return"))


def benchmark_return(events: DataFrame, benchmarks: DataFrame,
                     index_name: str = DEFAULT_BENCHMARK,
                     horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Rounded forward index return per (announcement date, horizon)."""
    raw = benchmark_returns_raw(events, benchmarks, index_name, horizons)
    return raw.select("announcement_date", "window_days",
                      F.col("bench_raw").try_cast("decimal(16,6)").alias("benchmark_return"))


def pair_returns(events: DataFrame, prices: DataFrame, benchmarks: DataFrame,
                 horizons: Sequence[int] = HORIZONS, index_name: str = DEFAULT_BENCHMARK,
                 cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Unrounded stock, benchmark and abnormal return per (company, date, horizon).

    ``window_overflow`` is true when any of the three, rounded to 6 places,
    does not fit the stored return type.  The benchmark side has one row per
    calendar date and horizon, so its size is bounded by the calendar;
    adaptive execution broadcasts it after measuring it.
    """
    stock = stock_returns_raw(events, prices, horizons, cap_days)
    bench = benchmark_returns_raw(events, benchmarks, index_name, horizons)
    joined = stock.join(bench, ["announcement_date", "window_days"], "left")
    abnormal = F.col("stock_raw") - F.col("bench_raw")

    def overflow(col):
        return col.isNotNull() & col.try_cast(RETURN_TYPE).isNull()

    return joined.select(
        "company_id", "announcement_date", "window_days", "stock_raw", "bench_raw",
        abnormal.alias("abnormal_raw"),
        (overflow(F.col("stock_raw")) | overflow(F.col("bench_raw")) | overflow(abnormal))
        .alias("window_overflow"))


def returns_by_pair(returns: DataFrame) -> DataFrame:
    """One row per (company, date): ``returns``, a row per horizon, and whether any overflows."""
    return returns.groupBy("company_id", "announcement_date").agg(
        F.collect_list(F.struct("window_days", "stock_raw", "bench_raw", "abnormal_raw")).alias("returns"),
        F.max("window_overflow").alias("pair_overflow"))


def expand_returns(metrics: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per metric and horizon, with its returns, from rows that carry their pair's ``returns``."""
    days = F.explode(F.array(*[F.lit(int(w)) for w in horizons]))
    found = F.get(F.filter("returns", lambda r: r["window_days"] == F.col("window_days")), F.lit(0))
    return metrics.withColumn("window_days", days).withColumn("found", found).select(
        "*", "found.stock_raw", "found.bench_raw", "found.abnormal_raw").drop("found", "returns")


def window_values() -> list[Column]:
    """Stored columns of an event window from ``revision_out`` and its unrounded returns."""
    return [
        F.col("window_days").cast("int").alias("window_days"),
        F.col("stock_raw").try_cast(RETURN_TYPE).alias("stock_return"),
        F.col("bench_raw").try_cast(RETURN_TYPE).alias("benchmark_return"),
        F.col("abnormal_raw").try_cast(RETURN_TYPE).alias("abnormal_return"),
        F.lit(None).cast(RETURN_TYPE).alias("volatility"),
        R.positive_revision(F.col("revision_out")).alias("is_positive_revision"),
    ]


def window_volatility(checked: DataFrame, events: DataFrame, prices: DataFrame,
                      horizons: Sequence[int] = HORIZONS, cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Sample deviation of the row-to-row percent changes in each accepted metric's windows.

    NULL below two changes, without a stock return, or if a change starts from 0.
    ``checked`` are the metrics of a study; each (company, date) is measured once.
    """
    pair = ["company_id", "announcement_date"]
    rows = forward_offsets(_price_series(prices), announcement_pairs(events), ["company_id"],
                           "announcement_date", range(max(horizons) + 1))
    previous = F.lag("end_value").over(Window.partitionBy(*pair).orderBy("window_days"))
    rows = rows.withColumn("change", percent_return(previous, F.col("end_value")).cast("double"))

    def swing(w: int):
        change = F.when(F.col("window_days").between(1, w), F.col("change"))
        end = F.max(F.when(F.col("window_days") == w, F.col("end_date")))
        whole = (F.count(change) == w) & (end <= F.date_add("announcement_date", w + cap_days))
        return F.when(whole, F.round(F.stddev_samp(change), 6)).try_cast(RETURN_TYPE)

    swings = rows.groupBy(*pair).agg(*[swing(w).alias(f"swing_{w}") for w in horizons])
    by_window = F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"swing_{w}").alias("volatility"))
                          for w in horizons])
    return (checked.where(F.col("reject_reason").isNull()).select(F.col("id").alias("metric_id"), *pair)
            .join(swings, pair, "left").select("metric_id", F.inline(by_window)))


def announcement_overlaps(returns: DataFrame, cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """How many other windows of the same company and horizon share a day with each window.

    ``returns`` are the rows of :func:`stock_return`.  Windows that overlap one are those
    that start by its end, less those that end before its start and itself; both
    counts are running sums over days, so no windows are paired.
    """
    key = ["company_id", "window_days"]
    whole = F.coalesce(F.col("end_date") <= F.date_add("announcement_date", F.col("window_days") + cap_days),
                       F.lit(False))
    counts = whole.cast("int")
    ends = F.array(F.struct(F.unix_date("announcement_date").alias("day"), counts.alias("starts"),
                            F.lit(0).alias("ends")),
                   F.struct(F.unix_date("end_date").alias("day"), F.lit(0).alias("starts"), counts.alias("ends")))
    # Dealt out anew, so that no task sorts prices and windows at once.
    points = returns.select(*key, "announcement_date", "end_date", F.inline(ends)).repartition(*key)
    by_day = Window.partitionBy(*key).orderBy("day")
    counted = points.select(
        *key, "announcement_date", "end_date",
        F.when(F.col("ends") == 1, F.sum("starts").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
        .alias("begun"),
        F.when(F.col("starts") == 1, F.coalesce(
            F.sum("ends").over(by_day.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("over"))
    return counted.groupBy("company_id", "announcement_date", "window_days").agg(
        F.max("end_date").alias("end_date"), (F.max("begun") - F.max("over") - 1).alias("overlapping"))


def window_inputs_digest(events: DataFrame, prices: DataFrame, benchmarks: DataFrame,
                         index_name: str = DEFAULT_BENCHMARK, horizons: Sequence[int] = HORIZONS,
                         cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Count and digest of the price and index rows that each (company, date)'s windows depend on.

    Equal digests mean that the windows need no new computation.  Price rows later
    than the calendar cap allows can't change a window and are left out.
    """
    places, last = range(max(horizons) + 1), F.date_add("announcement_date", max(horizons) + cap_days)

    def digest(rows: DataFrame, keys: Sequence[str], used, name: str) -> DataFrame:
        row = F.when(used, F.struct("window_days", F.concat_ws(" ", "end_date", "end_value").alias("text")))
        text = F.array_join(F.transform(F.array_sort(F.collect_list(row)), lambda r: r["text"]), ",")
        return rows.groupBy(*keys).agg(F.count(row).alias(f"{name}_rows"), F.sha2(text, 256).alias(f"{name}_digest"))

    stock = forward_offsets(_price_series(prices), announcement_pairs(events), ["company_id"],
                            "announcement_date", places)
    index = forward_offsets(_index_series(benchmarks, index_name), _date_probes(events, index_name),
                            ["index_name"], "announcement_date", places)
    return digest(stock, ["company_id", "announcement_date"], F.col("end_date") <= last, "price").join(
        digest(index, ["announcement_date"], F.col("end_date").isNotNull(), "benchmark"), "announcement_date"
    ).select("company_id", "announcement_date", "price_rows", "price_digest", "benchmark_rows", "benchmark_digest")
