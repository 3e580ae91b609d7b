"""Operators on the daily price and index series themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviscope.operators.asof import day_rows
from reviscope.sources.tables import distinct_by_id


def series_range_scan(prices: DataFrame, company_id: int, start_date: dt.date,
                      end_date: dt.date) -> DataFrame:
    """One company's bars between two dates inclusive, in trading order.

    The company and date predicates reach the Parquet scan, so row groups
    outside the range are skipped when the table is laid out by company and
    date.
    """
    rows = prices.where((F.col("company_id") == F.lit(company_id))
                        & F.col("trade_date").between(F.lit(start_date), F.lit(end_date)))
    return distinct_by_id(rows).orderBy("trade_date", "id")


def benchmark_range_scan(benchmarks: DataFrame, index_name: str, start_date: dt.date,
                         end_date: dt.date) -> DataFrame:
    """One index's rows between two dates inclusive, in trading order."""
    rows = benchmarks.where((F.col("index_name") == F.lit(index_name))
                            & F.col("trade_date").between(F.lit(start_date), F.lit(end_date)))
    return distinct_by_id(rows).orderBy("trade_date", "id")


def compound_index(benchmarks: DataFrame, base: float = 450.0) -> DataFrame:
    """Index level from daily fractional returns: base x running product of (1 + r).

    A missing return counts as 0.  One partition per index; an index has one
    or two rows per trading day, so the partition is bounded by the calendar.
    """
    growth = (1 + F.coalesce(F.col("daily_return"), F.lit(0)).cast("double"))
    w = (Window.partitionBy("index_name").orderBy("trade_date", "id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return distinct_by_id(benchmarks).select(
        "id", "index_name", "trade_date", (F.lit(float(base)) * F.product(growth).over(w)).alias("level"))


def duplicate_trade_dates(prices: DataFrame) -> DataFrame:
    """Company days with more than one distinct bar, with the spread of their closes."""
    day = ["company_id", "trade_date"]
    rows = day_rows(prices.select("id", *day, "close"), ["company_id"])
    # Most days have one bar; only the others are kept for the aggregate.
    several = rows.withColumn("_bars", F.max("k").over(Window.partitionBy(*day))).where(F.col("_bars") > 1)
    return (several.groupBy(*day)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("close").alias("min_close"),
                 F.max("close").alias("max_close"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id")))


def price_gaps(prices: DataFrame) -> DataFrame:
    """Weekdays between a company's first and last bar on which it has no bar.

    Holidays are not known, so they appear as gaps.  The date spine is
    built per company from its own range and anti-joined to its trading
    days; both sides are keyed by (company, date), so no company's spine
    lands in one task.
    """
    days = prices.select("company_id", "trade_date").distinct()
    spans = days.groupBy("company_id").agg(F.min("trade_date").alias("_a"),
                                           F.max("trade_date").alias("_b"))
    spine = (spans.select("company_id", F.explode(F.sequence("_a", "_b")).alias("gap_date"))
             .where(F.weekday("gap_date") < 5))
    return spine.join(days.withColumnRenamed("trade_date", "gap_date"),
                      ["company_id", "gap_date"], "left_anti")


def benchmark_return_check(benchmarks: DataFrame) -> DataFrame:
    """Rows whose stored daily return differs from close / previous close - 1 (6 places)."""
    w = Window.partitionBy("index_name").orderBy("trade_date", "id")
    rows = distinct_by_id(benchmarks).withColumn("_prev", F.lag("close").over(w))
    recomputed = F.try_divide(F.col("close"), F.col("_prev")) - F.lit(1)
    checked = rows.where(F.col("_prev").isNotNull() & F.col("daily_return").isNotNull()).withColumn(
        "recomputed_return", recomputed.try_cast("decimal(16,6)"))
    return (checked.where(F.col("recomputed_return").isNull()
                          | (F.col("recomputed_return") != F.col("daily_return")))
            .select("id", "index_name", "trade_date", "daily_return", "recomputed_return"))
