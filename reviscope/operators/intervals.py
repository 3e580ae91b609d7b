"""Confidence intervals of mean reactions by resampling events."""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_weight(*of: Column | str) -> Column:
    """How often a resample draws an item: a Poisson(1) number that depends only on the given columns."""
    chance = F.xxhash64(*of) / 2.0 ** 64 + 0.5
    below = [sum(exp(-1) / factorial(i) for i in range(k + 1)) for k in range(10)]
    return sum((F.when(chance >= limit, 1).otherwise(0) for limit in below), F.lit(0))


def sector_mean_interval(flat: DataFrame, window_days: int = 1, resamples: int = 2000, least: int = 30,
                         groups: int = 10_000) -> DataFrame:
    """Mean abnormal return of each sector with its 95 % interval over draws of whole events.

    Every event gets a weight in each resample, hashed from its id and the resample's number,
    so results don't depend on the order of rows.  Events are first spread over at most
    ``groups`` groups per sector, which bounds the work; where a sector has so many events, their
    groups vary as the events do.  Below ``least`` events there is no interval.
    """
    rows = flat.where((F.col("window_days") == window_days) & F.col("sector").isNotNull()
                      & F.col("abnormal_return").isNotNull())
    # Returns as whole millionths of a percent: their sums are exact in any order.
    small = rows.groupBy("sector", F.pmod(F.xxhash64("event_id"), F.lit(groups)).alias("part")).agg(
        F.sum((F.col("abnormal_return") * 1_000_000).cast("long")).alias("total"), F.count("*").alias("n"),
        F.count_distinct("event_id").alias("events"))
    weight = poisson_weight("part", "resample")
    means = (small.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
             .withColumn("weight", weight).where("weight > 0").groupBy("sector", "resample")
             .agg((F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n")) / 1_000_000).alias("mean")))
    ends = means.groupBy("sector").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    overall = small.groupBy("sector").agg(F.sum("events").alias("events"),
                                          (F.sum("total") / F.sum("n") / 1_000_000).alias("avg_abnormal"))
    end = lambda k: F.when(F.col("events") >= least, F.col("ends")[k])
    return overall.join(ends, "sector").select(
        "sector", "events", "avg_abnormal", end(0).alias("low"), end(1).alias("high")).orderBy("sector")
