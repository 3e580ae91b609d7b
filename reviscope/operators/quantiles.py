"""Exact percentiles of decimal values without buffering a whole group.

A group here can be a sector or a horizon, which may hold a large share of
all rows, so the values of one group are never collected into one task.
Equal values are counted together first, and percentiles are found from the
counts in two passes:

1. Add up the counts per (group, whole-number bucket) and turn the counts into
   running ranks.  A bucket count table has at most a few thousand rows per
   group.
2. Keep only the buckets that hold a wanted rank and pick the value at the rank.  A bucket of a decimal with
   scale ``s`` holds at most ``10**s`` distinct values, so this step is
   bounded too.

The rank lookups use the same carry-forward window as the as-of join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _carry_last(df: DataFrame, keys: Sequence[str], pos: str, is_probe: str, carried: str,
                out: str) -> DataFrame:
    """For each probe row, the carried struct of the last non-probe row at or before ``pos``."""
    w = (Window.partitionBy(*keys).orderBy(F.col(pos).asc(), F.col(is_probe).asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.last(carried, ignorenulls=True).over(w)).where(F.col(is_probe) == 1)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``_m``, how often each value occurs in each group; NULLs are left out.

    Repeated values are summed up before the shuffle and values spread over its
    partitions, so neither a large group nor a common value meets in one task.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_m"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated percentiles per group, as doubles.

    ``value`` must be a decimal column; NULLs are ignored.  For each ``p``
    the result is the value at zero-based rank ``(n - 1) p`` of the sorted
    values, interpolated between the two neighbouring ranks.  Output: the
    keys, ``n`` and one column ``p<i>`` per probability (index ``i``); a group
    with no values is absent.
    """
    vals = value_counts(df, keys, value).withColumnRenamed(value, "_x")
    vals = vals.withColumn("_b", F.floor("_x"))
    buckets = vals.groupBy(*keys, "_b").agg(F.sum("_m").alias("_c"))
    w_all = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys, "_b", "_c",
        F.sum("_c").over(w_all).alias("_n"),
        F.coalesce(F.sum("_c").over(w_run), F.lit(0)).alias("_before"))

    sizes = buckets.select(*keys, "_n").distinct()
    wanted = []
    for i, p in enumerate(probs):
        exact = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(i).alias("pi"), F.lit(0).alias("side"),
                               F.floor(exact).cast("long").alias("rank"),
                               (exact - F.floor(exact)).alias("frac")))
        wanted.append(F.struct(F.lit(i).alias("pi"), F.lit(1).alias("side"),
                               F.ceil(exact).cast("long").alias("rank"),
                               (exact - F.floor(exact)).alias("frac")))
    targets = sizes.select(*keys, "_n", F.explode(F.array(*wanted)).alias("_t")).select(
        *keys, "_n", "_t.*")

    # Which bucket holds each wanted rank.
    bucket_rows = buckets.select(*keys, F.col("_before").alias("_pos"), F.lit(0).alias("_probe"),
                                 F.struct(F.col("_b").alias("b"),
                                          F.col("_before").alias("before")).alias("_carry"))
    probe_rows = targets.select(*keys, F.col("rank").alias("_pos"), F.lit(1).alias("_probe"),
                                F.lit(None).cast(bucket_rows.schema["_carry"].dataType)
                                .alias("_carry"), "pi", "side", "frac", "_n")
    located = _carry_last(bucket_rows.unionByName(probe_rows, allowMissingColumns=True),
                          keys, "_pos", "_probe", "_carry", "_at").select(
        *keys, "pi", "side", "frac", "_n", F.col("_pos").alias("rank"),
        F.col("_at.b").alias("_b"), F.col("_at.before").alias("_before"))

    # Distinct values inside the needed buckets, with their starting rank.
    needed = located.select(*keys, "_b", "_before").distinct()
    in_needed = vals.join(needed.select(*keys, "_b"), [*keys, "_b"], "left_semi")
    counted = in_needed.withColumnRenamed("_m", "_c")
    w_val = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(
        Window.unboundedPreceding, -1)
    value_rows = (counted.join(needed, [*keys, "_b"])
                  .select(*keys, "_b",
                          (F.col("_before") + F.coalesce(F.sum("_c").over(w_val), F.lit(0)))
                          .alias("_pos"),
                          F.lit(0).alias("_probe"), F.col("_x").alias("_carry")))
    rank_rows = located.select(*keys, "_b", F.col("rank").alias("_pos"), F.lit(1).alias("_probe"),
                               F.lit(None).cast(value_rows.schema["_carry"].dataType)
                               .alias("_carry"), "pi", "side", "frac", "_n")
    picked = _carry_last(value_rows.unionByName(rank_rows, allowMissingColumns=True),
                         [*keys, "_b"], "_pos", "_probe", "_carry", "_v")

    per_p = picked.groupBy(*keys, "_n", "pi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).cast("double").alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).cast("double").alias("_hi"),
        F.max("frac").alias("_frac"))
    per_p = per_p.withColumn("_q", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac"))
    wide = per_p.groupBy(*keys, "_n").pivot("pi", list(range(len(probs)))).agg(F.first("_q"))
    return wide.select(*keys, F.col("_n").alias("n"),
                       *[F.col(str(i)).alias(f"p{i}") for i in range(len(probs))])
