"""Bring a stored event-windows table up to date with new or corrected inputs.

Each version of the table is stored with digests of what its windows depend on: the
closes of each company and day, the index return of each announcement date, and each
metric.  A merge compares these with the current tables.  Only metrics that changed, or
whose announcement has a changed price or index return within reach, are studied
again; all other windows are carried over as they were.  Parquet has no in-place
update, so the merged table is written as a new version folder next to the old ones; a
stopped merge leaves no committed version and simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope import CALENDAR_CAP_DAYS, HORIZONS
from reviscope.operators import metrics as M
from reviscope.operators import windows as W
from reviscope.operators.asof import next_row
from reviscope.plans.event_study import event_study
from reviscope.sources.schemas import EVENT_WINDOWS
from reviscope.sources.tables import EventTables, distinct_by_id, fresh_dir, latest_committed, path_exists, write_table

PAIR = ["company_id", "announcement_date"]
REACH_DAYS = max(HORIZONS) + CALENDAR_CAP_DAYS
"""Prices later than so many days after an announcement can't change its windows."""

KEY = ["metric_id", "window_days"]
VALUES = ["stock_return", "benchmark_return", "abnormal_return", "volatility",
          "is_positive_revision"]


def classify_changes(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer join on the key with a ``change`` column.

    ``change`` is 'insert', 'update', 'delete' or 'same'; NULL-safe equality
    decides whether a row changed.  The value columns come from the current
    windows, or from the stored row for a deletion.
    """
    cur = current.select(*KEY, *[F.col(c).alias(f"new_{c}") for c in VALUES],
                         F.lit(True).alias("_in_new"))
    old = stored.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in VALUES],
                        F.lit(True).alias("_in_old"))
    both = cur.join(old, KEY, "full_outer")
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    change = (F.when(F.col("_in_old").isNull(), "insert")
              .when(F.col("_in_new").isNull(), "delete")
              .when(same, "same").otherwise("update"))
    return both.select(*KEY, change.alias("change"),
                       *[F.coalesce(F.col(f"new_{c}"), F.when(F.col("_in_new").isNull(),
                                                               F.col(f"old_{c}"))).alias(c)
                         for c in VALUES])


def merged_windows(current: DataFrame, stored: DataFrame) -> DataFrame:
    """The windows table after the merge: every current key exactly once."""
    return classify_changes(current, stored).where(F.col("change") != "delete").select(
        *KEY, *VALUES)


def input_digests(tables: EventTables) -> dict[str, DataFrame]:
    """What windows depend on, one table for each kind of input, with a ``digest`` per key."""
    metrics = distinct_by_id(tables.metrics)
    known = metrics.join(M.event_keys(tables.events), "event_id")
    prices = distinct_by_id(tables.prices.select("id", "company_id", "trade_date", "close"))
    return {
        "metric_digests": known.select(F.col("id").alias("metric_id"), *PAIR,
                                       F.xxhash64(*metrics.columns, *PAIR).alias("digest")),
        "price_digests": prices.groupBy("company_id", "trade_date").agg(
            F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "close")).alias("rows")).alias("digest")),
        "index_digests": W.benchmark_returns_raw(tables.events, tables.benchmarks).groupBy("announcement_date").agg(
            F.bit_xor(F.xxhash64("window_days", "bench_raw")).alias("digest")),
    }


def changed_keys(current: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are new, gone or have another digest."""
    both = current.select(*keys, F.col("digest").alias("new")).join(
        stored.select(*keys, F.col("digest").alias("old")), keys, "full_outer")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(*keys)


def touched_metrics(current: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """``metric_id`` of metrics that changed or went, or whose windows reach a changed price or index return."""
    changed = {name: changed_keys(current[name], stored[name], keys) for name, keys in (
        ("metric_digests", ["metric_id"]), ("price_digests", ["company_id", "trade_date"]),
        ("index_digests", ["announcement_date"]))}
    metrics = current["metric_digests"].select("metric_id", *PAIR)
    pairs = metrics.select(*PAIR).where(F.col("announcement_date").isNotNull()).distinct()
    later = next_row(changed["price_digests"], "trade_date", F.struct("trade_date"), pairs, ["company_id"], "announcement_date")
    moved = later.where(F.col("trade_date") <= F.date_add("announcement_date", REACH_DAYS)).select(*PAIR).unionByName(
        pairs.join(changed["index_digests"], "announcement_date", "left_semi")).distinct()
    return changed["metric_digests"].unionByName(metrics.join(moved, PAIR, "left_semi").select("metric_id")).distinct()


def windows_of(tables: EventTables, metric_ids: DataFrame) -> DataFrame:
    """Event windows of some metrics, from the prices of their companies in the months that they reach."""
    metrics = tables.metrics.join(metric_ids.withColumnRenamed("metric_id", "id"), "id", "left_semi")
    events = tables.events.join(metrics.select(F.col("event_id").alias("id")), "id", "left_semi")
    month = lambda day: F.trunc(day, "month")
    reached = W.announcement_pairs(events).select("company_id", F.explode(F.sequence(
        month(F.col("announcement_date")), month(F.date_add("announcement_date", REACH_DAYS)), F.expr("INTERVAL 1 MONTH")))
        .alias("month")).distinct()
    prices = tables.prices.withColumn("month", month(F.col("trade_date"))).join(
        reached, ["company_id", "month"], "left_semi").drop("month")
    return event_study(metrics, events, prices, tables.benchmarks).windows


def merge_windows(spark: SparkSession, tables: EventTables, table_root: str) -> str:
    """Bring the newest version under ``table_root`` up to date with ``tables``; returns the new version folder.

    A version holds ``event_windows``, the digests of its inputs, ``touched``, the metrics
    studied again, and ``changes``, the difference to the version before.  A version without digests is studied anew
    as a whole, as is an empty root.
    """
    version = fresh_dir(spark, table_root, "version")
    previous = latest_committed(spark, table_root, "version", marker_table="event_windows")
    current, stored = {}, {}
    for name, digests in input_digests(tables).items():
        write_table(digests, f"{version}/{name}")
        current[name] = spark.read.parquet(f"{version}/{name}")
        known = previous and path_exists(spark, f"{previous}/{name}")
        stored[name] = spark.read.parquet(f"{previous}/{name}") if known else current[name].limit(0)
    old = spark.read.parquet(f"{previous}/event_windows") if previous else spark.createDataFrame([], EVENT_WINDOWS)
    gone = old.select("metric_id").join(current["metric_digests"], "metric_id", "left_anti")
    write_table(touched_metrics(current, stored).unionByName(gone).distinct(), f"{version}/touched")
    touched = spark.read.parquet(f"{version}/touched")
    changes = classify_changes(windows_of(tables, touched), old.join(touched, "metric_id", "left_semi"))
    write_table(changes, f"{version}/changes")
    new = spark.read.parquet(f"{version}/changes").where(F.col("change") != "delete").select(*KEY, *VALUES)
    write_table(old.join(touched, "metric_id", "left_anti").select(*KEY, *VALUES).unionByName(new),
                f"{version}/event_windows", sort_within=KEY)
    return version
