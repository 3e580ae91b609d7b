"""Forward as-of join with a row-offset lookup, for daily price series.

Given a series (rows keyed by an entity such as a company, with a trade
date, a tie-breaking id and a value) and probes (entity, probe date), this
finds for every probe the *anchor* - the first series row dated on or after
the probe date, smallest id first - and, for each horizon ``w``, the row
``w`` places after the anchor in (date, id) order.  Rows sharing a date
count separately.

Spark has no public as-of join, and a range join would pair each probe with
every later row of its entity.  The plan here never puts one entity's whole
series into a single task, even when one issuer holds a large share of all
rows:

1. Rows are dealt out by (entity, date) and sorted by id there, which finds
   repeated rows.  Only the first ``max(horizons) + 1`` rows of a day are kept:
   an end row lies at most that many places past the first row of its day, and
   a day that loses rows is never passed over.  A ``dense_rank() <= k`` filter is
   planned as a ``WindowGroupLimit`` on both sides of the shuffle.
2. These rows and the probes are dealt out by entity and sorted by date, a
   probe before the rows of its day.  The anchor is the next row after the probe,
   and each end row is the one ``w`` places further; other probes are skipped.
   An entity has a few rows per trading day here, which the calendar bounds
   whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_rows(series: DataFrame, keys: Sequence[str], date_col: str = "trade_date",
             id_col: str = "id", depth: int | None = None) -> DataFrame:
    """The rows of a series, one per id, with their place ``k`` (from 1) in the id order of their day.

    Rows that share an id are copies, so they lie in the same day, next to each other.
    With ``depth``, only the first so many rows of each day.
    """
    in_day = Window.partitionBy(*keys, date_col).orderBy(id_col)
    placed = series.withColumn("k", F.dense_rank().over(in_day))
    if depth is not None:
        placed = placed.where(F.col("k") <= depth)
    return (placed.withColumn("_before", F.lag("k", 1, 0).over(in_day))
            .where(F.col("_before") != F.col("k")).drop("_before"))


def next_row(rows: DataFrame, at_col: str, found: Column, probes: DataFrame, keys: Sequence[str],
             probe_col: str) -> DataFrame:
    """Probes with the fields of ``found`` from their entity's first row dated on or after the probe date.

    All fields are NULL when there is none.  ``rows`` has one row per entity and
    ``at_col``; probe rows must be distinct.
    """
    dated = rows.select(*keys, F.col(at_col).alias("_at"), F.lit(0).alias("_probe"), found.alias("_row"))
    probe_rows = probes.select(*keys, F.col(probe_col).alias("_at"), F.lit(1).alias("_probe"),
                               F.lit(None).cast(dated.schema["_row"].dataType).alias("_row"))
    # Latest dates first; on a tie the series day precedes the probe, so a
    # probe dated on a trading day anchors on that same day.
    later_first = (Window.partitionBy(*keys)
                   .orderBy(F.col("_at").desc(), F.col("_probe").asc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = dated.unionByName(probe_rows).withColumn(
        "_found", F.last("_row", ignorenulls=True).over(later_first))
    return (carried.where(F.col("_probe") == 1)
            .select(*keys, F.col("_at").alias(probe_col), "_found.*"))


def forward_offsets(series: DataFrame, probes: DataFrame, keys: Sequence[str], probe_col: str,
                    horizons: Sequence[int], date_col: str = "trade_date", id_col: str = "id",
                    value_col: str = "close") -> DataFrame:
    """Anchor and end rows for every probe and horizon.

    Repeated rows of ``series`` count once.  ``probes`` holds distinct
    (keys, probe date) rows with non-NULL dates.  The result has one row per
    probe and horizon: the keys, the probe date, ``anchor_date``, ``anchor_id``,
    ``anchor_value``, ``window_days``, ``end_date``, ``end_id`` and ``end_value``
    (NULL when the series ends too early).
    """
    rows = day_rows(series.select(*keys, date_col, id_col, value_col), keys, date_col, id_col, max(horizons) + 1)
    # The id comes first, so that rows of a day are in its order; probes have no row and sort before them.
    row = F.struct(F.col(id_col).alias("id"), F.col(date_col).alias("date"), F.col(value_col).alias("value"))
    dated = rows.select(*keys, F.col(date_col).alias("_at"), row.alias("_row"))
    probe_rows = probes.select(*keys, F.col(probe_col).alias("_at"),
                               F.lit(None).cast(dated.schema["_row"].dataType).alias("_row"))
    entity = ", ".join(f"`{key}`" for key in keys)

    def later(places: int) -> Column:
        return F.expr(f"lead(_row, {places + 1}) IGNORE NULLS OVER (PARTITION BY {entity} ORDER BY _at, _row)")

    found = (dated.unionByName(probe_rows)
             .select("*", later(0).alias("_anchor"), *[later(int(w)).alias(f"_end_{w}") for w in horizons])
             .where(F.col("_row").isNull()))
    ends = F.array(*[F.struct(F.lit(int(w)).alias("window_days"), *_fields(f"_end_{w}", "end")) for w in horizons])
    return found.select(*keys, F.col("_at").alias(probe_col), *_fields("_anchor", "anchor"), F.inline(ends))


def _fields(row: str, name: str) -> list[Column]:
    return [F.col(f"{row}.{field}").alias(f"{name}_{field}") for field in ("date", "id", "value")]


def percent_return(start: Column, end: Column) -> Column:
    """(end - start) / start x 100, exact decimal; NULL when start is 0 or a value is missing."""
    return F.try_divide((end - start) * F.lit(Decimal(100)), start)
