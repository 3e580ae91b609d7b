"""Report views: filtered, display-ready tables behind the interactive report.

A report applies a sector filter and a revision-type filter to every view;
the metric-type and horizon choices apply only to the views that use them.
Each view returns plain DataFrames that any front end can draw.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviscope.functions.text import title_label
from reviscope.operators import analytics as A

DISPLAY_COLUMNS = ("ticker", "sector", "announcement_date", "metric_type", "revision_type",
                   "pct_change", "abnormal_return", "window_days")
PAGE_SIZE = 25
COMPARISONS = {"=": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le,
               ">": operator.gt, ">=": operator.ge}


def filter_report(flat: DataFrame, sectors: Sequence[str] | None = None,
                  revision_type: str | None = None) -> DataFrame:
    """Keep the chosen sectors (none chosen keeps all) and one revision type ('all' keeps all)."""
    if sectors:
        flat = flat.where(F.col("sector").isin(list(sectors)))
    if revision_type is not None and revision_type != "all":
        flat = flat.where(F.col("revision_type") == F.lit(revision_type))
    return flat


def magnitude_points(flat: DataFrame, metric_type: str = "revenue",
                     window_days: int = 1) -> DataFrame:
    """Percent change against abnormal return, one point per metric row."""
    return (flat.where((F.col("metric_type") == F.lit(metric_type))
                       & (F.col("window_days") == F.lit(int(window_days)))
                       & F.col("pct_change").isNotNull() & F.col("abnormal_return").isNotNull())
            .select("metric_id", "ticker", "revision_type",
                    F.col("pct_change").cast("double").alias("pct_change"),
                    F.col("abnormal_return").cast("double").alias("abnormal_return")))


def raw_data(flat: DataFrame) -> DataFrame:
    """Distinct display rows, then percent change and abnormal return rounded half to even.

    Rounding follows the distinct step, so rows that become equal are kept.
    """
    rows = flat.select(*DISPLAY_COLUMNS).distinct()
    return rows.select(
        "ticker", "sector", "announcement_date", "metric_type", "revision_type",
        F.bround("pct_change", 4).cast("double").alias("pct_change"),
        F.bround("abnormal_return", 4).cast("double").alias("abnormal_return"),
        "window_days")


def raw_data_search(rows: DataFrame, filters: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Display rows that meet all ``(column, operator, value)`` conditions; NULL meets none.

    Operators are those of ``COMPARISONS`` and, for text columns, ``contains``.
    """
    for column, name, value in filters:
        if column not in DISPLAY_COLUMNS:
            raise ValueError(f"unknown column {column!r}; expected one of {DISPLAY_COLUMNS}")
        if name == "contains" and dict(rows.dtypes)[column] == "string":
            rows = rows.where(F.col(column).contains(F.lit(value)))
        elif name in COMPARISONS:
            rows = rows.where(COMPARISONS[name](F.col(column), F.lit(value)))
        else:
            raise ValueError(f"operator {name!r} does not apply to column {column!r}")
    return rows


def raw_data_page(rows: DataFrame, sort_column: str = "announcement_date",
                  descending: bool = True, page: int = 0, filter_column: str | None = None,
                  filter_value=None) -> DataFrame:
    """One page of the browsable table, with 1-based row numbers.

    Rows are ordered by the chosen column (NULLs last), then by every
    display column ascending with NULLs first, a total order.  Only the
    first ``(page + 1) x 25`` rows of each partition take part in the final
    merge, so a page never needs a global sort of the whole table.
    """
    if filter_column is not None:
        rows = rows.where(F.col(filter_column) == F.lit(filter_value))
    first = F.col(sort_column).desc_nulls_last() if descending else \
        F.col(sort_column).asc_nulls_last()
    order = [first, *[F.col(c).asc_nulls_first() for c in DISPLAY_COLUMNS]]
    start = int(page) * PAGE_SIZE
    page_rows = rows.orderBy(*order).offset(start).limit(PAGE_SIZE)
    numbered = page_rows.withColumn(
        "row_number", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)) + start)
    return numbered.select(F.col("row_number").cast("bigint").alias("row_number"),
                           *DISPLAY_COLUMNS).orderBy("row_number")


def filter_options(flat: DataFrame) -> DataFrame:
    """Sector and metric-type choices with display labels."""
    sectors = (flat.select(F.col("sector").alias("value")).where(F.col("value").isNotNull())
               .distinct().select(F.lit("sector").alias("kind"), "value",
                                  F.col("value").alias("label")))
    metrics = (flat.select(F.col("metric_type").alias("value")).where(F.col("value").isNotNull())
               .distinct().select(F.lit("metric_type").alias("kind"), "value",
                                  title_label(F.col("value")).alias("label")))
    return sectors.unionByName(metrics).orderBy("kind", "value")


def overview(flat: DataFrame) -> DataFrame:
    """Monthly counts per revision type, with that type's overall count and share and the
    headline figures on every row."""
    timeline = A.revision_timeline(flat)
    dist = A.revision_distribution(flat).select(
        "revision_type", F.col("count").alias("type_count"), F.col("share").alias("type_share"))
    head = A.kpis(flat)
    return (A._one_row_join(timeline.join(dist, "revision_type", "left"), head)
            .select("month", "revision_type", "count", "type_count", "type_share",
                    "total_events", "companies", "pct_raised", "avg_day1_abnormal")
            .orderBy("month", "revision_type"))


def revisions(flat: DataFrame, metric_type: str | None = None,
              window_days: int | None = None) -> DataFrame:
    """Magnitude points for one metric and horizon, and box statistics per horizon.

    ``section`` tells the two parts apart: 'points' rows carry a metric,
    'box' rows carry one horizon's statistics.
    """
    points = magnitude_points(flat, metric_type if metric_type is not None else "revenue",
                              window_days if window_days is not None else 1)
    box = A.window_distribution(flat)
    return (points.withColumn("section", F.lit("points"))
            .unionByName(box.withColumn("section", F.lit("box")), allowMissingColumns=True)
            .select("section", "metric_id", "ticker", "revision_type", "pct_change",
                    "abnormal_return", "window_days", "n", "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", "outliers"))


def reactions(flat: DataFrame, metric_type: str | None = None) -> DataFrame:
    """Box statistics per horizon for one metric type (NULL keeps all)."""
    return A.window_distribution(flat, metric_type, None)


def sectors_view(flat: DataFrame, window_days: int | None = None) -> DataFrame:
    """Ranked mean abnormal return per sector beside the sector-by-type means."""
    w = window_days if window_days is not None else 1
    ranked = A.sector_mean_return(flat, w)
    heat = A.sector_heatmap(flat, w)
    return (ranked.join(heat, "sector", "left")
            .orderBy(F.col("mean_abnormal").desc_nulls_last(), F.col("sector")))
