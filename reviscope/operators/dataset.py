"""The flat analysis table and the small joins around it.

The flat table has one row per accepted guidance metric and event window,
with the company and event columns alongside.  Every analytic and report
reads it, so a job writes it once and the analytics reuse the written copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviscope import HORIZONS
from reviscope.functions import text as X
from reviscope.operators.metrics import stored_values
from reviscope.operators.windows import expand_returns, window_values
from reviscope.sources.tables import distinct_by_id

FLAT_COLUMNS = (
    "ticker", "company_name", "sector", "exchange", "market_cap_usd", "event_id",
    "announcement_date", "fiscal_year", "fiscal_quarter", "source_type", "metric_id",
    "metric_type", "prior_value", "new_value", "revision_type", "pct_change", "abs_change",
    "unit", "window_days", "stock_return", "benchmark_return", "abnormal_return",
    "is_positive_revision",
)


def conformed_companies(companies: DataFrame) -> DataFrame:
    """One row per company id with trimmed, upper-case ticker and conformed text."""
    return distinct_by_id(companies).select(
        "id",
        X.conform_ticker(F.col("ticker")).alias("ticker"),
        X.blank_to_null(F.col("name")).alias("name"),
        X.conform_sector(F.col("sector")).alias("sector"),
        X.blank_to_null(F.col("exchange")).alias("exchange"),
        "market_cap_usd", "created_at",
    )


def full_dataset(companies: DataFrame, events: DataFrame, accepted: DataFrame,
                 horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Companies, their events, the accepted metrics of a study and their windows.

    ``accepted`` metrics carry the returns of all horizons, so they are joined to their
    event and company once and expanded to windows last.  Events of unknown companies
    drop out.  The output is not sorted; :func:`order_dataset` sorts it for display.
    """
    comp = conformed_companies(companies).select(
        F.col("id").alias("company_id"), "ticker", F.col("name").alias("company_name"),
        "sector", "exchange", "market_cap_usd")
    ev = distinct_by_id(events).select(
        F.col("id").alias("event_id"), "fiscal_year", "fiscal_quarter",
        X.conform_source_type(F.col("source_type")).alias("source_type"))
    met = accepted.select(F.col("id").alias("metric_id"), "event_id", "company_id", "announcement_date", "metric_type",
                          "unit", "revision_out", "returns", *stored_values())
    rows = expand_returns(met.join(ev, "event_id").join(comp, "company_id"), horizons)
    named = [c for c in FLAT_COLUMNS if c in rows.columns and c != "window_days"]
    return rows.select(*named, *window_values()).select(*FLAT_COLUMNS)


def order_dataset(flat: DataFrame) -> DataFrame:
    """Newest announcements first (undated last), then ticker, metric and horizon."""
    return flat.orderBy(F.col("announcement_date").desc_nulls_last(), F.col("ticker").asc(),
                        F.col("metric_id").asc(), F.col("window_days").asc())


def distinct_metrics(flat: DataFrame) -> DataFrame:
    """One row per metric with only the columns that are equal on all its rows."""
    return flat.select("metric_id", "event_id", "ticker", "sector", "announcement_date",
                       "metric_type", "revision_type", "pct_change").dropDuplicates(["metric_id"])


def event_documents(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Each event with its source documents; events without any keep one NULL row."""
    ev = distinct_by_id(events).select(F.col("id").alias("event_id"))
    docs = distinct_by_id(documents).select(
        "event_id", F.col("id").alias("document_id"), "doc_type", "url", "retrieved_at")
    return ev.join(docs, "event_id", "left")
