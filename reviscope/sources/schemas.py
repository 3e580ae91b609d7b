"""Declared schemas of the event-study tables and their value domains."""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the enumerated text columns.
SOURCE_TYPES = ("earnings_call", "press_release", "8-K", "investor_day", "other")
METRIC_TYPES = ("revenue", "eps", "operating_margin")
REVISION_TYPES = ("raised", "lowered", "reaffirmed", "initiated", "withdrawn")

# Declared maximum lengths, in characters, of the bounded text columns.
MAX_LENGTH = {
    ("companies", "ticker"): 10,
    ("companies", "name"): 200,
    ("companies", "sector"): 100,
    ("companies", "exchange"): 20,
    ("guidance_metrics", "unit"): 20,
    ("source_documents", "doc_type"): 50,
    ("benchmark_history", "index_name"): 20,
}


def _dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


COMPANIES = T.StructType([
    _f("id", T.LongType(), False),
    _f("ticker", T.StringType(), False),
    _f("name", T.StringType(), False),
    _f("sector", T.StringType()),
    _f("exchange", T.StringType()),
    _f("market_cap_usd", _dec(20, 2)),
    _f("created_at", T.TimestampNTZType()),
])

GUIDANCE_EVENTS = T.StructType([
    _f("id", T.LongType(), False),
    _f("company_id", T.LongType(), False),
    _f("announcement_date", T.DateType(), False),
    _f("fiscal_year", T.IntegerType()),
    _f("fiscal_quarter", T.IntegerType()),
    _f("source_type", T.StringType()),
    _f("source_url", T.StringType()),
    _f("filing_timestamp", T.TimestampNTZType()),
    _f("created_at", T.TimestampNTZType()),
])

GUIDANCE_METRICS = T.StructType([
    _f("id", T.LongType(), False),
    _f("event_id", T.LongType(), False),
    _f("metric_type", T.StringType(), False),
    _f("prior_value", _dec(20, 4)),
    _f("new_value", _dec(20, 4)),
    _f("prior_low", _dec(20, 4)),
    _f("prior_high", _dec(20, 4)),
    _f("new_low", _dec(20, 4)),
    _f("new_high", _dec(20, 4)),
    _f("revision_type", T.StringType()),
    _f("pct_change", _dec(10, 4)),
    _f("abs_change", _dec(20, 4)),
    _f("unit", T.StringType()),
])

SOURCE_DOCUMENTS = T.StructType([
    _f("id", T.LongType(), False),
    _f("event_id", T.LongType(), False),
    _f("doc_type", T.StringType()),
    _f("url", T.StringType()),
    _f("retrieved_at", T.TimestampNTZType()),
])

PRICE_HISTORY = T.StructType([
    _f("id", T.LongType(), False),
    _f("company_id", T.LongType(), False),
    _f("trade_date", T.DateType(), False),
    _f("open", _dec(12, 4)),
    _f("high", _dec(12, 4)),
    _f("low", _dec(12, 4)),
    _f("close", _dec(12, 4), False),
    _f("volume", T.LongType()),
    _f("adj_close", _dec(12, 4)),
])

BENCHMARK_HISTORY = T.StructType([
    _f("id", T.LongType(), False),
    _f("index_name", T.StringType(), False),
    _f("trade_date", T.DateType(), False),
    _f("close", _dec(12, 4), False),
    _f("daily_return", _dec(10, 6)),
])

EVENT_WINDOWS = T.StructType([
    _f("metric_id", T.LongType(), False),
    _f("window_days", T.IntegerType(), False),
    _f("stock_return", _dec(10, 6)),
    _f("benchmark_return", _dec(10, 6)),
    _f("abnormal_return", _dec(10, 6)),
    _f("volatility", _dec(10, 6)),
    _f("is_positive_revision", T.BooleanType()),
])

RAW_TABLES = {
    "companies": COMPANIES,
    "guidance_events": GUIDANCE_EVENTS,
    "guidance_metrics": GUIDANCE_METRICS,
    "source_documents": SOURCE_DOCUMENTS,
    "price_history": PRICE_HISTORY,
    "benchmark_history": BENCHMARK_HISTORY,
}

NOT_NULL = {
    name: tuple(f.name for f in schema.fields if not f.nullable)
    for name, schema in RAW_TABLES.items()
}
"""Columns each raw table declares NOT NULL."""


def relaxed(schema: T.StructType) -> T.StructType:
    """The schema with every column nullable, for reading raw files that may break NOT NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
