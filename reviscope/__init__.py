"""reviscope: a Spark event-study engine for company guidance revisions.

Companies raise, lower or reaffirm their revenue, EPS and operating-margin
forecasts.  This package normalises those revisions, measures how the stock
moved against a benchmark index over several trading-day horizons, and
summarises the reaction by sector, revision size, market capitalisation and
month.  Every operator is a ``DataFrame -> DataFrame`` (or ``Column ->
Column``) function that chains with ``DataFrame.transform`` and runs on Spark.
"""

HORIZONS = (0, 1, 3, 5, 20)
"""Trading-row horizons of an event window: the reaction after 0, 1, 3, 5 and 20 rows."""

DEFAULT_BENCHMARK = "SPY"
"""Index whose returns are subtracted to get the abnormal return."""

CALENDAR_CAP_DAYS = 14
"""Extra calendar days allowed past the horizon before a stock return is void."""

__all__ = ["HORIZONS", "DEFAULT_BENCHMARK", "CALENDAR_CAP_DAYS"]
