"""Entry points: each job reads the tables in ``data_dir`` and returns its result.

Every function takes ``(spark, data_dir)`` plus optional parameters, reads
the raw Parquet tables named after the domain tables, and returns a lazy
DataFrame.  Jobs over the flat analysis table reuse the stored copy written
by :func:`reviscope.plans.store.stored_flat_dataset`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviscope import CALENDAR_CAP_DAYS, DEFAULT_BENCHMARK, HORIZONS
from reviscope.operators import analytics as A
from reviscope.operators import daily as DY
from reviscope.operators import dataset as D
from reviscope.operators import drivers as DR
from reviscope.operators import guidance as G
from reviscope.operators import intervals as IV
from reviscope.operators import metrics as M
from reviscope.operators import quality as Q
from reviscope.operators import regimes as RG
from reviscope.operators import reports as RP
from reviscope.operators import timeseries as TS
from reviscope.operators import windows as W
from reviscope.plans import event_study as ES
from reviscope.plans.store import stored_flat_dataset
from reviscope.session import workspace_dir
from reviscope.sources import loaders as L
from reviscope.sources.tables import EventTables, fresh_dir, read_table, write_table


def _tables(spark: SparkSession, data_dir: str) -> EventTables:
    return EventTables.from_dir(spark, data_dir)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new folder of the shared working folder and return it from there."""
    spark = df.sparkSession
    path = fresh_dir(spark, f"{workspace_dir(spark)}/{name}", "table")
    write_table(df, path)
    return spark.read.parquet(path)


# --- the event study -------------------------------------------------------

def normalize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted metrics with filled values and derived type, percent and absolute change."""
    return _saved(ES.study_from_tables(_tables(spark, data_dir)).normalized, "normalize_metrics")


def event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock, benchmark and abnormal return per accepted metric and horizon."""
    return _saved(ES.study_from_tables(_tables(spark, data_dir)).windows, "event_windows")


def rejected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics whose stored values would overflow, with the first failing check."""
    return _saved(ES.study_from_tables(_tables(spark, data_dir)).rejected, "rejected_metrics")


def event_signal_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stocks move after raised, lowered or mixed guidance, with t-values per horizon."""
    return A.event_signal_reaction(ES.study_from_tables(_tables(spark, data_dir)).checked)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of events, accepted metrics, windows and rejected metrics of one run."""
    t = _tables(spark, data_dir)
    return ES.run_counts(t.events, ES.study_from_tables(t).checked)


def run_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the whole study in the shared working folder; return its counts."""
    _, summary = ES.run_event_study(spark, data_dir, f"{workspace_dir(spark)}/event_study")
    return summary


def asof_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """First price bar on or after each (company, announcement date)."""
    t = _tables(spark, data_dir)
    return W.asof_price(t.events, t.prices)


def asof_benchmark(spark: SparkSession, data_dir: str,
                   index_name: str = DEFAULT_BENCHMARK) -> DataFrame:
    """First benchmark row on or after each announcement date."""
    t = _tables(spark, data_dir)
    return W.asof_benchmark(t.events, t.benchmarks, index_name)


def stock_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward stock return per (company, announcement date, horizon)."""
    t = _tables(spark, data_dir)
    return W.stock_return(t.events, t.prices, HORIZONS, CALENDAR_CAP_DAYS)


def benchmark_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward benchmark return per (announcement date, horizon)."""
    t = _tables(spark, data_dir)
    return W.benchmark_return(t.events, t.benchmarks, DEFAULT_BENCHMARK, HORIZONS)


def window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a stock swings from row to row within each event window."""
    t = _tables(spark, data_dir)
    return W.window_volatility(ES.study_from_tables(t).checked, t.events, t.prices)


def announcement_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other announcement windows of the same company overlap each window."""
    return W.announcement_overlaps(stock_return(spark, data_dir))


def event_window_inputs_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of the price and index rows behind each announcement's windows."""
    t = _tables(spark, data_dir)
    return W.window_inputs_digest(t.events, t.prices, t.benchmarks)


def market_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal return of each announcement against its stock's usual link to the index; saved."""
    t = _tables(spark, data_dir)
    return _saved(DY.market_model(t.events, t.prices, t.benchmarks), "market_model_study")


def announcement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean abnormal return on each day around an announcement, per revision type."""
    t = _tables(spark, data_dir)
    return DY.announcement_profile(ES.study_from_tables(t).checked, t.prices, t.benchmarks)


def calendar_time_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of companies held after a raise against those held after a cut."""
    t = _tables(spark, data_dir)
    return DY.calendar_time_portfolio(ES.study_from_tables(t).checked, t.prices)


def filing_time_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move that the news caused: from the last close before a filing to the first after it."""
    t = _tables(spark, data_dir)
    return DY.filing_time_reaction(t.events, t.prices, t.benchmarks)


def guidance_regimes(spark: SparkSession, data_dir: str, penalty: float = 4.0) -> DataFrame:
    """Stretches in which a company mostly raised, mostly cut or did neither."""
    return RG.guidance_regimes(ES.study_from_tables(_tables(spark, data_dir)).checked, penalty)


def guidance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which forecast stood for each company, fiscal period and metric on any date; saved."""
    t = _tables(spark, data_dir)
    return _saved(G.guidance_history(t.metrics, t.events), "guidance_history")


def revision_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics whose supplied labels disagree with their own values."""
    return G.revision_label_check(_tables(spark, data_dir).metrics)


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric with its event's company and announcement date."""
    t = _tables(spark, data_dir)
    return M.event_metrics(t.metrics, t.events)


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric unit and fiscal year, filled from metric type and announcement year."""
    t = _tables(spark, data_dir)
    return M.default_labels(t.metrics, t.events)


def event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their source documents, keeping events without any."""
    return D.event_documents(read_table(spark, data_dir, "guidance_events"),
                             read_table(spark, data_dir, "source_documents"))


# --- the flat analysis table ------------------------------------------------

def full_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat analysis table, saved for reuse, newest announcements first."""
    return D.order_dataset(stored_flat_dataset(spark, data_dir))


def distinct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metric of the flat table with its metric-level columns."""
    return D.distinct_metrics(stored_flat_dataset(spark, data_dir))


# --- analytics over the flat table -------------------------------------------

def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events, metrics and tickers and the announcement date range."""
    return A.revision_summary(stored_flat_dataset(spark, data_dir))


def revision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per revision type and each type's share."""
    return A.revision_distribution(stored_flat_dataset(spark, data_dir))


def sector_reaction(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """Which sectors react most: mean, exact median, deviation and count per sector."""
    return A.sector_reaction(stored_flat_dataset(spark, data_dir), window_days)


def sector_reaction_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector statistics at every horizon."""
    return A.sector_reaction_by_window(stored_flat_dataset(spark, data_dir))


def sector_reaction_approx(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """Sector statistics with an approximate median."""
    return A.sector_reaction_approx(stored_flat_dataset(spark, data_dir), window_days)


def magnitude_bucket(spark: SparkSession, data_dir: str, metric_type: str = "revenue",
                     window_days: int = 1, bins: int = 5) -> DataFrame:
    """Equal-width bin of each metric's percent change."""
    return A.magnitude_bucket(stored_flat_dataset(spark, data_dir), metric_type, window_days,
                              bins).select("metric_id", "pct_change", "bucket", "lower", "upper")


def reaction_by_magnitude(spark: SparkSession, data_dir: str, metric_type: str = "revenue",
                          window_days: int = 1, bins: int = 5) -> DataFrame:
    """Mean abnormal return per bin of revision size."""
    return A.reaction_by_magnitude(stored_flat_dataset(spark, data_dir), metric_type,
                                   window_days, bins)


def company_cap_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-capitalisation tier of each company."""
    return A.company_cap_tiers(read_table(spark, data_dir, "companies"))


def reaction_by_cap_tier(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """Mean abnormal return per capitalisation tier."""
    return A.reaction_by_cap_tier(stored_flat_dataset(spark, data_dir), window_days)


def sector_cap_tier_reaction(spark: SparkSession, data_dir: str,
                             window_days: int = 1) -> DataFrame:
    """Mean abnormal return per sector and capitalisation tier."""
    return A.sector_cap_tier_reaction(stored_flat_dataset(spark, data_dir), window_days)


def sector_mean_return(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """Ranked mean abnormal return per sector with its sign."""
    return A.sector_mean_return(stored_flat_dataset(spark, data_dir), window_days)


def window_distribution(spark: SparkSession, data_dir: str, metric_type: str | None = None,
                        revision_type: str | None = None) -> DataFrame:
    """Box statistics of abnormal returns per horizon."""
    return A.window_distribution(stored_flat_dataset(spark, data_dir), metric_type, revision_type)


def window_distribution_approx(spark: SparkSession, data_dir: str,
                               metric_type: str | None = None,
                               revision_type: str | None = None) -> DataFrame:
    """Approximate quartiles of abnormal returns per horizon."""
    return A.window_distribution_approx(stored_flat_dataset(spark, data_dir), metric_type,
                                        revision_type)


def revision_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per month and revision type."""
    return A.revision_timeline(stored_flat_dataset(spark, data_dir))


def sector_heatmap(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """Sector-by-revision-type table of mean abnormal returns."""
    return A.sector_heatmap(stored_flat_dataset(spark, data_dir), window_days)


def reaction_by_metric_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean abnormal return per metric type, revision type and horizon."""
    return A.reaction_by_metric_revision(stored_flat_dataset(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the flat table."""
    return A.kpis(stored_flat_dataset(spark, data_dir))


def kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with approximate distinct counts."""
    return A.kpis_approx(stored_flat_dataset(spark, data_dir))


def return_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many windows got each kind of return, per horizon."""
    return A.return_coverage(ES.study_from_tables(_tables(spark, data_dir)).checked)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of the flat table as a row, whether or not they passed."""
    return Q.validation_report(stored_flat_dataset(spark, data_dir))


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop with :class:`ValidationError`, naming the failed check, unless the flat table is valid."""
    return Q.require_valid(validation_report(spark, data_dir))


def company_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's raises and cuts, current streak and usual day-one reaction."""
    return G.company_track_record(stored_flat_dataset(spark, data_dir), _tables(spark, data_dir).events)


def reaction_drivers(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """What drives the reaction when all features of a revision are weighed together."""
    return DR.reaction_drivers(stored_flat_dataset(spark, data_dir), window_days)


def reaction_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reactions can be forecast: errors on each year after learning from the years before."""
    return DR.reaction_forecast_check(stored_flat_dataset(spark, data_dir))


def sector_mean_interval(spark: SparkSession, data_dir: str, window_days: int = 1) -> DataFrame:
    """95 % confidence interval of each sector's mean abnormal return."""
    return IV.sector_mean_interval(stored_flat_dataset(spark, data_dir), window_days)


# --- reports ------------------------------------------------------------------

def magnitude_points(spark: SparkSession, data_dir: str, metric_type: str = "revenue",
                     window_days: int = 1) -> DataFrame:
    """Revision size against abnormal return for one metric type and horizon."""
    return RP.magnitude_points(stored_flat_dataset(spark, data_dir), metric_type, window_days)


def raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct display rows of the flat table, rounded for display."""
    return RP.raw_data(stored_flat_dataset(spark, data_dir))


def raw_data_search(spark: SparkSession, data_dir: str, filters=(
        ("sector", "contains", "al"), ("revision_type", "=", "raised"), ("window_days", "=", 5),
        ("abnormal_return", ">", 2))) -> DataFrame:
    """Display rows that meet conditions on any combination of columns."""
    return RP.raw_data_search(raw_data(spark, data_dir), filters)


def raw_data_page(spark: SparkSession, data_dir: str, sort_column: str = "announcement_date",
                  descending: bool = True, page: int = 0, filter_column: str | None = None,
                  filter_value=None) -> DataFrame:
    """One page of 25 display rows."""
    return RP.raw_data_page(RP.raw_data(stored_flat_dataset(spark, data_dir)), sort_column,
                            descending, page, filter_column, filter_value)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and metric-type choices with labels."""
    return RP.filter_options(stored_flat_dataset(spark, data_dir))


def report_overview(spark: SparkSession, data_dir: str, sectors=None,
                    revision_type: str | None = None) -> DataFrame:
    """Overview view: monthly timeline with type distribution and headline figures."""
    rows = RP.filter_report(stored_flat_dataset(spark, data_dir), sectors, revision_type)
    return RP.overview(rows)


def report_revisions(spark: SparkSession, data_dir: str, sectors=None,
                     revision_type: str | None = None, metric_type: str | None = None,
                     window_days: int | None = None) -> DataFrame:
    """Revisions view: magnitude points and per-horizon box statistics."""
    rows = RP.filter_report(stored_flat_dataset(spark, data_dir), sectors, revision_type)
    return RP.revisions(rows, metric_type, window_days)


def report_reactions(spark: SparkSession, data_dir: str, sectors=None,
                     revision_type: str | None = None,
                     metric_type: str | None = None) -> DataFrame:
    """Reactions view: per-horizon box statistics after all filters."""
    rows = RP.filter_report(stored_flat_dataset(spark, data_dir), sectors, revision_type)
    return RP.reactions(rows, metric_type)


def report_sectors(spark: SparkSession, data_dir: str, sectors=None,
                   revision_type: str | None = None, window_days: int | None = None) -> DataFrame:
    """Sectors view: ranked sector means beside the sector-by-type table."""
    rows = RP.filter_report(stored_flat_dataset(spark, data_dir), sectors, revision_type)
    return RP.sectors_view(rows, window_days)


def report_data(spark: SparkSession, data_dir: str, sectors=None,
                revision_type: str | None = None) -> DataFrame:
    """Data view: display rows after the sector and revision filters."""
    rows = RP.filter_report(stored_flat_dataset(spark, data_dir), sectors, revision_type)
    return RP.raw_data(rows)


# --- loading and quality --------------------------------------------------------

def _load(spark: SparkSession, loaded: DataFrame, name: str) -> DataFrame:
    run = L.write_loaded(spark, loaded, f"{workspace_dir(spark)}/loaded", name)
    return L.read_loaded(spark, run, loaded.schema)


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and flag companies; save clean rows and a quarantine."""
    return _load(spark, L.load_companies(read_table(spark, data_dir, "companies")), "companies")


def load_guidance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and flag guidance events; save clean rows and a quarantine."""
    t = _tables(spark, data_dir)
    return _load(spark, L.load_guidance_events(t.events, t.companies), "guidance_events")


def load_guidance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and flag guidance metrics; save clean rows and a quarantine."""
    t = _tables(spark, data_dir)
    return _load(spark, L.load_guidance_metrics(t.metrics, t.events), "guidance_metrics")


def load_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source documents of missing events or with over-long types; save both parts."""
    t = _tables(spark, data_dir)
    return _load(spark, L.load_source_documents(t.documents, t.events), "source_documents")


def load_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars of unknown companies; save clean bars laid out by company and date."""
    t = _tables(spark, data_dir)
    return _load(spark, L.load_price_history(t.prices, t.companies), "price_history")


def load_benchmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read index closes with the declared schema, one row per id; save both parts."""
    t = _tables(spark, data_dir)
    return _load(spark, L.load_benchmark_history(t.benchmarks), "benchmark_history")


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared-constraint violation across the six raw tables."""
    t = _tables(spark, data_dir)
    return Q.audit_constraints({
        "companies": t.companies, "guidance_events": t.events, "guidance_metrics": t.metrics,
        "source_documents": t.documents, "price_history": t.prices,
        "benchmark_history": t.benchmarks})


def duplicate_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company days with more than one price bar."""
    return TS.duplicate_trade_dates(read_table(spark, data_dir, "price_history"))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays without a bar inside each company's price history."""
    return TS.price_gaps(read_table(spark, data_dir, "price_history"))


def benchmark_return_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows whose stored daily return disagrees with the closes."""
    return TS.benchmark_return_check(read_table(spark, data_dir, "benchmark_history"))


def compound_index(spark: SparkSession, data_dir: str, base: float = 450.0) -> DataFrame:
    """Compounded level of each index from its daily returns."""
    return TS.compound_index(read_table(spark, data_dir, "benchmark_history"), base)


def series_range_scan(spark: SparkSession, data_dir: str, company_id: int = 7,
                      start_date: dt.date = dt.date(2023, 1, 1),
                      end_date: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """One company's price bars in a date range, in trading order."""
    return TS.series_range_scan(read_table(spark, data_dir, "price_history"), company_id,
                                start_date, end_date)


def benchmark_range_scan(spark: SparkSession, data_dir: str, index_name: str = DEFAULT_BENCHMARK,
                         start_date: dt.date = dt.date(2023, 1, 1),
                         end_date: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """One benchmark index's rows in a date range, in trading order."""
    return TS.benchmark_range_scan(read_table(spark, data_dir, "benchmark_history"), index_name,
                                   start_date, end_date)
