"""Day-by-day returns around announcements.

A company's *series* has one row per trading day, the close with the largest id
among the non-zero closes of that day.  Rows of a day are merged before any
shuffle, so a series is as long as the calendar, however many rows a company has.
Day 0 of an announcement is the first day of its company's series on or after the
announcement date; other days count rows of the series from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviscope import CALENDAR_CAP_DAYS, DEFAULT_BENCHMARK, HORIZONS
from reviscope.operators.asof import next_row
from reviscope.operators.windows import announcement_pairs
from reviscope.sources.tables import distinct_by_id

PAIR = ["company_id", "announcement_date"]


def _along():
    """A company's series in trading order."""
    return Window.partitionBy("company_id").orderBy("trade_date")


def _closes(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return rows.where(F.col("close") != 0).groupBy(*keys).agg(F.max_by("close", "id").alias(name))


def _change(name: str) -> Column:
    """Percent change of a close from the row before; NULL on the first row of a series."""
    before = F.lag(name).over(_along())
    return (F.col(name) - before).cast("double") / before.cast("double") * 100


def company_days(prices: DataFrame, benchmarks: DataFrame | None = None,
                 index_name: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Each company's series with its position ``pos`` (from 1) and ``company_return``, in percent.

    With ``benchmarks``, the series keeps only days on which the index has a close too,
    and ``index_return`` is the index's change since the previous such day.
    """
    days = _closes(prices, ["company_id", "trade_date"], "close")
    columns = {"pos": F.row_number().over(_along()), "company_return": _change("close")}
    if benchmarks is not None:
        index = _closes(benchmarks.where(F.col("index_name") == index_name), ["trade_date"], "index_close")
        days = days.join(index, "trade_date")
        columns["index_return"] = _change("index_close")
    return days.select("company_id", "trade_date", *[c.alias(name) for name, c in columns.items()])


def accepted_announcements(checked: DataFrame) -> DataFrame:
    """Accepted metrics of a study per company, date and revision type, with their number ``n``."""
    return (checked.where(F.col("reject_reason").isNull() & F.col("announcement_date").isNotNull())
            .groupBy(*PAIR, F.col("revision_out").alias("revision_type")).agg(F.count("*").alias("n")))


def market_model(events: DataFrame, prices: DataFrame, benchmarks: DataFrame,
                 horizons: Sequence[int] = HORIZONS, index_name: str = DEFAULT_BENCHMARK,
                 first: int = -120, last: int = -11, least: int = 60,
                 cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Cumulative abnormal return of each announcement against its own market model.

    The model is the least-squares line of the company's on the index's returns over
    days ``first`` to ``last``.  Running sums along the series give the sums over any
    stretch of days as a difference, so each series is read once whatever the number
    of announcements.  Without ``least`` returns, or if the index returns are all
    equal, there is no line and only ``n_estimation`` is given.
    """
    days = company_days(prices, benchmarks, index_name)
    x, y = F.col("index_return"), F.col("company_return")
    terms = {"n": F.when(y.isNotNull(), 1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    turned = F.when(x != F.lag(x).over(_along()), F.col("pos"))
    days = days.withColumn("turned", turned).select(
        "company_id", "trade_date", "pos", F.max("turned").over(_along()).alias("turned"),
        *[F.coalesce(F.sum(c).over(_along()), F.lit(0.0)).alias(name) for name, c in terms.items()])

    def at(name: str, offset: int) -> Column:
        return F.lead(name, offset).over(_along()) if offset >= 0 else F.lag(name, -offset).over(_along())

    def since(name: str, start: int, end: int) -> Column:
        return at(name, end) - F.coalesce(at(name, start - 1), F.lit(0.0))

    reach = F.array(*[F.struct(F.lit(w).alias("window_days"), at("trade_date", w).alias("end_date"),
                               since("x", 0, w).alias("x"), since("y", 0, w).alias("y")) for w in horizons])
    one_value = F.coalesce(at("turned", last), F.lit(0)) <= F.greatest(F.col("pos") + first, F.lit(2))
    day0 = days.select("company_id", "trade_date", reach.alias("reach"), one_value.alias("one_value"),
                       *[F.coalesce(since(name, first, last), F.lit(0.0)).alias(name) for name in terms])
    found = next_row(day0, "trade_date", F.struct("reach", "one_value", *terms), announcement_pairs(events),
                     ["company_id"], "announcement_date")

    def spread(a: str, b: str) -> Column:
        return F.col(a + b) - F.try_divide(F.col(a) * F.col(b), F.col("n"))

    known = (F.col("n") >= least) & ~F.col("one_value")
    line = found.withColumn("beta", F.when(known, F.try_divide(spread("x", "y"), spread("x", "x")))).withColumns({
        "alpha": F.try_divide(F.col("y") - F.col("beta") * F.col("x"), F.col("n")),
        "residual_std": F.sqrt(F.try_divide(
            F.greatest(spread("y", "y") - F.col("beta") * spread("x", "y"), F.when(known, 0.0)), F.col("n") - 2))})
    # An announcement after the last day of its series has no reach, but keeps a row per horizon.
    rows = line.select(
        *PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("n_estimation"), "alpha", "beta", "residual_std",
        "reach", F.explode(F.array(*[F.lit(w) for w in horizons])).alias("window_days"))
    end = F.get(F.filter("reach", lambda r: r["window_days"] == F.col("window_days")), F.lit(0))
    in_reach = F.col("end.end_date") <= F.date_add("announcement_date", F.col("window_days") + cap_days)
    return rows.withColumn("end", end).select(
        *PAIR, "window_days", "n_estimation", "alpha", "beta", "residual_std",
        F.when(in_reach, F.col("end.y") - (F.col("window_days") + 1) * F.col("alpha") - F.col("beta") * F.col("end.x"))
        .alias("cumulative_abnormal"))


def _day0(days: DataFrame, announcements: DataFrame, cap_days: int) -> DataFrame:
    """Announcements with the date and position of their day 0, at most ``cap_days`` later."""
    found = next_row(days, "trade_date", F.struct(F.col("trade_date").alias("day0"), "pos"),
                     announcements.select(*PAIR).distinct(), ["company_id"], "announcement_date")
    near = found.where(F.col("day0") <= F.date_add("announcement_date", cap_days))
    return announcements.join(near, PAIR)


def announcement_profile(checked: DataFrame, prices: DataFrame, benchmarks: DataFrame,
                         index_name: str = DEFAULT_BENCHMARK, first: int = -10, last: int = 20,
                         cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Mean abnormal return per revision type on each day around day 0.

    Metrics are counted per company, day 0 and type first and weigh that day's
    return, so only these counts, not the metrics, are spread over the days.
    """
    days = company_days(prices, benchmarks, index_name)
    announced = accepted_announcements(checked).where(F.col("revision_type").isNotNull())
    weights = _day0(days, announced, cap_days).groupBy("company_id", "pos", "revision_type").agg(
        F.sum("n").alias("n"))
    around = weights.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn(
        "pos", F.col("pos") + F.col("day"))
    abnormal = days.select("company_id", "pos", (F.col("company_return") - F.col("index_return")).alias("abnormal"))
    means = (around.join(abnormal.where(F.col("abnormal").isNotNull()), ["company_id", "pos"])
             .groupBy("revision_type", "day")
             .agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("abnormal")) / F.sum("n")).alias("avg_abnormal")))
    return means.withColumn("cumulative", F.sum("avg_abnormal").over(
        Window.partitionBy("revision_type").orderBy("day")))


def calendar_time_portfolio(checked: DataFrame, prices: DataFrame, first: int = 2, last: int = 21,
                            cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Daily mean return of companies held after raised guidance and of those held after cuts.

    An announcement holds its company over days ``first`` to ``last``.  Announcements
    that overlap hold it once: on each day only the latest announcement that is at
    least ``first`` days old matters.
    """
    raised, lowered = (F.max(F.col("revision_type") == kind) for kind in ("raised", "lowered"))
    signals = accepted_announcements(checked).groupBy(*PAIR).agg(
        F.coalesce(raised, F.lit(False)).alias("up"), F.coalesce(lowered, F.lit(False)).alias("down"))
    days = company_days(prices)
    starts = _day0(days, signals.where("up != down"), cap_days).groupBy(
        "company_id", F.col("day0").alias("trade_date")).agg(F.max("up").alias("up"), F.max("down").alias("down"))
    old = _along().rowsBetween(Window.unboundedPreceding, -first)

    def held(side: str) -> Column:
        return F.max(F.when(F.col(side), F.col("pos"))).over(old) >= F.col("pos") - last

    daily = days.join(starts, ["company_id", "trade_date"], "left").select(
        "trade_date", "company_return", held("up").alias("up"), held("down").alias("down"))
    sides = [("up", "raised"), ("down", "lowered")]
    means = daily.where("up OR down").groupBy("trade_date").agg(
        *[F.count_if(side).alias(f"{name}_companies") for side, name in sides],
        *[F.avg(F.when(F.col(side), F.col("company_return"))).alias(f"{name}_return") for side, name in sides])
    return means.withColumn("spread", F.col("raised_return") - F.col("lowered_return"))


def filing_time_reaction(events: DataFrame, prices: DataFrame, benchmarks: DataFrame,
                         index_name: str = DEFAULT_BENCHMARK, close_hour: int = 16,
                         cap_days: int = CALENDAR_CAP_DAYS) -> DataFrame:
    """Move of each event's stock and of the index from the last close before its filing to the next.

    A close is public from ``close_hour`` of its day, so a filing's first close after it is
    that of the date on which the filing would fall if days ended at that hour.
    """
    days = company_days(prices, benchmarks, index_name).withColumn("base_date", F.lag("trade_date").over(_along()))
    day_of = lambda column: F.to_date(F.col(column) + F.expr(f"INTERVAL {24 - close_hour} HOURS"))
    filed = distinct_by_id(events).select(
        F.col("id").alias("event_id"), "company_id", F.to_date("filing_timestamp").alias("filed"),
        day_of("filing_timestamp").alias("first_day"))
    row = F.struct("base_date", F.col("trade_date").alias("end_date"), F.col("company_return").alias("stock_return"),
                   F.col("index_return").alias("benchmark_return"))
    probes = filed.where(F.col("first_day").isNotNull()).select("company_id", "first_day").distinct()
    found = next_row(days, "trade_date", row, probes, ["company_id"], "first_day")
    near = (F.date_diff("filed", "base_date") <= cap_days) & (F.date_diff("end_date", "filed") <= cap_days)
    values = ["base_date", "end_date", "stock_return", "benchmark_return"]
    return filed.join(found, ["company_id", "first_day"], "left").select(
        "event_id", "company_id", *[F.when(near, F.col(c)).alias(c) for c in values]).withColumn(
        "abnormal_return", F.col("stock_return") - F.col("benchmark_return"))
