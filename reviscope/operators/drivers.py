"""What drives the reaction to an announcement: a linear model over all its features at once."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviscope.functions.tiers import cap_tier_label, cap_tier_order

CATEGORIES = ["sector", "metric_type", "revision_type", "cap_tier"]
INTERCEPT = "intercept"


def driver_rows(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Rows of the flat table that have everything the model needs, with their features.

    ``pct_change`` is limited to -100 to 100.
    """
    needed = ["abnormal_return", "pct_change", "sector", "metric_type", "revision_type", "market_cap_usd"]
    limit = F.lit(Decimal(100))
    return flat.where(F.col("window_days") == window_days).dropna(subset=needed).select(
        "announcement_date", "abnormal_return", "sector", "metric_type", "revision_type",
        F.greatest(F.least("pct_change", limit), -limit).cast("decimal(7,4)").alias("pct_change"),
        cap_tier_label(cap_tier_order(F.col("market_cap_usd"))).alias("cap_tier"))


def feature_sums(rows: DataFrame, *by: str) -> DataFrame:
    """Exact sums of ``a x b`` over all rows, or those of each group, for each pair of terms that occur together.

    Terms are the intercept, ``pct_change``, one per value of each category, and the
    outcome ``y``.  Rows alike in all categories are summed before they are spread over
    pairs of terms, and the result has a row per pair, not per input row.
    """
    pct, y = F.col("pct_change"), F.col("abnormal_return")
    alike = rows.groupBy(*by, *CATEGORIES).agg(
        F.count("*").cast("decimal(38,10)").alias("one"), F.count_if(pct != 0).alias("moved"),
        *[F.sum(c).cast("decimal(38,10)").alias(n) for n, c in
          {"pct": pct, "y": y, "pct_pct": pct * pct, "pct_y": pct * y, "y_y": y * y}.items()])
    flags = [F.lit(INTERCEPT)] + [F.concat(F.lit(f"{c}="), c) for c in CATEGORIES]
    pairs = [(a, b, F.col("one")) for a in flags for b in flags]
    pairs += [(a, F.lit(name), F.col(total)) for a in flags for name, total in (("pct_change", "pct"), ("y", "y"))]
    pairs += [(F.lit("pct_change"), F.lit("pct_change"), F.col("pct_pct")),
              (F.lit("pct_change"), F.lit("y"), F.col("pct_y")), (F.lit("y"), F.lit("y"), F.col("y_y")),
              (F.lit("pct_change"), F.lit("n"), F.col("moved").cast("decimal(38,10)"))]
    cells = F.array(*[F.struct(a.alias("a"), b.alias("b"), v.alias("total")) for a, b, v in pairs])
    return alike.select(*by, F.inline(cells)).groupBy(*by, "a", "b").agg(F.sum("total").alias("total"))


def solve_ridge(sums: dict[tuple[str, str], Decimal]) -> dict[str, float]:
    """Coefficients that minimise squared errors plus squared coefficients, intercept apart.

    The terms of a category add up to the intercept, so only the penalty makes the
    solution unique, and on many rows plain floating point would lose digits.  The
    remainder of each solution is therefore taken exactly and solved for again.
    """
    terms = sorted({a for a, _ in sums} - {"y"})
    exact = [[Fraction(sums.get((a, b), sums.get((b, a), 0))) + (a == b != INTERCEPT) for b in terms] for a in terms]
    matrix = np.array(exact, float)
    scale = 1 / np.sqrt(np.diag(matrix))
    scaled = matrix * scale * scale[:, None]
    found, left = [Fraction(0)] * len(terms), [Fraction(sums.get((a, "y"), 0)) for a in terms]
    for _ in range(6):
        step = np.linalg.solve(scaled, np.array(left, float) * scale) * scale
        found = [x + Fraction(s) for x, s in zip(found, step.tolist())]
        left = [r - sum(m * Fraction(s) for m, s in zip(row, step.tolist())) for r, row in zip(left, exact)]
    return dict(zip(terms, map(float, found)))


def reaction_drivers(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Weight of each feature in the abnormal return, in percentage points, and its number of rows.

    Only the sums over pairs of terms reach Spark's driver; their number depends on how
    many sectors, tiers and types there are, not on the rows.
    """
    sums = {(r.a, r.b): r.total for r in feature_sums(driver_rows(flat, window_days)).collect()}
    count = lambda t: int(sums["pct_change", "n"] if t == "pct_change" else sums[t, t])
    rows = [(t, c, count(t)) for t, c in solve_ridge(sums).items()] if sums else []
    return flat.sparkSession.createDataFrame(rows, "term string, coefficient double, n long")


def squared_error(sums: dict[tuple[str, str], Decimal], coefficients: dict[str, float]) -> float:
    """Sum of squared forecast errors over the rows behind ``sums``; terms without a coefficient add nothing."""
    known = {t: Fraction(c) for t, c in coefficients.items() if any((t, o) in sums for o in (INTERCEPT, "pct_change"))}
    total = lambda a, b: Fraction(sums.get((a, b), sums.get((b, a), 0)))
    return float(total("y", "y") - 2 * sum(c * total(t, "y") for t, c in known.items())
                 + sum(a * b * total(s, t) for s, a in known.items() for t, b in known.items()))


def reaction_forecast_check(flat: DataFrame, window_days: int = 1) -> DataFrame:
    """Forecast errors of each year under the model of all years before it, and under their mean.

    Sums over pairs of terms are taken per year.  They give the models, as sums of the
    years before, and the errors too, so the rows are read once.
    """
    rows = driver_rows(flat, window_days).withColumn("year", F.year("announcement_date")).where("year IS NOT NULL")
    years: dict[int, dict[tuple[str, str], Decimal]] = {}
    for r in feature_sums(rows, "year").collect():
        years.setdefault(r.year, {})[r.a, r.b] = r.total
    earlier: dict[tuple[str, str], Decimal] = {}
    out = []
    for year, sums in sorted(years.items()):
        n = sums[INTERCEPT, INTERCEPT]
        if earlier:
            trained = earlier[INTERCEPT, INTERCEPT]
            mean = {INTERCEPT: float(earlier[INTERCEPT, "y"] / trained)}
            out.append((year, int(trained), int(n), *((squared_error(sums, c) / float(n)) ** 0.5
                                                     for c in (solve_ridge(earlier), mean))))
        earlier = {k: earlier.get(k, 0) + sums.get(k, 0) for k in earlier.keys() | sums.keys()}
    return flat.sparkSession.createDataFrame(
        out, "year int, n_train long, n_test long, model_error double, baseline_error double")
