"""When a company's guidance turned: its announcements split into stretches of one tendency."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviscope.operators.daily import PAIR, accepted_announcements


def best_split(scores: np.ndarray, penalty: float) -> list[int]:
    """First places of the stretches with the least squared deviations plus ``penalty`` for each.

    Costs within 1e-9 are equal; then fewer stretches win, then earlier starts.
    """
    total = np.concatenate([[0], np.cumsum(scores)]).astype(float)
    square = np.concatenate([[0], np.cumsum(scores * scores)]).astype(float)
    cost, starts = np.zeros(len(scores) + 1), [[]]
    for end in range(1, len(scores) + 1):
        first = np.arange(end)
        spread = square[end] - square[:end] - (total[end] - total[:end]) ** 2 / (end - first)
        costs = cost[:end] + spread + penalty
        cost[end] = costs.min()
        equal = np.flatnonzero(costs <= cost[end] + 1e-9)
        starts.append(min(((len(starts[i]), [*starts[i], int(i)]) for i in equal))[1])
    return starts[-1]


def guidance_regimes(checked: DataFrame, penalty: float = 4.0) -> DataFrame:
    """Stretches of each company's announcements, which score 1 for raises, -1 for cuts and 0 otherwise.

    ``checked`` are the metrics of a study.  A company has one score per date, so the
    calendar bounds what one task splits.
    """
    has = lambda kind: F.coalesce(F.max(F.col("revision_type") == kind), F.lit(False)).cast("int")
    scores = accepted_announcements(checked).groupBy(*PAIR).agg((has("raised") - has("lowered")).alias("score"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("announcement_date")
        starts = best_split(rows.score.to_numpy(), penalty)
        parts = np.split(np.arange(len(rows)), starts[1:])
        dates = rows.announcement_date.to_numpy()
        return pd.DataFrame({
            "company_id": rows.company_id.iloc[0], "stretch": np.arange(1, len(parts) + 1),
            "first_date": [dates[p[0]] for p in parts], "last_date": [dates[p[-1]] for p in parts],
            "announcements": [len(p) for p in parts], "mean_score": [rows.score.to_numpy()[p].mean() for p in parts]})

    return scores.groupBy("company_id").applyInPandas(
        split, "company_id long, stretch int, first_date date, last_date date, announcements long, mean_score double")
