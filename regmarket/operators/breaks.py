"""Months in which an office's EV share moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-12


def best_cuts(values: np.ndarray, shortest: int = 3) -> list[int]:
    """Where to cut a series into stretches of at least ``shortest`` values so that the cost is least.

    The cost is the squared distance of all values from the mean of their
    stretch, plus 2 ln(n) times the variance of the series for each cut. Among
    equal costs the fewest cuts win, then the earliest. Solved from the end
    for 0, 1, 2 ... cuts, each from the solution with one cut less.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred ** 2))
    ends = np.arange(n + 1)

    def spread(start: int, stops: np.ndarray) -> np.ndarray:
        return squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)
    rest = np.full(n + 1, np.inf)
    for start in range(n - shortest + 1):
        rest[start] = spread(start, ends[n:])[0]
    solutions, penalty = [(rest[0], [])], 2 * np.log(n) * values.var()
    following: list[np.ndarray] = []
    for cuts in range(1, n // shortest):
        costs, first = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for start in range(n - (cuts + 1) * shortest + 1):
            stops = ends[start + shortest:n - cuts * shortest + 1]
            options = spread(start, stops) + rest[stops]
            costs[start] = options.min()
            first[start] = stops[np.argmax(options <= costs[start] + TIE)]
        following.insert(0, first)
        places, at = [], 0
        for step in following:
            at = int(step[at])
            places.append(at)
        solutions.append((costs[0] + cuts * penalty, places))
        rest = costs
    least = min(cost for cost, _ in solutions)
    return next(places for cost, places in solutions if cost <= least + TIE)


def ev_share_breaks(history: DataFrame, shortest: int = 3) -> DataFrame:
    """Per office, the first month of each new level of its EV share, with the mean share before and after.

    Months without registrations are skipped. An office's series has one value
    a month, so it fits in one task however many registrations it stands for.
    """
    ev = F.when(F.col("fuel") == "EV", F.col("total_vehicles")).otherwise(0)
    shares = (history.groupBy("office_code", "month_start").agg(F.sum("total_vehicles").alias("every"), F.sum(ev).alias("ev"))
              .where("every > 0").select("office_code", "month_start", (F.col("ev") / F.col("every")).alias("share")))

    def cut(office: pd.DataFrame) -> pd.DataFrame:
        office = office.sort_values("month_start", ignore_index=True)
        values = office["share"].to_numpy()
        places = best_cuts(values, shortest)
        means = [part.mean() for part in np.split(values, places)]
        return pd.DataFrame({"office_code": office["office_code"].iloc[places], "month_start": office["month_start"].iloc[places],
                             "share_before": means[:-1], "share_after": means[1:]})
    return shares.groupBy("office_code").applyInPandas(
        cut, "office_code string, month_start date, share_before double, share_after double")
