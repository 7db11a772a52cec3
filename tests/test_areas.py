"""Totals at every level, forecasts that add up, and breaks of the EV share. All rows are made up for the test."""

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest

from regmarket.operators import areas, breaks

HISTORY = "office_code string, month_start date, brand string, fuel string, total_vehicles bigint"
OFFICES = "office_id bigint, office_code string, district string"


@pytest.fixture(scope="module")
def offices(spark):
    return spark.createDataFrame([(1, "N1", "D"), (5, "N1", "E"), (2, "N2", "D"), (3, "N3", None), (4, "N4", "F")], OFFICES)


def test_each_level_equals_its_own_grouping(spark, offices):
    rows = [("N1", dt.date(2025, 12, 1), "K", "EV", 3), ("N1", dt.date(2025, 12, 1), None, "ICE", 4), ("N2", dt.date(2026, 1, 1), "K", "ICE", 5),
            ("N3", dt.date(2026, 1, 1), "K", "EV", 7), ("N9", dt.date(2026, 1, 1), "K", "ICE", 1), ("N4", dt.date(2026, 2, 1), "K", "ICE", 0)]
    district = {"N1": "D", "N2": "D", "N4": "F"}
    every, ev = Counter(), Counter()
    for office, month, _, fuel, count in rows:
        for area in (("office", office), ("district", district.get(office)), ("state", "S")):
            for period in (("month", month), ("year", month.replace(month=1)), ("all", None)):
                every[area + period] += count
                ev[area + period] += count * (fuel == "EV")
    got = areas.totals_by_level(spark.createDataFrame(rows, HISTORY), offices, "S").collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {key: (every[key], ev[key]) for key in every} and len(got) == len(every)
    assert areas.totals_by_level(spark.createDataFrame([], HISTORY), offices, "S").collect() == []


def test_reconciled_forecasts_are_the_nearest_that_add_up(spark, offices):
    month = dt.date(2026, 6, 1)
    base = {("office", "N1"): 10.0, ("office", "N2"): 4.0, ("office", "N3"): 7.0, ("office", "N4"): 1.0,
            ("district", "D"): 20.0, ("district", None): 5.0, ("district", "F"): 1.5, ("state", "S"): 30.0}
    frame = spark.createDataFrame([(*key, month, value, None) for key, value in base.items()],
                                  "level string, member string, month_start date, base double, actual bigint")
    got = {(r.level, r.member): r.forecast for r in areas.reconciled(frame, offices).collect()}
    # Columns: N1, N2, N3, N4; rows in the order of ``base``.
    sums = np.array([[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [1, 1, 1, 1]])
    nearest = sums @ np.linalg.lstsq(sums, np.array(list(base.values())), rcond=None)[0]
    assert [got[key] for key in base] == pytest.approx(list(nearest))


def test_base_forecasts_use_earlier_months_only(spark, offices):
    rows = [("N1", dt.date(2026, m, 1), "K", "ICE", 10) for m in (1, 2, 3)] + [("N1", dt.date(2026, 4, 1), "K", "ICE", 90),
            ("N2", dt.date(2026, 4, 1), "K", "ICE", 6), ("N3", dt.date(2026, 2, 1), "K", "ICE", 8)]
    got = {(r.level, r.member, r.month_start.month): (r.base, r.actual) for r in areas.base_forecasts(
        spark.createDataFrame(rows, HISTORY), offices, "S", dt.date(2026, 4, 1)).collect()}
    assert got["office", "N1", 4] == (10.0, 90) and got["office", "N1", 5][0] > 10 and got["office", "N1", 5][1] is None
    assert got["office", "N3", 4][1] == 0 and got["state", "S", 4][1] == 90 and ("office", "N2", 4) not in got


def cost(values, cuts):
    parts = np.split(values, cuts)
    return sum(((part - part.mean()) ** 2).sum() for part in parts) + 2 * np.log(len(values)) * values.var() * len(cuts)


def test_breaks_equal_trying_every_way_to_cut():
    rng = np.random.default_rng(5)
    for trial in range(150):
        n = int(rng.integers(1, 14))
        values = np.repeat(rng.random(5), 3)[:n] + rng.random(n) * (0, 0.05, 0.4)[trial % 3]
        ways = [list(cuts) for k in range(n // 3 + 1) for cuts in itertools.combinations(range(3, n - 2), k)
                if all(b - a >= 3 for a, b in zip(cuts, cuts[1:]))] or [[]]
        costs = [cost(values, cuts) for cuts in ways]
        assert breaks.best_cuts(values) == ways[int(np.argmax(np.array(costs) <= min(costs) + 1e-12))]


def test_breaks_skip_months_without_registrations(spark):
    shares = [1, 1, 1, 1, None, 6, 6, 6, 6, 6]
    rows = [("N1", dt.date(2025, m, 1), "K", fuel, count) for m, ev in enumerate(shares, 1)
            for fuel, count in (("EV", ev or 0), ("ICE", 10 - ev if ev else 0))]
    rows += [("N2", dt.date(2025, m, 1), "K", "ICE", 5) for m in range(1, 9)]
    got = breaks.ev_share_breaks(spark.createDataFrame(rows, HISTORY)).collect()
    assert [(r.office_code, r.month_start) for r in got] == [("N1", dt.date(2025, 6, 1))]
    assert (got[0].share_before, got[0].share_after) == pytest.approx((0.1, 0.6))
