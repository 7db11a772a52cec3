"""Dashboard operators on small hand-built frames: ties, empty choices, and totals that must agree."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regmarket.operators import dashboard as d

SCHEMA = "rto string, brand string, fuel string, count bigint, month string, year string, date date, month_year string"


def facts_of(spark, rows):
    full = []
    for rto, brand, fuel, count, date in rows:
        label = date.strftime("%b-%y").upper() if date else None
        full.append((rto, brand, fuel, count, None, None, date, label))
    return spark.createDataFrame(full, SCHEMA)


JAN = dt.date(2025, 1, 1)


def test_top_six_without_others_when_exactly_six(spark):
    f = facts_of(spark, [("R", f"M{i}", "ICE", 10 + i, JAN) for i in range(6)])
    rows = d.top_brands_with_others(f, 6).collect()
    assert len(rows) == 6 and "Others" not in {r["brand"] for r in rows}
    assert abs(sum(r["percent"] for r in rows) - 100.0) < 1e-9


def test_tie_at_the_cut_goes_to_others_by_name(spark):
    totals = [70, 60, 50, 40, 30, 20, 20]
    names = ["A", "B", "C", "D", "E", "G", "F"]
    f = facts_of(spark, [("R", n, "ICE", t, JAN) for n, t in zip(names, totals)])
    rows = d.top_brands_with_others(f, 6).collect()
    assert [r["brand"] for r in rows] == ["A", "B", "C", "D", "E", "F", "Others"]
    assert rows[-1]["total_vehicles"] == 20


def test_no_others_row_for_focus_only_office(spark):
    f = facts_of(spark, [("R1", "K", "EV", 5, JAN), ("R1", "O", "ICE", 3, JAN), ("R2", "K", "ICE", 1, JAN),
                         ("R2", None, "ICE", 2, JAN)])
    rows = {(r["rto"], r["brand"]): r["total_vehicles"] for r in d.office_focus_brands(f, ["K", "O"]).collect()}
    assert rows == {("R1", "K"): 5, ("R1", "O"): 3, ("R2", "K"): 1, ("R2", "Others"): 2}


def test_empty_choices_keep_everything(spark):
    f = facts_of(spark, [("R", "K", "EV", 5, JAN), ("R", "K", "EV", 5, None)])
    assert d.filter_years(f, []).count() == 2
    assert d.filter_periods(f, []).count() == 2
    assert d.filter_years(f, [2025]).count() == 1


def test_kpi_without_matches_is_zero(spark):
    f = facts_of(spark, [("R", "K", "ICE", 5, JAN)])
    assert tuple(d.headline_kpis(f, "K").first()) == (5, 0, 5, 0)
    assert d.kpi_brand_ev_total(f, "nobody").first()[0] == 0
    empty = f.filter(F.lit(False))
    assert tuple(d.headline_kpis(empty, "K").first()) == (0, 0, 0, 0)


def test_any_maker_name_works_in_the_top_set(spark):
    f = facts_of(spark, [("R", "O'HARE \"X\"", "ICE", 9, JAN), ("R", "B", "ICE", 1, JAN)])
    rows = d.top_brands_monthly(f, 1).collect()
    assert [(r["brand"], r["total_vehicles"]) for r in rows] == [("O'HARE \"X\"", 9)]


row = st.tuples(st.sampled_from(["R1", "R2", "R3", None]), st.sampled_from(["A", "B", "C", "D", "E", "F", "G", "H", None]),
                st.sampled_from(["EV", "ICE"]), st.integers(min_value=1, max_value=1000),
                st.sampled_from([JAN, dt.date(2025, 2, 1), None]))


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_totals_agree(spark, rows):
    f = facts_of(spark, rows)
    total = sum(r[3] for r in rows)
    kpis = d.headline_kpis(f, "A").first()
    assert kpis["total"] == total
    by_fuel = {r["fuel"]: r["total_vehicles"] for r in d.fuel_totals(f).collect()}
    assert sum(by_fuel.values()) == total and by_fuel.get("EV", 0) == kpis["ev_total"]
    assert sum(r["total_vehicles"] for r in d.top_brands_with_others(f, 3).collect()) == total
    assert sum(r["total_vehicles"] for r in d.office_focus_brands(f, ["A", "B"]).collect()) == total
    shares = [r["percent"] for r in d.fuel_share(f).collect()]
    assert abs(sum(shares) - 100.0) < 1e-6
    repartitioned = f.repartition(7)
    assert sorted(map(tuple, d.brand_totals(repartitioned).collect()), key=str) == sorted(
        map(tuple, d.brand_totals(f).collect()), key=str)
