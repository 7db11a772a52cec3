"""Forecasts, office groupings, maker-name proposals and the dashboard refresh."""

import datetime as dt

import numpy as np
import pytest

from regmarket import schemas
from regmarket.operators import clusters, forecast
from regmarket.operators import dashboard as d
from regmarket.plans import refresh
from regmarket.testing import normalise


HISTORY = "office_code string, month date, registrations double, ev double, source string"


def test_forecast_fits_one_slope_and_a_level_per_source(spark):
    # Made-up monthly histories: one office with two sources and a gap, one with a single month.
    points = [("reports", dt.date(2025, m, 1), 400.0 + 7 * m + m % 3, 10.0 + m) for m in (1, 2, 3, 5)]
    points += [("records", dt.date(2025, m, 1), 100.0 + 9 * m - m % 2, 20.0 + m) for m in (6, 7, 9)]
    rows = [("NV1", month, total, ev, source) for source, month, total, ev in points]
    history = spark.createDataFrame([*rows, ("NV2", dt.date(2025, 4, 1), 42.0, 5.0, "reports")], HISTORY)
    got = {r["office_code"]: r for r in forecast.forecast_next_month(history, half_life=4).collect()}
    x = np.array([month.month for _, month, _, _ in points], dtype=float)
    feed = np.array([source == "records" for source, *_ in points], dtype=float)
    weight = np.sqrt(0.5 ** ((9 - x) / 4))
    design = np.column_stack((x, feed, 1 - feed)) * weight[:, None]
    slope, level, _ = np.linalg.lstsq(design, np.array([p[2] for p in points]) * weight, rcond=None)[0]
    assert got["NV1"]["forecast_registrations"] == pytest.approx(level + slope * 10)
    assert got["NV1"]["forecast_month"] == dt.date(2025, 10, 1) and got["NV1"]["history_months"] == 7
    assert got["NV2"]["forecast_registrations"] == 42.0 and got["NV2"]["forecast_ev"] == 5.0


def test_stored_reports_inform_the_forecast(spark):
    feed = [("NV1", dt.date(2026, m, 1), 10.0, 0.0, "records") for m in (1, 2)]
    old = [("NV1", dt.date(2025, m, 1), 10.0 * m, 0.0, "reports") for m in range(1, 13)]
    alone, both = (forecast.forecast_next_month(spark.createDataFrame(rows, HISTORY)).first() for rows in (feed, feed + old))
    assert alone["forecast_registrations"] == pytest.approx(10.0) and both["forecast_registrations"] > 15
    assert both["history_months"] == 14


def test_office_clusters_separate_distinct_mixes(spark):
    # Made-up offices: three that register mostly petrol cars of one maker, three mostly EVs of another.
    rows = []
    for i in range(3):
        rows += [(f"P{i}", "A", "PETROL", 90 + i), (f"P{i}", "B", "PURE EV", 5)]
        rows += [(f"E{i}", "B", "PURE EV", 80 + i), (f"E{i}", "A", "PETROL", 10)]
    stored = spark.createDataFrame([(f"t{r}", r, b, f, c, "JAN", "2026", "b") for r, b, f, c in rows], schemas.STORED)
    facts = spark.createDataFrame([(r, b, "EV" if f == "PURE EV" else "ICE", c, "JAN", "2026", dt.date(2026, 1, 1),
                                    "JAN-26") for r, b, f, c in rows], schemas.FACTS)
    got = {r["rto"]: r["cluster"] for r in clusters.office_fuel_mix_clusters(stored, facts, k=2).collect()}
    assert len({got[f"P{i}"] for i in range(3)}) == 1 and len({got[f"E{i}"] for i in range(3)}) == 1
    assert got["P0"] != got["E0"]


def test_maker_name_proposals(spark):
    # Made-up raw spellings of two makers.
    names = spark.createDataFrame([
        ("ACME MOTORS LTD", 50), ("Acme Motors Limited ", 3), ("ACME MOTORS PVT. LTD.", 2),
        ("ZED & SONS", 9), ("ZED AND SONS LTD", 1), ("LONE MAKER", 4), ("K LTD", 8), ("k ltd", 2),
    ], "name string, rows bigint")
    aliases = spark.createDataFrame([("K LTD", "K")], "alias string, canonical string")
    got = {r["name"]: r["proposed_canonical"] for r in clusters.maker_name_clusters(names, aliases).collect()}
    assert got == {"Acme Motors Limited ": "ACME MOTORS LTD", "ACME MOTORS PVT. LTD.": "ACME MOTORS LTD",
                   "ZED AND SONS LTD": "ZED & SONS", "k ltd": "K"}


def test_misspelt_makers_join_the_frequent_spelling(spark):
    # Made-up names: a letter missing, replaced, swapped and misspelt twice, and names that only look close.
    names = spark.createDataFrame([
        ("KESTREL MOTORS LTD", 90), ("KESTRL MOTORS LTD", 2), ("KESTRAL MOTORS", 3), ("KETSREL MOTORS", 1), ("KETSREL MOTOR", 1),
        ("SERIES1 CARS", 9), ("SERIES2 CARS", 5), ("ALFA CARS", 7), ("ALMA CARS", 6), ("SOLACE CARS", 1), ("SOLADE CARS", 70),
        ("", 3), ("LTD", 2)], "name string, rows bigint")
    aliases = spark.createDataFrame([("SOLACE MOTOR CO", "SOLACE CARS")], "alias string, canonical string")
    got = {r["name"]: r["proposed_canonical"] for r in clusters.maker_name_clusters(names, aliases).collect()}
    assert got == {"KESTRL MOTORS LTD": "KESTREL MOTORS LTD", "KESTRAL MOTORS": "KESTREL MOTORS LTD",
                   "KETSREL MOTORS": "KESTREL MOTORS LTD", "KETSREL MOTOR": "KESTREL MOTORS LTD",
                   "SOLADE CARS": "SOLACE CARS"}
    assert clusters.maker_name_clusters(names.limit(0), aliases).collect() == []


def test_refresh_tables_equal_direct_queries(spark, scratch):
    rows = [("R1", "K", "EV", 5, dt.date(2025, 1, 1)), ("R1", "K", "EV", 5, dt.date(2025, 1, 1)),
            ("R2", "O", "ICE", None, dt.date(2025, 2, 1)), ("R2", None, "ICE", 3, None), (None, "Z", "ICE", 4, None)]
    facts = spark.createDataFrame([(r, b, f, c, None, None, dd, dd.strftime("%b-%y").upper() if dd else None)
                                   for r, b, f, c, dd in rows], schemas.FACTS)
    published = {r["table"]: r["path"] for r in refresh.publish_dashboard(spark, facts, scratch, "K", ["K"]).collect()}
    direct = {"brand_totals": d.brand_totals(facts), "office_focus_brands": d.office_focus_brands(facts, ["K"]),
              "kpis": d.headline_kpis(facts, "K"), "year_overlay": d.year_overlay(facts),
              "top_brands_with_others": d.top_brands_with_others(facts, 6)}
    for name, df in direct.items():
        assert normalise(spark.read.parquet(published[name]).collect()) == normalise(df.collect()), name


def test_single_office_forms_one_cluster(spark):
    stored = spark.createDataFrame([("t", "R", "A", "PETROL", 5, "JAN", "2026", "b")], schemas.STORED)
    facts = spark.createDataFrame([("R", "A", "ICE", 5, "JAN", "2026", dt.date(2026, 1, 1), "JAN-26")], schemas.FACTS)
    assert [(r["rto"], r["cluster"]) for r in clusters.office_fuel_mix_clusters(stored, facts).collect()] == [("R", 0)]


def test_backtest_holds_out_the_last_month(spark):
    # Made-up histories: a straight line (the fit is exact) and a flat series with a jump at the end.
    rows = [("NV1", dt.date(2025, m, 1), 50.0 + 10 * m, 0.0) for m in range(1, 8)]
    rows += [("NV2", dt.date(2025, m, 1), 100.0, 0.0) for m in range(1, 7)] + [("NV2", dt.date(2025, 9, 1), 160.0, 0.0)]
    history = spark.createDataFrame([(*row, "records") for row in rows], HISTORY)
    got = {r["office_code"]: r for r in forecast.backtest_last_month(history).collect()}
    assert got["NV1"]["held_out_month"] == dt.date(2025, 7, 1) and got["NV1"]["actual"] == 120.0
    assert got["NV1"]["abs_error"] == pytest.approx(0.0, abs=1e-6) and got["NV1"]["naive_abs_error"] == 10.0
    assert got["NV2"]["forecast"] == pytest.approx(100.0) and got["NV2"]["abs_error"] == pytest.approx(60.0)


def test_the_spellings_are_counted_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    names = spark.createDataFrame([("Kestrel Motors Ltd", 5), ("KESTREL MOTORS", 3), ("Kestrl Motors", 1)], "name string, rows long")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    found = clusters.maker_name_clusters(names.mapInPandas(counted, names.schema), aliases).collect()
    assert {row.name: row.proposed_canonical for row in found} == {
        "KESTREL MOTORS": "Kestrel Motors Ltd", "Kestrl Motors": "Kestrel Motors Ltd"}
    assert read.value == 3
