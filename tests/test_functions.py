"""Column functions on the edge cases of report titles, headers, counts, dates and fuels."""

import datetime as dt

from pyspark.sql import functions as F

from regmarket.functions import (clean_header, coerce_count, fuel_class, office_from_title, period_date,
                                 period_from_title, period_label)

NBSP = "\u00a0"
PREFIX = "Maker Wise Fuel Data  "


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_office_and_period_from_titles(spark):
    cases = [
        ("of DY REGIONAL TRANSPORT OFFICE, HINGOLI - NV38 , Norvana (MAR, 2026)",
         "DY REGIONAL TRANSPORT OFFICE, HINGOLI - NV38", "MAR", "2026"),
        ("of MUMBAI (EAST) - NV3 , Norvana (jan 2025)", "MUMBAI (EAST) - NV3", "JAN", "2025"),
        ("OF TC OFFICE - NV99 , NORVANA (MARCH,2026)", "TC OFFICE - NV99", "MARCH", "2026"),
        (f"of{NBSP}PUNE - NV12 , Norvana (FEB,{NBSP}2026)", "PUNE - NV12", "FEB", "2026"),
        ("of PUNE - NV12 , Norvana (2026)", "PUNE - NV12", "UNKNOWN", "UNKNOWN"),
        ("of PANAJI - GA7 , Estavia (FEB,2026)", "UNKNOWN", "FEB", "2026"),
        (f"of AMBEVAL{NBSP}(WEST) - NV2 , Norvana{NBSP}(JUN,2026)", f"AMBEVAL{NBSP}(WEST) - NV2", "JUN", "2026"),
    ]
    df = spark.createDataFrame([(PREFIX + t,) for t, *_ in cases], "title string")
    month, year = period_from_title(F.col("title"))
    got = df.select(office_from_title(F.col("title"), "Norvana"), month, year).collect()
    assert [tuple(r) for r in got] == [(rto, m, y) for _, rto, m, y in cases]


def test_clean_header(spark):
    assert _one(spark, [f"{NBSP}PURE EV{NBSP}", f"PURE{NBSP}EV", NBSP, " DIESEL "], clean_header) == [
        "PURE EV", "PUREEV", "", "DIESEL"]


def test_coerce_count(spark):
    assert _one(spark, ["2.7", "-2.7", "1e3", "1,234", "12d", None, "-", "1/2", " 137 ", "5"], coerce_count) == [
        2, -2, 1000, 0, 0, 0, 0, 0, 137, 5]


def test_coerce_count_with_thousands_separator(spark):
    df = spark.createDataFrame([("1,234",), ("2.5",)], "v string")
    assert [r[0] for r in df.select(coerce_count(F.col("v"), thousands_separator=True)).collect()] == [1234, 2]


def test_period_date_and_label(spark):
    rows = [("2026", "FEB"), ("2026", "feb"), ("2026", "2"), ("2026", "13"), ("2026", "MARCH"),
            ("2026", "UNKNOWN"), ("UNKNOWN", "FEB"), (None, "FEB"), ("2026", None), ("2024", "1")]
    df = spark.createDataFrame(rows, "year string, month string")
    d = period_date(F.col("year"), F.col("month"))
    got = [tuple(r) for r in df.select(d, period_label(d)).collect()]
    feb = (dt.date(2026, 2, 1), "FEB-26")
    assert got == [feb, feb, feb, (None, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (dt.date(2024, 1, 1), "JAN-24")]


def test_fuel_class(spark):
    assert _one(spark, ["PETROL(E20)/HYBRID", "PETROL/HYBRID", "pure ev", None, "PURE EV", "PURE EV "],
                fuel_class) == ["EV", "ICE", "ICE", "ICE", "EV", "ICE"]
