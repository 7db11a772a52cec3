"""Registrations of offices, districts and the state, and forecasts that agree between them.

``history`` is the monthly market history: office_code, month_start, brand,
fuel (EV or ICE) and total_vehicles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How much a new month counts against the level so far; each series takes the one that suited it best.
SMOOTHING = (0.1, 0.2, 0.35, 0.5, 0.7, 1.0)


def office_districts(offices: DataFrame) -> DataFrame:
    """The district of each office code; where a code repeats, that of the smallest office id."""
    first = F.min(F.struct("office_id", "district"))
    return offices.groupBy("office_code").agg(first.getField("district").alias("district"))


def totals_by_level(history: DataFrame, offices: DataFrame, state: str) -> DataFrame:
    """All and EV registrations of every office, every district and the state, by month, by year and overall.

    All nine combinations come from one pass over the office-months. Offices
    without a known district form a district of their own, with area NULL.
    """
    ev = F.when(F.col("fuel") == "EV", F.col("total_vehicles")).otherwise(0)
    months = (history.groupBy("office_code", "month_start").agg(F.sum("total_vehicles").alias("every"), F.sum(ev).alias("ev"))
              .join(office_districts(offices), "office_code", "left")
              .withColumn("year_start", F.trunc("month_start", "year").cast("date")))
    keys = ["office_code", "district", "month_start", "year_start"]
    sets = [area + period for area in (["office_code"], ["district"], []) for period in (["month_start"], ["year_start"], [])]
    sums = months.groupingSets(sets, *keys).agg(
        F.sum("every").cast("bigint").alias("total_vehicles"), F.sum("ev").cast("bigint").alias("ev_vehicles"),
        *[(F.grouping(key) == 0).alias(f"by_{key}") for key in keys])
    return sums.where("total_vehicles is not null").select(
        F.when(F.col("by_office_code"), "office").when(F.col("by_district"), "district").otherwise("state").alias("area_level"),
        F.when(F.col("by_office_code"), F.col("office_code")).when(F.col("by_district"), F.col("district"))
        .otherwise(F.lit(state)).alias("area"),
        F.when(F.col("by_month_start"), "month").when(F.col("by_year_start"), "year").otherwise("all").alias("period_level"),
        F.coalesce("month_start", "year_start").alias("period_start"), "total_vehicles", "ev_vehicles")


def smoothed_level(values: Column) -> Column:
    """The exponentially smoothed end level of a series, by the smoothing with the least one-step errors."""
    def fitted(weight: float) -> Column:
        def step(state: Column, value: Column) -> Column:
            miss = value - state["level"]
            return F.struct((state["error"] + miss * miss).alias("error"), (state["level"] + weight * miss).alias("level"))
        start = F.struct(F.lit(0.0).alias("error"), F.get(values, F.lit(0)).alias("level"))
        return F.aggregate(values, start, step)
    return F.array_min(F.array(*map(fitted, SMOOTHING)))["level"]


def base_forecasts(history: DataFrame, offices: DataFrame, state: str, last_month: dt.date) -> DataFrame:
    """Each series forecast on its own, for its last month from those before, and for the month after.

    Offices without rows before the last month are left out. A month without
    rows counts as 0.
    """
    last, following = F.lit(last_month), F.add_months(F.lit(last_month), 1)
    known = history.where(F.col("month_start") < last).select("office_code").distinct()
    history = history.where(F.col("month_start") <= last).join(known, "office_code", "left_semi")
    monthly = totals_by_level(history, offices, state).where("period_level = 'month'")
    begin = history.agg(F.min("month_start").alias("begin"))
    series = (monthly.groupBy(F.col("area_level").alias("level"), F.col("area").alias("member"))
              .agg(F.map_from_entries(F.collect_list(F.struct("period_start", "total_vehicles"))).alias("by_month"))
              .crossJoin(begin).withColumn("month_start", F.explode(F.array(last, following))))
    before = F.sequence("begin", F.add_months("month_start", -1), F.expr("interval 1 month"))
    value = F.transform(before, lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0)).cast("double"))
    actual = F.when(F.col("month_start") == last, F.coalesce(F.try_element_at("by_month", last), F.lit(0)))
    return (series.withColumn("series", value)
            .select("level", "member", "month_start", smoothed_level(F.col("series")).alias("base"), actual.alias("actual")))


def reconciled(base: DataFrame, offices: DataFrame) -> DataFrame:
    """Adds ``forecast``: the values nearest to ``base`` that add up from offices to districts to the state.

    Nearest means least squares over all series of a month. Setting the slopes
    to zero, every office moves by the same amount within a district: what its
    district and the state, taken together, still lack. With n offices of sum s
    in a district of base B, and the state moving by e, the district becomes
    (s + n (B - e)) / (1 + n), and e follows from adding up the districts.
    """
    placed = base.join(office_districts(offices).withColumnRenamed("office_code", "member"), "member", "left")
    own = F.when(F.col("level") == "office", F.col("district")).otherwise(F.col("member"))
    placed = placed.select(*base.columns, own.alias("district"))
    office, whole = F.col("level") == "office", F.col("level") == "state"
    parts = placed.where(~whole).groupBy("month_start", "district").agg(
        F.sum(F.when(office, F.col("base"))).alias("s"), F.count_if(office).alias("n"),
        F.max(F.when(~office, F.col("base"))).alias("b"))
    moves = (parts.groupBy("month_start").agg(F.sum(F.expr("(s + n * b) / (1 + n)")).alias("sum"),
                                              F.sum(F.expr("n / (1 + n)")).alias("give"))
             .join(placed.where(whole).select("month_start", F.col("base").alias("state_base")), "month_start")
             .select("month_start", F.expr("(sum - state_base) / (1 + give)").alias("e")))
    shifts = parts.join(moves, "month_start").select(
        F.col("month_start").alias("_month"), F.col("district").alias("_district"), "e",
        F.expr("(s + n * (b - e)) / (1 + n) - b").alias("d"))
    areas = placed.where(~whole).join(shifts, (F.col("month_start") == F.col("_month"))
                                      & F.col("district").eqNullSafe(F.col("_district")))
    areas = areas.withColumn("forecast", F.when(office, F.expr("base - d - e")).otherwise(F.expr("base + d")))
    total = placed.where(whole).join(moves, "month_start").withColumn("forecast", F.expr("base + e"))
    columns = ["level", "member", "month_start", "base", "forecast", "actual"]
    return areas.select(*columns).unionByName(total.select(*columns))
