"""Next-month forecasts of registrations per office from its monthly history.

An office's history has two sources: the monthly totals of its stored reports
and the monthly counts of the registration feed in the report's scope (one
state, the car classes). They count different things, report cells against
records, so the fitted line has one slope for the office and a level of its own
for each source. All months take part; a month's weight halves with every
``half_life`` months of age, so that old months inform the trend without
outvoting the recent ones.

The forecast is the line of the source that reaches furthest, one month after
its last month and floored at 0. All fitting is sums per office, built from
Spark's own aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import is_ev, month_start, months_since
from regmarket.operators import registrations as reg

OFFICE_CODE_PATTERN = r" - (\S+)$"
HALF_LIFE = 6.0


def office_code_of_label(label) -> F.Column:
    """The office code at the end of an office label ('NAME - CODE'); NULL when absent."""
    code = F.regexp_extract(label, OFFICE_CODE_PATTERN, 1)
    return F.when(code != "", code)


def report_history(facts: DataFrame) -> DataFrame:
    """Monthly totals and EV totals per office code from the analysis frame."""
    return (facts.filter(F.col("date").isNotNull())
            .select(office_code_of_label(F.col("rto")).alias("office_code"), F.col("date").alias("month"),
                    "count", (F.col("fuel") == "EV").alias("_ev"))
            .filter(F.col("office_code").isNotNull())
            .groupBy("office_code", "month")
            .agg(F.sum("count").cast("double").alias("registrations"),
                 F.coalesce(F.sum(F.when(F.col("_ev"), F.col("count"))), F.lit(0)).cast("double").alias("ev"))
            .withColumn("source", F.lit("reports")))


def feed_history(records: DataFrame, state: str, classes=defaults.CAR_CLASSES, ev_fuels=defaults.EV_FUELS) -> DataFrame:
    """Monthly record counts and EV counts per office code from current feed records in the report's scope."""
    return (reg.car_records(records, state, classes)
            .groupBy("office_code", month_start(F.col("registered_at")).alias("month"))
            .agg(F.count(F.lit(1)).cast("double").alias("registrations"),
                 F.count_if(is_ev(F.col("fuel"), ev_fuels)).cast("double").alias("ev"))
            .withColumn("source", F.lit("records")))


def combined_history(facts: DataFrame, records: DataFrame, state: str) -> DataFrame:
    """One row per office, month and source, from both the stored reports and the feed."""
    return report_history(facts).unionByName(feed_history(records, state))


def _lines(history: DataFrame, half_life: float) -> DataFrame:
    """Per office: months of history, last month, the slopes, and the centre of the furthest source."""
    indexed = history.withColumn("x", months_since(F.col("month"), 2000, 1).cast("double"))
    age = F.max("x").over(Window.partitionBy("office_code")) - F.col("x")
    weighted = indexed.withColumn("w", F.pow(F.lit(0.5), age / half_life))

    def mean(value: str) -> Column:
        return F.sum(F.col("w") * F.col(value)) / F.sum("w")

    def spread(value: str) -> Column:
        return F.sum(F.col("w") * F.col("x") * F.col(value)) - F.sum("w") * mean("x") * mean(value)
    sources = weighted.groupBy("office_code", "source").agg(
        F.max("month").alias("last"), F.collect_set("month").alias("months"),
        *[mean(value).alias(f"mean_{value}") for value in ("x", "registrations", "ev")],
        *[spread(value).alias(f"spread_{value}") for value in ("x", "registrations", "ev")])
    centre = F.struct("last", (F.col("source") == "records").alias("feed"), "mean_x", "mean_registrations", "mean_ev")

    def slope(value: str) -> Column:
        # Rounding leaves a trace of spread where an office has a single month.
        return F.when(F.sum("spread_x") > 1e-6, F.sum(f"spread_{value}") / F.sum("spread_x")).otherwise(0.0)
    return (sources.groupBy("office_code").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("months")))).cast("bigint").alias("history_months"),
        slope("registrations").alias("slope_registrations"), slope("ev").alias("slope_ev"),
        F.max(centre).alias("centre"))
        .select("office_code", "history_months", F.col("centre.last").alias("last_month"),
                "slope_registrations", "slope_ev", "centre.mean_x", "centre.mean_registrations", "centre.mean_ev"))


def _at(month: Column, value: str) -> Column:
    x = months_since(month, 2000, 1).cast("double")
    return F.greatest(F.col(f"mean_{value}") + F.col(f"slope_{value}") * (x - F.col("mean_x")), F.lit(0.0))


def forecast_next_month(history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Forecast of registrations and EV registrations for the month after each office's last."""
    following = F.add_months("last_month", 1)
    registrations = _at(following, "registrations")
    return (_lines(history, half_life)
            .select("office_code", "history_months", "last_month", following.alias("forecast_month"),
                    registrations.alias("forecast_registrations"),
                    F.least(_at(following, "ev"), registrations).alias("forecast_ev"))
            .withColumn("forecast_ev_share", F.try_divide(F.col("forecast_ev"), F.col("forecast_registrations")))
            .orderBy("office_code"))


def backtest_last_month(history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Held-out check of the forecast: each office's last month forecast from the months before it.

    Returns the actual value, the forecast, and a naive forecast (the value of
    the latest month before) with their absolute errors, per office, for
    registrations. Where both sources have the last month, the feed's counts.
    """
    marked = history.withColumn("_last", F.max("month").over(Window.partitionBy("office_code")))
    latest = F.struct("month", (F.col("source") == "records").alias("feed"), "registrations")
    held_out = (marked.filter(F.col("month") == F.col("_last")).groupBy("office_code").agg(F.max(latest).alias("_held"))
                .select("office_code", F.col("_held.month").alias("held_out_month"),
                        F.col("_held.registrations").alias("actual")))
    before = marked.filter(F.col("month") < F.col("_last"))
    naive = (before.groupBy("office_code").agg(F.max(latest).alias("_held"))
             .select("office_code", F.col("_held.registrations").alias("naive")))
    return (held_out.join(_lines(before, half_life), "office_code").join(naive, "office_code")
            .select("office_code", "held_out_month", "actual",
                    _at(F.col("held_out_month"), "registrations").alias("forecast"), "naive")
            .withColumn("abs_error", F.abs(F.col("forecast") - F.col("actual")))
            .withColumn("naive_abs_error", F.abs(F.col("naive") - F.col("actual")))
            .orderBy("office_code"))
