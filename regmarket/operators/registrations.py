"""Operators over the registration feed (one row per record received).

The feed is the largest table and one maker holds a large share of it, so
every grouping here is a plain ``groupBy`` with partial aggregation: each task
pre-aggregates its rows before the shuffle, and a hot maker or office costs
one partial row per task instead of all its records in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import fuel_class, month_start, normalise_name, try_share

FEED_COLUMNS = ["reg_id", "registered_at", "received_at", "office_code", "state",
                "vehicle_class", "maker", "fuel"]


def dedup_registrations(feed: DataFrame, last_column: str = "fuel") -> DataFrame:
    """One current record per registration: the one received last.

    Callers that need only the columns up to ``last_column`` name it, and the
    others are not read. This cannot change which values win, since ties are
    broken column by column in the same order.

    Re-sent copies are identical, and a correction arrives later, so the
    greatest ``received_at`` wins; ties between records that differ are broken
    field by field, greatest first with NULL lowest. ``max`` over a struct led
    by ``received_at`` does this in one aggregation whose partial step runs in
    every task before the shuffle, so a registration re-sent very many times
    still reaches the shuffle as one row per task.
    """
    wanted = FEED_COLUMNS[:FEED_COLUMNS.index(last_column) + 1]
    rest = [c for c in wanted if c not in ("reg_id", "received_at")]
    latest = F.max(F.struct("received_at", *rest)).alias("_r")
    return (feed.groupBy("reg_id").agg(latest)
            .select("reg_id", *[f"_r.{c}" for c in wanted[1:]]))


def late_registrations(records: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per office and month, records received after the month was closed.

    A month closes ``grace_days`` days after the first day of the next month
    (00:00). ``max_delay_days`` is the largest delay in whole days, truncated
    toward zero (a record received before its registration time has a
    negative delay).
    """
    start = month_start(F.col("registered_at"))
    close = F.date_add(F.add_months(start, 1), grace_days).cast("timestamp_ntz")
    delay_seconds = F.timestamp_diff("SECOND", F.col("registered_at"), F.col("received_at"))
    return (records.select("office_code", start.alias("month_start"),
                           (F.col("received_at") >= close).alias("_late"),
                           (delay_seconds / 86400).cast("bigint").alias("_delay"))
            .groupBy("office_code", "month_start")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.count_if("_late").cast("bigint").alias("late"),
                 F.max("_delay").cast("bigint").alias("max_delay_days"))
            .select("office_code", "month_start", "records", "late",
                    try_share("late", "records").alias("late_share"), "max_delay_days")
            .orderBy("office_code", "month_start"))


def daily_registrations(records: DataFrame, ev_fuels=defaults.EV_FUELS) -> DataFrame:
    """Records per office, day of registration and fuel class."""
    return (records.groupBy("office_code", F.to_date("registered_at").alias("day"),
                            fuel_class(F.col("fuel"), ev_fuels).alias("fuel_class"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"))
            .orderBy("office_code", "day", "fuel_class"))


def class_fuel_mix(records: DataFrame) -> DataFrame:
    """Fuel mix per vehicle class and month, every class included; NULLs are groups of their own."""
    counts = (records.groupBy("vehicle_class", month_start(F.col("registered_at")).alias("month_start"), "fuel")
              .agg(F.count(F.lit(1)).cast("bigint").alias("registrations")))
    per_class = Window.partitionBy("vehicle_class", "month_start")
    return (counts.withColumn("share", try_share("registrations", F.sum("registrations").over(per_class)))
            .orderBy(F.asc_nulls_last("vehicle_class"), "month_start", F.asc_nulls_last("fuel")))


def approx_distinct_registrations(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registrations per office and month, without de-duplicating.

    HyperLogLog++ sketches are built per task and merged, so the estimate costs
    one pass and a small fixed state per group.
    """
    return (feed.groupBy("office_code", month_start(F.col("registered_at")).alias("month_start"))
            .agg(F.approx_count_distinct("reg_id", rsd).cast("double").alias("distinct_regs"))
            .orderBy("office_code", "month_start"))


def office_month_volumes(records: DataFrame) -> DataFrame:
    """Records per office and month."""
    return (records.groupBy("office_code", month_start(F.col("registered_at")).alias("month_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))


def approx_office_volume_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, the approximate median, 90th and 99th percentile of office volumes, and the office count.

    ``percentile_approx`` keeps a bounded summary per group; with the default
    accuracy the rank error is at most 0.01% of the offices.
    """
    volumes = office_month_volumes(records)
    q = F.percentile_approx("records", [0.5, 0.9, 0.99], accuracy)
    return (volumes.groupBy("month_start")
            .agg(F.count(F.lit(1)).cast("bigint").alias("offices"), q.alias("_q"))
            .select("month_start", "offices", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))
            .orderBy("month_start"))


def top_makers_by_month(feed: DataFrame, support: float = 0.01) -> DataFrame:
    """Makers holding at least ``support`` of a month's records, counted over the raw feed.

    Maker names are trimmed and upper-cased; NULL makers count in the month's
    total but are not listed. The counts come from one partial-aggregated
    pass, so they are exact; the month totals are a window over the small
    per-(month, maker) result.
    """
    counts = (feed.groupBy(month_start(F.col("registered_at")).alias("month_start"),
                           normalise_name(F.col("maker")).alias("maker"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("_n")))
    per_month = Window.partitionBy("month_start")
    with_total = counts.withColumn("_total", F.sum("_n").over(per_month))
    return (with_total.filter(F.col("maker").isNotNull() & (F.col("_n") >= F.col("_total") * support))
            .select("month_start", "maker", F.col("_n").cast("double").alias("est_count"),
                    try_share("_n", "_total").alias("share"))
            .orderBy("month_start", F.desc("est_count"), "maker"))


def car_records(records: DataFrame, state: str, classes=defaults.CAR_CLASSES) -> DataFrame:
    """Records of one state's offices in the car classes the maker-by-fuel report covers."""
    return records.filter((F.col("state") == F.lit(state)) & F.col("vehicle_class").isin(list(classes)))


def maker_fuel_counts(records: DataFrame, state: str, classes=defaults.CAR_CLASSES) -> DataFrame:
    """Records per (office, year, month, maker, fuel) for the car report; NULL fuels left out."""
    cars = car_records(records, state, classes).filter(F.col("fuel").isNotNull())
    return (cars.groupBy("office_code", F.year("registered_at").cast("int").alias("year"),
                         F.month("registered_at").cast("int").alias("month"), "maker", "fuel")
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations")))


def maker_fuel_crosstab(records: DataFrame, state: str, fuels: list[str],
                        classes=defaults.CAR_CLASSES) -> DataFrame:
    """The maker-by-fuel report rebuilt from records, see :func:`crosstab_of_counts`."""
    return crosstab_of_counts(maker_fuel_counts(records, state, classes), fuels)


def crosstab_of_counts(counts: DataFrame, fuels: list[str]) -> DataFrame:
    """The report from :func:`maker_fuel_counts`: one row per office, month and maker,
    one count column per fuel label in ``fuels`` (given, so the pivot needs no extra pass), and a row total.
    """
    wide = (counts.groupBy("office_code", "year", "month", "maker")
            .pivot("fuel", list(fuels)).agg(F.sum("registrations")).na.fill(0, subset=list(fuels)))
    total = sum((F.col(f"`{f}`") for f in fuels), F.lit(0))
    return wide.withColumn("TOTAL", total.cast("bigint")).orderBy("office_code", "year", "month", "maker")
