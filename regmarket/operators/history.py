"""One monthly history of the market from reports, stored loads and the record feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import fuel_class, month_start
from regmarket.functions.dates import date_from_parts, month_number_loose, year_number
from regmarket.functions.text import strip_unicode
from regmarket.operators import registrations as reg
from regmarket.operators.enrich import canonical_brand

OFFICE_MONTH = ["office_code", "month_start"]
SOURCES = ("report", "stored", "records")


def last_word(text: str) -> Column:
    """The last word of a text, as office labels end in the office code."""
    return F.regexp_extract(strip_unicode(text), r"(?U)(\S+)$", 1)


def _placed(rows: DataFrame) -> DataFrame:
    """Rows with the office and month they can be placed in; all others are left out."""
    year = F.when(F.col("year").rlike("^[0-9]{4}$"), year_number("year"))
    return (rows.where(F.col("rto") != defaults.UNKNOWN)
            .withColumn("office_code", last_word("rto"))
            .withColumn("month_start", date_from_parts(year, month_number_loose("month")))
            .where("month_start is not null"))


def _latest(rows: DataFrame, version: Column) -> DataFrame:
    """The rows of each office-month that have its greatest ``version``.

    The rows may be whole reports, which take far less room stored than
    unpacked. By their stored size Spark would copy them all to every task and
    unpack them in one, so the join is told to deal them out and keep only the
    versions in memory.
    """
    rows = rows.withColumn("_version", version)
    newest = rows.groupBy(*OFFICE_MONTH).agg(F.max("_version").alias("_newest")).hint("shuffle_hash")
    return rows.join(newest, OFFICE_MONTH).where("_version = _newest").drop("_version", "_newest")


def market_history(files: DataFrame, stored: DataFrame, feed: DataFrame, aliases: DataFrame, state: str) -> DataFrame:
    """Registrations per office, month, maker and fuel class, each office-month from one source.

    The latest usable report of an office-month comes first, then its latest
    stored load, then the current records of the feed. ``files`` are decoded
    reports.
    """
    cells = ["office_code", "month_start", "brand", "fuel", "count"]
    usable = _placed(files.where(F.col("error").isNull() & (F.size("facts") > 0)))
    reports = _latest(usable, F.struct("modification_time", "path"))
    # One row per office and month, however many records there are.
    reported = F.broadcast(usable.select(*OFFICE_MONTH, F.lit(True).alias("reported")).distinct())
    # Records of reported office-months only show which record of a registration is the current one. Their makers and
    # fuels need no shuffle: they are compared last, among records of the same office and month.
    feed = feed.withColumn("month_start", month_start("registered_at")).join(reported, OFFICE_MONTH, "left")
    feed = feed.withColumns({name: F.when(F.col("reported").isNull(), F.col(name)) for name in ("maker", "fuel")})
    records = reg.car_records(reg.dedup_registrations(feed), state).withColumn("month_start", month_start("registered_at"))
    records = records.join(reported, OFFICE_MONTH, "left_anti")
    sources = [
        reports.select(*OFFICE_MONTH, F.inline("facts")).select(*cells),
        _latest(_placed(stored), F.col("batch_id")).select(*cells),
        records.select(*OFFICE_MONTH, F.col("maker").alias("brand"), "fuel", F.lit(1).cast("bigint").alias("count")),
    ]
    sums = [rows.groupBy(*cells[:3], fuel_class(F.col("fuel")).alias("fuel")).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count"))
            .withColumn("rank", F.lit(rank)) for rank, rows in enumerate(sources)]
    every = sums[0].unionByName(sums[1]).unionByName(sums[2])
    # An office-month has few makers and fuels by now; a join with the first ranks would work out all sources twice.
    first = F.min("rank").over(Window.partitionBy(*OFFICE_MONTH))
    chosen = canonical_brand(every.withColumn("first", first).where("rank = first").drop("first"), aliases)
    return (chosen.groupBy(*OFFICE_MONTH, "brand", "fuel", "rank")
            .agg(F.sum("count").cast("bigint").alias("total_vehicles"))
            .select(*OFFICE_MONTH, "brand", "fuel", "total_vehicles",
                    F.element_at(F.array(*map(F.lit, SOURCES)), F.col("rank") + 1).alias("source")))
