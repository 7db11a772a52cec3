"""Checks over the downloaded reports: copies, revisions, names, labels and gaps.

All of them start from :func:`regmarket.operators.reshape.file_facts`, one row
per file with its facts as an array. Comparing two copies of a report is then
a comparison of two arrays, so no fact-level join is needed; grouping happens
per title, and a title has only a handful of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import (clean_header, file_name_from_title, is_ev, last_path_segment,
                                 month_number_loose)
from regmarket.functions.dates import date_from_parts, month_number, year_number
from regmarket.operators import registrations as reg
from regmarket.operators import reshape
from regmarket.operators.reshape import fuel_positions


def usable(files: DataFrame) -> DataFrame:
    """Files that did not fail (header-only workbooks included)."""
    return files.filter(F.col("error").isNull())


def _latest_key():
    return F.struct("modification_time", "path")


def latest_report_files(files: DataFrame) -> DataFrame:
    """Per report title, the copy to use: the latest modification time, then the greatest path.

    ``differs`` is true when two copies give different multisets of
    (brand, fuel, count); each copy's multiset is its sorted facts array, so
    the test is ``min(array) != max(array)`` within the title.
    """
    ok = usable(files).filter(F.col("title").isNotNull())
    return (ok.groupBy("title").agg(
        F.max_by("path", _latest_key()).alias("path"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        (F.min(F.array_sort("facts")) != F.max(F.array_sort("facts"))).alias("differs"),
    ).select("title", "path", "copies", "differs"))


def _title_keys(ok: DataFrame) -> DataFrame:
    """Per title: the earliest and the latest copy's (modification_time, path), and the copy count."""
    return ok.groupBy(F.col("title").alias("_title")).agg(
        F.min(_latest_key()).alias("_first"), F.max(_latest_key()).alias("_last"),
        F.count(F.lit(1)).alias("_copies"))


def latest_files_only(files: DataFrame) -> DataFrame:
    """The usable files that are the latest copy of their title (rows of other copies dropped).

    The latest copy per title is an aggregation joined back on the title, so
    a title with very many copies is split by the skew handling of the join.
    """
    ok = usable(files).filter(F.col("title").isNotNull())
    keys = _title_keys(ok)
    joined = ok.join(keys, ok["title"] == keys["_title"], "inner")
    return joined.filter(F.col("_last") == _latest_key()).select(*ok.columns)


def report_revisions(files: DataFrame) -> DataFrame:
    """Cell-by-cell changes between the first and the latest copy of each re-downloaded title.

    First = earliest modification time (tie: smallest path); latest as in
    :func:`latest_report_files`. Counts are summed per (brand, fuel) in each
    copy; one row per pair whose sums differ, absence counting as 0.
    """
    ok = usable(files).filter(F.col("title").isNotNull())
    keys = _title_keys(ok).filter(F.col("_copies") >= 2)
    marked = (ok.join(keys, ok["title"] == keys["_title"], "inner")
              .withColumn("_is_first", F.col("_first") == _latest_key())
              .withColumn("_is_last", F.col("_last") == _latest_key())
              .filter(F.col("_is_first") | F.col("_is_last")))
    cells = marked.select("title", "_is_first", "_is_last", F.inline_outer("facts")).filter(F.col("brand").isNotNull())
    sums = cells.groupBy("title", "brand", "fuel").agg(
        F.coalesce(F.sum(F.when(F.col("_is_first"), F.col("count"))), F.lit(0)).cast("bigint").alias("old_count"),
        F.coalesce(F.sum(F.when(F.col("_is_last"), F.col("count"))), F.lit(0)).cast("bigint").alias("new_count"),
    )
    return (sums.filter(F.col("old_count") != F.col("new_count"))
            .withColumn("delta", F.col("new_count") - F.col("old_count"))
            .orderBy("title", "brand", "fuel"))


def report_catalog(files: DataFrame, forbidden: str = defaults.FORBIDDEN_FILE_NAME_CHARS) -> DataFrame:
    """Each readable workbook's canonical file name from its title, and whether its name matches.

    Files are not moved; the table says which would be renamed.
    """
    readable = files.filter(F.col("readable"))
    file_name = file_name_from_title(F.col("title"), forbidden)
    return readable.select(
        "path", "title", file_name.alias("file_name"),
        F.coalesce(file_name == last_path_segment(F.col("path")), F.lit(False)).alias("matches"),
    )


def fuel_label_inventory(files: DataFrame, ev_fuels=defaults.EV_FUELS) -> DataFrame:
    """Every raw fuel header seen in usable reports, its cleaned name, EV flag and file count."""
    headers = usable(files).select(
        "path", F.explode(F.transform(fuel_positions(F.col("headers")), lambda i: F.get(F.col("headers"), i)))
        .alias("raw_header"))
    return (headers.groupBy("raw_header")
            .agg(F.count_distinct("path").cast("bigint").alias("files"))
            .select("raw_header", clean_header(F.col("raw_header")).alias("fuel"),
                    is_ev(clean_header(F.col("raw_header")), ev_fuels).alias("is_ev"), "files")
            .orderBy("raw_header"))


def month_list(first_year: int, first_month: int, last_year: int, last_month: int) -> list[tuple[int, int]]:
    """Every (year, month) from the first to the last month, inclusive."""
    months = []
    y, m = first_year, first_month
    while (y, m) <= (last_year, last_month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def report_manifest(offices: DataFrame, state: str, months: list[tuple[int, int]],
                    title_prefix: str = defaults.TITLE_PREFIX) -> DataFrame:
    """The reports that should be downloaded: every office of ``state`` for every month.

    The month list is a short literal array exploded on each office row, so
    the manifest is built without a join.
    """
    month_array = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in months])
    abbreviations = F.array(*[F.lit(a) for a in defaults.MONTH_ABBREVIATIONS])
    rows = (offices.filter(F.col("state") == F.lit(state))
            .select("office_code", "office_label", F.inline(month_array)))
    title = F.concat(F.lit(title_prefix), F.col("office_label"), F.lit(" , " + state + " ("),
                     F.element_at(abbreviations, F.col("month")), F.lit(","), F.col("year").cast("string"),
                     F.lit(")"))
    return rows.select("office_code", "office_label", F.col("year").cast("int").alias("year"),
                       F.col("month").cast("int").alias("month"), title.alias("title"))


def report_periods(files: DataFrame) -> DataFrame:
    """The usable reports with the office label, year and month by which they match the manifest.

    The office is the parsed label with each U+00A0 turned into a space; the
    month may be a three-letter or a full English name in any case. Reports
    without a readable period are left out.
    """
    return (usable(files)
            .withColumn("office_label", F.regexp_replace("rto", "\u00a0", " "))
            .withColumn("year", F.col("year").try_cast("int"))
            .withColumn("month", month_number_loose(F.col("month")))
            .filter(F.col("year").isNotNull() & F.col("month").isNotNull()))


def received_reports(files: DataFrame) -> DataFrame:
    """(office label, year, month, downloaded_at) of the usable reports, for matching against the manifest."""
    return (report_periods(files).groupBy("office_label", "year", "month")
            .agg(F.max("modification_time").alias("downloaded_at")))


def reports_in_force(feed: DataFrame, files: DataFrame, offices: DataFrame, state: str) -> DataFrame:
    """Every feed record with the report of its office and month that was in force when it arrived.

    That is the latest one downloaded until then (of equally late ones the
    greatest path), or none. An office and month has few reports, so they are
    gathered in one ordered list first: each record then meets a single row and
    looks up its report there, and a busy office-month needs no sorting.
    """
    labels = offices.filter(F.col("state") == F.lit(state)).select("office_label", "office_code").distinct()
    month = F.make_date("year", "month", F.lit(1))
    lists = (report_periods(files).join(labels, "office_label")
             .groupBy("office_code", month.alias("month_start"))
             .agg(F.sort_array(F.collect_set(F.struct(F.col("modification_time").alias("time"), "path"))).alias("reports")))
    records = feed.select("reg_id", "received_at", "office_code",
                          F.trunc("registered_at", "month").alias("month_start"))
    known = F.filter("reports", lambda report: report["time"] <= F.col("received_at"))
    return (records.join(lists, ["office_code", "month_start"], "left")
            .withColumn("report", F.try_element_at(known, F.lit(-1)))
            .select("reg_id", "received_at", "office_code", "month_start",
                    F.col("report.path").alias("report_path"), F.col("report.time").alias("report_time")))


def missing_reports(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows for which no usable report arrived."""
    received = received_reports(files).hint("merge")
    return (manifest.join(received, ["office_label", "year", "month"], "left_anti")
            .select("office_code", "office_label", "year", "month", "title")
            .orderBy("office_code", "year", "month"))


def download_plan(manifest: DataFrame, files: DataFrame, records: DataFrame,
                  classes=defaults.CAR_CLASSES) -> DataFrame:
    """The manifest's reports to download next: missing ones, and those with newer records since.

    ``new_records`` counts the office's current car records of the month that
    reached the feed after the report's last download, or all of them if it
    never arrived.
    """
    keys = ["office_code", "year", "month"]
    planned = manifest.join(received_reports(files), ["office_label", "year", "month"], "left")
    cars = records.filter(F.col("vehicle_class").isin(list(classes))).select(
        "office_code", F.year("registered_at").alias("year"), F.month("registered_at").alias("month"), "received_at")
    newer = F.coalesce(F.col("received_at") > F.col("downloaded_at"), F.lit(True))
    # Counting before the plan is joined adds up a busy office-month in many tasks.
    counts = (cars.join(planned.select(*keys, "downloaded_at"), keys).groupBy(*keys)
              .agg(F.count_if(newer).cast("bigint").alias("records")))
    return (planned.join(counts, keys, "left").withColumn("new_records", F.coalesce("records", F.lit(0)).cast("bigint"))
            .filter(F.col("downloaded_at").isNull() | (F.col("new_records") > 0))
            .select("office_code", "office_label", "year", "month",
                    F.when(F.col("downloaded_at").isNull(), "missing").otherwise("changed").alias("reason"),
                    "downloaded_at", "new_records")
            .orderBy(*keys))


def office_report_completeness(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Per office: reports expected, reports received, and the fraction received."""
    received = received_reports(files).withColumn("_received", F.lit(True))
    flagged = manifest.join(received, ["office_label", "year", "month"], "left")
    return (flagged.groupBy("office_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("expected"),
        F.count_if(F.col("_received").isNotNull()).cast("bigint").alias("received"))
        .withColumn("complete", F.col("received").cast("double") / F.col("expected").cast("double"))
        .orderBy("office_code"))


RECONCILE_KEYS = ["office_code", "year", "month", "maker", "fuel"]


def reconcile_with_records(files: DataFrame, offices: DataFrame, records: DataFrame, state: str,
                           first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Report counts against counts rebuilt from registration records, per office, month, maker and fuel.

    Report side: the facts of the latest copy of each title, with a date from
    their month and year, matched to an office code by exact office label;
    rows without a date or an office are left out. Record side: ``records``
    (current records) of the state's car classes with a fuel. Both sides are
    summed to one row per key before a full outer join; months ``first`` to
    ``last`` (inclusive, as (year, month)) are compared and only keys whose
    sums differ are kept, a missing side counting 0.
    """
    report_rows = reshape.unpivot_facts(latest_files_only(files))
    labels = offices.select(F.col("office_label").alias("rto"), "office_code")
    dated = (report_rows.select("rto", "brand", "fuel", "count",
                                date_from_parts(year_number("year"), month_number("month")).alias("_date"))
             .filter(F.col("_date").isNotNull())
             .join(labels, "rto", "inner"))
    report_side = (dated.groupBy("office_code", F.year("_date").cast("int").alias("year"),
                                 F.month("_date").cast("int").alias("month"), F.col("brand").alias("maker"), "fuel")
                   .agg(F.sum("count").cast("bigint").alias("report_count")))
    record_side = reg.maker_fuel_counts(records, state).withColumnRenamed("registrations", "record_count")
    period = F.col("year") * 12 + F.col("month")
    in_range = (period >= first[0] * 12 + first[1]) & (period <= last[0] * 12 + last[1])
    r = report_side.filter(in_range).alias("r")
    c = record_side.filter(in_range).alias("c")
    cond = None
    for k in RECONCILE_KEYS:
        part = F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}"))
        cond = part if cond is None else cond & part
    joined = r.join(c, cond, "full_outer")
    out = joined.select(*[F.coalesce(F.col(f"r.{k}"), F.col(f"c.{k}")).alias(k) for k in RECONCILE_KEYS],
                        F.coalesce(F.col("r.report_count"), F.lit(0)).cast("bigint").alias("report_count"),
                        F.coalesce(F.col("c.record_count"), F.lit(0)).cast("bigint").alias("record_count"))
    return (out.filter(F.col("report_count") != F.col("record_count"))
            .withColumn("diff", F.col("report_count") - F.col("record_count"))
            .orderBy(*RECONCILE_KEYS))


def report_download_delay(files: DataFrame) -> DataFrame:
    """Per office, how long after the end of its month each report was first downloaded.

    Over usable reports with a readable office and period (three-letter or
    full month name), the first download of each title counts; the delay is
    whole days from the last day of the report's month to that download's
    date. One row per office: reports, average and greatest delay, and how
    many reports came more than 30 days after their month.
    """
    ok = usable(files).filter(F.col("title").isNotNull())
    first = ok.groupBy("title").agg(F.min(F.struct("modification_time", "rto", "month", "year")).alias("_f"))
    month = month_number_loose(F.col("_f.month"))
    year = F.col("_f.year").try_cast("int")
    month_end = F.last_day(date_from_parts(year, month))
    delays = (first.select(F.col("_f.rto").alias("rto"),
                           F.datediff(F.to_date(F.col("_f.modification_time")), month_end).alias("delay_days"))
              .filter((F.col("rto") != defaults.UNKNOWN) & F.col("delay_days").isNotNull()))
    return (delays.groupBy("rto").agg(
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.avg(F.col("delay_days").cast("double")).alias("avg_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > 30).cast("bigint").alias("reports_over_30_days"))
        .orderBy(F.desc("avg_delay_days"), "rto"))
