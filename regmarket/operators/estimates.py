"""Estimates for reports that never arrived, by iterative proportional fitting.

Which fuels a maker sells is much the same everywhere, while offices differ in
how much they register of each maker and each fuel. So the counts of all reports
together give the pattern, and one factor per maker and one per fuel fit it to
the office's own averages. A month's level then scales the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmarket.operators.reports import report_periods

HELD_OUT_PARTS = 10
_KEYS = ["office_code", "year", "month"]


def counting_reports(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """(office_code, year, month, facts): the latest report with rows for each month of the manifest that has one."""
    latest = F.max_by("facts", F.struct("modification_time", "path"))
    newest = (report_periods(files).filter(F.size("facts") > 0)
              .groupBy("office_label", "year", "month").agg(latest.alias("facts")))
    return manifest.hint("merge").join(newest, ["office_label", "year", "month"]).select(*_KEYS, "facts")


def estimated_reports(reports: DataFrame, missing: DataFrame) -> DataFrame:
    """(office_code, year, month, brand, fuel, estimate) for the ``missing`` office-months.

    Summed over fuels or brands, the estimates of an office-month are the
    office's average report times the month's level: the month's total relative
    to what its offices report on average, 1 for a month without reports. Only
    estimates above 0 are listed; an office without reports has none.

    What has a row per office is merged by office: as broadcasts, these tables
    would all pass through the driver and grow there with the offices.
    """
    facts = reports.select(*_KEYS, F.inline("facts"))
    pattern = facts.groupBy("brand", "fuel").agg(F.sum("count").cast("double").alias("pattern"))
    numbers = reports.groupBy("office_code").agg(F.count("*").alias("reports")).hint("merge")
    average = (facts.groupBy("office_code", "brand", "fuel").agg(F.sum("count").alias("count")).join(numbers, "office_code")
               .select("office_code", "brand", "fuel", (F.col("count") / F.col("reports")).alias("average")))
    brands = average.groupBy("office_code", "brand").agg(F.sum("average").alias("of_brand"))
    fuels = average.groupBy("office_code", "fuel").agg(F.sum("average").alias("of_fuel"))
    cells = brands.join(fuels.hint("merge"), "office_code").join(pattern, ["brand", "fuel"])

    def fit(cells: pa.Table) -> pa.Table:
        brand, fuel = (cells[name].combine_chunks().dictionary_encode() for name in ("brand", "fuel"))
        rows, columns = brand.indices.to_numpy(), fuel.indices.to_numpy()
        table, by_brand, by_fuel = np.zeros((len(brand.dictionary), len(fuel.dictionary))), *map(
            np.zeros, (len(brand.dictionary), len(fuel.dictionary)))
        table[rows, columns] = cells["pattern"].to_numpy()
        by_brand[rows], by_fuel[columns] = cells["of_brand"].to_numpy(), cells["of_fuel"].to_numpy()
        return cells.select(["office_code", "brand", "fuel"]).append_column(
            "estimate", pa.array(fitted(table, by_brand, by_fuel)[rows, columns]))
    usual = cells.groupBy("office_code").applyInArrow(fit, "office_code string, brand string, fuel string, estimate double")

    totals = facts.groupBy(*_KEYS).agg(F.sum("count").alias("total"))
    expected = average.groupBy("office_code").agg(F.sum("average").alias("expected")).hint("merge")
    levels = (totals.join(expected, "office_code").groupBy("year", "month")
              .agg((F.sum("total") / F.sum("expected")).alias("level")))
    return (missing.select(*_KEYS).join(levels, ["year", "month"], "left").join(usual.hint("merge"), "office_code")
            .withColumn("estimate", F.col("estimate") * F.coalesce("level", F.lit(1.0)))
            .filter("estimate > 0").select(*_KEYS, "brand", "fuel", "estimate"))


def held_out_errors(reports: DataFrame, parts: int = HELD_OUT_PARTS) -> DataFrame:
    """Per office-month that has a report: its total, the total estimated without it, and the error over all cells.

    The reports are dealt to ``parts`` parts by hash, and each part is estimated
    from the others. ``error`` is the sum of absolute differences over brands and
    fuels, relative to the total; an office without other reports is left out.
    """
    part = F.pmod(F.xxhash64(*_KEYS), F.lit(parts))
    found = None
    for number in range(parts):
        left_out = reports.filter(part == number)
        guess = estimated_reports(reports.filter(part != number), left_out)
        actual = left_out.select(*_KEYS, F.inline("facts")).groupBy(*_KEYS, "brand", "fuel").agg(F.sum("count").alias("count"))
        both = guess.join(actual, [*_KEYS, "brand", "fuel"], "full").fillna(0, ["estimate", "count"])
        found = both if found is None else found.unionAll(both)
    totals = found.groupBy(*_KEYS).agg(F.sum("count").cast("bigint").alias("total"), F.sum("estimate").alias("estimated_total"),
                                       (F.sum(F.abs(F.col("estimate") - F.col("count"))) / F.sum("count")).alias("error"))
    return totals.filter("estimated_total > 0").orderBy(*_KEYS)


def fitted(pattern: np.ndarray, by_row: np.ndarray, by_column: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """``pattern`` times one factor per row and one per column, so that rows and columns have the given sums.

    Alternates between rows and columns. Where that is slow, since some cells
    tend to 0, Newton steps on the factors' logarithms finish the work.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        table = pattern.astype(float)
        for _ in range(200):
            table *= np.nan_to_num(by_row / table.sum(1), posinf=0)[:, None]
            table *= np.nan_to_num(by_column / table.sum(0), posinf=0)
            if np.abs(table.sum(1) - by_row).max(initial=0) < tolerance:
                return table
    wanted = np.concatenate((by_row, by_column))

    def off(table: np.ndarray) -> np.ndarray:
        return wanted - np.concatenate((table.sum(1), table.sum(0)))
    for _ in range(200):
        error = off(table)
        if np.abs(error).max() < tolerance:
            break
        slope = np.block([[np.diag(table.sum(1)), table], [table.T, np.diag(table.sum(0))]])
        step, size = np.linalg.lstsq(slope, error, rcond=1e-14)[0], 1.0
        step = np.clip(step, -5, 5)
        while size > 1e-6:
            moved = table * np.exp(size * (step[:len(by_row), None] + step[len(by_row):]))
            if np.abs(off(moved)).sum() < np.abs(error).sum():
                break
            size /= 2
        table = moved
    return table
