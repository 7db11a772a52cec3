"""Recompute every dashboard figure and chart table in one job and publish them.

Every dashboard figure is a sum of ``count`` grouped by some of (office,
maker, fuel class, month). The job therefore reads the stored table once,
aggregates it to that cube - one row per office, maker, fuel class and month,
far smaller than the facts - writes the cube, and derives every table from
the written cube. The dashboard operators work unchanged on the cube because
it keeps the facts' column names.

Each run writes its tables to new folders. The list of them is a table of its
own under the output root, replaced in one step once all are written, so the
page always finds the tables of one run.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regmarket.operators import dashboard as d
from regmarket.plans import dashboard, settings
from regmarket.session import work_path
from regmarket.sources.versions import VersionedTable

CUBE_KEYS = ["rto", "brand", "fuel", "date", "month_year"]

def facts_cube(facts: DataFrame) -> DataFrame:
    """Sums of ``count`` per office, maker, fuel class and month (NULL keys kept as groups)."""
    return facts.groupBy(*CUBE_KEYS).agg(F.sum("count").cast("bigint").alias("count"))


def dashboard_tables(cube: DataFrame, brand: str, focus, years=()) -> dict[str, DataFrame]:
    """Every dashboard table, computed from the cube."""
    return {
        "kpis": d.headline_kpis(cube, brand),
        "kpis_by_year": d.kpis_by_year(cube, brand),
        "fuel_share": d.fuel_share(cube),
        "brand_totals": d.brand_totals(cube),
        "top_brands_with_others": d.top_brands_with_others(cube, 6),
        "top_brands": d.top_brands(cube, 5),
        "monthly_totals": d.monthly_totals(cube),
        "fuel_monthly_totals": d.fuel_monthly_totals(cube),
        "top_brands_monthly": d.top_brands_monthly(cube, 5),
        "top_makers_ascending": d.top_makers_ascending(cube, 10),
        "office_brand_totals": d.office_brand_totals(cube),
        "office_focus_brands": d.office_focus_brands(cube, focus),
        "office_totals": d.office_totals(cube),
        "top_offices": d.top_offices(cube, 10),
        "top_offices_brand_mix": d.top_offices_brand_mix(cube, focus, 10),
        "year_overlay": d.year_overlay(cube),
        "distinct_years": d.distinct_years(cube),
        "distinct_periods": d.distinct_periods(cube, list(years)),
    }


def publish_dashboard(spark: SparkSession, facts: DataFrame, out_root: str, brand: str = settings.FOCUS_BRAND,
                      focus=settings.FOCUS_MAKERS, parallel_writes: int = 4) -> DataFrame:
    """Write the cube and every dashboard table under ``out_root``; return what was published.

    The same list, (table, rows, path), is what :func:`published_tables` finds.
    """
    run = f"{out_root}/run-{uuid.uuid4().hex[:12]}"
    facts_cube(facts).write.parquet(f"{run}/cube")
    tables = dashboard_tables(spark.read.parquet(f"{run}/cube"), brand, focus)

    def write(item):
        name, table = item
        written = Observation()
        table.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{run}/{name}")
        return name, written.get["rows"], f"{run}/{name}"

    # The tables are independent small jobs over the cube; submitting them
    # from several threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        listing = list(pool.map(write, tables.items()))
    return VersionedTable(spark, f"{out_root}/published").replace(
        spark.createDataFrame(listing, "table string, rows bigint, path string").coalesce(1))


def published_tables(spark: SparkSession, out_root: str) -> DataFrame:
    """The tables of the last complete refresh: (table, rows, path)."""
    return VersionedTable(spark, f"{out_root}/published").read()


def raw_data_view(facts: DataFrame, years=(), labels=None) -> DataFrame:
    """The facts of the chosen month labels; every row if none is chosen.

    Without ``labels`` all months of the chosen years count as chosen.
    """
    if labels is None:
        offered = d.distinct_periods(facts, years).select("month_year").distinct()
        return facts if offered.isEmpty() else facts.join(offered, "month_year", "left_semi").select(*facts.columns)
    return d.filter_periods(facts, labels)


def publish_raw_data_view(spark: SparkSession, folder: str, years=settings.RAW_DATA_YEARS, labels=None,
                          out_root: str | None = None) -> DataFrame:
    """Publish the page's raw-data table for the chosen years and months, and the choices on offer.

    Under ``out_root`` the page finds ``raw_data``, and in date order ``years``
    and ``months`` (of the chosen years).
    """
    root, facts = out_root or work_path(spark, "raw-data"), dashboard.facts(spark, folder)
    VersionedTable(spark, f"{root}/years").replace(d.distinct_years(facts).coalesce(1))
    VersionedTable(spark, f"{root}/months").replace(d.distinct_periods(facts, years).coalesce(1))
    return VersionedTable(spark, f"{root}/raw_data").replace(raw_data_view(facts, years, labels))


def dashboard_refresh(spark: SparkSession, folder: str, out_root: str | None = None,
                      brand: str = settings.FOCUS_BRAND, focus=settings.FOCUS_MAKERS) -> DataFrame:
    """Refresh the dashboard from the stored table of ``folder``; returns (table, rows, path)."""
    return publish_dashboard(spark, dashboard.facts(spark, folder), out_root or work_path(spark, "dashboard"),
                             brand, focus)
