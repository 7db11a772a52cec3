"""Dashboard and market-analysis jobs over a data folder.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame: the stored table is read, enriched into the analysis frame
(``facts``) and aggregated, all in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regmarket.operators import dashboard as d
from regmarket.operators import enrich, trends
from regmarket.plans import settings
from regmarket.sources import tables


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis frame: every stored row with canonical maker, fuel class, date and label."""
    return enrich.enrich_facts(tables.stored_facts(spark, folder), tables.maker_aliases(spark, folder))


def enrich_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts(spark, folder)


def register_sql_view(spark: SparkSession, folder: str, name: str = "facts") -> DataFrame:
    """Expose the analysis frame to SQL as a temporary view, so ``spark.sql`` can query it by ``name``."""
    frame = facts(spark, folder)
    frame.createOrReplaceTempView(name)
    return frame


def canonical_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw maker name of the stored table, the name it is reported under, and its rows."""
    return enrich.brand_mapping(tables.stored_facts(spark, folder), tables.maker_aliases(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str, brand: str = settings.FOCUS_BRAND) -> DataFrame:
    return d.headline_kpis(facts(spark, folder), brand)


def kpi_total(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_total(facts(spark, folder))


def kpi_ev_total(spark: SparkSession, folder: str) -> DataFrame:
    return d.kpi_ev_total(facts(spark, folder))


def kpi_brand_total(spark: SparkSession, folder: str, brand: str = settings.FOCUS_BRAND) -> DataFrame:
    return d.kpi_brand_total(facts(spark, folder), brand)


def kpi_brand_ev_total(spark: SparkSession, folder: str, brand: str = settings.FOCUS_BRAND) -> DataFrame:
    return d.kpi_brand_ev_total(facts(spark, folder), brand)


def kpis_by_year(spark: SparkSession, folder: str, brand: str = settings.FOCUS_BRAND) -> DataFrame:
    return d.kpis_by_year(facts(spark, folder), brand)


def fuel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.fuel_totals(facts(spark, folder))


def fuel_share(spark: SparkSession, folder: str) -> DataFrame:
    return d.fuel_share(facts(spark, folder))


def brand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.brand_totals(facts(spark, folder))


def top_brands_with_others(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return d.top_brands_with_others(facts(spark, folder), n)


def top_brands(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return d.top_brands(facts(spark, folder), n)


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.monthly_totals(facts(spark, folder))


def fuel_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.fuel_monthly_totals(facts(spark, folder))


def top_brands_monthly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return d.top_brands_monthly(facts(spark, folder), n)


def top_makers_ascending(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return d.top_makers_ascending(facts(spark, folder), n)


def office_brand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.office_brand_totals(facts(spark, folder))


def office_focus_brands(spark: SparkSession, folder: str, focus=settings.FOCUS_MAKERS) -> DataFrame:
    return d.office_focus_brands(facts(spark, folder), focus)


def office_totals(spark: SparkSession, folder: str) -> DataFrame:
    return d.office_totals(facts(spark, folder))


def top_offices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return d.top_offices(facts(spark, folder), n)


def top_offices_brand_mix(spark: SparkSession, folder: str, focus=settings.FOCUS_MAKERS, n: int = 10) -> DataFrame:
    return d.top_offices_brand_mix(facts(spark, folder), focus, n)


def year_overlay(spark: SparkSession, folder: str) -> DataFrame:
    return d.year_overlay(facts(spark, folder))


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    return d.distinct_years(facts(spark, folder))


def distinct_periods(spark: SparkSession, folder: str, years=(2025,)) -> DataFrame:
    return d.distinct_periods(facts(spark, folder), list(years))


def filter_years(spark: SparkSession, folder: str, years=(2024,)) -> DataFrame:
    return d.filter_years(facts(spark, folder), list(years))


def filter_periods(spark: SparkSession, folder: str, labels=("JAN-25", "FEB-25", "MAR-25")) -> DataFrame:
    return d.filter_periods(facts(spark, folder), list(labels))


def ev_share_by_office_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.ev_share_by_office_month(facts(spark, folder))


def brand_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.brand_share_monthly(facts(spark, folder))


def brand_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.brand_yoy_growth(facts(spark, folder))


def monthly_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_yoy_growth(facts(spark, folder))


def fuel_rolling_3m(spark: SparkSession, folder: str) -> DataFrame:
    return trends.fuel_rolling_3m(facts(spark, folder))


def office_ev_rank(spark: SparkSession, folder: str) -> DataFrame:
    return trends.office_ev_rank(facts(spark, folder))


def office_top_makers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return trends.office_top_makers(facts(spark, folder), n)


def office_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return trends.office_concentration(facts(spark, folder))


def new_makers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.new_makers_by_month(facts(spark, folder))


def office_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return trends.office_volume_anomalies(facts(spark, folder))


def ev_share_trend(spark: SparkSession, folder: str, origin_year: int = settings.TREND_ORIGIN_YEAR) -> DataFrame:
    return trends.ev_share_trend(facts(spark, folder), origin_year)


def brand_share_shift(spark: SparkSession, folder: str, period_a=settings.SHIFT_PERIOD_A,
                      period_b=settings.SHIFT_PERIOD_B) -> DataFrame:
    return trends.brand_share_shift(facts(spark, folder), period_a, period_b)


def stored_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return trends.stored_coverage(facts(spark, folder))
