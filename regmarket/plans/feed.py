"""Jobs over the registration feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regmarket.operators import arrivals
from regmarket.operators import registrations as reg
from regmarket.plans import settings
from regmarket.session import work_path
from regmarket.sources import tables
from regmarket.sources.versions import VersionedTable
from regmarket.streaming import feed_replay


def registrations_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return reg.dedup_registrations(tables.registrations(spark, folder))


def late_registrations(spark: SparkSession, folder: str, grace_days: int = 5) -> DataFrame:
    records = reg.dedup_registrations(tables.registrations(spark, folder), "office_code")
    return reg.late_registrations(records, grace_days)


def daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return reg.daily_registrations(registrations_dedup(spark, folder))


def class_fuel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reg.class_fuel_mix(registrations_dedup(spark, folder))


def approx_distinct_registrations(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    return reg.approx_distinct_registrations(tables.registrations(spark, folder), rsd)


def approx_office_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reg.approx_office_volume_quantiles(reg.dedup_registrations(tables.registrations(spark, folder), "office_code"))


def approx_top_makers(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    return reg.top_makers_by_month(tables.registrations(spark, folder), support)


def registrations_office_month_stream(spark: SparkSession, folder: str, delay_days: int = 7) -> DataFrame:
    """Final office-month counts of the live-feed job, computed over the whole feed in one batch."""
    return feed_replay.office_month_counts(tables.registrations(spark, folder), delay_days)


def registrations_stream_dedup(spark: SparkSession, folder: str, retention_days: int = 30) -> DataFrame:
    """Records the live-feed de-duplication forwards, computed over the whole feed in one batch."""
    return feed_replay.forwarded_records(tables.registrations(spark, folder), retention_days)


def silent_offices(spark: SparkSession, folder: str, gap_days: int = 3) -> DataFrame:
    """Stretches of more than ``gap_days`` days in which an office sent no record."""
    return arrivals.silent_offices(tables.registrations(spark, folder), tables.offices(spark, folder), gap_days)


def registration_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's registrations grew as records kept arriving."""
    return arrivals.registration_vintages(tables.registrations(spark, folder))


def feed_summaries(spark: SparkSession, folder: str, ranges=settings.SUMMARY_RANGES, path: str | None = None) -> DataFrame:
    """Store a summary of every office and month received at ``path`` and answer the ranges from these."""
    table = VersionedTable(spark, path or work_path(spark, "feed-summaries"))
    return arrivals.summary_of_ranges(table.replace(arrivals.feed_summaries(tables.registrations(spark, folder))), list(ranges))
