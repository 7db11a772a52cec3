"""Market jobs whose output is a model rather than a fixed figure: forecasts and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regmarket.operators import areas, breaks, clusters, forecast, history, quality
from regmarket.operators import registrations as reg
from regmarket.operators.enrich import enrich_facts
from regmarket.plans import dashboard, ingest, settings
from regmarket.session import checkpoint_root, small_shuffle_tasks, work_path
from regmarket.sources import tables
from regmarket.sources.versions import VersionedTable


def monthly_history(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """Monthly totals per office from the stored reports, each counted once, and from the feed.

    One row per office, month and source, checkpointed because forecasts use it
    several times.
    """
    checkpoint_root(spark)
    reports = enrich_facts(quality.dedupe_latest_batch(tables.stored_facts(spark, folder)), tables.maker_aliases(spark, folder))
    records = reg.dedup_registrations(tables.registrations(spark, folder))
    return forecast.combined_history(reports, records, state).checkpoint()


def forecast_office_registrations(spark: SparkSession, folder: str, state: str = settings.STATE,
                                  half_life: float = forecast.HALF_LIFE) -> DataFrame:
    """Next month's registrations and EV registrations per office, from reports and the feed."""
    return forecast.forecast_next_month(monthly_history(spark, folder, state), half_life)


def forecast_backtest(spark: SparkSession, folder: str, state: str = settings.STATE,
                      half_life: float = forecast.HALF_LIFE) -> DataFrame:
    """Each office's last month forecast from the months before it, against the actual and a naive forecast."""
    return forecast.backtest_last_month(monthly_history(spark, folder, state), half_life)


def market_history(spark: SparkSession, folder: str, state: str = settings.STATE, path: str | None = None) -> DataFrame:
    """Publish the monthly history of the whole period as the table at ``path``, for the dashboard."""
    feed = tables.registrations(spark, folder)
    rows = history.market_history(ingest.decoded_reports(spark, folder, state), tables.stored_facts(spark, folder),
                                  feed, tables.maker_aliases(spark, folder), state)
    with small_shuffle_tasks(spark, feed.count()):
        return VersionedTable(spark, path or work_path(spark, "market-history")).replace(rows)


def market_totals_by_level(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """Registrations of every office, district and the state, by month, by year and overall."""
    return areas.totals_by_level(market_history(spark, folder, state), tables.offices(spark, folder), state)


def ev_share_breaks(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """The months in which an office's EV share moved to a new level."""
    return breaks.ev_share_breaks(market_history(spark, folder, state))


def reconciled_forecasts(spark: SparkSession, folder: str, state: str = settings.STATE,
                         last_month=settings.LAST_MONTH) -> DataFrame:
    """Forecasts of offices, districts and the state that add up, for the last month and the one after it."""
    offices = tables.offices(spark, folder)
    path = work_path(spark, "base-forecasts")
    areas.base_forecasts(market_history(spark, folder, state), offices, state, last_month).write.parquet(path)
    return areas.reconciled(spark.read.parquet(path), offices)


def office_fuel_mix_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Offices grouped by their fuel-label and maker mixes."""
    return clusters.office_fuel_mix_clusters(tables.stored_facts(spark, folder), dashboard.facts(spark, folder), k, seed)


def maker_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed alias entries for raw maker spellings of the stored table and the feed."""
    names = (quality.raw_name_counts("loaded_facts", tables.stored_facts(spark, folder), "brand")
             .unionByName(quality.raw_name_counts("registrations", tables.registrations(spark, folder), "maker"))
             .groupBy("name").sum("rows").withColumnRenamed("sum(rows)", "rows"))
    return clusters.maker_name_clusters(names, tables.maker_aliases(spark, folder))
