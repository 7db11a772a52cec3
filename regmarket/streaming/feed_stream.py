"""The live registration feed as Structured Streaming jobs.

The feed lands as Parquet files in a folder, in the order records are
received. Two jobs read it:

* the de-duplicating forwarder keeps each registration's first record and
  drops copies while the registration is remembered (watermark on the
  registration time, ``retention_days`` behind the latest seen); a copy that
  arrives after that is dropped as late data, where the per-record rule of the
  replay forwards it again;
* the office counters drop records more than ``delay_days`` behind the
  watermark, keep the first record of each registration, and count records
  per office and month (emitted once, when the watermark passes the month's
  end) or per office and day.

Both keep their progress and state in a checkpoint folder and write through
Spark's file sink, so a restarted job resumes without losing or repeating
output. Spark moves the watermark between micro-batches, and with chained
stateful operators it cuts late rows against the previous micro-batch's
watermark; so with one arrival per micro-batch the results equal the
per-record rules of :mod:`regmarket.streaming.feed_replay` once the first two
micro-batches are past (those accept rows of any age). The replay is also how
a backfill is run.

Event time is the registration's wall-clock time carried as an instant with
the same digits, so day windows fall on wall-clock midnights whatever the
session time zone.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from regmarket import defaults, schemas
from regmarket.functions import is_ev

FEED_COLUMNS = [f.name for f in schemas.REGISTRATIONS.fields]


def wall_clock_instant(ts: Column) -> Column:
    """A ``timestamp_ntz`` as a ``timestamp`` whose epoch microseconds equal its wall-clock digits."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def wall_clock_date(instant: Column) -> Column:
    """The wall-clock date of an instant made by :func:`wall_clock_instant`."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def read_feed_stream(spark: SparkSession, feed_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream, with an ``event_time`` column for watermarks."""
    reader = spark.readStream.schema(schemas.REGISTRATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_folder).withColumn("event_time", wall_clock_instant(F.col("registered_at")))


def _start(df: DataFrame, out_path: str, checkpoint_path: str, available_now: bool,
           processing_time: str) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_dedup_stream(spark: SparkSession, feed_folder: str, out_path: str, checkpoint_path: str,
                       retention_days: int = 30, available_now: bool = True,
                       max_files_per_trigger: int | None = None, processing_time: str = "1 minute") -> StreamingQuery:
    """Forward each registration's first record; copies within the retention are dropped."""
    feed = read_feed_stream(spark, feed_folder, max_files_per_trigger)
    unique = (feed.withWatermark("event_time", f"{retention_days} days")
              .dropDuplicatesWithinWatermark(["reg_id"])
              .select(*FEED_COLUMNS))
    return _start(unique, out_path, checkpoint_path, available_now, processing_time)


def start_office_day_stream(spark: SparkSession, feed_folder: str, out_path: str, checkpoint_path: str,
                            delay_days: int = 7, ev_fuels=defaults.EV_FUELS, available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            processing_time: str = "1 minute") -> StreamingQuery:
    """Counted records per office and registration day, each day emitted once it is closed."""
    feed = read_feed_stream(spark, feed_folder, max_files_per_trigger)
    counted = (feed.withWatermark("event_time", f"{delay_days} days")
               .dropDuplicatesWithinWatermark(["reg_id"])
               .groupBy("office_code", F.window("event_time", "1 day"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                    F.count_if(is_ev(F.col("fuel"), ev_fuels)).cast("bigint").alias("ev"))
               .select("office_code", wall_clock_date(F.col("window.start")).alias("day"), "registrations", "ev"))
    return _start(counted, out_path, checkpoint_path, available_now, processing_time)


OFFICE_MONTH = "office_code string, month_start date, registrations long, ev long"
_MONTH_STATE = "registrations long, ev long, month_end_ms long"


def _count_office_month(key, batches, state):
    """State per (office, month): running counts; emitted once the watermark passes the month's end."""
    if state.hasTimedOut:
        registrations, ev, _ = state.get
        state.remove()
        yield pd.DataFrame({"office_code": [key[0]], "month_start": [key[1]],
                            "registrations": [registrations], "ev": [ev]})
        return
    registrations, ev, month_end_ms = state.get if state.exists else (0, 0, 0)
    for batch in batches:
        registrations += len(batch)
        ev += int(batch["_ev"].sum())
        month_end_ms = int(batch["_month_end_ms"].iloc[0])
    state.update((registrations, ev, month_end_ms))
    state.setTimeoutTimestamp(month_end_ms)


def start_office_month_stream(spark: SparkSession, feed_folder: str, out_path: str, checkpoint_path: str,
                              delay_days: int = 7, ev_fuels=defaults.EV_FUELS, available_now: bool = True,
                              max_files_per_trigger: int | None = None,
                              processing_time: str = "1 minute") -> StreamingQuery:
    """Counted records per office and registration month, each office-month emitted once, when it closes.

    After the late-record cut and the de-duplication, a stateful step keeps
    the running counts of every open (office, month) and emits the row when
    the watermark passes the end of the month; its state lives in the
    checkpoint, so a restart resumes the open months.
    """
    feed = read_feed_stream(spark, feed_folder, max_files_per_trigger)
    month = F.trunc(F.to_date("registered_at"), "month")
    month_end = wall_clock_instant(F.add_months(month, 1).cast("timestamp_ntz"))
    counted = (feed.withWatermark("event_time", f"{delay_days} days")
               .dropDuplicatesWithinWatermark(["reg_id"])
               .select("office_code", "event_time", month.alias("month_start"),
                       (F.unix_micros(month_end) / 1000).cast("long").alias("_month_end_ms"),
                       is_ev(F.col("fuel"), ev_fuels).cast("int").alias("_ev"))
               .groupBy("office_code", "month_start")
               .applyInPandasWithState(_count_office_month, OFFICE_MONTH, _MONTH_STATE, "append",
                                       GroupStateTimeout.EventTimeTimeout))
    return _start(counted, out_path, checkpoint_path, available_now, processing_time)


def office_month_view(spark: SparkSession, days_path: str) -> DataFrame:
    """Monthly counts per office from the emitted days."""
    days = spark.read.parquet(days_path)
    return (days.groupBy("office_code", F.trunc("day", "month").alias("month_start"))
            .agg(F.sum("registrations").cast("bigint").alias("registrations"), F.sum("ev").cast("bigint").alias("ev"))
            .orderBy("office_code", "month_start"))
