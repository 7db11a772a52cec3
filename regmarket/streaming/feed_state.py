"""The live feed in micro-batches with the exact per-record rules of the replay.

Each micro-batch gives every record the watermark it meets on arrival, as
:mod:`regmarket.streaming.feed_replay` does for a whole feed. What later
micro-batches must know is written beside the results, in a folder per
micro-batch. A micro-batch that is run again after a stop reads what its
predecessors left and overwrites its own folders, so nothing is lost or counted
twice. Records received at the same instant must land in the same micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regmarket import schemas
from regmarket.functions import is_ev, month_start
from regmarket.streaming import feed_replay

_COUNTED = "reg_id long, office_code string, month_start date, ev boolean"
_OFFICE_MONTH = ["office_code", "month_start"]


@dataclass(frozen=True)
class FeedStore:
    """The folder of one feed job: results, what it remembers, and the stream's progress."""

    root: str

    def write(self, rows: DataFrame, name: str, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={number}")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All micro-batches of a table, with their number in ``batch``."""
        try:
            return spark.read.schema(f"{schema}, batch long").parquet(f"{self.root}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], f"{schema}, batch long")

    def greatest_seen(self, spark: SparkSession, before: int | None = None):
        """The greatest registration time in all micro-batches, or in those before one."""
        seen = self.read(spark, "seen", "registered_at timestamp_ntz")
        seen = seen if before is None else seen.where(F.col("batch") < before)
        return seen.agg(F.max("registered_at")).first()[0]


def _start(spark: SparkSession, feed_folder: str, store: FeedStore, process: Callable[[DataFrame, int], None]) -> StreamingQuery:
    def run(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        process(batch, number)
        store.write(batch.agg(F.max("registered_at").alias("registered_at")), "seen", number)
        batch.unpersist()
    return (spark.readStream.schema(schemas.REGISTRATIONS).parquet(feed_folder)
            .writeStream.foreachBatch(run).option("checkpointLocation", f"{store.root}/progress")
            .trigger(availableNow=True).start())


def start_forwarding(spark: SparkSession, feed_folder: str, store: FeedStore, retention_days: int = 30) -> StreamingQuery:
    """Forward each registration once within ``retention_days``, see :func:`feed_replay.forwarded_records`."""
    def process(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        remembered = (store.read(session, "remembered", "reg_id long, registered_at timestamp_ntz")
                      .where(F.col("batch") == number - 1).drop("batch"))
        before = store.greatest_seen(session, number)
        store.write(feed_replay.forwarded_records(batch, retention_days, before, remembered), "forwarded", number)
        sent = session.read.schema(schemas.REGISTRATIONS).parquet(f"{store.root}/forwarded/batch={number}")
        latest = sent.groupBy("reg_id").agg(F.max(F.struct("received_at", "registered_at")).alias("last"))
        latest = latest.select("reg_id", "last.registered_at")
        known = latest.unionByName(remembered.join(latest, "reg_id", "left_anti"))
        newest = batch.agg(F.greatest(F.max("registered_at"), F.lit(before).cast("timestamp_ntz")).alias("newest"))
        limit = F.col("newest") - F.make_interval(days=F.lit(retention_days))
        store.write(known.join(F.broadcast(newest)).where(F.col("registered_at") >= limit).drop("newest"),
                    "remembered", number)
    return _start(spark, feed_folder, store, process)


def forwarded(spark: SparkSession, store: FeedStore) -> DataFrame:
    """All records forwarded so far."""
    return spark.read.schema(schemas.REGISTRATIONS).parquet(f"{store.root}/forwarded").drop("batch")


def start_counting(spark: SparkSession, feed_folder: str, store: FeedStore, delay_days: int = 7) -> StreamingQuery:
    """Count registrations per office and month; each is emitted to ``closed`` once its window closes.

    A month is closed when records of it would be more than ``delay_days``
    behind the greatest registration time, as they no longer count then.
    """
    def process(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        before = store.greatest_seen(session, number)
        counted = store.read(session, "counted", _COUNTED).where(F.col("batch") < number).drop("batch")
        new = feed_replay.counted_records(batch, delay_days, before).join(counted, "reg_id", "left_anti")
        store.write(new.select("reg_id", "office_code", month_start("registered_at").alias("month_start"),
                               is_ev(F.col("fuel")).alias("ev")), "counted", number)
        every = store.read(session, "counted", _COUNTED).where(F.col("batch") <= number)
        now = batch.agg(F.greatest(F.max("registered_at"), F.lit(before).cast("timestamp_ntz"))).first()[0]
        closing = _closed(now, delay_days) & ~_closed(before, delay_days)
        store.write(_totals(every.where(closing)), "closed", number)
    return _start(spark, feed_folder, store, process)


def office_months(spark: SparkSession, store: FeedStore, delay_days: int = 7) -> DataFrame:
    """The emitted office-months and the running counts of those still open."""
    running = store.read(spark, "counted", _COUNTED).where(~_closed(store.greatest_seen(spark), delay_days))
    closed = store.read(spark, "closed", "office_code string, month_start date, registrations long, ev long").drop("batch")
    return closed.unionByName(_totals(running)).orderBy(*_OFFICE_MONTH)


def _closed(seen, delay_days: int):
    """Whether a month ended at least ``delay_days`` before the greatest registration time ``seen``."""
    limit = F.lit(seen).cast("timestamp_ntz") - F.make_interval(days=F.lit(delay_days))
    return F.coalesce(F.add_months("month_start", 1).cast("timestamp_ntz") <= limit, F.lit(False))


def _totals(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*_OFFICE_MONTH).agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                                               F.count_if("ev").cast("bigint").alias("ev"))
