"""The live-feed jobs' final results, recomputed over a whole feed in one batch.

A streaming job sees records in arrival order and keeps a watermark: the
greatest registration time seen so far, minus an allowed delay. The batch
replay gives every record the watermark it would have met on arrival - the
greatest ``registered_at`` among records received strictly earlier - and then
applies the same rules. This is the reference result the streaming jobs in
:mod:`regmarket.streaming.feed_stream` converge to, and it is also how a
backfill of the feed is run.

The running maximum over the whole feed is computed without gathering the
feed, or any busy stretch of it, in one task: see
:func:`with_arrival_watermark`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import is_ev, month_start
from regmarket.operators.ordering import running_max
from regmarket.session import checkpoint_root, work_path

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def with_arrival_watermark(rows: DataFrame, seen_before: datetime | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Add ``_arrival`` (microseconds) and ``_seen_max``: the greatest ``registered_at`` among
    records received strictly earlier (NULL for records with nothing received before them).
    ``seen_before`` is the greatest among records received before all of the feed, and
    ``feed`` is the whole feed where ``rows`` are only some of its records.

    The feed is first reduced to one row per distinct arrival instant (a
    partial aggregation, so records arriving together collapse in every task).
    The running maximum over those rows joins back to the records.
    """
    arrival = _micros(F.col("received_at")).alias("_arrival")
    arrivals = (rows if feed is None else feed).groupBy(arrival).agg(F.max("registered_at").alias("_mx"))
    seen = running_max(arrivals, [F.col("_arrival")], "_mx", "_seen_max").select(
        "_arrival", F.greatest("_seen_max", F.lit(seen_before).cast("timestamp_ntz")).alias("_seen_max"))
    return rows.select("*", arrival).join(seen, "_arrival", "left")


def counted_records(feed: DataFrame, delay_days: int = 7, seen_before: datetime | None = None) -> DataFrame:
    """The record that counts for each registration: the first received that is not late.

    A record is late when its ``registered_at`` is more than ``delay_days``
    before the watermark it meets.
    """
    marked = with_arrival_watermark(feed, seen_before)
    limit = F.col("_seen_max") - F.make_interval(days=F.lit(delay_days))
    on_time = marked.filter(F.col("_seen_max").isNull() | (F.col("registered_at") >= limit))
    return (on_time.groupBy("reg_id")
            .agg(F.min(F.struct("_arrival", "registered_at", "office_code", "fuel")).alias("_f"))
            .select("reg_id", "_f.office_code", "_f.registered_at", "_f.fuel"))


def office_month_counts(feed: DataFrame, delay_days: int = 7, ev_fuels=defaults.EV_FUELS) -> DataFrame:
    """Counted records per office and registration month, as the live job ends up with.

    Late records and later copies and corrections of a counted registration
    are ignored.
    """
    return (counted_records(feed, delay_days)
            .groupBy("office_code", month_start(F.col("registered_at")).alias("month_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                 F.count_if(is_ev(F.col("fuel"), ev_fuels)).cast("bigint").alias("ev"))
            .orderBy("office_code", "month_start"))


_REMEMBERED = -(1 << 62)  # arrives before every record
FEED_COLUMNS = ["reg_id", "registered_at", "received_at", "office_code", "state", "vehicle_class", "maker", "fuel"]


def forwarded_records(feed: DataFrame, retention_days: int = 30, seen_before: datetime | None = None,
                      remembered: DataFrame | None = None) -> DataFrame:
    """Records the de-duplicating live job forwards.

    The first record of each registration is forwarded and remembered until its
    ``registered_at`` falls behind the watermark (the greatest registration time
    received before, less ``retention_days``). Later copies are dropped while it
    is remembered and forwarded afterwards. Identical rows count as one.

    Copies normally share their ``registered_at``. Then a copy is forwarded
    exactly if it is the first or behind the watermark, and no registration's
    records need to meet in one task. Only registrations whose copies differ in
    it are gone through in order of arrival. A record without any copy is
    forwarded as it is and needs no watermark.

    ``seen_before`` and ``remembered`` (reg_id, registered_at) carry over from
    the records before ``feed``.
    """
    feed = feed.select(*FEED_COLUMNS).where("reg_id IS NOT NULL")
    ids = feed.select("reg_id") if remembered is None else feed.select("reg_id").unionAll(remembered.select("reg_id"))
    # As a table of its own, whose size is known, the ids reach the feed by broadcast unless they are very many.
    path = work_path(feed.sparkSession, "repeated-ids")
    ids.groupBy("reg_id").count().where("count > 1").select("reg_id").write.parquet(path)
    repeated = feed.sparkSession.read.parquet(path)
    single = feed.join(repeated, "reg_id", "left_anti").select(*FEED_COLUMNS)
    # Identical rows collapse in a partial aggregation before any further shuffle.
    copies = feed.join(repeated, "reg_id", "left_semi").select(*FEED_COLUMNS).distinct()
    limit = F.col("_seen_max") - F.make_interval(days=F.lit(retention_days))
    marked = (with_arrival_watermark(copies, seen_before, feed)
              .select(F.struct("_arrival", *FEED_COLUMNS).alias("_row"), F.col("reg_id").alias("_id"), limit.alias("_limit")))
    # Used several times below; without this the whole feed would be shuffled each time.
    checkpoint_root(feed.sparkSession)
    marked = marked.checkpoint()
    if remembered is not None:
        earlier = [F.lit(_REMEMBERED).alias("_arrival"), *[
            F.col(c) if c in remembered.columns else F.lit(None).cast(feed.schema[c].dataType).alias(c) for c in FEED_COLUMNS]]
        marked = marked.unionByName(remembered.select(
            F.struct(*earlier).alias("_row"), F.col("reg_id").alias("_id"), F.lit(None).cast("timestamp_ntz").alias("_limit")))
    known = marked.groupBy("_id").agg(F.min("_row").alias("_first"), (
        F.min("_row.registered_at") != F.max("_row.registered_at")).alias("_mixed"))
    marked = marked.join(known, "_id")
    expired = F.coalesce(F.col("_row.registered_at") < F.col("_limit"), F.lit(False))
    plain = marked.filter(~F.col("_mixed") & (F.col("_row").eqNullSafe(F.col("_first")) | expired)).select("_row.*")

    def step(done: Column, item: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))["registered_at"]
        forget = (F.size(done) == 0) | F.coalesce(last < item["_limit"], F.lit(False))
        return F.when(forget, F.array_append(done, item["_row"])).otherwise(done)
    row_type = marked.schema["_row"].dataType.simpleString()
    mixed = (marked.filter("_mixed").groupBy("_id")
             .agg(F.array_sort(F.collect_list(F.struct("_row", "_limit"))).alias("_items"))
             .select(F.inline(F.aggregate("_items", F.array().cast(f"array<{row_type}>"), step))))
    forwarded = plain.unionByName(mixed).where(F.col("_arrival") != _REMEMBERED).select(*FEED_COLUMNS)
    return single.unionByName(forwarded)
