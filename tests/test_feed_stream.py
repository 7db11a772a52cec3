"""The streaming feed jobs against the batch replay, one arrival per micro-batch, across a restart."""

import datetime as dt
import random

from pyspark.sql import functions as F

from regmarket import schemas
from regmarket.streaming import feed_replay, feed_stream
from regmarket.testing import normalise

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def arrivals(seed: int, n: int = 24):
    """A made-up feed in arrival groups: some records a few hours late, some weeks late, some re-sent."""
    rnd = random.Random(seed)
    groups = []
    for k in range(n):
        now = T0 + dt.timedelta(hours=12 * k)
        group = []
        for j in range(3):
            reg_id = k * 10 + j
            registered = now - dt.timedelta(minutes=rnd.randint(5, 600), seconds=17)
            # Weeks-late records only after the first arrivals: Spark cuts late rows
            # against the previous micro-batch's watermark, which starts at zero.
            if k >= 3 and rnd.random() < 0.1:
                registered -= dt.timedelta(days=rnd.randint(10, 14))
            group.append((reg_id, registered, now, rnd.choice(["NV1", "NV2"]), "Norvana", "MOTOR CAR", "A",
                          rnd.choice(["PETROL", "PURE EV"])))
        if k >= 2 and rnd.random() < 0.5:
            old = rnd.choice(groups[-2])
            group.append(old[:2] + (now,) + old[3:7] + ("DIESEL",))
        groups.append(group)
    return groups


def _land(spark, folder, groups):
    for group in groups:
        spark.createDataFrame(group, schemas.REGISTRATIONS).coalesce(1).write.mode("append").parquet(folder)


def test_streams_equal_replay(spark, scratch):
    groups = arrivals(11)
    feed_dir, days_dir, dedup_dir = f"{scratch}/feed", f"{scratch}/days", f"{scratch}/dedup"
    _land(spark, feed_dir, groups[:12])
    for _ in range(2):
        feed_stream.start_office_day_stream(spark, feed_dir, days_dir, f"{scratch}/ck-days",
                                            max_files_per_trigger=1).awaitTermination()
        feed_stream.start_dedup_stream(spark, feed_dir, dedup_dir, f"{scratch}/ck-dedup",
                                       max_files_per_trigger=1).awaitTermination()
        feed_stream.start_office_month_stream(spark, feed_dir, f"{scratch}/months", f"{scratch}/ck-months",
                                              max_files_per_trigger=1).awaitTermination()
        _land(spark, feed_dir, groups[12:])
    # A far-later record of another office moves the watermark past every real day.
    flush = [(10**6, T0 + dt.timedelta(days=400), T0 + dt.timedelta(days=400), "ZZ", "Norvana", "MOTOR CAR", "A", None)]
    _land(spark, feed_dir, [flush])
    feed_stream.start_office_day_stream(spark, feed_dir, days_dir, f"{scratch}/ck-days",
                                        max_files_per_trigger=1).awaitTermination()
    feed_stream.start_dedup_stream(spark, feed_dir, dedup_dir, f"{scratch}/ck-dedup",
                                   max_files_per_trigger=1).awaitTermination()
    feed_stream.start_office_month_stream(spark, feed_dir, f"{scratch}/months", f"{scratch}/ck-months",
                                          max_files_per_trigger=1).awaitTermination()
    rows = [r for g in groups for r in g]
    feed = spark.createDataFrame(rows, schemas.REGISTRATIONS)
    expected = feed_replay.office_month_counts(feed).collect()
    got = feed_stream.office_month_view(spark, days_dir).filter(F.col("office_code") != "ZZ").collect()
    assert normalise(got) == normalise(expected)
    months = spark.read.parquet(f"{scratch}/months").filter(F.col("office_code") != "ZZ")
    assert normalise(months.select("office_code", "month_start", "registrations", "ev").collect()) == normalise(expected)
    forwarded = spark.read.parquet(dedup_dir).filter(F.col("office_code") != "ZZ").collect()
    assert normalise(forwarded) == normalise(feed_replay.forwarded_records(feed).collect())
