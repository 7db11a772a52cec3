"""Feed streams that stop and restart, against a record-by-record replay in plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest

from regmarket import schemas
from regmarket.streaming import feed_replay, feed_state

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def records():
    """A made-up feed of five months with copies, corrections, late records and bursts."""
    rng, rows = random.Random(6), []
    for key in range(300):
        at = T0 + dt.timedelta(minutes=rng.randrange(150 * 1440))
        for _ in range(rng.choice((1, 1, 1, 2, 5))):
            delay = rng.choice((0, 1, 5, 10, 40, 90))
            if rng.random() < 0.05:
                at += dt.timedelta(days=rng.randint(1, 50))
            received = (at + dt.timedelta(days=delay)).replace(hour=12, minute=0)
            rows.append((key, at, received, f"NV{key % 3}", "Norvana", None, "A", rng.choice(("PURE EV", "PETROL", None))))
    return sorted(set(rows), key=lambda r: (r[2], [(value is not None, value) for value in r]))


def replay(records):
    forwarded, months, memory, counted = [], {}, {}, set()
    greatest = before = received = None
    for row in records:
        if row[2] != received:
            before, received = greatest, row[2]
        if row[0] not in memory or before and memory[row[0]] < before - dt.timedelta(days=30):
            forwarded.append(row)
            memory[row[0]] = row[1]
        if row[0] not in counted and not (before and row[1] < before - dt.timedelta(days=7)):
            counted.add(row[0])
            key = (row[3], row[1].date().replace(day=1))
            total, ev = months.get(key, (0, 0))
            months[key] = (total + 1, ev + (row[7] == "PURE EV"))
        greatest = max(greatest or row[1], row[1])
    return Counter(forwarded), months


def test_streams_equal_the_replay_across_restarts(spark, scratch, records):
    forwarding, counting = feed_state.FeedStore(f"{scratch}/forward"), feed_state.FeedStore(f"{scratch}/count")
    times = sorted({row[2] for row in records})
    cuts = [None, times[len(times) // 3], times[2 * len(times) // 3], None]
    for low, high in zip(cuts, cuts[1:]):
        part = [row for row in records if (low is None or row[2] > low) and (high is None or row[2] <= high)]
        spark.createDataFrame(part, schemas.REGISTRATIONS).write.mode("append").parquet(f"{scratch}/feed")
        feed_state.start_forwarding(spark, f"{scratch}/feed", forwarding).awaitTermination()
        feed_state.start_counting(spark, f"{scratch}/feed", counting).awaitTermination()
    feed_state.start_counting(spark, f"{scratch}/feed", counting).awaitTermination()
    forwarded, months = replay(records)
    assert Counter(map(tuple, feed_state.forwarded(spark, forwarding).collect())) == forwarded
    rows = feed_state.office_months(spark, counting).collect()
    assert len(rows) == len(months) and {(r[0], r[1]): (r[2], r[3]) for r in rows} == months
    closed = counting.read(spark, "closed", "office_code string, month_start date").collect()
    assert closed and len({row[:2] for row in closed}) == len(closed) < len(rows)


def test_batch_replay(spark, records):
    feed = spark.createDataFrame(records + records[:40], schemas.REGISTRATIONS)
    assert Counter(map(tuple, feed_replay.forwarded_records(feed).collect())) == replay(records)[0]


def test_forwarding_sends_the_feed_through_few_shuffles(spark):
    """Most records have no copy, and only those that have one are gone through more than once."""
    feed = spark.range(1000).selectExpr(
        "id AS reg_id", "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(0, 0, id) AS registered_at",
        "timestamp_ntz'2026-01-02 00:00:00' + make_dt_interval(0, 0, id) AS received_at", "'NV1' AS office_code",
        "'Norvana' AS state", "'MOTOR CAR' AS vehicle_class", "'KESTREL' AS maker", "'PETROL' AS fuel")
    forwarded = feed_replay.forwarded_records(feed)
    plan = forwarded._jdf.queryExecution().executedPlan().toString()
    assert forwarded.count() == 1000
    assert plan.count("Range (0, 1000") == 1 and plan.count("Exchange hashpartitioning") <= 4, plan
