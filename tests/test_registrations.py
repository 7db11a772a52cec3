"""Registration-feed operators against brute-force versions on small made-up feeds."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from regmarket import defaults, schemas
from regmarket.operators import registrations as reg
from regmarket.streaming import feed_replay

T0 = dt.datetime(2026, 1, 1)


def make_feed(seed: int, n: int = 300):
    """A made-up feed: late arrivals, re-sent copies, corrections, NULLs and exact duplicates."""
    rnd = random.Random(seed)
    fuels = ["PETROL", "PURE EV", "DIESEL", None, "STRONG HYBRID EV"]
    rows = []
    for i in range(n):
        registered = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 70))
        delay = dt.timedelta(minutes=rnd.randint(1, 120))
        if rnd.random() < 0.1:
            delay = dt.timedelta(days=rnd.randint(3, 40))
        received = registered + delay
        row = (i, registered, received, rnd.choice(["NV1", "NV2"]), "Norvana",
               rnd.choice(["MOTOR CAR", "MOTOR CAB", None]), rnd.choice(["ACME ", "acme", "ZED", None]), rnd.choice(fuels))
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
        if rnd.random() < 0.1:
            later = received + dt.timedelta(days=rnd.randint(0, 45), seconds=1)
            rows.append(row[:2] + (later,) + row[3:7] + (rnd.choice(fuels),))
    rnd.shuffle(rows)
    return rows


def seen_max(rows):
    out = []
    for r in rows:
        earlier = [o[1] for o in rows if o[2] < r[2]]
        out.append(max(earlier) if earlier else None)
    return out


def brute_office_month(rows, delay_days=7):
    wm = seen_max(rows)
    on_time = [r for r, w in zip(rows, wm) if w is None or r[1] >= w - dt.timedelta(days=delay_days)]
    first = {}
    for r in sorted(on_time, key=lambda r: (r[2], r[1], r[3], r[7] or "")):
        first.setdefault(r[0], r)
    counts = defaultdict(lambda: [0, 0])
    for r in first.values():
        key = (r[3], r[1].date().replace(day=1))
        counts[key][0] += 1
        counts[key][1] += int(r[7] in defaults.EV_FUELS)
    return {k: tuple(v) for k, v in counts.items()}


def brute_stream_dedup(rows, retention_days=30):
    unique = list(dict.fromkeys(rows))
    wm = seen_max(unique)
    out, emitted = [], set()
    for r, w in sorted(zip(unique, wm), key=lambda x: (x[0][2], str(x[0]))):
        expired = w is not None and r[1] < w - dt.timedelta(days=retention_days)
        if r[0] not in emitted or expired:
            out.append(r)
            emitted.add(r[0])
    return Counter(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_office_month_replay_matches_brute_force(spark, seed):
    rows = make_feed(seed)
    feed = spark.createDataFrame(rows, schemas.REGISTRATIONS)
    got = {(r["office_code"], r["month_start"]): (r["registrations"], r["ev"])
           for r in feed_replay.office_month_counts(feed).collect()}
    assert got == brute_office_month(rows)


@pytest.mark.parametrize("seed", [3, 4])
def test_stream_dedup_replay_matches_brute_force(spark, seed):
    rows = make_feed(seed)
    feed = spark.createDataFrame(rows, schemas.REGISTRATIONS)
    got = Counter(tuple(r) for r in feed_replay.forwarded_records(feed).collect())
    assert got == brute_stream_dedup(rows)


def test_watermark_matches_brute_force_with_many_partitions(spark):
    rows = make_feed(5)
    feed = spark.createDataFrame(rows, schemas.REGISTRATIONS).repartition(9)
    expected = dict(zip(((r[0], r[2]) for r in rows), seen_max(rows)))
    got = {(r["reg_id"], r["received_at"]): r["_seen_max"] for r in feed_replay.with_arrival_watermark(feed).collect()}
    assert got == expected


def test_dedup_keeps_latest_record(spark):
    rows = make_feed(6)
    feed = spark.createDataFrame(rows, schemas.REGISTRATIONS)
    latest = {}
    for r in rows:
        if r[0] not in latest or r[2] > latest[r[0]][2]:
            latest[r[0]] = r
    got = {r["reg_id"]: tuple(r) for r in reg.dedup_registrations(feed).collect()}
    assert got == latest


def test_late_registrations(spark):
    rows = [
        (1, dt.datetime(2026, 1, 31, 23, 0), dt.datetime(2026, 2, 5, 23, 59, 59), "NV1", "N", "MOTOR CAR", "A", "PETROL"),
        (2, dt.datetime(2026, 1, 10), dt.datetime(2026, 2, 6, 0, 0), "NV1", "N", "MOTOR CAR", "A", "PETROL"),
        (3, dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 12, 12, 0), "NV1", "N", "MOTOR CAR", "A", None),
    ]
    out = reg.late_registrations(spark.createDataFrame(rows, schemas.REGISTRATIONS)).collect()
    assert [tuple(r) for r in out] == [("NV1", dt.date(2026, 1, 1), 3, 1, 1 / 3, 27)]


def test_approximations_stay_within_bounds(spark):
    rows = make_feed(7, n=2000)
    feed = spark.createDataFrame(rows, schemas.REGISTRATIONS)
    exact = Counter()
    ids = defaultdict(set)
    for r in rows:
        ids[(r[3], r[1].date().replace(day=1))].add(r[0])
    for row in reg.approx_distinct_registrations(feed).collect():
        true = len(ids[(row["office_code"], row["month_start"])])
        assert abs(row["distinct_regs"] - true) <= 0.1 * true
    per_month = defaultdict(Counter)
    for r in rows:
        name = r[6].strip().upper() if r[6] is not None else None
        per_month[r[1].date().replace(day=1)][name] += 1
    got = {(r["month_start"], r["maker"]): r["est_count"] for r in reg.top_makers_by_month(feed).collect()}
    for month, counts in per_month.items():
        n = sum(counts.values())
        for maker, c in counts.items():
            if maker is not None and c >= 0.01 * n:
                assert abs(got[(month, maker)] - c) <= 0.002 * n
    for (month, maker), est in got.items():
        assert per_month[month][maker] >= 0.005 * sum(per_month[month].values())
    exact.clear()


def test_negative_delay_truncates_toward_zero(spark):
    rows = [(1, dt.datetime(2026, 1, 10, 12, 0), dt.datetime(2026, 1, 10, 0, 0), "NV1", "N", "MOTOR CAR", "A", None)]
    out = reg.late_registrations(spark.createDataFrame(rows, schemas.REGISTRATIONS)).first()
    assert out["max_delay_days"] == 0 and out["late"] == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_lie_within_rank_tolerance(spark, data_root, folder_name):
    from regmarket.plans import feed
    folder = f"{data_root}/{folder_name}"
    volumes = defaultdict(list)
    for r in reg.office_month_volumes(feed.registrations_dedup(spark, folder)).collect():
        volumes[r["month_start"]].append(r["records"])
    for row in feed.approx_office_volume_quantiles(spark, folder).collect():
        values = sorted(volumes[row["month_start"]])
        n = len(values)
        assert row["offices"] == n
        tolerance = max(1, 0.01 * n)
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tolerance, (q, got, values)
