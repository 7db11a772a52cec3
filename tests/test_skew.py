"""Hot keys: results stay exact and the plans pre-aggregate before shuffling."""

import datetime as dt

from pyspark.sql import functions as F

from regmarket import schemas
from regmarket.operators import registrations as reg
from regmarket.streaming import feed_replay

T0 = dt.datetime(2026, 2, 1, 8, 0)


def hot_feed(spark, copies=5000):
    # Made-up feed: registration 1 is re-sent `copies` times (a third or more of all rows), then corrected once.
    hot = [(1, T0, T0 + dt.timedelta(minutes=5), "NV1", "Norvana", "MOTOR CAR", "A", "PETROL")] * copies
    fix = [(1, T0, T0 + dt.timedelta(days=2), "NV1", "Norvana", "MOTOR CAR", "A", "PURE EV")]
    rest = [(i, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 3), "NV2", "Norvana", "MOTOR CAR", "B",
             "DIESEL") for i in range(2, 2000)]
    return spark.createDataFrame(hot + fix + rest, schemas.REGISTRATIONS).repartition(8)


def test_hot_registration_dedup(spark):
    feed = hot_feed(spark)
    current = reg.dedup_registrations(feed)
    assert current.count() == 1999
    assert current.filter(F.col("reg_id") == 1).first()["fuel"] == "PURE EV"
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    forwarded = feed_replay.forwarded_records(feed)
    assert forwarded.filter(F.col("reg_id") == 1).count() == 1
    counts = {r["office_code"]: r["registrations"] for r in feed_replay.office_month_counts(feed).collect()}
    assert counts == {"NV1": 1, "NV2": 1998}
