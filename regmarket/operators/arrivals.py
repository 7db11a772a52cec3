"""When records reached the feed: silent offices, how months fill up, and stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import is_ev, month_start
from regmarket.operators.registrations import FEED_COLUMNS

# Sizes of the stored sketches: the logarithm of the registers for distinct ids (1.6 % standard error)
# and the items kept for quantiles (rank errors well under 1 %).
DISTINCT_SIZE = 12
QUANTILE_SIZE = 800


def silent_offices(feed: DataFrame, offices: DataFrame, gap_days: int = 3) -> DataFrame:
    """Stretches of more than ``gap_days`` days (at least 1) in which an office sent no record.

    The time of the whole feed bounds every office, also one that never sent a
    record. Within a day no stretch can be long enough, so the first and last
    record of each office and day are all that is compared.
    """
    spans = (feed.groupBy("office_code", F.to_date("received_at").alias("day"))
             .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("day"))
    whole = feed.agg(F.min("received_at").alias("start"), F.max("received_at").alias("end")).where("start is not null")
    bounds = (feed.select("office_code").union(offices.select("office_code")).distinct().crossJoin(whole)
              .select("office_code", F.explode(F.array("start", "end")).alias("first")).withColumn("last", F.col("first")))
    before = F.lag("last").over(Window.partitionBy("office_code").orderBy("first", "last"))
    stretches = spans.unionByName(bounds).select("office_code", before.alias("silent_from"), F.col("first").alias("silent_until"))
    seconds = F.timestamp_diff("SECOND", F.col("silent_from"), F.col("silent_until"))
    return (stretches.where(F.col("silent_until") > F.col("silent_from") + F.make_dt_interval(F.lit(gap_days)))
            .withColumn("days", F.floor(seconds / 86400).cast("bigint")))


def registration_vintages(feed: DataFrame, ev_fuels=defaults.EV_FUELS) -> DataFrame:
    """Registrations of each month as known on the first day of every later month.

    Of the records of a registration that arrive in one month only the last can
    matter. It counts from the next first of a month on, until a later record
    takes its place, so each adds one where it begins and takes one away where
    it ends, and running sums over these few changes give every count.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("reg_id", "received_at")]
    versions = (feed.groupBy("reg_id", F.add_months(month_start("received_at"), 1).alias("as_of"))
                .agg(F.max(F.struct("received_at", *rest)).alias("r"))
                .select("reg_id", "as_of", month_start("r.registered_at").alias("month_start"),
                        is_ev(F.col("r.fuel"), ev_fuels).cast("bigint").alias("ev")))
    until = F.lead("as_of").over(Window.partitionBy("reg_id").orderBy("as_of"))
    ends = versions.withColumn("until", until).select("month_start", "ev", F.explode(F.array(
        F.struct("as_of", F.lit(1).alias("sign")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("sign")))).alias("at"))
    changes = (ends.where("at.as_of is not null").groupBy("month_start", "at.as_of")
               .agg(F.sum("at.sign").alias("n"), F.sum(F.col("ev") * F.col("at.sign")).alias("ev")))
    last = changes.withColumn("last", F.max("as_of").over(Window.partitionBy()))
    every = last.groupBy("month_start", "last").agg(F.min("as_of").alias("begin")).select(
        "month_start", F.explode(F.expr("sequence(begin, last, interval 1 month)")).alias("as_of"),
        F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("ev"))
    months = changes.unionByName(every).groupBy("month_start", "as_of").agg(F.sum("n").alias("n"), F.sum("ev").alias("ev"))
    so_far = Window.partitionBy("month_start").orderBy("as_of")
    known = months.select("month_start", "as_of", F.sum("n").over(so_far).alias("registrations"), F.sum("ev").over(so_far).alias("ev"))
    at_last = F.max_by("registrations", "as_of").over(Window.partitionBy("month_start"))
    return (known.withColumn("known_share", F.try_divide(F.col("registrations").cast("double"), at_last.cast("double")))
            .where("registrations > 0"))


def feed_summaries(feed: DataFrame) -> DataFrame:
    """One summary per office and month received: records, a sketch of the distinct ids, one of the delays in seconds."""
    delay = F.timestamp_diff("SECOND", F.col("registered_at"), F.col("received_at"))
    return feed.groupBy("office_code", month_start("received_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("reg_id", DISTINCT_SIZE).alias("ids"),
        F.kll_sketch_agg_bigint(delay, QUANTILE_SIZE).alias("delays"))


def summary_of_ranges(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Records, distinct registrations and delays of each office over ranges of months, from their summaries alone."""
    every = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in ranges])
    holding = F.filter(every, lambda r: F.col("month_start").between(r["first_month"], r["last_month"]))
    merged = (summaries.select("*", F.inline(holding)).groupBy("office_code", "first_month", "last_month")
              .agg(F.sum("records").alias("records"), F.hll_union_agg("ids").alias("ids"),
                   F.kll_merge_agg_bigint("delays").alias("delays")))
    return merged.select("office_code", "first_month", "last_month", "records",
                         F.hll_sketch_estimate("ids").cast("double").alias("distinct_regs"),
                         F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5)).alias("delay_p50"),
                         F.kll_sketch_get_quantile_bigint("delays", F.lit(0.95)).alias("delay_p95"))
