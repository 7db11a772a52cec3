"""Tables replaced as a whole, and the jobs that repair, plan, join and publish the reports.

All rows are made up for the test, with the expected ones worked out by hand.
"""

import datetime as dt

import pytest

from regmarket import schemas
from regmarket.operators import history, reports
from regmarket.plans import refresh
from regmarket.session import small_shuffle_tasks

FILES = ("path string, modification_time timestamp_ntz, error string, title string, rto string, month string, "
         "year string, facts array<struct<brand:string,fuel:string,count:bigint>>")


def day(month, number):
    return dt.datetime(2026, month, number)


def test_more_rows_are_dealt_to_more_tasks(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(key) for key in keys]
    for rows, partitions in ((1000, "8"), (50_000_000, "100")):
        with pytest.raises(ZeroDivisionError), small_shuffle_tasks(spark, rows):
            assert [spark.conf.get(key) for key in keys] == [partitions, "8m"]
            raise ZeroDivisionError
        assert [spark.conf.get(key) for key in keys] == before


def test_tables_are_read_in_small_tasks(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    with small_shuffle_tasks(spark, 1000):
        assert spark.conf.get(key) == "8m"
    assert spark.conf.get(key) == before


def test_each_office_month_comes_from_one_source(spark):
    files = spark.createDataFrame([
        ("a", day(3, 1), None, "t", "A - N1", "January", "2026", [("K", "PETROL", 2)]),
        ("b", day(3, 2), None, "t", "A - N1", "JAN", "2026", [("K", "PETROL", 3), ("K2", "DIESEL", 4), (None, "PURE EV", 1)]),
        ("c", day(3, 3), None, "t", "A - N1", "JAN", "2026", [])], FILES)
    loads = spark.createDataFrame([
        ("t", "A - N1", "K", "PETROL", 50, "1", "2026", "b1"), ("t", "A - N1", "K", "PETROL", 6, "2", "2026", "b2"),
        ("t", "A - N1", "K", "PETROL", 60, "FEB", "2026", "b1"), ("t", "A - N1", "Z", "PURE EV", None, "FEB", "2026", "b2"),
        ("t", "UNKNOWN", "K", "PETROL", 1, "FEB", "2026", "b2"), ("t", "A - N1", "K", "PETROL", 1, "FEB", "UNKNOWN", "b2")], schemas.STORED)
    feed = spark.createDataFrame([(n, day(month, 5), day(month, 6), "N1", state, kind, "K2", "PURE EV") for n, (month, state, kind) in enumerate(
        [(2, "Norvana", "MOTOR CAR"), (3, "Norvana", "MOTOR CAR"), (3, "Norvana", "MOTOR CAR"), (3, "Estavia", "MOTOR CAR"),
         (3, "Norvana", "BUS")])], schemas.REGISTRATIONS)
    aliases = spark.createDataFrame([("K2", "K")], "alias string, canonical string")
    got = {tuple(row) for row in history.market_history(files, loads, feed, aliases, "Norvana").collect()}
    jan, feb, mar = (dt.date(2026, month, 1) for month in (1, 2, 3))
    assert got == {("N1", jan, "K", "ICE", 7, "report"), ("N1", jan, None, "EV", 1, "report"), ("N1", feb, "K", "ICE", 6, "stored"),
                   ("N1", feb, "Z", "EV", 0, "stored"), ("N1", mar, "K", "EV", 2, "records")}


def test_records_of_reported_months_only_show_which_record_is_current(spark, monkeypatch):
    files = spark.createDataFrame([("a", day(3, 1), None, "t", "A - N1", "JAN", "2026", [("K", "PETROL", 2)])], FILES)
    feed = spark.createDataFrame([(key, registered, received, office, "Norvana", "MOTOR CAR", maker, "PETROL") for key, registered, received, office, maker in (
        (1, day(2, 5), day(2, 6), "N1", "moved to a reported month"), (1, day(1, 5), day(2, 7), "N1", "Z"),
        (2, day(1, 5), day(2, 6), "N1", "Z"), (2, day(2, 5), day(2, 7), "N1", "moved from it"),
        (3, day(1, 5), day(2, 6), "N1", "Z"), (3, day(1, 5), day(2, 6), "N2", "same time, greater office"),
        (4, day(1, 5), day(2, 6), "N1", "reported"), (5, day(1, 5), day(2, 6), "N2", None))], schemas.REGISTRATIONS)
    reduced, dedup = [], history.reg.dedup_registrations
    monkeypatch.setattr(history.reg, "dedup_registrations", lambda rows: reduced.append(rows) or dedup(rows))
    rows = history.market_history(files, spark.createDataFrame([], schemas.STORED), feed, spark.createDataFrame([("K2", "K")], "alias string, canonical string"), "Norvana")
    assert {(row.office_code, row.month_start.month, row.brand, row.total_vehicles) for row in rows.collect()} == {
        ("N1", 1, "K", 2), ("N1", 2, "moved from it", 1), ("N2", 1, "same time, greater office", 1), ("N2", 1, None, 1)}
    assert {row.maker for row in reduced[0].collect()} == {"moved to a reported month", "moved from it", "same time, greater office", None}


def test_history_reduces_the_feed_once(spark):
    files = spark.createDataFrame([("a", day(3, 1), None, "t", "A - N1", "JAN", "2026", [("K", "PETROL", 2)])], FILES)
    loads = spark.createDataFrame([("t", "A - N1", "K", "PETROL", 6, "2", "2026", "b2")], schemas.STORED)
    feed = spark.createDataFrame([(1, day(3, 5), day(3, 6), "N1", "Norvana", "MOTOR CAR", "K", "PURE EV")], schemas.REGISTRATIONS)
    rows = history.market_history(files, loads, feed, spark.createDataFrame([("K2", "K")], "alias string, canonical string"), "Norvana")
    sources = rows._jdf.queryExecution().optimizedPlan().toString()
    assert sources.count("Aggregate [reg_id") == 1


def test_reports_and_loads_are_dealt_out_to_pick_the_latest(spark, scratch):
    files = [("a", day(3, 1), None, "t", "A - N1", "JAN", "2026", [("K", "PETROL", 2)])]
    loads = [("t", "A - N1", "K", "PETROL", 6, "2", "2026", "b2")]
    for rows, schema, name in ((files, FILES, "files"), (loads, schemas.STORED, "loads")):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
    rows = history.market_history(
        spark.read.parquet(f"{scratch}/files"), spark.read.parquet(f"{scratch}/loads"), spark.createDataFrame([], schemas.REGISTRATIONS),
        spark.createDataFrame([("K2", "K")], "alias string, canonical string"), "Norvana")
    assert {(row.brand, row.total_vehicles, row.source) for row in rows.collect()} == {("K", 2, "report"), ("K", 6, "stored")}
    joins = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "_newest" in line and "HashJoin" in line]
    assert joins and all("ShuffledHashJoin" in join and "BuildRight" in join for join in joins)


def test_plan_lists_missing_and_changed_reports(spark):
    manifest = spark.createDataFrame([("N1", "A - N1", 2026, month, "t") for month in (1, 2, 3)],
                                     "office_code string, office_label string, year int, month int, title string")
    files = spark.createDataFrame([("a", day(2, 10), None, "t", "A - N1", "JAN", "2026", []), ("b", day(2, 3), None, "t", "A - N1", "JAN", "2026", []),
                                   ("c", day(3, 10), None, "t", "A - N1", "FEB", "2026", [])], FILES)
    feed = spark.createDataFrame([(1, day(1, 5), day(2, 11), "N1", "x", "MOTOR CAR", None, None), (2, day(1, 5), day(2, 10), "N1", "x", "MOTOR CAR", None, None),
                                  (3, day(2, 5), day(4, 1), "N1", "x", "BUS", None, None)], schemas.REGISTRATIONS)
    assert [tuple(row) for row in reports.download_plan(manifest, files, feed).collect()] == [
        ("N1", "A - N1", 2026, 1, "changed", day(2, 10), 1), ("N1", "A - N1", 2026, 3, "missing", None, 0)]


def test_raw_data_for_a_choice_and_for_none(spark):
    rows = [("R", "K", "EV", n, None, None, date, label) for n, (date, label) in enumerate(
        [(dt.date(2025, 1, 1), "JAN-25"), (dt.date(2025, 2, 1), "FEB-25"), (dt.date(2024, 1, 1), "JAN-24"), (None, None)])]
    facts = spark.createDataFrame(rows, schemas.FACTS)
    chosen = lambda *choice: sorted(row["count"] for row in refresh.raw_data_view(facts, *choice).collect())
    assert chosen([2025]) == [0, 1] and chosen([]) == [0, 1, 2] and chosen([1999]) == [0, 1, 2, 3]
    assert chosen([2025], ["JAN-24"]) == [2] and chosen([2025], []) == [0, 1, 2, 3]
