"""Round trips through CSV and Parquet, appends, merges and incremental loads."""

import datetime as dt

from pyspark.sql import functions as F

from regmarket import schemas
from regmarket.plans import incremental
from workbook_builder import build_workbook, report_cells

NBSP = "\u00a0"

# Text with commas, quotes, apostrophes, no-break spaces and outer spaces, made up for the test.
ROWS = [
    ('Maker Wise Fuel Data  of A, "B" - NV1 , Norvana (JAN,2026)', "A, \"B\" - NV1", " O'HARE MOTORS ", "PURE EV",
     5, "JAN", "2026", "2026-02-01T10:00:00.000000"),
    ("t2", None, "", f"{NBSP}PETROL{NBSP}", None, "FEB", "2026", "b2"),
    ("t3", "line\nbreak", "X", "DIESEL", -3, None, "UNKNOWN", "b2"),
]


def stored_rows(spark):
    return spark.createDataFrame(ROWS, schemas.STORED)


def _listing(spark, files):
    rows = [(p, t, len(c), bytearray(c)) for p, t, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def _report(office, month, rows):
    return build_workbook(report_cells(f"Maker Wise Fuel Data  of {office} , Norvana ({month},2026)",
                                       ["PETROL", "PURE EV"], rows))


def test_incremental_ingest_survives_a_stop(spark, scratch):
    t0 = dt.datetime(2026, 3, 1)
    a = ("file:/l/a.xlsx", t0, _report("X - NV1", "JAN", [[1, "K", 3, 0]]))
    b = ("file:/l/b.xlsx", t0 + dt.timedelta(hours=1), _report("X - NV1", "FEB", [[1, "K", 5, 2]]))
    b_rewritten = ("file:/l/b.xlsx", t0 + dt.timedelta(hours=5), _report("X - NV1", "FEB", [[1, "K", 6, 2]]))
    store = incremental.IngestStore(f"{scratch}/stored", f"{scratch}/ledger")
    incremental.ingest_new_files(spark, _listing(spark, [a]), store, "r1")
    incremental.ingest_new_files(spark, _listing(spark, [a, b]), store, "r2", stop_before_commit=True)
    incremental.ingest_new_files(spark, _listing(spark, [a, b]), store, "r3")
    incremental.ingest_new_files(spark, _listing(spark, [a, b]), store, "r4")
    got = sorted((r["month"], r["fuel"], r["count"], r["batch_id"]) for r in store.committed_rows(spark).collect())
    assert got == [("FEB", "PETROL", 5, "r3"), ("FEB", "PURE EV", 2, "r3"), ("JAN", "PETROL", 3, "r1")]
    incremental.ingest_new_files(spark, _listing(spark, [a, b, b_rewritten]), store, "r5")
    assert store.committed_rows(spark).filter(F.col("batch_id") == "r5").count() == 2


def test_landing_stream_of_workbooks(spark, scratch):
    import os
    from regmarket.plans import ingest
    from regmarket.sources import workbooks
    from regmarket.streaming import report_stream
    land = f"{scratch}/land"
    os.makedirs(f"{land}/2026")
    store = report_stream.ReportStreamStore(f"{scratch}/facts", f"{scratch}/failed", f"{scratch}/decoded",
                                            f"{scratch}/ckpt")
    first = {"2026/a.xlsx": _report("X - NV1", "JAN", [[1, "K", 3, 1]]), "2026/b.xlsx": b"<html>expired</html>"}
    later = {"2026/c.xlsx": _report("Y - NV2", "JAN", [[1, "K", 2, 0]]), "notes.txt": b"skip"}
    for batch in (first, later):
        for name, content in batch.items():
            with open(f"{land}/{name}", "wb") as f:
                f.write(content)
        report_stream.start_landing_stream(spark, land, store).awaitTermination()
    report_stream.start_landing_stream(spark, land, store).awaitTermination()
    got = sorted((r["rto"], r["fuel"], r["count"]) for r in store.facts(spark).collect())
    assert got == [("X - NV1", "PETROL", 3), ("X - NV1", "PURE EV", 1), ("Y - NV2", "PETROL", 2)]
    assert [r["path"].rsplit("/", 1)[-1] for r in store.failures(spark).collect()] == ["b.xlsx"]
    batch = ingest.decoded_files(workbooks.scan_report_folder(spark, land, recursive=True), "Norvana")
    assert batch.count() == 3
