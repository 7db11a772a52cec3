"""Report workbooks as a batch and streaming source."""

import os

import pytest

from regmarket.sources import report_source
from regmarket.sources.report_source import ReportFile, ReportWorkbooks
from workbook_builder import build_workbook


@pytest.fixture()
def landing(tmp_path):
    """A landing folder and a function that lands a file there; each file is a minute newer than the last."""
    (tmp_path / "land" / "2026, retry").mkdir(parents=True)
    times = iter(range(1_700_000_000, 1_800_000_000, 60))

    def land(name, content):
        path = tmp_path / "land" / name
        path.write_bytes(content)
        at = next(times)
        os.utime(path, (at, at))
        return f"file:{path}"
    return str(tmp_path / "land"), land


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_batch(spark, landing):
    folder, land = landing
    spark.dataSource.register(ReportWorkbooks)
    good = land("2026, retry/a (1).xlsx", build_workbook({"A1": " title ", "B4": "Maker", "C5": 12.5, "D5": " "}))
    bad = [land("zero.xlsx", b""), land("page.xlsx", b"<html>"), land("cut.xlsx", build_workbook({"A1": "x"})[:60])]
    land("notes.txt", b"not a report")
    land("none.xlsx", build_workbook({}))
    found = rows(spark.read.format("report_workbooks").load(folder))
    assert {row for row in found if row[4] is None} == {
        (good, 1, 1, " title ", None), (good, 4, 2, "Maker", None), (good, 5, 3, "12.5", None), (good, 5, 4, " ", None)}
    failed = [row for row in found if row[4] is not None]
    assert sorted(row[0] for row in failed) == sorted(bad) and all(row[1:4] == (None, None, None) and row[4] for row in failed)
    flat = spark.read.format("report_workbooks").option("recursive", "false").option("glob", "z*").load(folder)
    assert [row["path"] for row in flat.collect()] == bad[:1]


def test_stream_reads_each_file_once_over_restarts(spark, landing, scratch):
    folder, land = landing
    spark.dataSource.register(ReportWorkbooks)

    def run():
        query = (spark.readStream.format("report_workbooks").load(folder).writeStream.format("parquet")
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(f"{scratch}/cells"))
        assert query.awaitTermination(120)
        return rows(spark.read.parquet(f"{scratch}/cells"))
    land("a.xlsx", build_workbook({"A1": "one"}))
    land("zero.xlsx", b"")
    assert len(run()) == 2
    land("b.xlsx", build_workbook({"A1": "two", "B2": 3}))
    assert len(run()) == 4
    assert run() == rows(spark.read.format("report_workbooks").load(folder))


def test_tasks_of_even_size():
    files = [ReportFile(0, str(n), 100_000) for n in range(50)] + [ReportFile(0, "large", 10**9)]
    tasks = [one.value for one in report_source.in_tasks(files)]
    assert sum(tasks, []) == [one.path for one in files] and max(map(len, tasks)) <= 3
    assert len(report_source.in_tasks([ReportFile(0, str(n), 10**9) for n in range(30_000)])) <= report_source.MOST_TASKS
