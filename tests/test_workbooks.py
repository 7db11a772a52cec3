"""Decoding report workbooks and turning them into facts."""

import glob
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from regmarket.operators import dashboard, enrich, reshape
from regmarket.plans import ingest
from regmarket.sources import workbooks
from workbook_builder import Text, build_workbook, report_cells

NBSP = "\u00a0"
TITLE = "Maker Wise Fuel Data  of AKLUJ - NV45 , Norvana (FEB,2026)"

# A made-up report: the maker names and counts are invented for the test.
SAMPLE = report_cells(
    TITLE,
    [f"{NBSP}PETROL{NBSP}", "DIESEL", "PURE EV"],
    [
        [1, "TATA MOTORS LTD", 10, 0, 4, 14],
        [2, "MARUTI UDYOG LTD", 20, None, Text("x"), 20],
        [3, "HYUNDAI MOTOR INDIA LTD", 2.7, -1, Text("3"), 4.7],
        [4, "O'HARE MOTORS", Text("1,234"), 5, 0.5, 1239.5],
    ],
    totals=[1266.7, 4, 7.5, 1278.2],
)
SAMPLE["F2"] = "TOTAL"

EXPECTED = sorted([
    ("TATA MOTORS LTD", "PETROL", 10), ("TATA MOTORS LTD", "PURE EV", 4),
    ("MARUTI UDYOG LTD", "PETROL", 20), ("HYUNDAI MOTOR INDIA LTD", "PETROL", 2),
    ("HYUNDAI MOTOR INDIA LTD", "PURE EV", 3), ("O'HARE MOTORS", "DIESEL", 5),
])

# Aliases of the sample's makers, made up for the test.
ALIASES = [("TATA MOTORS LTD", "TATA MOTORS"), ("MARUTI UDYOG LTD", "MARUTI SUZUKI")]


def listing(spark, files):
    rows = [(p, __import__("datetime").datetime(2026, 3, 1, 10, 0, i), len(c), bytearray(c))
            for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_decode_sample_by_hand():
    ok, error, title, headers, rows = workbooks.decode_workbook(build_workbook(SAMPLE))
    assert ok and error is None and title == TITLE
    # The header row ends at its last named cell, so the unlabelled total column is cut.
    assert headers == [None, None, f"{NBSP}PETROL{NBSP}", "DIESEL", "PURE EV"]
    assert rows[0] == (5, ["1", "TATA MOTORS LTD", "10", "0", "4"])
    assert rows[-1] == (9, [None, None, "1266.7", "4", "7.5"])


def test_hand_written_sheet_xml():
    # Sheet XML written by hand: rich-text shared string, inline string, error cell,
    # a cell without a reference, and skipped rows and columns.
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
             '<row r="4"><c r="C4" t="inlineStr"><is><t>PETROL</t></is></c><c t="s"><v>1</v></c></row>'
             '<row r="6"><c r="B6" t="str"><v>ACME</v></c><c r="C6" t="e"><v>#N/A</v></c><c r="D6"><v>7</v></c></row>'
             '</sheetData></worksheet>')
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           '<si><r><t>Maker Wise </t></r><r><t>Fuel Data</t></r><rPh><t>x</t></rPh></si>'
           '<si><t>DIESEL</t></si></sst>')
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
          '<sheets><sheet name="S" sheetId="1" r:id="rId3"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId3" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="/xl/worksheets/data.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/data.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    ok, error, title, headers, rows = workbooks.decode_workbook(buf.getvalue())
    assert ok and error is None
    assert title == "Maker Wise Fuel Data"
    assert headers == [None, None, "PETROL", "DIESEL"]
    assert rows == [(6, [None, "ACME", None, "7"])]


@pytest.mark.parametrize("content, readable", [
    (b"", False),
    (b"<html><head><title>Session Expired</title></head></html>", False),
    (build_workbook(SAMPLE)[:200], False),
])
def test_unreadable_files(content, readable):
    ok, error, *_ = workbooks.decode_workbook(content)
    assert ok is readable and error


def test_maker_header_fails_but_is_readable():
    cells = dict(SAMPLE)
    cells["B4"] = "Maker"
    ok, error, title, *_ = workbooks.decode_workbook(build_workbook(cells))
    assert ok and error and title == TITLE


def test_sample_facts_and_kpis(spark):
    files = listing(spark, [("file:/in/a.xlsx", build_workbook(SAMPLE))])
    decoded = ingest.decoded_files(files, "Norvana")
    raw = reshape.unpivot_facts(decoded)
    got = sorted((r["brand"], r["fuel"], r["count"]) for r in raw.collect())
    assert got == EXPECTED
    assert {(r["rto"], r["month"], r["year"]) for r in raw.collect()} == {("AKLUJ - NV45", "FEB", "2026")}
    stored = raw.withColumn("batch_id", F.lit("b1"))
    aliases = spark.createDataFrame(ALIASES, "alias string, canonical string")
    facts = enrich.enrich_facts(stored, aliases)
    kpis = dashboard.headline_kpis(facts, "TATA MOTORS").first()
    assert tuple(kpis) == (44, 7, 14, 4)
    pie = dashboard.top_brands_with_others(facts, 6).collect()
    assert len(pie) == 4 and "Others" not in {r["brand"] for r in pie}
    focus = ["TATA MOTORS", "MARUTI SUZUKI", "HYUNDAI MOTOR INDIA LTD"]
    mix = {r["brand"]: r["total_vehicles"] for r in dashboard.office_focus_brands(facts, focus).collect()}
    assert mix["Others"] == 5


def test_shared_and_inline_strings_agree(spark):
    a = workbooks.decode_workbook(build_workbook(SAMPLE, shared_strings=True))
    b = workbooks.decode_workbook(build_workbook(SAMPLE, shared_strings=False))
    assert a == b


def test_folder_case(spark):
    header_only = report_cells("Maker Wise Fuel Data  of X - NV1 , Norvana (JAN,2026)", ["PETROL"], [])
    maker_b4 = dict(SAMPLE)
    maker_b4["B4"] = "Maker"
    files = listing(spark, [
        ("file:/in/a.xlsx", build_workbook(SAMPLE)),
        ("file:/in/a (1).xlsx", build_workbook(SAMPLE)),
        ("file:/in/empty-report.xlsx", build_workbook(header_only)),
        ("file:/in/page.xlsx", b"<html>error</html>"),
        ("file:/in/zero.xlsx", b""),
        ("file:/in/maker.xlsx", build_workbook(maker_b4)),
        ("file:/in/notes.txt", b"hello"),
    ])
    decoded = ingest.decoded_files(files, "Norvana")
    summary = reshape.ingest_summary(decoded).first()
    assert tuple(summary) == (6, 3, 12)
    failed = {r["path"] for r in reshape.failed_reports(decoded).collect()}
    assert failed == {"file:/in/page.xlsx", "file:/in/zero.xlsx", "file:/in/maker.xlsx"}


def test_binary_file_scan(spark, scratch):
    os.makedirs(f"{scratch}/land/sub")
    with open(f"{scratch}/land/a.xlsx", "wb") as f:
        f.write(build_workbook(SAMPLE))
    with open(f"{scratch}/land/sub/b.xlsx", "wb") as f:
        f.write(build_workbook(SAMPLE))
    with open(f"{scratch}/land/c.txt", "wb") as f:
        f.write(b"x")
    scanned = workbooks.scan_report_folder(spark, f"{scratch}/land")
    assert [r["path"].rsplit("/", 1)[-1] for r in scanned.collect()] == ["a.xlsx"]
    facts = reshape.unpivot_facts(ingest.decoded_files(scanned, "Norvana"))
    assert facts.count() == 6


def test_sql_view(spark, data_root):
    from regmarket.plans import dashboard as plans
    plans.register_sql_view(spark, f"{data_root}/sf0.01", "facts_view")
    total = spark.sql("SELECT SUM(Count) AS t FROM facts_view").first()["t"]
    assert total == plans.kpi_total(spark, f"{data_root}/sf0.01").first()[0]


def test_convert_one_named_report(spark, data_root, scratch):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F
    folder = f"{data_root}/sf0.01"
    paths = [r["path"] for r in pq.read_table(f"{folder}/report_files.parquet", columns=["path", "length"]).to_pylist()]
    empty = [r["path"] for r in pq.read_table(f"{folder}/report_files.parquet", columns=["path", "length"]).to_pylist()
             if r["length"] == 0]
    good = sorted(p for p in paths if p.endswith(".xlsx") and p not in empty)[0]
    facts = ingest.convert_report(spark, folder, good, output_csv=f"{scratch}/one_tabular.csv")
    decoded = ingest.decoded_files(ingest.tables.report_files(spark, folder).filter(F.col("path") == good), "Norvana")
    assert sorted(map(tuple, facts.collect())) == sorted(map(tuple, reshape.unpivot_facts(decoded).collect()))
    assert facts.count() > 0
    with pytest.raises(ValueError, match="not found"):
        ingest.convert_report(spark, folder, "file:/nowhere/none.xlsx")
    with pytest.raises(ValueError, match="could not be converted"):
        ingest.convert_report(spark, folder, empty[0])


def test_batch_run_report(spark, scratch):
    files = listing(spark, [("file:/in/a.xlsx", build_workbook(SAMPLE)), ("file:/in/z.xlsx", b"")])
    ingest.run_batch_transform(spark, files, "Norvana", files_table=f"{scratch}/decoded",
                               run_report_path=f"{scratch}/run")
    assert tuple(spark.read.parquet(f"{scratch}/run/summary").first()) == (2, 1, 6)
    assert [r["path"] for r in spark.read.parquet(f"{scratch}/run/failures").collect()] == ["file:/in/z.xlsx"]


def test_every_landed_file_is_accounted_for(spark, scratch):
    good = build_workbook(SAMPLE)
    for folder, name, content in [("x", "r.xlsx", good), ("y", "r.xlsx", good), ("y", "empty.xlsx", b""), ("y", "bad.xlsx", b"<html>"),
                                  ("x", "half.crdownload", b"PK")]:
        os.makedirs(f"{scratch}/land/{folder}", exist_ok=True)
        with open(f"{scratch}/land/{folder}/{name}", "wb") as file:
            file.write(content)
    listing = workbooks.scan_report_folder(spark, f"{scratch}/land", glob="*", recursive=True)
    rows = ingest.convert_landing_files(spark, listing, f"{scratch}/csv", f"{scratch}/failed").collect()
    outcomes = {"/".join(row.path.split("/")[-2:]): row.outcome for row in rows}
    assert len(rows) == 5 and outcomes == {"x/r.xlsx": "converted", "y/r.xlsx": "converted", "y/empty.xlsx": "failed",
                                           "y/bad.xlsx": "failed", "x/half.crdownload": "skipped"}
    csvs = {os.path.dirname(path) for path in glob.glob(f"{scratch}/csv/*/*/*.csv")}
    assert len(csvs) == 2 and all(path.endswith("report=r_tabular.csv") for path in csvs)
    assert spark.read.parquet(f"{scratch}/failed").count() == 2


def test_files_are_not_listed_one_by_one_through_the_jvm(spark, tmp_path, monkeypatch):
    client, calls = spark._jvm._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kwargs: calls.append(1) or send(*args, **kwargs))
    used = []
    for count in (5, 300):
        folder = tmp_path / str(count) / "below"
        folder.mkdir(parents=True)
        for number in range(count):
            (folder / f"{number}.xlsx").write_bytes(b"x" * (number % count))
        calls.clear()
        found = workbooks.scan_report_folder(spark, str(folder.parent), recursive=True)
        used.append(len(calls))
        assert [row.path for row in found.where("length = 0").select("path").collect()] == [f"file:{folder}/0.xlsx"]
        assert found.count() == count and workbooks.scan_report_folder(spark, str(folder.parent)).count() == 0
    assert used[1] < used[0] + 100
