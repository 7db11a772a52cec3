"""Report checks on the real listings against plain-Python versions of their rules."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from regmarket import defaults
from regmarket.plans import ingest
from regmarket.sources.workbooks import decode_workbook
from test_batch_transform_brute_force import python_facts

MONTHS = {name: i + 1 for i, name in enumerate(defaults.MONTH_ABBREVIATIONS)}
MONTHS.update({name: i + 1 for i, name in enumerate(defaults.MONTH_NAMES)})


def load(folder):
    files = []
    for row in pq.read_table(f"{folder}/report_files.parquet").to_pylist():
        if not row["path"].endswith(".xlsx"):
            continue
        ok, error, title, headers, rows = decode_workbook(row["content"])
        files.append({"path": row["path"], "time": row["modification_time"], "readable": ok, "error": error,
                      "title": title, "headers": headers,
                      "facts": python_facts(row["path"], row["content"]) if error is None else None})
    return files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, load(folder)


def test_latest_and_revisions(spark, case):
    folder, files = case
    by_title = defaultdict(list)
    for f in files:
        if f["error"] is None and f["title"] is not None:
            by_title[f["title"]].append(f)
    expected_latest, expected_revisions = {}, Counter()
    for title, copies in by_title.items():
        key = lambda f: (f["time"], f["path"])
        latest, first = max(copies, key=key), min(copies, key=key)
        sets = {frozenset(Counter((b, fu, c) for _, _, b, fu, c, _, _ in f["facts"]).items()) for f in copies}
        expected_latest[title] = (latest["path"], len(copies), len(sets) > 1)
        if len(copies) >= 2:
            sums = defaultdict(lambda: [0, 0])
            for i, f in enumerate((first, latest)):
                for _, _, b, fu, c, _, _ in f["facts"]:
                    sums[(b, fu)][i] += c
            for (b, fu), (old, new) in sums.items():
                if old != new:
                    expected_revisions[(title, b, fu, old, new, new - old)] += 1
    got = {r["title"]: (r["path"], r["copies"], r["differs"]) for r in ingest.latest_report_files(spark, folder).collect()}
    assert got == expected_latest
    assert Counter(tuple(r) for r in ingest.report_revisions(spark, folder).collect()) == expected_revisions


def test_catalog_and_fuel_labels(spark, case):
    folder, files = case
    expected_catalog = {}
    for f in files:
        if f["readable"]:
            name = None if f["title"] is None else "".join(
                ch for ch in f["title"] if ch not in defaults.FORBIDDEN_FILE_NAME_CHARS) + ".xlsx"
            expected_catalog[f["path"]] = (f["title"], name, name == f["path"].rsplit("/", 1)[-1])
    got = {r["path"]: (r["title"], r["file_name"], r["matches"]) for r in ingest.report_catalog(spark, folder).collect()}
    assert got == expected_catalog
    per_header = defaultdict(set)
    for f in files:
        if f["error"] is None:
            for i, h in enumerate(f["headers"]):
                if i != 1 and h is not None:
                    per_header[h].add(f["path"])
    expected = {h: (h.replace("\xa0", "").strip(), h.replace("\xa0", "").strip() in defaults.EV_FUELS, len(paths))
                for h, paths in per_header.items()}
    got = {r["raw_header"]: (r["fuel"], r["is_ev"], r["files"]) for r in ingest.fuel_label_inventory(spark, folder).collect()}
    assert got == expected


def test_missing_reports(spark, case):
    folder, files = case
    offices = [o for o in pq.read_table(f"{folder}/rto_offices.parquet").to_pylist() if o["state"] == "Norvana"]
    months = [(2025, m) for m in range(7, 13)] + [(2026, m) for m in range(1, 7)]
    received = set()
    for f in files:
        if f["error"] is None:
            title = f["title"] or ""
            office = re.search(r"\bof\s+(.+?)\s*,\s*Norvana", title, re.IGNORECASE)
            period = re.search(r"\(([A-Za-z]+)[,\s]+(\d{4})\)", title)
            if office and period and period.group(1).upper() in MONTHS:
                received.add((office.group(1).strip().replace("\xa0", " "), int(period.group(2)),
                              MONTHS[period.group(1).upper()]))
    expected = {(o["office_code"], y, m) for o in offices for y, m in months
                if (o["office_label"], y, m) not in received}
    got = {(r["office_code"], r["year"], r["month"]) for r in ingest.missing_reports(spark, folder).collect()}
    assert got == expected


def test_download_delay_matches_python(spark, case):
    import calendar
    folder, files = case
    first = {}
    for f in files:
        if f["error"] is None and f["title"] is not None:
            if f["title"] not in first or (f["time"], f["path"]) < (first[f["title"]]["time"], first[f["title"]]["path"]):
                first[f["title"]] = f
    delays = defaultdict(list)
    for title, f in first.items():
        office = re.search(r"\bof\s+(.+?)\s*,\s*Norvana", title, re.IGNORECASE)
        period = re.search(r"\(([A-Za-z]+)[,\s]+(\d{4})\)", title)
        if not office or not period or period.group(1).upper() not in MONTHS:
            continue
        year, month = int(period.group(2)), MONTHS[period.group(1).upper()]
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        delays[office.group(1).strip()].append((f["time"].date() - end).days)
    expected = {rto: (len(d), pytest.approx(sum(d) / len(d)), max(d), sum(1 for x in d if x > 30))
                for rto, d in delays.items()}
    got = {r["rto"]: tuple(r)[1:] for r in ingest.report_download_delay(spark, folder).collect()}
    assert got == expected
