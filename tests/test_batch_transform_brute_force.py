"""Spark's conversion of the listed workbooks against a plain-Python reading of the same rules."""

import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from regmarket.plans import ingest
from regmarket.sources.workbooks import decode_workbook

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def python_count(cell):
    if cell is None:
        return 0
    text = cell.strip()
    if not NUMBER.fullmatch(text):
        return 0
    try:
        return int(Decimal(text))
    except (InvalidOperation, ValueError, OverflowError):
        return 0


def python_facts(path, content, state="Norvana"):
    ok, error, title, headers, rows = decode_workbook(content)
    if error is not None:
        return []
    match = re.search(r"\bof\s+(.+?)\s*,\s*" + re.escape(state), title or "", re.IGNORECASE)
    rto = match.group(1).strip() if match else "UNKNOWN"
    period = re.search(r"\(([A-Za-z]+)[,\s]+(\d{4})\)", title or "")
    month, year = (period.group(1).upper(), period.group(2)) if period else ("UNKNOWN", "UNKNOWN")
    out = []
    for _, cells in rows:
        brand = cells[1]
        if brand is None:
            continue
        for i, header in enumerate(headers):
            if i == 1 or header is None:
                continue
            count = python_count(cells[i])
            if count > 0:
                out.append((title, rto, brand, header.replace("\xa0", "").strip(), count, month, year))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_batch_transform_matches_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    listing = pq.read_table(f"{folder}/report_files.parquet", columns=["path", "content"]).to_pylist()
    expected = Counter()
    for row in listing:
        if row["path"].endswith(".xlsx"):
            expected.update(python_facts(row["path"], row["content"]))
    got = Counter(tuple(r) for r in ingest.batch_transform(spark, folder).collect())
    assert got == expected
