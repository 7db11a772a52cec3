"""Builds small .xlsx workbooks for tests, by hand, with the standard library only.

Cells are given as {"B5": value}; strings may be written as shared strings or
inline strings, and numbers as numbers or as text.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class Text(str):
    """A value to be stored as a string cell even when it looks like a number."""


def _ref_key(ref: str):
    m = re.fullmatch(r"([A-Z]+)(\d+)", ref)
    col = 0
    for ch in m.group(1):
        col = col * 26 + ord(ch) - 64
    return int(m.group(2)), col


def build_workbook(cells: dict, shared_strings: bool = True, sheet_name: str = "reportTable") -> bytes:
    rows: dict[int, list] = {}
    for ref in sorted(cells, key=_ref_key):
        rows.setdefault(_ref_key(ref)[0], []).append(ref)
    strings: list[str] = []
    body = []
    for r in sorted(rows):
        parts = []
        for ref in rows[r]:
            value = cells[ref]
            if value is None:
                continue
            if isinstance(value, (int, float)) and not isinstance(value, bool) and not isinstance(value, Text):
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif shared_strings:
                strings.append(str(value))
                parts.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>')
        body.append(f'<row r="{r}">{"".join(parts)}</row>')
    sheet = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>'
             + "".join(body) + "</sheetData></worksheet>")
    workbook = (f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS}" xmlns:r="{REL_NS}">'
                f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    wb_rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships '
               'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
               '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
               'Target="worksheets/sheet1.xml"/>'
               '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" '
               'Target="sharedStrings.xml"/></Relationships>')
    root_rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships '
                 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                 '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                 'Target="xl/workbook.xml"/></Relationships>')
    sst = (f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{NS}" count="{len(strings)}">'
           + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0" encoding="UTF-8"?><Types '
                   'xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", wb_rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return out.getvalue()


def report_cells(title: str, headers: list, rows: list[list], totals: list | None = None) -> dict:
    """A report sheet: title in A1, banner rows 2-3, headers from C4, data from row 5."""
    cells = {"A1": title, "A2": "S No", "B2": "Maker", "C2": "Fuel"}
    for i, h in enumerate(headers):
        cells[f"{chr(67 + i)}4"] = h
    r = 5
    for row in rows:
        for i, v in enumerate(row):
            cells[f"{chr(65 + i)}{r}"] = v
        r += 1
    if totals:
        for i, v in enumerate(totals):
            cells[f"{chr(67 + i)}{r}"] = v
    return cells
