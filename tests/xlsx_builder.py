"""Write minimal SpreadsheetML packages for tests (values only)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _cell_xml(ref: str, value, strings: list[str]) -> str:
    if value is None:
        return ""
    if isinstance(value, tuple):
        kind, payload = value
        if kind == "error":
            return f'<c r="{ref}" t="e"><v>{escape(payload)}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(payload)}</t></is></c>'
        if kind == "formula":
            return f'<c r="{ref}"><f>SUM(A1:A2)</f><v>{payload}</v></c>'
        if kind == "formula_str":
            return f'<c r="{ref}" t="str"><f>A1</f><v>{escape(payload)}</v></c>'
        if kind == "bool":
            return f'<c r="{ref}" t="b"><v>{1 if payload else 0}</v></c>'
        if kind == "rich":
            runs = "".join(f"<r><t xml:space=\"preserve\">{escape(p)}</t></r>" for p in payload)
            strings.append(None)
            idx = len(strings) - 1
            strings[idx] = ("rich", runs)
            return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    strings.append(str(value))
    return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'


def build(sheets: list[tuple[str, dict[int, list]]], reverse_parts: bool = True) -> bytes:
    """sheets: (name, {row_idx: [cells...]}) in tab order; parts are numbered in reverse."""
    strings: list = []
    parts = []
    n = len(sheets)
    for tab, (name, rows) in enumerate(sheets):
        number = n - tab if reverse_parts else tab + 1
        body = []
        for r in sorted(rows):
            cells = "".join(_cell_xml(f"{col_name(c)}{r + 1}", v, strings) for c, v in enumerate(rows[r]))
            body.append(f'<row r="{r + 1}">{cells}</row>')
        xml = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
        parts.append((name, number, xml))
    sst_items = []
    for s in strings:
        if isinstance(s, tuple):
            sst_items.append(f"<si>{s[1]}</si>")
        else:
            sst_items.append(f'<si><t xml:space="preserve">{escape(s)}</t></si>')
    sst = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">{"".join(sst_items)}</sst>'
    sheet_elems = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{number}"/>' for i, (name, number, _) in enumerate(parts)
    )
    workbook = f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheet_elems}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{number}" Type="{REL}/worksheet" Target="worksheets/sheet{number}.xml"/>' for _, number, _ in parts
    )
    rels += f'<Relationship Id="rId999" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("_rels/.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>')
        zf.writestr("xl/sharedStrings.xml", sst)
        for _, number, xml in parts:
            zf.writestr(f"xl/worksheets/sheet{number}.xml", xml)
    return buf.getvalue()
