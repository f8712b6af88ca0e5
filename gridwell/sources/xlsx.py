"""Values-only reader for SpreadsheetML (.xlsx) packages, used inside Spark tasks.

An .xlsx file is a zip of XML parts (ECMA-376).  The workbook part lists sheets in tab order
with relationship ids; the workbook relationships map those ids to sheet parts, whose file
names need not follow tab order.  Cells carry an ``r`` reference (``B3``); empty rows and
cells are omitted from the file.  Strings live in the shared-string table or inline.
Formula cells are read through their cached value; error cells count as empty.

This module decodes one package at a time and yields positional rows; Spark runs it across
files in parallel (see ``gridwell.sources.workbooks``).
"""

from __future__ import annotations

import io
import posixpath
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

# Text values read as missing (empty) cells: the usual missing-value words of data tools.
MISSING_WORDS = frozenset(["NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan", "-nan", "<NA>"])

OK = "ok"
BAD_EXTENSION = "bad_extension"
UNSUPPORTED_FORMAT = "unsupported_format"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"


class UnreadablePackage(Exception):
    """The bytes are not a readable spreadsheet package."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(elem: ET.Element, name: str) -> str | None:
    for key, value in elem.attrib.items():
        if _local(key) == name:
            return value
    return None


def extension_status(path: str) -> str | None:
    """bad_extension / unsupported_format from the file name alone, else None."""
    lower = path.lower()
    if lower.endswith(".xlsx"):
        return None
    if lower.endswith(".xls"):
        return UNSUPPORTED_FORMAT
    return BAD_EXTENSION


def open_package(data: bytes) -> zipfile.ZipFile:
    if not data:
        raise UnreadablePackage("empty file")
    try:
        return zipfile.ZipFile(io.BytesIO(data))
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        raise UnreadablePackage(str(exc)) from exc


def _read_xml(zf: zipfile.ZipFile, name: str) -> ET.Element:
    try:
        return ET.fromstring(zf.read(name))
    except KeyError as exc:
        raise UnreadablePackage(f"missing part {name}") from exc
    except (ET.ParseError, zipfile.BadZipFile, OSError, EOFError, ValueError) as exc:
        raise UnreadablePackage(f"bad part {name}: {exc}") from exc


def _workbook_part(zf: zipfile.ZipFile) -> str:
    """Path of the workbook part, from the package relationships (default xl/workbook.xml)."""
    if "_rels/.rels" in zf.namelist():
        rels = _read_xml(zf, "_rels/.rels")
        for rel in rels:
            if _attr(rel, "Type") and _attr(rel, "Type").endswith("/officeDocument"):
                return _attr(rel, "Target").lstrip("/")
    return "xl/workbook.xml"


def _rels_path(part: str) -> str:
    folder, name = posixpath.split(part)
    return posixpath.join(folder, "_rels", name + ".rels")


def _resolve(base_part: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(posixpath.dirname(base_part), target))


def sheet_list(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """Sheets in tab order as (name, part path), and the shared-strings part (if any)."""
    wb_part = _workbook_part(zf)
    workbook = _read_xml(zf, wb_part)
    rels_name = _rels_path(wb_part)
    targets: dict[str, str] = {}
    shared = None
    if rels_name in zf.namelist():
        for rel in _read_xml(zf, rels_name):
            rid, target, kind = _attr(rel, "Id"), _attr(rel, "Target"), _attr(rel, "Type") or ""
            if rid and target:
                targets[rid] = _resolve(wb_part, target)
                if kind.endswith("/sharedStrings"):
                    shared = targets[rid]
    sheets = []
    for elem in workbook.iter():
        if _local(elem.tag) == "sheet":
            name, rid = _attr(elem, "name"), _attr(elem, "id")
            part = targets.get(rid) if rid else None
            if name is None or part is None:
                raise UnreadablePackage(f"sheet {name!r} has no part")
            sheets.append((name, part))
    if shared is None and "xl/sharedStrings.xml" in zf.namelist():
        shared = "xl/sharedStrings.xml"
    return sheets, shared


def _text_of(elem: ET.Element) -> str:
    """Concatenated text of <t> runs, excluding phonetic runs."""
    parts = []
    for child in elem:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return "".join(parts)


def shared_strings(zf: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None or part not in zf.namelist():
        return []
    root = _read_xml(zf, part)
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def number_text(value: float) -> str:
    """Shortest decimal form of a number, without a trailing ``.0``."""
    text = repr(float(value))
    return text[:-2] if text.endswith(".0") else text


def _cell(c: ET.Element, strings: list[str]) -> tuple[str, float | None] | None:
    """(text, num) of a cell, or None when it is empty."""
    kind = c.get("t", "n")
    value = None
    inline = None
    for child in c:
        tag = _local(child.tag)
        if tag == "v":
            value = child.text
        elif tag == "is":
            inline = _text_of(child)
    if kind == "e":
        return None
    if kind == "s":
        if value is None:
            return None
        try:
            text = strings[int(value)]
        except (ValueError, IndexError) as exc:
            raise UnreadablePackage(f"bad shared string index {value!r}") from exc
        return _text_cell(text)
    if kind == "inlineStr":
        return _text_cell(inline if inline is not None else (value or ""))
    if kind in ("str", "d"):
        return _text_cell(value or "")
    if kind == "b":
        if value is None:
            return None
        return ("TRUE" if value.strip() in ("1", "true") else "FALSE", None)
    if value is None or value.strip() == "":
        return None
    try:
        num = float(value)
    except ValueError:
        return _text_cell(value)
    return (number_text(num), num)


def _text_cell(text: str) -> tuple[str, None] | None:
    if text == "" or text in MISSING_WORDS:
        return None
    return (text, None)


def sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, list]]:
    """Rows of one sheet part as (row_idx, cells), every position up to the last non-blank
    row; cells run from column 0 to the row's last non-empty cell, None for empty cells."""
    try:
        handle = zf.open(part)
    except KeyError as exc:
        raise UnreadablePackage(f"missing part {part}") from exc
    next_row = 0
    try:
        for _event, elem in ET.iterparse(handle, events=("end",)):
            if _local(elem.tag) != "row":
                continue
            r = elem.get("r")
            row_idx = int(r) - 1 if r and r.isdigit() else next_row
            next_row = row_idx + 1
            cells: dict[int, tuple] = {}
            col = 0
            for c in elem:
                if _local(c.tag) != "c":
                    continue
                ref = c.get("r")
                col = column_index(ref) if ref else col
                value = _cell(c, strings)
                if value is not None:
                    cells[col] = value
                col += 1
            elem.clear()
            if not cells:
                continue
            width = max(cells) + 1
            yield row_idx, [cells.get(i) for i in range(width)]
    except (ET.ParseError, zipfile.BadZipFile, OSError, EOFError, ValueError) as exc:
        raise UnreadablePackage(f"bad sheet {part}: {exc}") from exc


def decode(data: bytes, sheets: set[str] | None = None) -> list[tuple[str, int, list]]:
    """All rows of the requested sheets (all sheets when None) as (sheet, row_idx, cells).

    Blank positions between non-blank rows are filled with empty rows; trailing blank rows are
    absent.  Raises UnreadablePackage when any needed part cannot be read.
    """
    zf = open_package(data)
    try:
        listed, shared = sheet_list(zf)
        strings = shared_strings(zf, shared)
        out = []
        for name, part in listed:
            if sheets is not None and name not in sheets:
                continue
            expected = 0
            for row_idx, cells in sheet_rows(zf, part, strings):
                while expected < row_idx:
                    out.append((name, expected, []))
                    expected += 1
                out.append((name, row_idx, cells))
                expected = row_idx + 1
        return out
    finally:
        zf.close()


def inspect(path: str, data: bytes | None, required_sheet: str = "Tables") -> str:
    """Input status of one landing file: bad_extension, unsupported_format, unreadable,
    missing_sheet or ok.  Every part is read once (CRC checked), so truncation is caught, and the
    required sheet is parsed, so no file that is ok is left out when decoding."""
    status = extension_status(path)
    if status is not None:
        return status
    try:
        zf = open_package(data or b"")
        try:
            listed, shared = sheet_list(zf)
            strings = shared_strings(zf, shared)
            if zf.testzip() is not None:
                return UNREADABLE
            for _name, part in listed:
                if part not in zf.namelist():
                    return UNREADABLE
            for name, part in listed:
                if name == required_sheet:
                    for _row in sheet_rows(zf, part, strings):
                        pass
        finally:
            zf.close()
    except (UnreadablePackage, zipfile.BadZipFile, OSError, EOFError, ValueError, RuntimeError):
        return UNREADABLE
    if required_sheet not in [name for name, _ in listed]:
        return MISSING_SHEET
    return OK
