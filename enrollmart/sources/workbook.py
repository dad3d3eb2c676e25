"""Spreadsheet workbooks (.xlsx): the first sheet of every workbook in a folder, read on the executors.

There is no Excel data source in Spark, so the files are listed and loaded
with the ``binaryFile`` source and each one is parsed inside ``mapInPandas``
with the standard library's ``zipfile`` and ``xml.etree`` (a workbook is a
zip of XML parts).  A workbook cannot be split, so the parallelism is one
task per file.  Its sheet is read as a stream and handed on in batches of
rows, so memory holds the compressed file, its table of shared texts and one
batch, however long the sheet is.  Rows in the plain form that spreadsheet
programs write are taken apart by one pattern, which is several times faster
than building XML elements; any other row goes through the XML parser.  The
first row is the header; every cell is returned as its stored text, blank
cells as null.
"""

from __future__ import annotations

import functools
import io
import itertools
import re
import sys
import zipfile
from collections.abc import Generator, Iterable, Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark import cloudpickle

# Ship this module to the Python workers by value, so they need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# How a sheet begins whose text can be cut into rows: UTF-8, with the spreadsheet namespace as the default one.
_PLAIN_SHEET = re.compile(
    rb"""(?:\xef\xbb\xbf)?(?:<\?xml(?:\s+(?:version|standalone)=["']\S+?["']|\s+encoding=["'](?:utf|UTF)-8["'])*\s*\?>)?\s*"""
    rb"<worksheet(?:\s[^<>]*)?\sxmlns=." + _MAIN[1:-1].encode() + rb"""["']"""
)
_PLAIN_ROW = re.compile(r'\s*<row r="([0-9]+)"[^<>]*(?<!/)>')
# Column, kind, value and inline text. Empty texts and character references are left to the XML parser.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="([a-zA-Z]+)")?'
    r'(?:/>|>(?:<v>([^<&]+)</v>|<is><t(?: xml:space="preserve")?>([^<&]+)</t></is>)</c>)'
)
BLOCK_CHARS = 1 << 18
BATCH_ROWS = 10_000


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheets use for characters XML cannot hold."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


@functools.cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(book.iter(f"{_MAIN}sheet"))
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook names no first sheet")


def _closed(part, tag: str) -> Iterator[ET.Element]:
    """The elements called ``tag`` of an XML part as they end; each is forgotten once the next one is asked for."""
    steps = ET.iterparse(part, events=("start", "end"))
    parents: list[ET.Element] = []
    for event, node in steps:
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == tag:
            yield node
            node.clear()
            if parents:
                parents[-1].remove(node)


def _cell_text(cell: ET.Element, shared: Sequence[str]) -> str | None:
    kind, value = cell.get("t"), cell.find(f"{_MAIN}v")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _unescape(_text_of(node)) if node is not None else None
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return _unescape(value.text) if kind == "str" else value.text


# A row's number, if it states one, and its cells by column.
Row = tuple[str | None, dict[int, str | None]]


def _parsed(rows: Iterable[ET.Element], shared: Sequence[str]) -> Iterator[Row]:
    for row in rows:
        cells: dict[int, str | None] = {}
        for place, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = cell.get("r")
            cells[_column_index(_CELL_REF.match(ref).group(1)) if ref else place] = _cell_text(cell, shared)
        yield row.get("r"), cells


def _plain_row(text: str, shared: Sequence[str]) -> Row | None:
    """The row that ``text`` holds up to its end tag; None when it is not all in the plain form."""
    begin, cells = _PLAIN_ROW.match(text), _PLAIN_CELL.findall(text)
    if begin is None or "_x" in text or len(cells) != text.count("<c"):
        return None
    return begin.group(1), {
        _column_index(column): (inline if kind == "inlineStr" else shared[int(value)] if kind == "s" and value else value) or None
        for column, kind, value, inline in cells
    }


def _cut_rows(part: zipfile.ZipExtFile, shared: Sequence[str]) -> Generator[Row, None, int | None]:
    """The rows of a sheet whose text can be cut at their end tags.

    Returns None at the sheet's end, else the number of rows before a place
    where an end tag could be mere text, as in a comment.
    """
    if not _PLAIN_SHEET.match(part.peek(4096)):
        return 0
    # Like an XML parser, the text layer turns every line end into a line feed.
    text = io.TextIOWrapper(part, "utf-8-sig")
    start, tag, rest = text.read(BLOCK_CHARS).partition("<sheetData>")
    if not tag or "<!" in start:
        return 0
    done, more = 0, True
    while more:
        if "<!" in rest:
            return done
        *rows, rest = rest.split("</row>")
        for row in rows:
            plain = _plain_row(row, shared)
            whole = f"{start}{tag}{row}</row></sheetData></worksheet>"
            for found in [plain] if plain else _parsed(ET.fromstring(whole).iter(f"{_MAIN}row"), shared):
                done += 1
                yield found
        more = text.read(BLOCK_CHARS)
        rest += more
    # What follows the last end tag closes the sheet, and may hold rows without cells.
    yield from _parsed(ET.fromstring(f"{start}{tag}{rest}").iter(f"{_MAIN}row"), shared)
    return None


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The first sheet's rows in order, as lists of cell text (None for blank); rows left out of the file are empty."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                shared = [_unescape(_text_of(si)) for si in _closed(part, f"{_MAIN}si")]
        path = _first_sheet_path(zf)

        def rows() -> Iterator[Row]:
            with zf.open(path) as part:
                stopped = yield from _cut_rows(part, shared)
            if stopped is not None:
                with zf.open(path) as part:
                    yield from itertools.islice(_parsed(_closed(part, f"{_MAIN}row"), shared), stopped, None)

        done = 0
        for number, cells in rows():
            for _ in range(done, int(number or done + 1) - 1):
                done += 1
                yield []
            done += 1
            yield list(map(cells.get, range(max(cells) + 1 if cells else 0)))


def workbook_batches(name: str, content: bytes, columns: Sequence[str], batch_rows: int = BATCH_ROWS) -> Iterator[pd.DataFrame]:
    """The named columns of a workbook's first sheet, at most ``batch_rows`` rows at a time."""
    rows = sheet_rows(content)
    header = next(rows, None)
    if header is None:
        return
    place = {h or "": i for i, h in enumerate(header)}
    places = [place.get(c, len(header)) for c in columns]
    first = 1
    while batch := list(itertools.islice(rows, batch_rows)):
        cells = {c: [r[i] if i < len(r) and i < len(header) else None for r in batch] for c, i in zip(columns, places)}
        yield pd.DataFrame({"source_file": name, "line": range(first, first + len(batch)), **cells})
        first += len(batch)


def _parse_files(batches: Iterator[pd.DataFrame], root: str, columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            at = path.find(root + "/")
            name = path[at + len(root) + 1:] if at >= 0 else path
            try:
                yield from workbook_batches(name, bytes(content), columns)
            except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError, IndexError) as exc:
                raise ValueError(f"cannot read workbook {name}: {exc}") from exc


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Every .xlsx under ``folder``: (source_file, line, *columns) as text.

    ``source_file`` is the path relative to ``folder``; ``line`` counts sheet
    rows from 1 after the header.  A workbook that cannot be opened fails the
    job with its name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    root = re.sub(r"^[a-z]+:/+", "/", folder).rstrip("/")
    schema = "source_file string, line bigint, " + ", ".join(f"`{c}` string" for c in columns)
    cols = list(columns)
    # Workbooks are not splittable: the file source packs whole files into tasks.
    return files.mapInPandas(lambda it: _parse_files(it, root, cols), schema)
