"""Long sheets, streams that touch one student, and forecasts on terms that the model has not seen."""

from __future__ import annotations

import io
import tracemalloc
import zipfile
from xml.etree import ElementTree as ET

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollmart.plans import forecast
from enrollmart.plans import standardize as std
from enrollmart.schema import STAR_TABLES
from enrollmart.sources import workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows: str, shared: str = "", sheet: str | bytes | None = None) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="sheet.xml"/></Relationships>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        zf.writestr("xl/sheet.xml", sheet or f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


def test_a_sheet_keeps_its_cells_gaps_and_lines():
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>age</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>20.0</v></c><c r="D3"><v>9</v></c></row><row><c t="str"><v>x_x0041_</v></c></row>'
    )
    book = _workbook(rows, "<si><t>id</t></si><si><r><t>a</t></r><r><t>b</t></r></si>")
    parts = list(workbook.workbook_batches("f.xlsx", book, ["age", "id", "none"], batch_rows=2))
    assert [len(p) for p in parts] == [2, 1]
    got = [tuple(r) for p in parts for r in p.astype(object).where(p.notna(), None).itertuples(index=False)]
    assert got == [("f.xlsx", 1, None, None, None), ("f.xlsx", 2, "20.0", "ab", None), ("f.xlsx", 3, None, "xA", None)]
    assert list(workbook.workbook_batches("empty.xlsx", _workbook(""), ["id"])) == []


PLAIN = '<row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c></row><row r="2" spans="1:3"><c r="A2" s="1"/><c r="C2" t="s"><v>0</v></c></row>'


def test_plain_rows_are_read_without_building_xml_elements(monkeypatch):
    built = []
    parsed = workbook._cell_text
    monkeypatch.setattr(workbook, "_cell_text", lambda cell, shared: built.append(cell) or parsed(cell, shared))
    assert list(workbook.sheet_rows(_workbook(PLAIN, "<si><t>x</t></si>"))) == [["id"], [None, None, "x"]]
    assert built == []


@pytest.mark.parametrize(
    ("row", "cells"),
    [
        ('<row r="3"><c r="B3" t="str"><v>a &amp; b</v></c></row>', [None, "a & b"]),
        ('<row r="3"><c r="A3" t="str"><f>B1</f><v>sum</v></c><c r="B3" t="inlineStr"><is><t></t></is></c></row>', ["sum", ""]),
        ('<row r="3"><c r="A3" t="inlineStr"><is><t>a\r\nb_x0041_</t></is></c></row>', ["a\nbA"]),
        ('<row r="3"><c r="A3" t="str"><v><![CDATA[</row>]]></v></c></row>', ["</row>"]),
        ('<!-- <row r="9"></row> --><row r="3"><c r="A3"><v>1.50</v></c></row>', ["1.50"]),
        ('<row r="3"/>', []),
    ],
)
def test_rows_in_any_other_form_are_read_too(row, cells):
    for more in (1, 9_000):  # the odd row comes in the first or in a later part of the text
        plain = "".join(f'<row r="{4 + i}"><c r="A{4 + i}"><v>{i}</v></c></row>' for i in range(more))
        end = f'<row r="{4 + more}"/>'
        expected = [["id"], [None, None, "x"], cells, *([str(i)] for i in range(more)), []]
        assert list(workbook.sheet_rows(_workbook(PLAIN + row + plain + end, "<si><t>x</t></si>"))) == expected
        moved = plain + row.replace('r="3"', f'r="{4 + more}"')
        assert list(workbook.sheet_rows(_workbook(moved)))[3:] == [*([str(i)] for i in range(more)), cells]


def test_sheets_with_a_prefix_or_another_encoding_are_read():
    row = '<{0}row r="1"><{0}c r="A1"><{0}v>7</{0}v></{0}c></{0}row>'
    prefixed = f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>{row.format("x:")}</x:sheetData></x:worksheet>'
    wide = f'<?xml version="1.0" encoding="UTF-16"?><worksheet xmlns="{MAIN}"><sheetData>{row.format("")}</sheetData></worksheet>'.encode("utf-16")
    assert [list(workbook.sheet_rows(_workbook("", sheet=sheet))) for sheet in (prefixed, wide)] == [[["7"]], [["7"]]]


def test_a_sheet_cut_short_is_refused():
    with pytest.raises(ET.ParseError):
        list(workbook.sheet_rows(_workbook("", "<si><t>x</t></si>", f'<worksheet xmlns="{MAIN}"><sheetData>{PLAIN}')))


def test_a_long_sheet_is_read_in_bounded_memory():
    def peak(lines: int) -> int:
        book = _workbook('<row><c t="str"><v>id</v></c></row>' + '<row><c><v>1</v></c><c t="str"><v>text</v></c></row>' * lines)
        tracemalloc.start()
        assert sum(len(p) for p in workbook.workbook_batches("f", book, ["id"], batch_rows=1000)) == lines
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top

    assert peak(60_000) < 1.5 * peak(15_000)


def test_the_forecast_beats_the_rate_of_each_stratum_on_unseen_terms(spark, mid_dir):
    star = {name: spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in STAR_TABLES if name != "dim_date"}
    rows = forecast.student_terms(star).where("left is not null and id_number <> '0'").checkpoint()
    unseen = F.date_diff(F.lit(rows.agg(F.max("start")).first()[0]), F.col("start")) < 365
    past = rows.where(~unseen)
    rates = past.groupBy("stratum").agg(F.avg("left").alias("rate"))
    got = forecast.fit_risk(past).with_risk(rows.where(unseen)).join(rates, "stratum").select("left", "risk", "rate").toPandas()

    def surprise(chance) -> float:
        return -np.log(np.where(got["left"] == 1, chance, 1 - chance)).mean()

    assert surprise(got["risk"]) < surprise(got["rate"])
    assert got["risk"].mean() == pytest.approx(got["left"].mean(), rel=0.3)
    assert forecast.fit_risk(past.where("left = 0")) is None
