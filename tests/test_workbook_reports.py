"""Workbook files of reports, read back with plain XML and ZIP tools."""

from __future__ import annotations

import datetime as dt
import re
from io import BytesIO
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.plans import exports
from ledgerlint.plans import workbook_reports as B
from ledgerlint.plans.publish import read_standing_view
from tests.test_exports_and_history import csv_drop, orders_csv

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def read_workbook(content):
    """Each sheet's title, its XML tree and its values by coordinates; styled numbers become dates."""
    with ZipFile(BytesIO(content)) as package:
        assert package.testzip() is None
        titles = [s.get("name") for s in ElementTree.fromstring(package.read("xl/workbook.xml")).iter(f"{MAIN}sheet")]
        for number, title in enumerate(titles, 1):
            tree = ElementTree.fromstring(package.read(f"xl/worksheets/sheet{number}.xml"))
            values = {}
            for c in tree.iter(f"{MAIN}c"):
                text = "".join(t.text or "" for t in c.iter() if t.tag in (f"{MAIN}t", f"{MAIN}v"))
                if c.get("t") == "b":
                    text = text == "1"
                elif c.get("t") != "inlineStr":
                    text = float(text)
                    if c.get("s") in ("2", "3"):
                        text = dt.datetime(1899, 12, 30) + dt.timedelta(milliseconds=round(text * 86_400_000))
                values[c.get("r")] = re.sub("_x([0-9A-F]{4})_", lambda m: chr(int(m[1], 16)), text) if isinstance(text, str) else text
            yield title, tree, values


def shown(value):
    """A value as the text that the exported lines have for it."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, dt.datetime):
        return value.isoformat() if value.time() != dt.time() else value.date().isoformat()
    return value if isinstance(value, str) else float(value)


def test_every_delivery_gets_its_lines_as_a_workbook(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.001")
    lines = {}
    for r in exports.export_delivery_reports(spark, base, str(tmp_path / "lines")).collect():
        lines.setdefault((r.drop_dir, r.batch_date), {})[r["view"], r.line] = r.cells
    books = B.write_report_workbooks(spark, base, str(tmp_path / "books")).collect()
    assert {(b.drop_dir, b.batch_date) for b in books} == set(lines) and len(books) == len(lines) > 0
    for book in books:
        expected = lines[book.drop_dir, book.batch_date]
        sheets = list(read_workbook(book.content))
        assert [title for title, _, _ in sheets] == list(K.VIEWS)
        for title, _, values in sheets:
            wanted = {(line, k): text for (view, line), cells in expected.items() if view == title for k, text in enumerate(cells) if text is not None}
            found = {(int(re.sub("[A-Z]+", "", at)), column(at)): shown(v) for at, v in values.items()}
            assert found.keys() == wanted.keys()
            assert all(v == (float(wanted[at]) if isinstance(v, float) else wanted[at]) for at, v in found.items())
        records = [sum(view == title for view, _ in expected) - 1 for title in K.VIEWS[1:]]
        assert [book.valid_rows, book.invalid_rows, book.duplicate_rows] == records


def column(at):
    number = 0
    for letter in re.sub("[0-9]+", "", at):
        number = 26 * number + ord(letter) - 64
    return number - 1


def test_texts_survive_and_a_failed_delivery_keeps_its_workbook(spark, tmp_path):
    # Made up for the test: white space, marks that XML or a spreadsheet would change, and a formula.
    odd = "  a\rb\nc\r\nd _x000D_ <&> é😀 "
    rows = orders_csv(f'A,Ada,,2026-01-05,2.5,paid,"{odd}"', "B,=1+1,,1850-03-04,7,paid,=x")
    root = str(tmp_path / "out")
    (book,) = B.write_report_workbooks(spark, csv_drop(spark, tmp_path / "one", [("in", 1, rows)]), root).collect()
    sheets = {title: (tree, values) for title, tree, values in read_workbook(book.content)}
    tree, valid = sheets[K.VIEW_VALID]
    assert valid["G2"] == odd and valid["D2"] == dt.datetime(2026, 1, 5) and valid["E2"] == "2.50" and valid["J2"] == 2.0
    assert (valid["B3"], valid["D3"], valid["G3"]) == ("'=1+1", "1850-03-04", "'=x")
    assert tree.find(f".//{MAIN}pane").get("state") == "frozen" and tree.find(f"{MAIN}autoFilter").get("ref") == "A1:J3"
    assert {c.get("s") for c in tree.iter(f"{MAIN}c") if c.get("r").endswith("1") and len(c.get("r")) == 2} == {"1"}
    assert sheets[K.VIEW_SUMMARY][1]["B2"] == 2.0 and sheets[K.VIEW_SUMMARY][1]["B6"] == "9.50"
    assert len(sheets[K.VIEW_DUPLICATES][1]) == 11 and book.duplicate_rows == 0

    bad = csv_drop(spark, tmp_path / "two", [("in", 1, "nothing\n")])
    assert B.write_report_workbooks(spark, bad, root).count() == 0
    assert [r.valid_rows for r in read_standing_view(spark, root, B.WORKBOOKS).collect()] == [2]


def line(spark, *cells):
    rows = [(1, 0, 1, [("text", "h")] * len(cells)), (1, 0, 2, list(cells))]
    rows += [(1, sheet, 1, [("text", "h")]) for sheet in (1, 2, 3)]
    return spark.createDataFrame(rows, "book long, sheet int, line long, cells array<struct<kind:string,text:string>>")


def test_native_cells_and_a_file_that_differs(spark, tmp_path):
    cells = [("datetime", "2026-02-03T04:05:06.700"), ("datetime", "1900-02-28T00:00:00"), ("date", "1900-01-01"), ("date", "1900-03-01"),
             ("bool", "true"), ("number", "-0.1"), ("text", None), ("bool", None)]
    lines, folder = line(spark, *cells), str(tmp_path / "files")
    files = B.read_files(spark, folder, B.write_files(lines, folder))
    (_, _, values), *_ = read_workbook(files.first().content)
    assert values["A2"] == dt.datetime(2026, 2, 3, 4, 5, 6, 700_000) and values["E2"] is True and values["F2"] == -0.1 and "G2" not in values
    assert [r.book for r in B.equal_books(lines, files).collect()] == [1]
    for changed in (("number", "-0.2"), ("text", "-0.1"), ("number", None)):
        other = line(spark, *cells[:5], changed, *cells[6:])
        assert B.equal_books(other, files).count() == 0


def test_column_letters(spark):
    numbers = [1, 26, 27, 52, 53, 702, 703, 16_384]
    got = spark.createDataFrame([(n,) for n in numbers], "n int").select(B.column_letters(F.col("n"))).collect()
    assert [r[0] for r in got] == ["A", "Z", "AA", "AZ", "BA", "ZZ", "AAA", "XFD"]
