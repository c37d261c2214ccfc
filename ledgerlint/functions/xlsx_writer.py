"""Put finished worksheet rows together as workbook files, inside a task.

Spark has made the XML of each row by then. All that is left here is to place the rows
of a workbook behind each other in its ZIP package. A workbook has at most a
spreadsheet's number of rows, and only its packed bytes are held in memory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa

_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

#: Cell styles by number: plain, header, date, date with time.
PLAIN, HEADER, DATE, DATETIME = range(4)
STYLES = (
    f'{_XML}<styleSheet xmlns="{_MAIN}"><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="yyyy\\-mm\\-dd\\ hh:mm:ss"/></numFmts>'
    '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    "<borders count=\"1\"><border><left/><right/><top/><bottom/><diagonal/></border></borders>"
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs><cellXfs count="4">'
    '<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="0" fontId="1" fillId="0" borderId="0" xfId="0" applyFont="1"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="165" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
FROZEN = (
    '<sheetViews><sheetView workbookViewId="0"><pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
    '<selection pane="bottomLeft"/></sheetView></sheetViews>'
)


def file_system(path: str):
    """The Arrow file system that holds ``path`` (a Hadoop-style URI or a plain path), and the path there."""
    from pyarrow import fs

    local = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


class Workbook:
    """One workbook that grows row by row, sheet after sheet. All sheets but the first are tables of records."""

    def __init__(self, titles: Sequence[str]):
        self.titles = titles
        self.bytes = BytesIO()
        self.package = ZipFile(self.bytes, "w", ZIP_DEFLATED)
        self.part = None
        # For each sheet so far, its rows and the last cell of its header.
        self.rows: list[int] = []
        self.last_columns: list[str] = []

    def add(self, sheet: int, last_column: str, xml: str) -> None:
        """Add a row to the sheet of that number, from 0; ``last_column`` has the letters of the row's last column."""
        if sheet == len(self.rows):
            self.end_sheet()
            self.part = self.package.open(f"xl/worksheets/sheet{sheet + 1}.xml", "w", force_zip64=True)
            self.part.write(f'{_XML}<worksheet xmlns="{_MAIN}">{FROZEN if sheet else ""}<sheetData>'.encode())
            self.rows.append(0)
            self.last_columns.append(last_column)
        self.rows[-1] += 1
        self.part.write(xml.encode())

    def _filtered(self, sheet: int, mark: str = "") -> str:
        return f"{mark}A{mark}1:{mark}{self.last_columns[sheet]}{mark}{self.rows[sheet]}"

    def end_sheet(self) -> None:
        if self.part:
            table = f'<autoFilter ref="{self._filtered(-1)}"/>' if len(self.rows) > 1 else ""
            self.part.write(f"</sheetData>{table}</worksheet>".encode())
            self.part.close()

    def finish(self) -> bytes:
        """Add the parts that tie the sheets together, and return the whole file."""
        self.end_sheet()
        numbers = range(1, len(self.titles) + 1)
        sheets = "".join(f'<sheet name="{title}" sheetId="{k}" r:id="rId{k}"/>' for k, title in zip(numbers, self.titles))
        filters = "".join(
            f'<definedName name="_xlnm._FilterDatabase" localSheetId="{k}" hidden="1">\'{self.titles[k]}\'!{self._filtered(k, "$")}</definedName>'
            for k in range(1, len(self.titles))
        )
        links = "".join(f'<Relationship Id="rId{k}" Type="{_OFFICE}/worksheet" Target="worksheets/sheet{k}.xml"/>' for k in numbers)
        types = "".join(f'<Override PartName="/xl/worksheets/sheet{k}.xml" ContentType="{_TYPE}.worksheet+xml"/>' for k in numbers)
        parts = {
            "[Content_Types].xml": (
                f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                f'<Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>'
                f'<Override PartName="/xl/styles.xml" ContentType="{_TYPE}.styles+xml"/>{types}</Types>'
            ),
            "_rels/.rels": (
                f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/>'
                "</Relationships>"
            ),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><bookViews><workbookView/></bookViews><sheets>{sheets}</sheets>'
                f"<definedNames>{filters}</definedNames></workbook>"
            ),
            "xl/_rels/workbook.xml.rels": (
                f'<Relationships xmlns="{_PACKAGE}/relationships">{links}'
                f'<Relationship Id="rId{len(self.titles) + 1}" Type="{_OFFICE}/styles" Target="styles.xml"/></Relationships>'
            ),
        }
        for name, xml in parts.items():
            self.package.writestr(name, _XML + xml)
        self.package.writestr("xl/styles.xml", STYLES)
        self.package.close()
        return self.bytes.getvalue()


def write_workbooks(folder: str, titles: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes the rows it gets, in order of ``book, sheet, line``, as one file per book.

    Returns ``book, workbook, lines``: the file's name and the lines of each sheet. Every
    attempt names its files anew, so what a lost one left is never taken for a whole file.
    """

    def write(book: int, workbook: Workbook) -> pa.RecordBatch:
        files, place = file_system(folder)
        files.create_dir(place, recursive=True)
        name = f"{uuid.uuid4().hex}.xlsx"
        with files.open_output_stream(f"{place}/{name}") as out:
            out.write(workbook.finish())
        return pa.RecordBatch.from_arrays(
            [pa.array([book], pa.int64()), pa.array([name]), pa.array([workbook.rows], pa.list_(pa.int64()))], ["book", "workbook", "lines"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, workbook = None, None
        for batch in batches:
            for book, sheet, last_column, xml in zip(*(batch[c].to_pylist() for c in ("book", "sheet", "last_column", "xml"))):
                if book != current:
                    if workbook:
                        yield write(current, workbook)
                    current, workbook = book, Workbook(titles)
                workbook.add(sheet, last_column, xml)
        if workbook:
            yield write(current, workbook)

    return run
