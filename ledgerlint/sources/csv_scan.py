"""CSV sources: tokenize file bytes on executors, then audit and bind relationally.

Only tokenizing is Python: ``mapInArrow`` streams each file through the
standard ``csv`` reader on the executors, in bounded Arrow batches, and emits
one row per physical record with its line span. Everything after that - the
structural audit, header checks, binding cells to names, lineage - is plain
DataFrame work over those rows.

Token rows (``TOKEN_SCHEMA``):

* ``row_type`` 'file' (one per file: decoding facts), 'header' (line 1) or
  'record' (every later record, blank lines included)
* ``source_row``, ``line_count``: first physical line and lines spanned
* ``cells``: values as sent; ``header``: the header cells, repeated on each
  record so binding by name needs no join
* ``ending``: the line ending that closed the record ('crlf', 'lf', 'cr')
* ``quote_fault``: the reader stopped here on malformed quoting
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.contract import CSV_SNIFF_CHARS

TOKEN_SCHEMA = (
    "file_id bigint, row_type string, source_row bigint, line_count int, cells array<string>, "
    "header array<string>, ending string, quote_fault boolean, max_field_chars int, "
    "utf8_ok boolean, has_bom boolean, is_empty boolean, first_line string"
)

_BOM = b"\xef\xbb\xbf"
_BATCH_ROWS = 4096


def _ending(line: str) -> str | None:
    if line.endswith("\r\n"):
        return "crlf"
    if line.endswith("\n"):
        return "lf"
    if line.endswith("\r"):
        return "cr"
    return None


class _Lines:
    """Line iterator that remembers how many lines were read and the last ending."""

    def __init__(self, text: str):
        self._it = iter(io.StringIO(text, newline=""))
        self.count = 0
        self.last_ending: str | None = None

    def __iter__(self):
        return self

    def __next__(self) -> str:
        line = next(self._it)
        self.count += 1
        self.last_ending = _ending(line)
        return line


def tokenize_file(file_id: int, content: bytes) -> Iterator[dict]:
    """Yield the file row, then the header and record rows of one CSV file."""
    has_bom = content.startswith(_BOM)
    body = content[3:] if has_bom else content
    try:
        text = body.decode("utf-8", errors="strict")
        utf8_ok = True
    except UnicodeDecodeError:
        text, utf8_ok = "", False
    sample = text[:CSV_SNIFF_CHARS]
    first_line = io.StringIO(sample, newline="").readline().rstrip("\r\n") if utf8_ok else None
    yield {
        "file_id": file_id, "row_type": "file", "utf8_ok": utf8_ok, "has_bom": has_bom,
        "is_empty": len(body) == 0, "first_line": first_line,
    }
    if not utf8_ok or not text:
        return
    lines = _Lines(text)
    reader = csv.reader(lines, delimiter=",", strict=True)
    header: list[str] | None = None
    while True:
        start = lines.count + 1
        try:
            row = next(reader)
        except StopIteration:
            break
        except csv.Error:
            yield {"file_id": file_id, "row_type": "record" if header is not None else "header",
                   "source_row": start, "line_count": max(lines.count - start + 1, 1),
                   "quote_fault": True, "header": header}
            return
        span = lines.count - start + 1
        widest = max((len(c) for c in row), default=0)
        if header is None:
            header = row
            yield {"file_id": file_id, "row_type": "header", "source_row": start, "line_count": span,
                   "cells": row, "header": row, "ending": lines.last_ending,
                   "quote_fault": False, "max_field_chars": widest}
        else:
            yield {"file_id": file_id, "row_type": "record", "source_row": start, "line_count": span,
                   "cells": row, "header": header, "ending": lines.last_ending,
                   "quote_fault": False, "max_field_chars": widest}


_ARROW_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("row_type", pa.string()), ("source_row", pa.int64()),
    ("line_count", pa.int32()), ("cells", pa.list_(pa.string())), ("header", pa.list_(pa.string())),
    ("ending", pa.string()), ("quote_fault", pa.bool_()), ("max_field_chars", pa.int32()),
    ("utf8_ok", pa.bool_()), ("has_bom", pa.bool_()), ("is_empty", pa.bool_()), ("first_line", pa.string()),
])
_FIELDS = _ARROW_SCHEMA.names


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    schema = _ARROW_SCHEMA
    out: dict[str, list] = {k: [] for k in _FIELDS}

    def flush():
        nonlocal out
        batch = pa.RecordBatch.from_pydict(out, schema=schema)
        out = {k: [] for k in _FIELDS}
        return batch

    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        contents = batch.column("content")
        for i, fid in enumerate(ids):
            for row in tokenize_file(fid, contents[i].as_py() or b""):
                for k in _FIELDS:
                    out[k].append(row.get(k))
                if len(out["file_id"]) >= _BATCH_ROWS:
                    yield flush()
    if out["file_id"]:
        yield flush()


def tokenize(payloads: DataFrame) -> DataFrame:
    """Token rows for every (file_id, content) row, one Python pass per file."""
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return payloads.select("file_id", "content").mapInArrow(_tokenize_batches, TOKEN_SCHEMA)
