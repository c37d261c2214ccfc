"""Reports as real spreadsheet files: one workbook per delivery, with a sheet for each view.

Spark turns every line into worksheet XML; a task per delivery only puts the rows of its
workbook together. Each file is then opened again and all its cells are compared with
the report. A delivery whose file differs keeps its earlier workbook.

Days before 1900 and whole numbers beyond 2^53 are written as text, as a spreadsheet
can't show them. A delivery with a time finer than a millisecond gets no workbook.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.functions import xlsx_writer as writer
from ledgerlint.operators import report as Rp
from ledgerlint.operators.joins import join_checked
from ledgerlint.plans.exports import delivery_reports
from ledgerlint.plans.publish import PUBLISHED_IN, publish, report_root, view_folder
from ledgerlint.session import materialize
from ledgerlint.sources.discover import DELIVERY
from ledgerlint.sources.packages import DAY_MILLIS, EPOCH_1900, read_items, serial_moment

WORKBOOKS = "Workbooks"
COUNTS = {"valid_rows": K.VIEW_VALID, "invalid_rows": K.VIEW_INVALID, "duplicate_rows": K.VIEW_DUPLICATES}
CELL = ["sheet", "line", "place", "kind", "text"]


def column_letters(number: Column) -> Column:
    """The letters of a column counted from 1: A to Z, AA to ZZ, then three letters."""
    def letter(n: Column) -> Column:
        return F.char(F.lit(65) + n % 26)

    first = F.when(number > 702, letter(F.floor((number - 703) / 676))).otherwise("")
    second = F.when(number > 26, letter(F.floor((number - 27) / 26))).otherwise("")
    return F.concat(first, second, letter(number - 1))


def held_kind(kind: Column, text: Column) -> Column:
    """The kind that a spreadsheet holds a value as."""
    return (
        F.when(kind.isin("date", "datetime") & ~F.coalesce(text.rlike(r"\A(19|[2-9]\d)\d\d-\d\d-\d\d(\z|T\d\d:\d\d:\d\d)"), F.lit(False)), "text")
        .when((kind == "number") & Rp.beyond_exact_integers(text.try_cast("double")), "text")
        .otherwise(kind)
    )


def serial_number(text: Column) -> Column:
    """An ISO date or time as a number of days in the 1900 date system, which has a 29 February 1900."""
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")) - EPOCH_1900
    days = F.when(days <= 60, days - 1).otherwise(days)
    seconds = F.substring(text, 12, 2).cast("int") * 3600 + F.substring(text, 15, 2).cast("int") * 60
    millis = seconds * 1000 + F.round(F.regexp_extract(text, r":([0-9]{2}(\.[0-9]+)?)\z", 1).cast("decimal(20,12)") * 1000).cast("int")
    return F.when(F.length(text) == 10, days.cast("string")).otherwise((days + millis / DAY_MILLIS).cast("string"))


def _escaped(text: Column) -> Column:
    """Text for XML. A reader takes ``_x000D_`` and the like for a character, so a text's own first mark is written as one."""
    text = F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def cell_xml(line: Column, place: Column, kind: Column, text: Column, header: Column) -> Column:
    """One cell of a worksheet; null if it has no value."""
    at = F.concat(F.lit('<c r="'), column_letters(place), line.cast("string"))
    plain = F.concat(at, F.when(header, f'" s="{writer.HEADER}').otherwise(""), F.lit('" t="inlineStr"><is><t xml:space="preserve">'), _escaped(text), F.lit("</t></is></c>"))
    return F.when(
        text.isNotNull(),
        F.when(kind == "number", F.concat(at, F.lit('"><v>'), text, F.lit("</v></c>")))
        .when(kind == "bool", F.concat(at, F.lit('" t="b"><v>'), F.when(text == "true", "1").otherwise("0"), F.lit("</v></c>")))
        .when(kind == "date", F.concat(at, F.lit(f'" s="{writer.DATE}"><v>'), serial_number(text), F.lit("</v></c>")))
        .when(kind == "datetime", F.concat(at, F.lit(f'" s="{writer.DATETIME}"><v>'), serial_number(text), F.lit("</v></c>")))
        .otherwise(plain),
    )


def row_xml(lines: DataFrame) -> DataFrame:
    """The worksheet XML of each line: ``book, sheet, line, last_column, xml``."""
    cells = F.transform("cells", lambda c, k: cell_xml(F.col("line"), k + 1, c["kind"], c["text"], F.col("line") == 1))
    row = F.concat(F.lit('<row r="'), F.col("line").cast("string"), F.lit('">'), F.array_join(cells, ""), F.lit("</row>"))
    return lines.select("book", "sheet", "line", column_letters(F.size("cells")).alias("last_column"), row.alias("xml"))


def _whole_time(text: Column) -> Column:
    """A time without zeros at the end of its fraction."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")


def written_cells(files: DataFrame) -> DataFrame:
    """All cells with a value in the worksheets of the given files: ``book, sheet, line, place, kind, text``."""
    c = read_items(files.select(F.col("book").alias("file_id"), "content")).where("item = 'cell' AND value IS NOT NULL")
    sheet = F.regexp_extract("part", r"\Axl/worksheets/sheet(\d+)\.xml\z", 1).cast("int") - 1
    timed = F.col("style").isin(writer.DATE, writer.DATETIME) & (F.col("kind") == "n")
    # A column of its own: written out at each use, it would be too long for generated code.
    c = c.withColumn("moment", serial_moment(F.when(timed, F.col("value").try_cast("double")), F.lit(False))[1])
    moment = F.col("moment")
    with_time = F.when(F.length(moment) == 10, F.concat(moment, F.lit("T00:00:00"))).otherwise(_whole_time(moment))
    kind = (
        F.when(timed, F.when(F.col("style") == writer.DATE, "date").otherwise("datetime"))
        .when(F.col("kind") == "inlineStr", "text").when(F.col("kind") == "b", "bool").when(F.col("kind") == "n", "number").otherwise(F.col("kind"))
    )
    text = (
        F.when(timed, F.when(F.col("style") == writer.DATE, moment).otherwise(with_time))
        .when(F.col("kind") == "b", F.when(F.col("value") == "1", "true").otherwise("false"))
        .when(F.col("kind") == "inlineStr", F.replace("value", F.lit("_x005F_"), F.lit("_")))
        .otherwise(F.col("value"))
    )
    return c.select(F.col("file_id").alias("book"), sheet.alias("sheet"), F.col("row_num").alias("line"),
                    F.col("col_num").cast("int").alias("place"), kind.alias("kind"), text.alias("text"))


def intended_cells(lines: DataFrame) -> DataFrame:
    """The same for the lines of a report."""
    cells = lines.select("book", "sheet", "line", F.posexplode("cells").alias("place", "cell")).where("cell.text IS NOT NULL")
    text = F.when(F.col("cell.kind") == "datetime", _whole_time(F.col("cell.text"))).otherwise(F.col("cell.text"))
    return cells.select("book", "sheet", "line", (F.col("place") + 1).alias("place"), F.col("cell.kind").alias("kind"), text.alias("text"))


def equal_books(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The ``book`` numbers of files whose cells are all those of the report's lines, and no others."""
    def digest(cells: DataFrame) -> DataFrame:
        return cells.groupBy("book").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*CELL).cast("decimal(38,0)")).alias("sum"))

    return digest(intended_cells(lines)).join(digest(written_cells(files)), ["book", "n", "sum"]).select("book")


def workbook_lines(typed_lines: dict[str, DataFrame], books: DataFrame) -> DataFrame:
    """The lines of all sheets as ``book, sheet, line, cells``, each cell with its ``kind`` and ``text``."""
    out = None
    for number, view in enumerate(K.VIEWS):
        part = typed_lines[view].withColumn("sheet", F.lit(number))
        out = part if out is None else out.unionByName(part)
    cells = F.zip_with("kinds", "cells", lambda kind, text: F.struct(held_kind(kind, text).alias("kind"), text.alias("text")))
    return join_checked(out, books, DELIVERY).select("book", "sheet", "line", cells.alias("cells"))


def write_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write each book of ``lines`` as a file in ``folder``: ``book, workbook`` (its name) and ``lines`` of each sheet."""
    # The folder is made first, as a report without any delivery writes no file.
    files, place = writer.file_system(folder)
    files.create_dir(place, recursive=True)
    # Ship the writer's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[writer.__name__])
    rows = row_xml(lines).repartition("book").sortWithinPartitions("book", "sheet", "line")
    return materialize(rows.mapInArrow(writer.write_workbooks(folder, K.VIEWS), "book long, workbook string, lines array<long>"))


def read_files(spark: SparkSession, folder: str, written: DataFrame) -> DataFrame:
    """The written files with their ``content``."""
    found = spark.read.format("binaryFile").load(folder).select(F.substring_index("path", "/", -1).alias("workbook"), "content")
    return join_checked(found, written, "workbook")


def write_report_workbooks(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Write each delivery's report as one workbook and return those that were published, with their ``content``."""
    built = delivery_reports(spark, base_dir)
    root = (output_root or report_root(spark, "report_workbooks")).rstrip("/")
    books = materialize(built.summaries.select(*DELIVERY).withColumn("book", F.monotonically_increasing_id()))
    lines = materialize(workbook_lines(built.typed_lines, books))
    too_fine = F.exists("cells", lambda c: (c["kind"] == "datetime") & Rp.time_fault(c["text"]).isNotNull())
    lines = join_checked(lines, lines.where(too_fine).select("book").distinct(), "book", "left_anti")

    folder = f"{root}/files/{uuid.uuid4().hex}"
    written = write_files(lines, folder)
    sound = materialize(equal_books(lines, read_files(spark, folder, written)))
    counts = [(F.col("lines")[K.VIEWS.index(view)] - 1).alias(name) for name, view in COUNTS.items()]
    table = materialize(join_checked(written.join(books, "book"), sound, "book").select(*DELIVERY, "workbook", F.lit(folder).alias("folder"), *counts))
    result = publish(spark, {WORKBOOKS: table}, root, {WORKBOOKS: table.columns}, {WORKBOOKS: DELIVERY}, replaces=table.select(*DELIVERY))
    published = spark.read.parquet(f"{result.path}/{view_folder(WORKBOOKS)}").drop(PUBLISHED_IN)
    return read_files(spark, folder, published).select(*DELIVERY, "content", *COUNTS)
