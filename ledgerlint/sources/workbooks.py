"""Workbook sources: package audits, sheet structure and records, all relational.

The decoded package is given as tables: the ZIP central directory
(``workbook_members``), the declared sheets (``workbook_sheets``) and the stored
cells of every worksheet (``sheet_cells``). Every rule is a predicate,
aggregate or join over them; records are assembled per row with a grouped
aggregation, never by walking a workbook in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.functions.money import shortest_double_text
from ledgerlint.functions.text import value_at
from ledgerlint.sources.discover import supported_files
from ledgerlint.sources.tables import read_table

SHEET = ["file_id", "sheet_index"]
CELL = ["file_id", "sheet_index", "row_num", "col_num"]
DATA_TABLE_ATTRS = ("ca", "dt2D", "dtr", "r1", "r2", "del1", "del2")


def xlsx_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return supported_files(read_table(spark, base_dir, "source_files")).where(F.col("format") == "xlsx")


def sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared sheets, one row per (file_id, sheet_index); repeated copies dropped."""
    return read_table(spark, base_dir, "workbook_sheets").dropDuplicates(SHEET)


def worksheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheets(spark, base_dir).where(F.col("part_type") == "worksheet")


def members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_members").dropDuplicates(["file_id", "ordinal"])


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cells with repeated identical records counted once."""
    c = read_table(spark, base_dir, "sheet_cells")
    x = F.col("number_value")
    # Grouping turns -0.0 into 0.0, so its sign is carried along.
    signed = c.withColumn("_minus_zero", F.coalesce((x == 0) & F.startswith(x.cast("string"), F.lit("-")), F.lit(False)))
    return signed.dropDuplicates().withColumn("number_value", F.when(F.col("_minus_zero"), F.lit(-0.0)).otherwise(x)).select(c.columns)


# ------------------------------------------------------------------ cell values

def json_value(c: Column) -> Column:
    """A text as a JSON string literal; null as JSON null."""
    return F.coalesce(F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1), F.lit("null"))


def formula_trace(c: DataFrame) -> Column:
    """Stable, non-executable text of a formula cell; null for unsupported kinds."""
    attrs = F.map_from_entries(F.transform(
        F.coalesce(F.col("formula_attrs"), F.array().cast("array<string>")),
        lambda a: F.struct(F.substring_index(a, "=", 1), F.regexp_extract(a, r"^[^=]*=(.*)$", 1)),
    ))

    def attr_json(name: str) -> Column:
        v = attrs.getItem(name)
        return F.when(v.isNull(), F.lit("null")).when(v.isin("true", "false"), v).otherwise(json_value(v))

    data_table = F.concat(
        F.lit("dataTable(ref="), json_value(F.col("formula_ref")),
        *[F.concat(F.lit(f", {n}="), attr_json(n)) for n in DATA_TABLE_ATTRS],
        F.lit(")"),
    )
    ftype = F.col("formula_type")
    return (
        F.when(ftype == "normal", F.col("text_value"))
        .when(ftype == "array", F.coalesce(
            F.col("text_value"),
            F.concat(F.lit("array(ref="), json_value(F.col("formula_ref")), F.lit(", text=null)"))))
        .when(ftype == "dataTable", data_table)
    )


def typed_cell(c: DataFrame) -> Column:
    """The cell as struct<kind, text>: text as sent, shortest number text, ISO dates,
    'true'/'false', or the formula trace. Blank cells are null."""
    kind = F.col("cell_kind")
    x = F.col("number_value")
    number_text = (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .otherwise(shortest_double_text(x))
    )
    text = (
        F.when(kind == "number", number_text)
        .when(kind == "bool", F.when(F.col("bool_value"), F.lit("true")).otherwise(F.lit("false")))
        .when(kind == "formula", formula_trace(c))
        .otherwise(F.col("text_value"))
    )
    return F.when(kind != "blank", F.struct(kind.alias("kind"), text.alias("text")))


def has_value(c: DataFrame) -> Column:
    """A cell holds a value unless it is blank or carries no value at all."""
    kind = F.col("cell_kind")
    return (kind != "blank") & (
        ((kind == "number") & F.col("number_value").isNotNull())
        | ((kind == "bool") & F.col("bool_value").isNotNull())
        | ((kind == "formula") & (F.col("formula_type").isNotNull() | F.col("text_value").isNotNull()))
        | (kind.isin("text", "date", "datetime") & F.col("text_value").isNotNull())
    )


def scan_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natively typed cells of every worksheet; formula results are never read."""
    c = cells(spark, base_dir)
    return c.select(*CELL, typed_cell(c).alias("cell"), "style_id")


# ------------------------------------------------------------- sheet structure

def sheet_extent(ws: DataFrame, c: DataFrame) -> DataFrame:
    """Per worksheet: the last column holding a value, and the last such row below the header."""
    valued = c.where(has_value(c)).groupBy(*SHEET).agg(
        F.max("col_num").alias("last_col"),
        F.max(F.when(F.col("row_num") > 1, F.col("row_num"))).alias("last_row"),
    )
    return ws.select(*SHEET).join(valued, on=SHEET, how="left").select(
        *SHEET, F.col("last_col").cast("int"), F.col("last_row").cast("bigint"))


def header_cells(c: DataFrame) -> DataFrame:
    """Row-1 cells of every sheet with their header name (text cells only)."""
    return c.where(F.col("row_num") == 1).select(
        *SHEET, "col_num", "cell_kind",
        F.when(F.col("cell_kind") == "text", F.col("text_value")).alias("name"),
        has_value(c).alias("valued"),
    )


def classify_sheets(ws: DataFrame, c: DataFrame) -> DataFrame:
    """Class of each worksheet from its header row; flags workbooks without data."""
    names = header_cells(c).where(F.col("name").isNotNull()).groupBy(*SHEET).agg(
        F.collect_set("name").alias("names"))
    ext = sheet_extent(ws, c)
    required = F.array(*[F.lit(n) for n in K.REQUIRED_FIELDS])
    j = ws.select(*SHEET, "sheet_title").join(names, on=SHEET, how="left").join(ext, on=SHEET, how="left")
    found = F.size(F.array_intersect(F.coalesce(F.col("names"), F.array().cast("array<string>")), required))
    cls = (
        F.when(found == 0, F.lit("auxiliary"))
        .when(found < len(K.REQUIRED_FIELDS), F.lit("fatal"))
        .when(F.col("last_row").isNull(), F.lit("header_only"))
        .otherwise(F.lit("data"))
    )
    out = j.select(*SHEET, "sheet_title", cls.alias("sheet_class"), "last_row", "last_col")
    has_data = out.groupBy("file_id").agg(F.max(F.col("sheet_class") == "data").alias("workbook_has_data"))
    return out.join(has_data, on="file_id", how="left")


def sheet_header_audit(ws: DataFrame, c: DataFrame) -> DataFrame:
    """Row-1 faults per worksheet: formula, empty or non-text name, duplicate, reserved."""
    ext = sheet_extent(ws, c).select(*SHEET, "last_col")
    h = header_cells(c)
    # Positions 1..last_col, so gaps (no stored cell) count as empty names.
    slots = ext.where(F.col("last_col").isNotNull()).select(
        *SHEET, F.explode(F.sequence(F.lit(1), F.col("last_col"))).alias("col_num"))
    named = slots.join(h, on=[*SHEET, "col_num"], how="left")
    per_sheet = named.groupBy(*SHEET).agg(
        F.max(F.coalesce(F.col("cell_kind") == "formula", F.lit(False))).alias("formula"),
        F.max(F.coalesce(F.col("name"), F.lit("")) == "").alias("empty"),
        F.collect_list("name").alias("names"),
    )
    formulas_right = h.where(F.col("cell_kind") == "formula").select(*SHEET).distinct().withColumn(
        "formula_any", F.lit(True))
    j = ext.select(*SHEET).join(per_sheet, on=SHEET, how="left").join(formulas_right, on=SHEET, how="left")
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    names = F.filter(names, lambda n: n != "")
    dups = F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1))
    reserved = F.array_intersect(names, F.array(*[F.lit(n) for n in K.RESERVED_NAMES]))
    formula = F.coalesce(F.col("formula"), F.lit(False)) | F.coalesce(F.col("formula_any"), F.lit(False))
    empty = F.coalesce(F.col("empty"), F.lit(False))
    faults = F.array_compact(F.array(
        F.when(formula, F.lit("formula_header")),
        F.when(empty, F.lit("empty_name")),
        F.when(F.size(dups) > 0, F.lit("duplicate_name")),
        F.when(F.size(reserved) > 0, F.lit("reserved_name")),
    ))
    offending = F.array_sort(F.array_distinct(F.concat(
        F.when(empty, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")), dups, reserved)))
    return j.select(*SHEET, faults.alias("faults"), offending.alias("names"))


def sheet_records(ws: DataFrame, c: DataFrame) -> DataFrame:
    """One record per row 2..last_row of every data sheet, blank interior rows kept.

    Cells bind to row-1 names by column. Every header name gets a cell, null where
    the row stores none; a repeated name keeps its first column, and of different
    cells stored for one position the smallest counts. Output: file_id, sheet_index,
    source_sheet, source_row, six business cells, extras map, formula_fields.
    """
    classes = classify_sheets(ws, c).where(F.col("sheet_class") == "data")
    rows = classes.select(
        *SHEET, F.col("sheet_title").alias("source_sheet"),
        F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("last_row"))).alias("source_row"))
    names = header_cells(c).where(F.col("name").isNotNull()).select(*SHEET, "col_num", "name")
    body = c.where((F.col("row_num") > 1) & (F.col("cell_kind") != "blank")).select(
        *SHEET, F.col("row_num").alias("source_row"), "col_num", typed_cell(c).alias("cell"))
    # All named columns of a sheet, and each name's first one. Few rows: worked out once for each sheet.
    first = names.groupBy(*SHEET, "name").agg(F.min("col_num").alias("col_num"))
    headers = names.groupBy(*SHEET).agg(F.array_sort(F.collect_set(F.struct("col_num", "name"))).alias("_header")).join(
        first.groupBy(*SHEET).agg(F.array_sort(F.collect_list(F.struct("col_num", "name"))).alias("_named")), on=SHEET)
    per_row = body.groupBy(*SHEET, "source_row").agg(
        F.array_sort(F.collect_list(F.struct("col_num", "cell"))).alias("_cells"))
    j = rows.join(headers, on=SHEET, how="left").join(per_row, on=[*SHEET, "source_row"], how="left")

    def cell_in(column: Column) -> Column:
        return value_at(F.col("_cells.col_num"), F.col("_cells.cell"), column)

    core = set(K.BUSINESS_FIELDS)
    formulas = F.filter("_header", lambda h: cell_in(h["col_num"])["kind"] == "formula")
    return j.select(
        *SHEET, "source_sheet", "source_row",
        *[cell_in(value_at(F.col("_named.name"), F.col("_named.col_num"), F.lit(f))).alias(f) for f in K.BUSINESS_FIELDS],
        F.map_from_entries(F.transform(
            F.filter("_named", lambda h: ~h["name"].isin(*core)),
            lambda h: F.struct(h["name"].alias("name"), cell_in(h["col_num"]).alias("cell")))).alias("extras"),
        F.transform(formulas, lambda h: h["name"]).alias("formula_fields"),
        F.transform(formulas, lambda h: h["col_num"]).alias("formula_positions"),
    )


# ------------------------------------------------------------------ package audits

def audit_packages(sources: DataFrame, mem: DataFrame) -> DataFrame:
    """One row per XLSX source: ZIP-level faults found from the central directory alone."""
    name = F.col("member_name")
    bad_name = (
        name.startswith("/") | name.contains("\u0000") | name.contains("\\")
        | F.exists(F.split(name, "/"), lambda seg: seg == "..")
    )
    per_member = mem.select(
        "file_id", "member_name", "uncompressed_size", "compressed_size",
        bad_name.alias("bad_name"),
        ((F.col("flags").bitwiseAND(F.lit(1))) == 1).alias("encrypted"),
        (~F.col("method").isin(0, 8)).alias("bad_method"),
        ((F.col("uncompressed_size") > 0) & (F.col("compressed_size") == 0)).alias("zero_compressed"),
        (~F.col("crc_ok")).alias("bad_crc"),
        (F.col("uncompressed_size") > K.ZIP_MAX_MEMBER_BYTES).alias("member_too_large"),
        # Ratio over 100:1 means uncompressed > 100 * compressed; exactly 100:1 passes.
        (F.col("uncompressed_size") > F.col("compressed_size") * K.ZIP_MAX_RATIO).alias("over_ratio"),
        (F.col("uncompressed_size") > K.ZIP_RATIO_MEMBER_THRESHOLD).alias("big_member"),
    )
    repeated = mem.groupBy("file_id", "member_name").count().where(F.col("count") > 1).groupBy(
        "file_id").agg(F.lit(True).alias("repeated_name"))
    agg = per_member.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("int").alias("members"),
        F.sum("uncompressed_size").cast("bigint").alias("uncompressed_total"),
        F.sum("compressed_size").cast("bigint").alias("compressed_total"),
        *[F.max(c).alias(c) for c in ("bad_name", "encrypted", "bad_method", "zero_compressed", "bad_crc",
                                       "member_too_large")],
        F.max(F.col("over_ratio") & F.col("big_member")).alias("ratio_big_member"),
        F.max(F.col("over_ratio")).alias("ratio_any_member"),
    )
    j = sources.select("file_id", "size_bytes").join(agg, on="file_id", how="left").join(
        repeated, on="file_id", how="left")
    total = F.coalesce(F.col("uncompressed_total"), F.lit(0))
    big_package = total > K.ZIP_RATIO_PACKAGE_THRESHOLD
    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))
    faults = F.array_sort(F.array_compact(F.array(
        F.when(F.coalesce(F.col("members"), F.lit(0)) == 0, F.lit("no_members")),
        F.when(flag("bad_name"), F.lit("bad_name")),
        F.when(flag("repeated_name"), F.lit("repeated_name")),
        F.when(flag("encrypted"), F.lit("encrypted")),
        F.when(flag("bad_method"), F.lit("bad_method")),
        F.when(flag("zero_compressed"), F.lit("zero_compressed")),
        F.when(flag("bad_crc"), F.lit("bad_crc")),
        F.when(F.coalesce(F.col("members"), F.lit(0)) > K.ZIP_MAX_MEMBERS, F.lit("too_many_members")),
        F.when(flag("member_too_large"), F.lit("member_too_large")),
        F.when(total > K.ZIP_MAX_TOTAL_BYTES, F.lit("package_too_large")),
        F.when(F.col("size_bytes") > K.WORKBOOK_MAX_FILE_BYTES, F.lit("file_too_large")),
        F.when(flag("ratio_big_member") | (big_package & flag("ratio_any_member")), F.lit("member_ratio")),
        F.when(big_package & (total > F.coalesce(F.col("compressed_total"), F.lit(0)) * K.ZIP_MAX_RATIO),
               F.lit("package_ratio")),
    )))
    return j.select(
        "file_id", (F.size(faults) == 0).alias("passes"), faults.alias("faults"),
        F.coalesce(F.col("members"), F.lit(0)).cast("int").alias("members"),
        total.cast("bigint").alias("uncompressed_total"),
    )


def resolve_target(target: Column) -> tuple[Column, Column]:
    """(resolved member path, escapes) for a relationship target of xl/workbook.xml."""
    absolute = target.startswith("/")
    base = F.when(absolute, F.regexp_replace(target, "^/", "")).otherwise(F.concat(F.lit("xl/"), target))
    segs = F.split(base, "/")
    # Walk the segments with a stack: '..' pops (or marks an escape), '.' and '' are skipped.
    walked = F.aggregate(
        segs,
        F.struct(F.array().cast("array<string>").alias("stack"), F.lit(False).alias("escaped")),
        lambda acc, s: F.when(s == "..", F.struct(
            F.when(F.size(acc["stack"]) > 0, F.slice(acc["stack"], 1, F.size(acc["stack"]) - 1))
            .otherwise(acc["stack"]).alias("stack"),
            (acc["escaped"] | (F.size(acc["stack"]) == 0)).alias("escaped"),
        )).when((s == ".") | (s == ""), acc).otherwise(F.struct(
            F.concat(acc["stack"], F.array(s)).alias("stack"), acc["escaped"].alias("escaped"))),
    )
    return F.array_join(walked["stack"], "/"), walked["escaped"]


def audit_workbook_links(sh: DataFrame, mem: DataFrame, wb_parts: DataFrame | None = None) -> DataFrame:
    """One row per workbook with sheets: each sheet resolves to a unique internal part.

    ``wb_parts`` tells whether each file has a workbook part and its relationships
    (``file_id, has_wb, has_rels``). Without it they must lie at their usual paths.
    """
    names = mem.select("file_id", F.col("member_name").alias("resolved")).distinct()
    path, escapes = resolve_target(F.col("target"))
    s = sh.select(
        "file_id", "sheet_index", "sheet_id", "target", "target_mode",
        F.when(F.col("target").isNotNull() & F.col("target_mode").isNull(), path).alias("resolved"),
        F.coalesce(F.col("target_mode").isNull() & escapes, F.lit(False)).alias("escapes"),
    )
    present = names.withColumn("exists", F.lit(True))
    s = s.join(present, on=["file_id", "resolved"], how="left")
    if wb_parts is None:
        wb_parts = mem.groupBy("file_id").agg(
            F.max(F.col("member_name") == "xl/workbook.xml").alias("has_wb"),
            F.max(F.col("member_name") == "xl/_rels/workbook.xml.rels").alias("has_rels"),
        )
    shared = s.where(F.col("resolved").isNotNull() & ~F.col("escapes")).groupBy("file_id", "resolved").count() \
        .where(F.col("count") > 1).groupBy("file_id").agg(F.lit(True).alias("shared"))
    rep_id = s.groupBy("file_id", "sheet_id").count().where(F.col("count") > 1).groupBy("file_id").agg(
        F.lit(True).alias("repeated"))
    per_wb = s.groupBy("file_id").agg(
        F.max(F.col("target").isNull()).alias("dangling"),
        F.max(F.col("target_mode") == "External").alias("external"),
        F.max(F.col("escapes")).alias("escapes"),
        F.max(F.col("resolved").isNotNull() & ~F.col("escapes") & F.col("exists").isNull()).alias("missing"),
    )
    j = per_wb.join(wb_parts, on="file_id", how="left").join(shared, on="file_id", how="left").join(
        rep_id, on="file_id", how="left")
    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))
    faults = F.array_sort(F.array_compact(F.array(
        F.when(~flag("has_wb") | ~flag("has_rels"), F.lit("missing_workbook_part")),
        F.when(flag("repeated"), F.lit("repeated_sheet_id")),
        F.when(flag("dangling"), F.lit("dangling_target")),
        F.when(flag("external"), F.lit("external_target")),
        F.when(flag("escapes"), F.lit("escapes_package")),
        F.when(flag("missing"), F.lit("missing_part")),
        F.when(flag("shared"), F.lit("shared_part")),
    )))
    return j.select("file_id", (F.size(faults) == 0).alias("passes"), faults.alias("faults"))


def audit_sheet_limits(sh: DataFrame) -> DataFrame:
    """Per workbook: worksheet count, largest extent and logical cells against the caps."""
    is_ws = F.col("part_type") == "worksheet"
    mr = F.when(is_ws, F.coalesce(F.col("max_row"), F.lit(0))).otherwise(F.lit(0))
    mc = F.when(is_ws, F.coalesce(F.col("max_col"), F.lit(0))).otherwise(F.lit(0))
    agg = sh.groupBy("file_id").agg(
        F.count_if(is_ws).cast("int").alias("worksheets"),
        F.max(mr).cast("bigint").alias("max_row"),
        F.max(mc).cast("int").alias("max_col"),
        F.sum(mr.cast("bigint") * mc).cast("bigint").alias("logical_cells"),
    )
    ok = (
        (F.col("worksheets") <= K.WORKBOOK_MAX_SHEETS) & (F.col("max_row") <= K.SHEET_MAX_ROWS)
        & (F.col("max_col") <= K.SHEET_MAX_COLS) & (F.col("logical_cells") <= K.WORKBOOK_MAX_CELLS)
    )
    return agg.withColumn("passes", ok)
