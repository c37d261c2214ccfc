"""Jobs over drop folders: discovery, source audits, the gate, loading and per-delivery runs.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame. The
audits are built once per call by ``SourceAudit`` and shared lazily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.operators.aggregates import summarize
from ledgerlint.operators.classify import classify
from ledgerlint.operators.joins import join_checked
from ledgerlint.plans.publish import publish_groups, publish_table, report_root
from ledgerlint.session import materialize
from ledgerlint.sources import csv_audit as C
from ledgerlint.sources import workbooks as W
from ledgerlint.sources.discover import DELIVERY
from ledgerlint.sources.gate import SourceAudit, raise_on_failed_deliveries
from ledgerlint.sources.tables import read_table

CELL_TYPE = "struct<kind:string,text:string>"
RECORD_KEY = ["file_id", "sheet_index", "source_row"]


def _text_cell(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(F.lit("text").alias("kind"), c.alias("text"))).cast(CELL_TYPE)


# ------------------------------------------------------------------ discovery

def discover_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    return a.sources.select("drop_dir", "batch_date", "file_id", "file_name", "format", "ordinal")


# ---------------------------------------------------------------- CSV sources

def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of CSV sources that pass the CSV and header audits, bound by name."""
    a = SourceAudit(spark, base_dir)
    passing = C.passing_csv_files(a.csv_sources, a.csv_facts).join(
        a.csv_sources.select("file_id", F.col("file_name").alias("source_file")), on="file_id")
    recs = join_checked(C.bind_records(a.csv_tokens), passing, on="file_id", how="inner")
    return recs.select("file_id", "source_file", "source_row", *K.BUSINESS_FIELDS, "extras")


def attach_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """File name and the physical lines every CSV record occupies."""
    a = SourceAudit(spark, base_dir)
    passing = C.passing_csv_files(a.csv_sources, a.csv_facts).join(
        a.csv_sources.select("file_id", F.col("file_name").alias("source_file")), on="file_id")
    recs = join_checked(C.bind_records(a.csv_tokens), passing, on="file_id", how="inner")
    return recs.select("file_id", "source_row", "source_file", F.lit(None).cast("string").alias("source_sheet"),
                       F.col("line_count").cast("int"))


def audit_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return SourceAudit(spark, base_dir).audit_csv


def csv_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    return C.csv_profile(a.csv_sources, a.csv_facts)


def audit_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header faults of every CSV source and of every worksheet, wherever its workbook lies."""
    a = SourceAudit(spark, base_dir)
    return a.csv_headers.unionByName(a.sheet_headers)


# ------------------------------------------------------------------ workbooks

def audit_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    return SourceAudit(spark, base_dir).audit_packages


def audit_workbook_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return SourceAudit(spark, base_dir).audit_links


def audit_workbook_links_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """The link audit of every workbook, with where it lies and whether a run would load it."""
    a = SourceAudit(spark, base_dir)
    listed = read_table(spark, base_dir, "source_files").select("file_id", "drop_dir", "file_name", "depth")
    sources = a.xlsx_sources.select("file_id", F.lit(True).alias("_source")).distinct()
    j = a.audit_links.join(listed.dropDuplicates(["file_id"]), "file_id", "left").join(sources, "file_id", "left")
    return j.select("file_id", "drop_dir", "file_name", "depth",
                    F.coalesce("_source", F.lit(False)).alias("is_source"), "passes", "faults")


def audit_sheet_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return SourceAudit(spark, base_dir).audit_limits.select(
        "file_id", "worksheets", "max_row", "max_col", "logical_cells", "passes")


def sheet_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    return W.sheet_extent(a.worksheets, a.cells)


def classify_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    return a.sheet_classes.select("file_id", "sheet_index", "sheet_title", "sheet_class", "workbook_has_data")


def sheet_records(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    return W.sheet_records(a.worksheets, a.cells).select(
        "file_id", "sheet_index", "source_sheet", "source_row", *K.BUSINESS_FIELDS, "extras")


def formula_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    c = W.cells(spark, base_dir).where(F.col("cell_kind") == "formula")
    trace = W.formula_trace(c)
    return c.select("file_id", "sheet_index", "row_num", "col_num", trace.alias("trace"),
                    trace.isNotNull().alias("supported"))


def scan_xlsx_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored worksheet cell as a typed value (kind, text); formulas as traces."""
    return W.scan_cells(spark, base_dir).select(
        *W.CELL, F.col("cell.kind").alias("kind"), F.col("cell.text").alias("text"), "style_id")


def check_no_formula(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    r = W.sheet_records(a.worksheets, a.cells)
    z = r.select("file_id", "sheet_index", "source_row",
                 F.explode(F.arrays_zip("formula_positions", "formula_fields")).alias("f"))
    return z.select(
        "file_id", "sheet_index", "source_row", F.col("f.formula_positions").alias("position"),
        F.col("f.formula_fields").alias("field"), F.lit(K.CODE_FORMULA).alias("code"),
        F.concat(F.col("f.formula_fields"), F.lit(" must not contain a formula")).alias("message"),
    )


def check_text_type(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    r = W.sheet_records(a.worksheets, a.cells)
    parts = []
    for f in ("order_id", "customer_name"):
        cell = F.col(f)
        present = cell.isNotNull() & ~((cell["kind"] == "text") & (F.btrim(cell["text"], F.lit(K.WHITESPACE)) == ""))
        parts.append(r.where(present & (cell["kind"] != "text")).select(
            "file_id", "sheet_index", "source_row", F.lit(f).alias("field"),
            F.lit(K.CODE_INVALID_TYPE).alias("code"), F.lit(K.msg_type(f)).alias("message")))
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------- gate and loading

def publish_violations(a: SourceAudit, root: str) -> DataFrame:
    """Publish every structural violation of every source with its file, sheet and row.

    Faults of a header lie in row 1; those of a whole file or workbook have no row.
    """
    names = a.sources.select("file_id", "drop_dir", "file_name")
    rows = C.first_faulty_rows(a.csv_tokens).withColumnRenamed("source_row", "_row")
    in_header = F.when((F.col("audit") == "audit_headers") | (F.col("rule") == "fatal_sheet"), F.lit(1))
    found = a.violations.join(names, on="file_id").join(rows, on=["file_id", "rule"], how="left").select(
        "file_id", "sheet_index", F.coalesce("_row", in_header).cast("bigint").alias("source_row"),
        "rule", "audit", "drop_dir", "file_name")
    return publish_table(a.spark, found, "Violations", root)


def source_violations(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Every structural violation of every source, published as a table for review."""
    return publish_violations(SourceAudit(spark, base_dir), output_root or report_root(spark, "source_violations")).drop("source_row")


def audit_file_drop(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Pass or fault verdict of every source, without loading records; the violations are published as a table."""
    a = SourceAudit(spark, base_dir)
    publish_violations(a, output_root or report_root(spark, "file_drop_audit"))
    return a.file_verdicts.select("file_id", "drop_dir", "file_name", "format", "passes", "faults", "fault_count")


def source_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return SourceAudit(spark, base_dir).gate


def loaded_records(a: SourceAudit) -> DataFrame:
    """Raw records of every passing delivery: CSV and data-sheet rows with typed cells."""
    ps = a.passing_sources.select("file_id", "drop_dir", "batch_date", F.col("file_name").alias("source_file"),
                                   F.col("ordinal").alias("file_ordinal"))
    csv_recs = join_checked(C.bind_records(a.csv_tokens), ps, on="file_id", how="inner").select(
        "file_id", F.lit(0).alias("sheet_index"), "source_row", "source_file",
        F.lit(None).cast("string").alias("source_sheet"),
        *[_text_cell(F.col(f)).alias(f) for f in K.BUSINESS_FIELDS],
        F.transform_values("extras", lambda k, v: _text_cell(v)).alias("extras"),
        F.array().cast("array<string>").alias("formula_fields"),
        "drop_dir", "batch_date", "file_ordinal",
    )
    sheet_recs = join_checked(W.sheet_records(a.worksheets, a.cells), ps, on="file_id", how="inner").select(
        "file_id", "sheet_index", "source_row", "source_file", "source_sheet",
        *[F.col(f).cast(CELL_TYPE).alias(f) for f in K.BUSINESS_FIELDS],
        "extras", "formula_fields", "drop_dir", "batch_date", "file_ordinal",
    )
    return csv_recs.unionByName(sheet_recs)


def load_order_sources(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Load every passing delivery into one published table of raw records."""
    r = loaded_records(SourceAudit(spark, base_dir)).select(
        "file_id", "sheet_index", "source_row", "source_file", "source_sheet", *K.BUSINESS_FIELDS, "extras")
    return publish_table(spark, r, "Raw Records", output_root or report_root(spark, "raw_records"))


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct extra names per drop folder and format, over passing deliveries."""
    r = loaded_records(SourceAudit(spark, base_dir)).withColumn(
        "format", F.when(F.col("sheet_index") == 0, F.lit("csv")).otherwise(F.lit("xlsx")))
    counts = r.groupBy("drop_dir", "format").agg(F.count(F.lit(1)).alias("records"))
    names = r.select("drop_dir", "format", F.explode(F.map_keys("extras")).alias("name")).distinct() \
        .groupBy("drop_dir", "format").agg(F.array_sort(F.collect_list("name")).alias("extra_names"))
    return counts.join(names, on=["drop_dir", "format"], how="left").select(
        "drop_dir", "format", "records",
        F.coalesce("extra_names", F.array().cast("array<string>")).alias("extra_names"))


def columns_of_reports(gate: DataFrame, records: DataFrame) -> DataFrame:
    """Per passing delivery: its ``extras`` in order and all report ``columns``, the error column last."""
    extras = records.select(*DELIVERY, F.explode(F.map_keys("extras")).alias("name")).distinct() \
        .groupBy(*DELIVERY).agg(F.array_sort(F.collect_list("name")).alias("extras"))
    ok = gate.where("passes").select(*DELIVERY)
    j = ok.join(extras, on=DELIVERY, how="left").withColumn(
        "extras", F.coalesce("extras", F.array().cast("array<string>")))
    # First free name among validation_errors, validation_errors_2, ... (at most len(extras)+1 tries).
    candidates = F.transform(
        F.sequence(F.lit(1), F.size("extras") + 1),
        lambda i: F.when(i == 1, F.lit(K.ERROR_COLUMN)).otherwise(F.concat(F.lit(K.ERROR_COLUMN + "_"), i)))
    free = F.filter(candidates, lambda c: ~F.array_contains(F.col("extras"), c))[0]
    cols = F.concat(F.array(*[F.lit(c) for c in K.BUSINESS_FIELDS]), F.col("extras"),
                    F.array(*[F.lit(c) for c in K.LINEAGE_FIELDS]), F.array(free))
    return j.where(~F.array_contains("extras", F.lit(""))).withColumn("columns", cols)


def report_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered report columns per passing delivery, with the free error-column name."""
    a = SourceAudit(spark, base_dir)
    j = columns_of_reports(a.gate, loaded_records(a))
    named = F.posexplode("columns").alias("pos", "column_name")
    return j.select(*DELIVERY, named, F.size("columns").alias("_n")).select(
        *DELIVERY, (F.col("pos") + 1).cast("int").alias("position"), "column_name",
        (F.col("pos") + 1 == F.col("_n")).alias("is_error_column"))


def workbook_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    a = SourceAudit(spark, base_dir)
    cls = a.sheet_classes.groupBy("file_id").agg(
        *[F.count_if(F.col("sheet_class") == k).cast("int").alias(f"{k}_sheets")
          for k in ("data", "auxiliary", "header_only", "fatal")])
    charts = a.sheets.groupBy("file_id").agg(F.count_if(F.col("part_type") == "chartsheet").cast("int")
                                             .alias("chartsheets"))
    recs = W.sheet_records(a.worksheets, a.cells).groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    v = a.file_verdicts.select("file_id", F.col("passes").alias("loadable"))
    j = a.xlsx_sources.select("file_id", "file_name").join(cls, "file_id", "left").join(
        charts, "file_id", "left").join(recs, "file_id", "left").join(v, "file_id", "left")
    def zero(c, t="int"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return j.select("file_id", "file_name", zero("data_sheets"), zero("auxiliary_sheets"),
                    zero("header_only_sheets"), zero("fatal_sheets"), zero("chartsheets"),
                    zero("records", "bigint"), "loadable")


# -------------------------------------------------------------- the whole run

def consolidate_file_drop(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Per delivery: audit, gate, load, validate, flag, summarize and publish the report.

    Duplicates are judged within a delivery. Failing deliveries publish
    nothing, keep their earlier report and name their first faulty file; the
    others' four views are written and verified before they replace theirs.
    """
    a = SourceAudit(spark, base_dir)
    records = loaded_records(a)
    classified = materialize(classify(records, RECORD_KEY, scope=DELIVERY))
    s = summarize(classified, DELIVERY)
    root = output_root or report_root(spark, "file_drop")
    gate = a.gate
    passing = gate.where("passes").select(*DELIVERY)
    if not passing.isEmpty():
        publish_groups(spark, classified, s, root, passing, ["file_ordinal", "sheet_index"])
    j = gate.join(s, on=DELIVERY, how="left")
    ok = F.col("passes")
    return j.select(
        *DELIVERY,
        F.when(ok, F.lit("published")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(~ok, F.col("first_fault_file")).alias("first_fault_file"),
        *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in
          ("total_records", "valid_records", "invalid_records", "duplicate_records")],
        F.when(ok, F.coalesce(F.col("paid_total"), F.lit("0.00"))).alias("paid_total"),
    )


def run_file_drop(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """``consolidate_file_drop`` for scheduled runs: once all reports are out, a failed delivery fails the run."""
    out = consolidate_file_drop(spark, base_dir, output_root)
    raise_on_failed_deliveries(out.withColumn("passes", F.col("outcome") == "published"))
    return out
