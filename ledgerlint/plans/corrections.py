"""Lists of the exact cells that senders have to correct in the files they dropped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.operators.joins import join_checked
from ledgerlint.operators.validate import validate_records
from ledgerlint.plans.files import loaded_records
from ledgerlint.plans.publish import ReportNotPublished, commit, current_version, open_log, report_root, row_checksum, write_view
from ledgerlint.session import materialize
from ledgerlint.sources import workbooks as W
from ledgerlint.sources.gate import SourceAudit

PLACE = ["drop_dir", "file_id", "sheet_index", "source_row", "column_number", "code"]
COLUMNS = ["drop_dir", "file_id", "source_file", "sheet_index", "source_sheet", "source_row", "column_number",
           "field", "code", "message", "value"]


def header_columns(a: SourceAudit) -> DataFrame:
    """Place of every named column in its file's or worksheet's header row, from 1."""
    csv = a.csv_tokens.where("row_type = 'header'").select(
        "file_id", F.lit(0).alias("sheet_index"), F.posexplode("header").alias("at", "field"))
    csv = csv.select(*W.SHEET, "field", (F.col("at") + 1).alias("column_number"))
    sheets = W.header_cells(a.cells).where("name IS NOT NULL").select(*W.SHEET, F.col("name").alias("field"), F.col("col_num").alias("column_number"))
    # A name that a header repeats stands for its first column.
    return csv.unionByName(sheets).groupBy(*W.SHEET, "field").agg(F.min("column_number").alias("column_number"))


def cells_to_correct(records: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per error of the loaded ``records``, with the cell's place and its text as sent."""
    texts = F.map_from_arrays(F.array(*map(F.lit, K.BUSINESS_FIELDS)), F.array(*[F.col(f)["text"] for f in K.BUSINESS_FIELDS]))
    others = F.transform_values("extras", lambda _, cell: cell["text"])
    place = ["drop_dir", *W.SHEET, "source_file", "source_sheet", "source_row"]
    # Written first: exploding errors straight from the rules would make Spark repeat all rules in a filter.
    v = materialize(validate_records(records).where("is_invalid").select(*place, texts.alias("texts"), others.alias("others"), "errors"))
    found = v.select("*", F.explode("errors").alias("e")).select(
        *place, "e.*",
        F.coalesce(F.col("texts")[F.col("e.field")], F.col("others")[F.col("e.field")]).alias("value"))
    return join_checked(found, columns, on=[*W.SHEET, "field"]).select(*COLUMNS)


def publish_lists(spark: SparkSession, cells: DataFrame, root: str) -> DataFrame:
    """Write one list per drop folder, in the files' order, and return all lists as read back.

    The lists become current together, once storage holds what was intended.
    """
    open_log(spark, root)
    stage = f"{root}/versions/{uuid.uuid4().hex}"
    lists = cells.withColumn("folder", F.col("drop_dir")).orderBy(*PLACE)
    intended = write_view(lists, f"{stage}/lists", ["folder"])
    back = spark.read.schema(lists.schema).parquet(f"{stage}/lists")
    held = back.agg(F.count(F.lit(1)).alias("rows"), row_checksum(lists.columns).alias("checksum")).first().asDict()
    if held != dict(intended):
        raise ReportNotPublished(f"the lists at {stage} differ from the intended ones: {held}, {intended}")
    commit(spark, root, current_version(spark, root) + 1, stage)
    return back.drop("folder")


def cell_correction_list(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """List every cell that breaks a field rule in the files of deliveries that load."""
    a = SourceAudit(spark, base_dir)
    found = cells_to_correct(loaded_records(a), header_columns(a))
    return publish_lists(spark, found, output_root or report_root(spark, "corrections"))
