"""Reports in spreadsheet form: one text per column, safe to open, nothing a spreadsheet can't hold.

Each delivery that may load becomes four views of lines. Extras are columns,
text that a spreadsheet would run is protected, and a delivery holding a value
or view beyond a spreadsheet's limits keeps its earlier report instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.functions.rules import format_errors
from ledgerlint.operators import report as Rp
from ledgerlint.operators.aggregates import ZERO_MONEY, summarize
from ledgerlint.operators.classify import classify
from ledgerlint.plans.files import RECORD_KEY, columns_of_reports, loaded_records
from ledgerlint.plans.publish import PUBLISHED_IN, publish, report_root, view_folder
from ledgerlint.session import materialize
from ledgerlint.sources.discover import DELIVERY
from ledgerlint.sources.gate import SourceAudit

LINE = ["line", "cells"]
NATIVE_KINDS = ["number", "bool", "date", "datetime"]
FAILURES = "Failures"
RECORD_VIEWS = {K.VIEW_VALID: "is_valid", K.VIEW_INVALID: "is_invalid", K.VIEW_DUPLICATES: "is_duplicate"}
RECORD_ORDER = ["file_ordinal", "sheet_index", "source_row"]
COUNTS = ["total_records", "valid_records", "invalid_records", "duplicate_records"]


@dataclass
class DeliveryReports:
    """What a run would publish: lines of each view, summaries, and why other deliveries failed.

    A line's ``kinds`` say for each of its texts what it was: ``text``, or a native ``number``, ``bool``, ``date`` or ``datetime``.
    """

    typed_lines: dict[str, DataFrame]
    summaries: DataFrame
    failures: DataFrame
    gate: DataFrame

    @property
    def lines(self) -> dict[str, DataFrame]:
        return {view: df.drop("kinds") for view, df in self.typed_lines.items()}


def _native_kind(cell: Column) -> Column:
    return F.when(cell["kind"].isin(*NATIVE_KINDS), cell["kind"]).otherwise("text")


def _business_kind(field: str) -> Column:
    parsed = {"order_date": F.when(F.col("order_date_value").isNotNull(), "date"), "amount": F.when(F.col("amount_text").isNotNull(), "text")}
    return F.coalesce(parsed.get(field, F.lit(None)), _native_kind(F.col(field)))


def _all_text(cells: Column) -> Column:
    return F.transform(cells, lambda _: F.lit("text"))


def _protected(kind: Column, text: Column) -> Column:
    return F.when(kind.isin("text", "formula"), Rp.protect(text)).otherwise(text)


def _business_cell(field: str) -> Column:
    """The normalized value: parsed dates and amounts in their one form, anything else as loaded."""
    kept = _protected(F.col(field)["kind"], F.col(f"{field}_n"))
    if field == "order_date":
        return F.coalesce(F.col("order_date_value").cast("string"), kept)
    if field == "amount":
        return F.coalesce(Rp.protect(F.col("amount_text")), kept)
    return kept


def _inexact_number(cell: Column) -> Column:
    return (cell["kind"] == "number") & Rp.number_fault(cell["text"].try_cast("double")).isNotNull()


def record_cells(classified: DataFrame, columns: DataFrame) -> DataFrame:
    """Each record's line of texts, their ``kinds`` and the ``faults`` that keep a spreadsheet from holding it.

    ``columns`` has each delivery's ``extras``, the names of its extra columns in order.
    """
    j = classified.join(columns.select(*DELIVERY, F.col("extras").alias("_names")), on=DELIVERY)
    extras = F.transform("_names", lambda n: F.col("extras")[n])
    texts = F.concat(
        F.array(*[_business_cell(f) for f in K.BUSINESS_FIELDS]),
        F.transform(extras, lambda c: _protected(c["kind"], c["text"])),
        F.array(Rp.protect(F.col("source_file")), Rp.protect(F.col("source_sheet")),
                F.col("source_row").cast("string"), Rp.protect(format_errors(F.col("errors")))),
    )
    kinds = F.concat(
        F.array(*[_business_kind(f) for f in K.BUSINESS_FIELDS]), F.transform(extras, _native_kind),
        F.array(*[F.lit(kind) for kind in ("text", "text", "number", "text")]),
    )
    # Parsed amounts are text by now; every other number is still written as one.
    native = [F.col(f) for f in K.BUSINESS_FIELDS if f != "amount"]
    native.append(F.when(F.col("amount_text").isNull(), F.col("amount")))
    inexact = F.exists(F.concat(F.array(*native), extras), lambda c: F.coalesce(_inexact_number(c), F.lit(False)))
    j = j.select(*DELIVERY, *RECORD_ORDER, *RECORD_VIEWS.values(), inexact.alias("_inexact"),
                 F.transform(texts, lambda t: F.when(t != "", t)).alias("cells"), kinds.alias("kinds"))
    inexact = F.array_compact(F.array(F.when(F.col("_inexact"), F.lit("inexact_number"))))
    return j.withColumn("faults", F.concat(Rp.text_faults("cells"), inexact)).drop("_inexact")


def delivery_reports(spark: SparkSession, base_dir: str) -> DeliveryReports:
    """Build the lines of every delivery that passes its source audits and fits a spreadsheet."""
    a = SourceAudit(spark, base_dir)
    classified = materialize(classify(loaded_records(a), RECORD_KEY, scope=DELIVERY))
    columns = materialize(columns_of_reports(a.gate, classified))
    names = F.transform("columns", Rp.protect)
    headers = columns.select(*DELIVERY, names.alias("cells"))
    records = materialize(record_cells(classified, columns))

    limit = K.OUTPUT_MAX_ROWS - 1
    sizes = records.groupBy(*DELIVERY).agg(*[F.count_if(flag).alias(flag) for flag in RECORD_VIEWS.values()])
    header_faults = F.concat(Rp.text_faults("cells"), F.array_compact(F.array(
        F.when(F.size(F.array_distinct("cells")) < F.size("cells"), F.lit("name_collision")),
        F.when(F.size("cells") > K.OUTPUT_MAX_COLS, F.lit("too_many_columns")))))
    faults = (
        records.select(*DELIVERY, F.explode("faults").alias("reason"))
        .unionByName(headers.select(*DELIVERY, F.explode(header_faults).alias("reason")))
        .unionByName(sizes.where(F.greatest(*RECORD_VIEWS.values()) > limit)
                     .select(*DELIVERY, F.lit("too_many_rows").alias("reason")))
        .unionByName(a.gate.where("NOT passes").select(
            *DELIVERY, F.concat(F.lit("faulty source: "), F.col("first_fault_file")).alias("reason")))
        .unionByName(a.gate.where("passes").join(columns, on=DELIVERY, how="left_anti")
                     .select(*DELIVERY, F.lit("empty_name").alias("reason")))
    )
    failures = materialize(faults.distinct())
    failed = failures.select(*DELIVERY).distinct()
    headers = headers.join(failed, on=DELIVERY, how="left_anti")
    records = records.join(failed, on=DELIVERY, how="left_anti")

    none = {c: 0 for c in COUNTS} | {"paid_total": ZERO_MONEY}
    summaries = materialize(headers.select(*DELIVERY).join(summarize(classified, DELIVERY), on=DELIVERY, how="left")
                            .fillna(none).select(*DELIVERY, *none))
    lines = {K.VIEW_SUMMARY: Rp.summary_table(summaries, DELIVERY).select(
        *DELIVERY, F.col("line").cast("bigint"), F.array("metric", "value").alias("cells"),
        F.array(F.lit("text"), F.when(F.col("line").between(2, 5), "number").otherwise("text")).alias("kinds"))}
    # A view that got here has at most a sheet's rows, which bounds each window.
    by_place = Window.partitionBy(*DELIVERY).orderBy(*RECORD_ORDER)
    for view, flag in RECORD_VIEWS.items():
        def shown(cells: str, valid: bool = view == K.VIEW_VALID) -> Column:
            return F.slice(cells, F.lit(1), F.size(cells) - 1) if valid else F.col(cells)

        body = records.where(flag).select(
            *DELIVERY, (F.row_number().over(by_place) + 1).cast("bigint").alias("line"), shown("cells").alias("cells"), shown("kinds").alias("kinds"))
        lines[view] = headers.select(
            *DELIVERY, F.lit(1).cast("bigint").alias("line"), shown("cells").alias("cells"), _all_text(shown("cells")).alias("kinds")).unionByName(body)
    return DeliveryReports(lines, summaries, failures, a.gate)


def export_delivery_reports(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish each delivery's report in spreadsheet form and return its lines as read back.

    A delivery that fails keeps its earlier report; the version's ``Failures`` view says why.
    """
    built = delivery_reports(spark, base_dir)
    root = output_root or report_root(spark, "delivery_exports")
    views = built.lines | {FAILURES: built.failures}
    headers = {v: [*DELIVERY, *LINE] for v in built.lines} | {FAILURES: [*DELIVERY, "reason"]}
    order = {v: [*DELIVERY, "line"] for v in built.lines}
    result = publish(spark, views, root, headers, order, replaces=built.summaries.select(*DELIVERY))
    out = None
    for view in built.lines:
        part = spark.read.parquet(f"{result.path}/{view_folder(view)}").drop(PUBLISHED_IN).select(
            *DELIVERY, F.lit(view).alias("view"), *LINE)
        out = part if out is None else out.unionByName(part)
    return out


def replay_folder_reports(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Which report stands in each drop folder after all its deliveries ran day by day.

    A delivery that succeeds replaces its folder's report; one that fails leaves it. As
    deliveries share no records, each is judged once and only reports that stand are published.
    """
    built = delivery_reports(spark, base_dir)
    runs = built.gate.select(*DELIVERY).join(
        built.summaries.withColumn("succeeded", F.lit(True)), on=DELIVERY, how="left")
    last = runs.where("succeeded").groupBy("drop_dir").agg(
        F.max("batch_date").alias("report_date"), F.count(F.lit(1)).alias("version"))
    later_failure = F.col("succeeded").isNull() & (
        F.col("report_date").isNull() | (F.col("batch_date") > F.col("report_date")))
    state = runs.join(last, on="drop_dir", how="left").groupBy("drop_dir").agg(
        F.coalesce(F.max("version"), F.lit(0)).alias("version"), F.max("report_date").alias("report_date"),
        F.count_if(later_failure).alias("failed_since"))
    standing = last.select("drop_dir", F.col("report_date").alias("batch_date"))
    views = {v: df.join(standing, on=DELIVERY, how="left_semi") for v, df in built.lines.items()}
    publish(spark, views, output_root or report_root(spark, "folder_reports"),
            {v: [*DELIVERY, *LINE] for v in views}, {v: [*DELIVERY, "line"] for v in views},
            replaces=standing.select("drop_dir"))
    totals = built.summaries.withColumnRenamed("batch_date", "report_date")
    return state.join(totals, on=["drop_dir", "report_date"], how="left").select(
        "drop_dir", "version", "report_date", "failed_since", *COUNTS, "paid_total")
