"""Report jobs over loaded order rows: views, protection, audits, publishing and merging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.functions.rules import format_errors
from ledgerlint.operators import report as Rp
from ledgerlint.operators.aggregates import ZERO_MONEY, summarize
from ledgerlint.operators.classify import classify
from ledgerlint.operators.keycount import attach_key_stats
from ledgerlint.operators.money_sum import exact_sum
from ledgerlint.operators.ordering import in_source_order
from ledgerlint.operators.validate import validate_records
from ledgerlint.plans import orders as O
from ledgerlint.plans.publish import ReportNotPublished, checks_frame, current_version, publish, read_view, report_root
from ledgerlint.session import materialize, spread_by, work_path
from ledgerlint.sources import workbooks as W

#: Extra columns, in the order that reports give them.
EXTRAS = sorted(K.ORDER_RECORD_EXTRAS)
#: Columns that sort each view.
VIEW_ORDER = {v: ["line" if v == K.VIEW_SUMMARY else "ordinal"] for v in K.VIEWS}
#: Views of records; they come in that order.
RECORD_VIEWS = [K.VIEW_VALID, K.VIEW_INVALID, K.VIEW_DUPLICATES]
SUMMARY_COLS = ["total_records", "valid_records", "invalid_records", "duplicate_records", "paid_total"]


def summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Summary view: Metric/Value lines with the overlap note."""
    return Rp.summary_table(summarize(O.classified_orders(spark, base_dir)))


# ------------------------------------------------------------ protection audits

def _written_values(c: DataFrame) -> DataFrame:
    """Every text value the report writes for a record, keyed by record and column."""
    cols = {
        **{f: F.col(f"{f}_n") for f in K.BUSINESS_FIELDS},
        **{e: F.col(e) for e in EXTRAS},
        "source_file": F.col("source_file"),
        "source_sheet": F.col("source_sheet"),
        K.ERROR_COLUMN: format_errors(F.col("errors")),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("column_name"), v.cast("string").alias("value"))
                      for k, v in cols.items()])
    return c.select("record_id", F.inline(pairs)).where(F.col("value").isNotNull())


def neutralize_formulas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values a spreadsheet would run as a formula, with the apostrophe-protected text."""
    v = _written_values(O.validated_orders(spark, base_dir))
    return v.where(F.col("value").rlike(Rp.FORMULA_TRIGGER)).select(
        "record_id", "column_name", F.concat(F.lit("'"), F.col("value")).alias("protected_value"))


def audit_exportable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report values a spreadsheet cannot hold, after protection; and oversized views."""
    c = O.classified_orders(spark, base_dir)
    v = _written_values(c).withColumn("value", Rp.protect(F.col("value")))
    rules = F.array_compact(F.array(
        F.when(F.col("value").rlike(Rp.ILLEGAL_XML_CHARS), F.lit("illegal_char")),
        F.when(Rp.utf16_units(F.col("value")) > K.OUTPUT_MAX_CELL_UNITS, F.lit("too_long")),
    ))
    cells = v.select("record_id", "column_name", F.explode(rules).alias("rule"))
    limit = K.OUTPUT_MAX_ROWS - 1
    sizes = c.agg(
        F.count_if("is_valid").alias(K.VIEW_VALID),
        F.count_if("is_invalid").alias(K.VIEW_INVALID),
        F.count_if("is_duplicate").alias(K.VIEW_DUPLICATES),
    )
    views = sizes.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("n"))
        for name in (K.VIEW_VALID, K.VIEW_INVALID, K.VIEW_DUPLICATES)
    ]))).where(F.col("n") > limit).select(
        F.lit(None).cast("bigint").alias("record_id"), "column_name", F.lit("too_many_rows").alias("rule"))
    return cells.unionByName(views)


def render_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored cell's spreadsheet output type and value, or why it cannot be written.

    Numbers stay native when finite, not negative zero, and unchanged by
    printing 16 significant digits; whole numbers beyond 2^53 become text, as do
    formulas by their trace. Text is formula-protected and must be legal XML within
    the cell size. Dates and booleans are native, and so are times without a zone
    and no finer than a millisecond.
    """
    c = W.cells(spark, base_dir)
    cell = W.typed_cell(c)
    kind = F.col("cell_kind")
    x = F.col("number_value")
    text = Rp.protect(cell["text"])
    huge = F.coalesce((kind == "number") & Rp.beyond_exact_integers(x), F.lit(False))
    out_type = (
        F.when(kind == "blank", F.lit("empty"))
        .when(huge, F.lit("string"))
        .when(kind == "number", F.lit("number"))
        .when(kind == "bool", F.lit("bool"))
        .when(kind.isin("date", "datetime"), kind)
        .when((kind == "text") & (F.col("text_value") == ""), F.lit("empty"))
        .otherwise(F.lit("string"))
    )
    fault = (
        F.when((kind == "number") & ~huge, Rp.number_fault(x))
        .when(kind.isin("date", "datetime"), Rp.time_fault(F.col("text_value")))
        .when(kind.isin("text", "formula") & text.rlike(Rp.ILLEGAL_XML_CHARS), F.lit("illegal_char"))
        .when(kind.isin("text", "formula") & (Rp.utf16_units(text) > K.OUTPUT_MAX_CELL_UNITS), F.lit("too_long"))
        .when((kind == "formula") & cell["text"].isNull(), F.lit("unsupported_formula"))
    )
    value = F.when(kind.isin("text", "formula") | huge, text).when(kind != "blank", cell["text"])
    return c.select(*W.CELL, kind.alias("kind"), out_type.alias("output_type"),
                    F.when(fault.isNull(), value).alias("output_value"), fault.alias("fault"))


# ----------------------------------------------------------------- views and publish

def classified_in_order(df: DataFrame) -> DataFrame:
    """Order rows with their classes and ordinals, stored in source order: what the report views are made of."""
    return in_source_order(classify(df, O.IDENTITY), df.count())


def order_views(c: DataFrame) -> dict[str, DataFrame]:
    """The four report views of classified order rows stored in source order with their ordinals."""
    return {
        K.VIEW_SUMMARY: Rp.summary_table(summarize(c)),
        K.VIEW_VALID: Rp.valid_view(c, EXTRAS, ["record_id", "ordinal"]),
        K.VIEW_INVALID: Rp.invalid_view(c, EXTRAS, ["record_id", "ordinal"]),
        K.VIEW_DUPLICATES: Rp.duplicate_view(c, EXTRAS, ["record_id", "ordinal"]),
    }


def reconcile(records: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """One row proving the record views neither lose, repeat nor invent records."""
    tags = {K.VIEW_VALID: "v", K.VIEW_INVALID: "i", K.VIEW_DUPLICATES: "d"}
    ids = None
    for name, tag in tags.items():
        part = views[name].select("record_id", F.lit(tag).alias("tag"))
        ids = part if ids is None else ids.unionByName(part)
    rows = records.count()
    per_id = spread_by(ids, rows, "record_id").groupBy("record_id").agg(
        *[F.count_if(F.col("tag") == t).alias(f"n_{t}") for t in tags.values()])
    inp = spread_by(records.select("record_id", F.lit(True).alias("_in")), rows, "record_id")
    j = inp.join(per_id, on="record_id", how="full_outer")
    n = {t: F.coalesce(F.col(f"n_{t}"), F.lit(0)) for t in tags.values()}
    in_any = (n["v"] + n["i"] + n["d"]) > 0
    r = j.agg(
        F.count_if(F.col("_in")).alias("records"),
        F.sum(n["v"]).alias("in_valid"), F.sum(n["i"]).alias("in_invalid"), F.sum(n["d"]).alias("in_duplicate"),
        F.count_if(F.col("_in") & ~in_any).alias("uncovered"),
        F.sum((n["v"] > 1).cast("int") + (n["i"] > 1).cast("int") + (n["d"] > 1).cast("int")).alias("repeated"),
        F.sum(F.when(F.col("_in").isNull(), n["v"] + n["i"] + n["d"]).otherwise(0)).alias("invented"),
        F.count_if((n["i"] > 0) & (n["d"] > 0)).alias("both"),
    )
    cols = ["records", "in_valid", "in_invalid", "in_duplicate", "uncovered", "repeated", "invented"]
    r = r.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols], "both")
    ok = ((F.col("uncovered") == 0) & (F.col("repeated") == 0) & (F.col("invented") == 0)
          & (F.col("in_valid") + F.col("in_invalid") + F.col("in_duplicate") - F.col("both") == F.col("records")))
    return r.select(*cols, ok.alias("ok"))


def reconcile_views(spark: SparkSession, base_dir: str) -> DataFrame:
    df = O.order_records(spark, base_dir)
    return reconcile(df, order_views(classified_in_order(df)))


def _run_and_publish(spark: SparkSession, base_dir: str, root: str | None):
    df = O.order_records(spark, base_dir)
    c = classified_in_order(df)
    views = order_views(c)
    rec = reconcile(df, views).collect()[0]
    if not rec["ok"]:
        raise ReportNotPublished(f"record views do not reconcile: {rec.asDict()}")
    headers = Rp.view_headers(EXTRAS, ["record_id", "ordinal"])
    result = publish(spark, views, root or report_root(spark, "loaded_orders"), headers, VIEW_ORDER, in_order=RECORD_VIEWS)
    return c, result


def consolidate_loaded_orders(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Validate, flag, summarize and publish the four views; returns the one-row summary."""
    c, _ = _run_and_publish(spark, base_dir, output_root)
    s = summarize(c)
    return s.select(*SUMMARY_COLS[:-1], "both_records", "paid_total")


def publish_report(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish the report as a new verified version: one row per view with its row count."""
    _, result = _run_and_publish(spark, base_dir, output_root)
    return checks_frame(spark, result).select(
        "view", F.col("rows_read").alias("rows"), F.lit(result.version).cast("bigint").alias("version"))


def verify_written(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """The read-back comparison of every staged view with what was intended."""
    _, result = _run_and_publish(spark, base_dir, output_root)
    return checks_frame(spark, result)


def rendered_views(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The views as a spreadsheet gets them: no text in them is run as a formula."""
    def safe(df: DataFrame) -> DataFrame:
        return df.withColumns({c: Rp.protect(F.col(c)) for c, kind in df.dtypes if kind == "string"})

    return {name: df if name == K.VIEW_SUMMARY else safe(df) for name, df in views.items()}


#: An amount of a valid record. A zero may have kept its sign, which makes it text to be protected.
MONEY = r"\A(?:[0-9]+\.[0-9]{2}|'-0\.00)\z"


def check_views(spark: SparkSession, views: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """Check finished views against each other and the report's rules: one row per check.

    ``expected`` has the number of records that belong in each record view. Summary
    values are compared with what the record views themselves hold.
    """
    headers = Rp.view_headers(EXTRAS, ["record_id", "ordinal"])
    checks = [("view_names", "report", ", ".join(K.VIEWS), ", ".join(views))]
    held, live, bad_money, both = {}, 0, 0, 0
    for name, n in expected.items():
        df = views[name]
        texts = [F.col(c) for c, kind in df.dtypes if kind == "string"]
        money = ~F.coalesce(F.col("amount"), F.lit("")).rlike(MONEY) if name == K.VIEW_VALID else F.lit(False)
        also = F.col("is_duplicate") if name == K.VIEW_INVALID else F.lit(False)
        found = df.agg(F.count("*"), F.coalesce(F.sum(sum((F.coalesce(t.rlike(Rp.FORMULA_TRIGGER), F.lit(False)).cast("int") for t in texts), F.lit(0))), F.lit(0)),
                       F.count_if(money), F.count_if(also)).first()
        held[name], live, bad_money, both = found[0], live + found[1], bad_money + found[2], both + found[3]
        checks += [("row_count", name, str(n), str(found[0])), ("header", name, ", ".join(headers[name]), ", ".join(df.columns))]
    summary = {r["line"]: r["value"] for r in views[K.VIEW_SUMMARY].collect()}
    checks.append(("header", K.VIEW_SUMMARY, ", ".join(headers[K.VIEW_SUMMARY]), ", ".join(views[K.VIEW_SUMMARY].columns)))
    valid = views[K.VIEW_VALID]
    countable = valid.where("status = 'paid'").select(F.lit(0).alias("k"), F.when(F.col("amount").rlike(r"\A[0-9]+\.[0-9]{2}\z"), F.col("amount")).alias("amount"))
    paid = exact_sum(countable, ["k"], "amount").first()
    own = [sum(held.values()) - both, held[K.VIEW_VALID], held[K.VIEW_INVALID], held[K.VIEW_DUPLICATES], paid["total"] if paid else ZERO_MONEY]
    checks += [("summary_value", metric, str(value), str(summary.get(line))) for line, (metric, value) in enumerate(zip(K.SUMMARY_METRICS, own), start=2)]
    checks += [("money_text", K.VIEW_VALID, "0", str(bad_money)), ("formula_trigger", "all views", "0", str(live))]
    return spark.createDataFrame(checks, "check string, subject string, expected string, actual string") \
        .withColumn("ok", F.col("expected") == F.col("actual"))


def publish_checked(spark: SparkSession, views: dict[str, DataFrame], expected: dict[str, int], root: str) -> DataFrame:
    """Publish finished views if every check of ``check_views`` holds; returns the checks."""
    checks = materialize(check_views(spark, views, expected))
    failed = checks.where("NOT ok").limit(5).collect()
    if failed:
        raise ReportNotPublished(f"rendered views fail their checks: {failed}")
    publish(spark, views, root, Rp.view_headers(EXTRAS, ["record_id", "ordinal"]))
    return checks


def audit_report(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Render the report for spreadsheets, recheck the rendered views, and publish them only if all checks hold."""
    df = O.order_records(spark, base_dir)
    c = classified_in_order(df)
    flags = {K.VIEW_VALID: "is_valid", K.VIEW_INVALID: "is_invalid", K.VIEW_DUPLICATES: "is_duplicate"}
    expected = c.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()]).first().asDict()
    return publish_checked(spark, rendered_views(order_views(c)), expected, output_root or report_root(spark, "rendered_orders"))


# ---------------------------------------------------------------------- merging

UPSERT_CUTOFF = dt.datetime(2026, 7, 1)


MERGED = "Merged Records"
MERGED_COLS = ["record_id", "dup_key", *[f"{f}_n" for f in K.BUSINESS_FIELDS], "order_date_value", "amount_text",
               *EXTRAS, *K.LINEAGE_FIELDS, "errors", "is_invalid"]


def merge_rows(report: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The report's records and the batch's, by ``record_id``, with flags over both and an ``action``.

    Only the batch is validated. An earlier record is 'updated' if the batch changes its
    class, judged against the report without the batch, so merging a batch again gives the
    same rows.
    """
    rows = validate_records(batch).select(*MERGED_COLS, F.lit(True).alias("_new"))
    if report is not None:
        earlier = report.select(*MERGED_COLS).join(batch.select("record_id"), on="record_id", how="left_anti")
        rows = rows.unionByName(earlier.withColumn("_new", F.lit(False)))
    counted = attach_key_stats(rows, "dup_key", O.IDENTITY, {"_before": F.count_if(~F.col("_new"))}, "_now")
    is_duplicate, was_duplicate = (F.coalesce(F.col(c) > 1, F.lit(False)) for c in ("_now", "_before"))
    action = (F.when(F.col("_new"), F.lit("inserted")).when(is_duplicate != was_duplicate, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return counted.select(*MERGED_COLS, is_duplicate.alias("is_duplicate"),
                          (~F.col("is_invalid") & ~is_duplicate).alias("is_valid"), action.alias("action"))


def merge_batch(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge newly loaded rows into the report published under ``root``: its record views and its summary."""
    report = read_view(spark, root, MERGED) if current_version(spark, root) else None
    rows = batch.count() + (report.count() if report is not None else 0)
    merged = in_source_order(merge_rows(report, batch), rows)
    views = {MERGED: merged.drop("ordinal")} | order_views(merged)
    publish(spark, views, root, Rp.view_headers(EXTRAS, ["record_id", "ordinal"]), VIEW_ORDER, in_order=RECORD_VIEWS)
    return read_view(spark, root, MERGED)


def upsert_order_report(spark: SparkSession, base_dir: str, output_root: str | None = None,
                        cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Report the rows loaded before ``cutoff``, then merge those loaded since into that report."""
    df = O.order_records(spark, base_dir)
    root = output_root or work_path(spark, "merged_orders")
    merge_batch(spark, root, df.where(F.col("loaded_at") < F.lit(cutoff)))
    merged = merge_batch(spark, root, df.where(F.col("loaded_at") >= F.lit(cutoff)))
    return merged.select("record_id", "is_invalid", "is_duplicate", "is_valid", "action")
