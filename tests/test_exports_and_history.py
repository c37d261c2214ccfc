"""Spreadsheet exports, standing folder reports, merged batches and the report's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.operators.aggregates import summarize
from ledgerlint.operators.classify import classify
from ledgerlint.plans import exports, orders, reports
from ledgerlint.plans.publish import read_standing_view, read_view
from ledgerlint.sources.tables import SCHEMAS
from tests.conftest import write_tables

COUNTS = ["total_records", "valid_records", "invalid_records", "duplicate_records", "paid_total"]


def csv_drop(spark, folder, files):
    """One CSV delivery a day: ``files`` lists (drop folder, day of January, content)."""
    listing = [(i, d, f"{i}.csv", "file", 0, len(c), dt.datetime(2026, 1, day), True)
               for i, (d, day, c) in enumerate(files, start=1)]
    payloads = [(i, bytearray(c.encode())) for i, (_, _, c) in enumerate(files, start=1)]
    tables = {"source_files": listing, "csv_payloads": payloads,
              "workbook_members": [], "workbook_sheets": [], "sheet_cells": []}
    return write_tables(spark, folder, {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in tables.items()})


def orders_csv(*rows, extra="=Note"):
    return "\n".join([f"order_id,customer_name,email,order_date,amount,status,{extra}", *rows]) + "\n"


def test_exports_are_safe_and_failures_keep_the_earlier_report(spark, tmp_path):
    root = str(tmp_path / "out")
    good = orders_csv("A,Ada,,2026-01-01,2.005,Paid,+1", "B,Bo,,2026-01-01,-3,paid,")
    base = csv_drop(spark, tmp_path / "one", [("in", 1, good)])
    got = {(r["view"], r["line"]): r["cells"] for r in exports.export_delivery_reports(spark, base, root).collect()}
    names = [*K.BUSINESS_FIELDS, "'=Note", *K.LINEAGE_FIELDS]
    assert got[K.VIEW_VALID, 1] == names and got[K.VIEW_INVALID, 1] == [*names, K.ERROR_COLUMN]
    assert got[K.VIEW_VALID, 2] == ["A", "Ada", None, "2026-01-01", "2.01", "paid", "'+1", "1.csv", None, "2"]
    assert got[K.VIEW_INVALID, 2][4:7] == ["'-3.00", "paid", None]
    assert got[K.VIEW_SUMMARY, 6] == [K.SUMMARY_METRICS[4], "2.01"] and (K.VIEW_DUPLICATES, 2) not in got

    # Made up for the test: a control character and a text too long once it is protected.
    for bad in ("\x01", "=" + "x" * 32_766):
        base = csv_drop(spark, tmp_path / "two", [("in", 1, orders_csv(f"C,Cy,,2026-01-01,1,paid,{bad}"))])
        assert exports.export_delivery_reports(spark, base, root).count() == 0
        standing = read_standing_view(spark, root, K.VIEW_VALID).where("line = 2").collect()
        assert [r["cells"][0] for r in standing] == ["A"]


def test_protected_names_may_not_collide(spark, tmp_path):
    base = csv_drop(spark, tmp_path, [("in", 1, orders_csv("A,Ada,,2026-01-01,1,paid,x,y", extra="=n,'=n"))])
    assert [r["reason"] for r in exports.delivery_reports(spark, base).failures.collect()] == ["name_collision"]


def test_the_last_successful_delivery_stands(spark, tmp_path):
    one, two = (orders_csv(f"{i},Ada,,2026-01-01,{i},paid,") for i in (1, 2))
    files = [("a", 1, one), ("a", 2, two), ("a", 3, "nothing\n"), ("b", 1, "nothing\n")]
    base = csv_drop(spark, tmp_path / "in", files)
    got = exports.replay_folder_reports(spark, base, str(tmp_path / "out")).orderBy("drop_dir").collect()
    assert [tuple(r) for r in got] == [
        ("a", 2, dt.date(2026, 1, 2), 1, 1, 1, 0, 0, "2.00"), ("b", 0, None, 1, None, None, None, None, None)]


def test_history_equals_a_report_per_month(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.001")
    records = orders.order_records(spark, base).withColumn("month", F.trunc("loaded_at", "month"))
    final = classify(records, ["record_id"]).select("record_id", F.col("is_valid").alias("still"))
    history = orders.report_history(spark, base).orderBy("month").collect()
    assert [r["month"] for r in history] == sorted({r["month"] for r in history}) and len(history) > 2
    for row in history[::12] + history[-1:]:
        then = classify(records.where(F.col("month") <= F.lit(row["month"])), ["record_id"])
        assert [row[c] for c in COUNTS] == [summarize(then).first()[c] for c in COUNTS]
        lost = then.where("is_valid").join(final.where("NOT still"), on="record_id")
        assert row["retracted_records"] == lost.count()
        total = lost.where("status_n = 'paid'").agg(F.sum(F.col("amount_text").cast("decimal(38,2)"))).first()[0]
        assert row["retracted_total"] == str(total or "0.00")
    empty = write_tables(spark, tmp_path, {"order_records": records.drop("month").limit(0)})
    assert orders.report_history(spark, empty).count() == 0


def test_merging_a_batch_again_changes_nothing(spark, data_dir, tmp_path):
    base, root = str(data_dir / "sf0.001"), str(tmp_path / "merged")
    merged = reports.upsert_order_report(spark, base, root)
    once = sorted(map(tuple, merged.collect()))
    flags = sorted(map(tuple, orders.classify_records(spark, base).select(merged.columns[:4]).collect()))
    assert [r[:4] for r in once] == flags and {r[4] for r in once} == {"inserted", "updated", "unchanged"}
    batch = orders.order_records(spark, base).where(F.col("loaded_at") >= F.lit(reports.UPSERT_CUTOFF))
    again = reports.merge_batch(spark, root, batch).select(merged.columns)
    assert sorted(map(tuple, again.collect())) == once
    for view, flag in exports.RECORD_VIEWS.items():
        shown = read_view(spark, root, view).select("record_id")
        flagged = merged.where(flag).select("record_id")
        assert shown.exceptAll(flagged).count() == 0 and flagged.exceptAll(shown).count() == 0
    fields = ["record_id", "ordinal", *K.BUSINESS_FIELDS, "region"]
    valid, whole = read_view(spark, root, K.VIEW_VALID).select(fields), orders.valid_records(spark, base).select(fields)
    assert valid.exceptAll(whole).count() == 0
    summary = {r["metric"]: r["value"] for r in read_view(spark, root, K.VIEW_SUMMARY).collect()}
    assert summary[K.SUMMARY_METRICS[4]] == orders.summary(spark, base).first()["paid_total"]


def test_cells_are_rendered_by_their_kind(spark, tmp_path):
    kinds = {"number": ["number_value"], "bool": ["bool_value"]}
    cells = [
        ("text", "plain", ("string", "plain", None)), ("text", " =1+1", ("string", "' =1+1", None)), ("text", "", ("empty", "", None)),
        ("text", "\x01", ("string", None, "illegal_char")), ("text", "x" * 32_768, ("string", None, "too_long")),
        ("number", 1.5, ("number", "1.5", None)), ("number", 2.0**53, ("number", "9007199254740992", None)),
        ("number", 2.0**53 + 2, ("string", "9007199254740994", None)), ("number", -1e20, ("string", "'-100000000000000000000", None)),
        ("number", -0.0, ("number", None, "negative_zero")), ("number", float("nan"), ("number", None, "non_finite")),
        ("number", float("-inf"), ("number", None, "non_finite")), ("number", 0.1 + 0.2, ("number", None, "precision_loss")),
        ("bool", True, ("bool", "true", None)), ("blank", None, ("empty", None, None)), ("date", "2026-01-02", ("date", "2026-01-02", None)),
        ("datetime", "2026-01-02T03:04:05.006000", ("datetime", "2026-01-02T03:04:05.006000", None)),
        ("datetime", "2026-01-02T03:04:05.0065", ("datetime", None, "finer_than_millisecond")),
        ("datetime", "2026-01-02T03:04:05+01:00", ("datetime", None, "zoned_time")), ("datetime", "2026-01-02T03:04Z", ("datetime", None, "zoned_time")),
        ("formula", "=A1", ("string", "'=A1", None)), ("formula", None, ("string", None, "unsupported_formula")),
    ]
    names = [part.split()[0] for part in SCHEMAS["sheet_cells"].split(", ")]
    rows = []
    for at, (kind, value, _) in enumerate(cells, start=1):
        row = dict.fromkeys(names) | {"file_id": 1, "sheet_index": 1, "row_num": at, "col_num": 1, "cell_kind": kind, "style_id": 0}
        row |= {kinds.get(kind, ["text_value"])[0]: value} | ({"formula_type": "normal"} if kind == "formula" else {})
        rows.append(tuple(row[n] for n in names))
    base = write_tables(spark, tmp_path, {"sheet_cells": spark.createDataFrame(rows, SCHEMAS["sheet_cells"])})
    got = {r["row_num"]: (r["output_type"], r["output_value"], r["fault"]) for r in reports.render_cells(spark, base).collect()}
    assert got == {at: want for at, (_, _, want) in enumerate(cells, start=1)}


def test_merged_views_hold_each_row_once_even_if_a_record_id_repeats(spark, tmp_path):
    rows = [(i, "a.csv", None, n, k, "Ada", None, "2026-01-02", "1.00", "paid", None, None, None, dt.datetime(2026, 1, 3))
            for n, (i, k) in enumerate([(7, "A"), (7, "B"), (8, "C"), (None, "D")], start=2)]
    batch = spark.createDataFrame(rows, SCHEMAS["order_records"])
    reports.merge_batch(spark, str(tmp_path), batch)
    valid = read_view(spark, str(tmp_path), K.VIEW_VALID).select("ordinal", "record_id", "order_id").collect()
    assert sorted(map(tuple, valid)) == [(1, 7, "A"), (2, 7, "B"), (3, 8, "C"), (4, None, "D")]
