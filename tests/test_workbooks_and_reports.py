"""Workbook audits and sheet records, report publishing and the order-row oracles."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import files as P
from ledgerlint.plans import files_sql, orders, orders_sql, reports
from ledgerlint.plans import publish as pub
from ledgerlint.sources import workbooks as W
from ledgerlint.sources.tables import SCHEMAS
from tests.conftest import write_tables

WHEN = dt.datetime(2026, 1, 2, 10, 0, 0)
HEAD = ["order_id", "customer_name", "email", "order_date", "amount", "status"]
GOOD_MEMBERS = ["[Content_Types].xml", "_rels/.rels", "xl/workbook.xml", "xl/_rels/workbook.xml.rels",
                "xl/worksheets/sheet1.xml", "xl/worksheets/sheet2.xml"]


def text(fid, sheet, row, col, value):
    return (fid, sheet, row, col, "text", value, None, None, None, None, None, 0)


def workbook(spark, tmp_path, sheets, cells, members=None):
    listing = [(1, "inbox", "book.xlsx", "file", 0, 5000, WHEN, True)]
    mem = [(1, i, m, 1000, 400, 8, 0, True) for i, m in enumerate(members or GOOD_MEMBERS)]
    tables = {
        "source_files": spark.createDataFrame(listing, SCHEMAS["source_files"]),
        "csv_payloads": spark.createDataFrame([], SCHEMAS["csv_payloads"]),
        "workbook_members": spark.createDataFrame(mem, SCHEMAS["workbook_members"]),
        "workbook_sheets": spark.createDataFrame(sheets, SCHEMAS["workbook_sheets"]),
        "sheet_cells": spark.createDataFrame(cells, SCHEMAS["sheet_cells"]),
    }
    return write_tables(spark, tmp_path, tables)


def sheet(idx, title, target=None, part="worksheet", mode=None, sheet_id=None):
    return (1, idx, title, sheet_id or idx, f"rId{idx}", part, target or f"worksheets/sheet{idx}.xml", mode, 10, 6)


def header_cells(sheet_idx, names):
    return [text(1, sheet_idx, 1, c, n) for c, n in enumerate(names, start=1)]


def test_sheet_classes_and_records(spark, tmp_path):
    cells = header_cells(1, HEAD) + [
        text(1, 1, 2, 1, "A"), text(1, 1, 2, 2, "Ada"),
        (1, 1, 2, 4, "date", "2026-01-02", None, None, None, None, None, 0),
        (1, 1, 2, 5, "number", None, 10.005, None, None, None, None, 0),
        text(1, 1, 2, 6, "paid"),
        text(1, 1, 4, 1, "B"),
        (1, 1, 4, 5, "formula", "=1+1", None, None, "normal", None, None, 0),
        (1, 1, 9, 8, "blank", None, None, None, None, None, None, 5),
    ] + header_cells(2, ["Notes"]) + [text(1, 2, 2, 1, "hello")]
    base = workbook(spark, tmp_path, [sheet(1, "Orders"), sheet(2, "Notes")], cells)
    classes = {r["sheet_index"]: r["sheet_class"] for r in P.classify_sheets(spark, base).collect()}
    assert classes == {1: "data", 2: "auxiliary"}
    recs = {r["source_row"]: r for r in P.sheet_records(spark, base).collect()}
    assert sorted(recs) == [2, 3, 4]
    assert recs[2]["amount"]["text"] == "10.005" and recs[2]["order_date"]["kind"] == "date"
    assert recs[3]["order_id"] is None
    assert recs[4]["amount"] == ("formula", "=1+1")
    nf = P.check_no_formula(spark, base).collect()
    assert [(r["source_row"], r["position"], r["field"]) for r in nf] == [(4, 5, "amount")]
    assert P.audit_file_drop(spark, base).collect()[0]["passes"]


def test_partial_schema_sheet_is_fatal(spark, tmp_path):
    cells = header_cells(1, HEAD) + [text(1, 1, 2, 1, "A")] + header_cells(2, ["order_id", "amount"])
    base = workbook(spark, tmp_path, [sheet(1, "Orders"), sheet(2, "Partial")], cells)
    v = P.audit_file_drop(spark, base).collect()[0]
    assert not v["passes"] and "fatal_sheet" in v["faults"]


def test_header_only_workbook_has_no_data(spark, tmp_path):
    base = workbook(spark, tmp_path, [sheet(1, "Orders")], header_cells(1, HEAD))
    v = P.audit_file_drop(spark, base).collect()[0]
    assert v["faults"] == ["no_data_sheet"]


@pytest.mark.parametrize("name,fault", [("/abs.xml", "bad_name"), ("a/../../b.xml", "bad_name"),
                                        ("a\\b.xml", "bad_name")])
def test_bad_member_names(spark, tmp_path, name, fault):
    base = workbook(spark, tmp_path, [sheet(1, "Orders")], header_cells(1, HEAD), GOOD_MEMBERS + [name])
    assert fault in P.audit_packages(spark, base).collect()[0]["faults"]


def test_ratio_limits(spark):
    src = spark.createDataFrame([(1, 5000), (2, 5000), (3, 5000)], "file_id bigint, size_bytes bigint")
    mem = spark.createDataFrame([
        (1, 0, "big.xml", 2_000_000, 20_000, 8, 0, True),   # exactly 100:1 passes
        (2, 0, "big.xml", 2_000_000, 19_999, 8, 0, True),   # just over fails
        (3, 0, "small.xml", 1000, 1, 8, 0, True),                            # small member: not checked
    ], SCHEMAS["workbook_members"])
    got = {r["file_id"]: list(r["faults"]) for r in W.audit_packages(src, mem).collect()}
    assert got == {1: [], 2: ["member_ratio"], 3: []}


def test_links(spark, tmp_path):
    sheets = [sheet(1, "A", "/xl/worksheets/sheet1.xml"), sheet(2, "B", "../../outside.xml"),
              sheet(3, "C", "https://x/book.xlsx", mode="External"), sheet(4, "D", "worksheets/missing.xml")]
    base = workbook(spark, tmp_path, sheets, header_cells(1, HEAD))
    faults = P.audit_workbook_links(spark, base).collect()[0]["faults"]
    assert faults == ["escapes_package", "external_target", "missing_part"]


def test_formula_traces(spark):
    c = spark.createDataFrame([
        (1, 1, 2, 1, "formula", None, None, None, "array", "E2:E5", None, 0),
        (1, 1, 3, 1, "formula", None, None, None, "dataTable", "E9:E12", ["ca=false", "dt2D=true", "r1=A1"], 0),
        (1, 1, 4, 1, "formula", "=SUM(A1)", None, None, "normal", None, None, 0),
        (1, 1, 5, 1, "formula", "=X", None, None, "shared", None, None, 0),
    ], SCHEMAS["sheet_cells"])
    got = [r[0] for r in c.select(W.formula_trace(c)).collect()]
    assert got == ['array(ref="E2:E5", text=null)',
                   'dataTable(ref="E9:E12", ca=false, dt2D=true, dtr=null, r1="A1", r2=null, del1=null, '
                   'del2=null)',
                   "=SUM(A1)", None]


def test_publish_versions_and_failure_keeps_previous(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "report")
    views = {"Summary": spark.createDataFrame([(1, "a")], "line int, metric string")}
    assert pub.publish(spark, views, root).version == 1
    assert pub.publish(spark, views, root).version == 2
    before = pub.current_path(spark, root)

    real = pub.stage_and_verify

    def broken(*args):
        checks = real(*args)
        checks[0].values_match = False  # made-up corruption for the test
        return checks

    monkeypatch.setattr(pub, "stage_and_verify", broken)
    with pytest.raises(pub.ReportNotPublished):
        pub.publish(spark, views, root)
    assert pub.current_version(spark, root) == 2 and pub.current_path(spark, root) == before


@pytest.mark.parametrize("fault", ["value", "header", "rows", "order"])
def test_verification_finds_what_storage_got_wrong(spark, tmp_path, monkeypatch, fault):
    root = str(tmp_path / "report")
    views = {"Valid Records": spark.range(100).select(F.col("id").alias("ordinal"), F.lit("a").alias("status"))}
    rules = ({"Valid Records": ["ordinal", "status"]}, {"Valid Records": ["ordinal"]})
    assert pub.publish(spark, views, root, *rules).version == 1
    real = pub.write_view
    # Deliberate corruption, made up for the test: storage gets other rows than intended.
    damage = {
        "value": lambda df: df.withColumn("status", F.when(F.col("ordinal") == 7, "b").otherwise(F.col("status"))),
        "header": lambda df: df.select("status", "ordinal"),
        "rows": lambda df: df.where("ordinal <> 7"),
        "order": lambda df: df.orderBy(F.desc("ordinal")),
    }[fault]

    def damaged(df, path):
        intended = real(df, path + "-intended")
        real(damage(df), path)
        return intended

    monkeypatch.setattr(pub, "write_view", damaged)
    with pytest.raises(pub.ReportNotPublished):
        pub.publish(spark, views, root, *rules)
    assert pub.current_version(spark, root) == 1


def test_only_one_writer_commits_a_version(spark, tmp_path):
    root = str(tmp_path / "report")
    views = {"Summary": spark.createDataFrame([(1, "a")], "line int, metric string")}
    first = pub.publish(spark, views, root)
    with pytest.raises(pub.ReportNotPublished):
        pub.commit(spark, root, 1, str(tmp_path / "other"))
    assert pub.current_path(spark, root) == first.path


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    base = data_dir / "sf0.01"
    for t in ("order_records", "source_files", "workbook_members", "workbook_sheets", "sheet_cells"):
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", [
    (orders.check_required, orders_sql.CHECK_REQUIRED_SQL),
    (orders.flag_duplicates, orders_sql.FLAG_DUPLICATES_SQL),
    (orders.cross_file_duplicates, orders_sql.CROSS_FILE_DUPLICATES_SQL),
    (orders.redelivered_records, orders_sql.REDELIVERED_RECORDS_SQL),
    (orders.source_order, orders_sql.SOURCE_ORDER_SQL),
    (orders.classify_records, orders_sql.CLASSIFY_RECORDS_SQL),
    (orders.duplicate_groups, orders_sql.DUPLICATE_GROUPS_SQL),
    (orders.late_loaded_records, orders_sql.LATE_LOADED_RECORDS_SQL),
    (P.discover_sources, files_sql.DISCOVER_SOURCES_SQL),
    (P.sheet_extent, files_sql.SHEET_EXTENT_SQL),
    (P.audit_sheet_limits, files_sql.AUDIT_SHEET_LIMITS_SQL),
    (P.audit_packages, files_sql.AUDIT_PACKAGES_SQL),
    (orders.check_email, orders_sql.CHECK_EMAIL_SQL),
    (orders.parse_date, orders_sql.PARSE_DATE_SQL),
    (orders.check_non_negative, orders_sql.CHECK_NON_NEGATIVE_SQL),
    (orders.error_counts_by_code, orders_sql.ERROR_COUNTS_BY_CODE_SQL),
    (orders.status_mix_by_month, orders_sql.STATUS_MIX_BY_MONTH_SQL),
    (orders.parse_amount, orders_sql.PARSE_AMOUNT_SQL),
    (orders.format_money, orders_sql.FORMAT_MONEY_SQL),
    (orders.paid_total, orders_sql.PAID_TOTAL_SQL),
    (orders.summary, orders_sql.SUMMARY_SQL),
    (orders.paid_by_order_day, orders_sql.PAID_BY_ORDER_DAY_SQL),
    (orders.source_quality, orders_sql.SOURCE_QUALITY_SQL),
    (orders.top_customers_by_paid, orders_sql.TOP_CUSTOMERS_BY_PAID_SQL),
    (orders.normalize_text_job, orders_sql.NORMALIZE_TEXT_SQL),
    (reports.summary_table, orders_sql.SUMMARY_TABLE_SQL),
    (orders.format_errors, orders_sql.FORMAT_ERRORS_SQL),
    (orders.invalid_records, orders_sql.INVALID_RECORDS_SQL),
    (orders.duplicate_records, orders_sql.DUPLICATE_RECORDS_SQL),
    (orders.valid_records, orders_sql.VALID_RECORDS_SQL),
    (orders.conflicting_duplicates, orders_sql.CONFLICTING_DUPLICATES_SQL),
    (orders.quality_by_drop_dir, orders_sql.QUALITY_BY_DROP_DIR_SQL),
])
def test_jobs_match_reference_sql(spark, data_dir, duck, job, sql):
    got = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in job(spark, str(data_dir / "sf0.01")).collect()), key=repr)
    want = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in duck.execute(sql).fetchall()),
                  key=repr)
    assert got == want


def test_views_reconcile(spark, data_dir):
    r = reports.reconcile_views(spark, str(data_dir / "sf0.01")).collect()[0]
    assert r["ok"] and r["uncovered"] == 0 and r["repeated"] == 0 and r["invented"] == 0


def test_loaded_orders_publish_and_verify(spark, data_dir, tmp_path):
    out = reports.verify_written(spark, str(data_dir / "sf0.001"), str(tmp_path / "r")).collect()
    assert len(out) == 4 and all(r["columns_match"] and r["values_match"] for r in out)
    s = reports.consolidate_loaded_orders(spark, str(data_dir / "sf0.001"), str(tmp_path / "r")).collect()[0]
    assert s["total_records"] == s["valid_records"] + s["invalid_records"] + s["duplicate_records"] - \
        s["both_records"]
    assert pub.current_version(spark, str(tmp_path / "r")) == 2


@pytest.mark.parametrize("text", ["ΟΔΟΣ ΑΣ", "AİB", "ΑΣ.ΒΣ", "ΑΣΣ", "ΑΣ.", "Σ", "ΑΣ'Β", "ΑΣ1", "PAİD"])
def test_reference_sql_lower_case_is_full(duck, text):
    got = duck.execute(f"SELECT {orders_sql._lower('x')} FROM (SELECT ? AS x)", [text]).fetchall()[0][0]
    assert got == text.lower()


def test_every_header_name_gets_a_cell_and_repeated_names_do_no_harm(spark, tmp_path):
    cells = header_cells(1, [*HEAD, "Note", "Rate", "Note"]) + [
        text(1, 1, 2, 1, "A"), text(1, 1, 2, 7, "first"), text(1, 1, 2, 9, "second"),
        (1, 1, 2, 8, "number", None, 100.0, None, None, None, None, 0),
        text(1, 1, 3, 1, "B"), text(1, 1, 3, 1, "A"),
    ]
    base = workbook(spark, tmp_path, [sheet(1, "Orders")], cells)
    recs = {r["source_row"]: r for r in P.sheet_records(spark, base).collect()}
    assert recs[2]["extras"] == {"Note": ("text", "first"), "Rate": ("number", "100")}
    assert recs[3]["extras"] == {"Note": None, "Rate": None}
    assert recs[3]["order_id"] == ("text", "A")
    assert not P.audit_file_drop(spark, base).collect()[0]["passes"]


def test_a_filter_on_a_sheets_field_only_looks_its_cell_up(spark):
    names = [*HEAD, "order_id", "note"]
    cells = [text(1, 1, 1, at, name) for at, name in enumerate(names, 1)]
    cells += [text(1, 1, 2, at, f"{name} {at}") for at, name in enumerate(names, 1) if at > 1]
    cells.append((1, 1, 2, 1, "number", None, 7.0, None, None, None, None, 0))
    c = spark.createDataFrame(cells, SCHEMAS["sheet_cells"])
    ws = spark.createDataFrame([(1, 1, "Orders")], "file_id bigint, sheet_index int, sheet_title string")
    found = W.sheet_records(ws, c).where("order_id.kind <> 'text'")
    row = found.first()
    assert (row["order_id"]["text"], row["customer_name"]["text"], row["extras"]["note"]["text"]) == ("7", "customer_name 2", "note 8")
    # Spark repeats a field's expression in the filter: were it a walk over all columns, each row would pay for it many times.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in plan if "Filter" in line and "_cells" in line]
    assert filters and not any("lambda" in line for line in filters)
