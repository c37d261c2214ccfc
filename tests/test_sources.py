"""CSV and workbook sources built as small tables: scans, audits, gate and loading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import files as P
from ledgerlint.plans.publish import read_standing_view, read_view
from ledgerlint.plans.reconcile import double_counted_orders, reconcile_file_loads
from ledgerlint.sources.gate import DeliveryFailed
from ledgerlint.sources.tables import SCHEMAS
from tests.conftest import write_tables

HEADER = b"order_id,customer_name,email,order_date,amount,status"
WHEN = dt.datetime(2026, 1, 2, 10, 0, 0)


def make_drop(spark, tmp_path, csv_files: dict[str, bytes], extra_listing=()):
    listing, payloads = [], []
    for i, (name, content) in enumerate(csv_files.items(), start=1):
        listing.append((i, "inbox", name, "file", 0, len(content), WHEN, True))
        payloads.append((i, bytearray(content)))
    listing.extend(extra_listing)
    tables = {
        "source_files": spark.createDataFrame(listing, SCHEMAS["source_files"]),
        "csv_payloads": spark.createDataFrame(payloads, SCHEMAS["csv_payloads"]),
        "workbook_members": spark.createDataFrame([], SCHEMAS["workbook_members"]),
        "workbook_sheets": spark.createDataFrame([], SCHEMAS["workbook_sheets"]),
        "sheet_cells": spark.createDataFrame([], SCHEMAS["sheet_cells"]),
    }
    return write_tables(spark, tmp_path, tables)


def faults_of(spark, base, name_to_id):
    rows = P.audit_csv(spark, base).collect()
    return {r["file_id"]: (list(r["faults"]), r["first_bad_row"]) for r in rows}


def test_discovery(spark, tmp_path):
    extra = [(10, "inbox", "nested.csv", "file", 1, 5, WHEN, True),
             (11, "inbox", "dir.csv", "directory", 0, 4096, WHEN, True),
             (12, "inbox", "link.csv", "symlink", 0, 5, WHEN, True),
             (13, "inbox", "notes.txt", "file", 0, 5, WHEN, True)]
    base = make_drop(spark, tmp_path, {"b.CSV": HEADER + b"\n", "A.cSv": HEADER + b"\n"}, extra)
    got = [(r["file_name"], r["ordinal"]) for r in P.discover_sources(spark, base).orderBy("ordinal").collect()]
    assert got == [("A.cSv", 1), ("b.CSV", 2)]


def test_csv_rows_and_lineage(spark, tmp_path):
    body = HEADER + b'\r\n"A\n1",Ada,,2026-01-02,1.00,paid\r\nB,Bo,,2026-01-02,2.00,paid\r\n\r\nC,Cy\r\n'
    base = make_drop(spark, tmp_path, {"o.csv": b"\xef\xbb\xbf" + body})
    rows = {r["source_row"]: r for r in P.scan_csv(spark, base).collect()}
    assert sorted(rows) == [2, 4, 5, 6]
    assert rows[2]["order_id"] == "A\n1" and rows[4]["order_id"] == "B"
    assert all(rows[5][f] is None for f in ("order_id", "customer_name", "status"))
    assert rows[6]["customer_name"] == "Cy" and rows[6]["email"] is None
    assert rows[2]["email"] == ""
    lines = {r["source_row"]: r["line_count"] for r in P.attach_lineage(spark, base).collect()}
    assert lines == {2: 2, 4: 1, 5: 1, 6: 1}


@pytest.mark.parametrize("content,fault", [
    (b"", "empty_file"),
    (b"\xef\xbb\xbf", "empty_file"),
    (HEADER + b"\n", "no_data_rows"),
    (HEADER.replace(b",", b";") + b"\nA;B;;2026-01-02;1.00;paid\n", "bad_delimiter"),
    (HEADER + b"\nA,Caf\xe9,,2026-01-02,1.00,paid\n", "invalid_utf8"),
    (HEADER + b'\n"A"x,Ada,,2026-01-02,1.00,paid\n', "malformed_quoting"),
    (HEADER + b'\n"A,Ada,,2026-01-02,1.00,paid\n', "malformed_quoting"),
    (HEADER + b"\nA,Ada,,2026-01-02,1.00,paid,extra\n", "row_too_wide"),
    (HEADER + b"\nA," + b"x" * 131_073 + b",,2026-01-02,1.00,paid\n", "field_too_long"),
])
def test_csv_faults(spark, tmp_path, content, fault):
    base = make_drop(spark, tmp_path, {"o.csv": content})
    faults, _ = faults_of(spark, base, {})[1]
    assert fault in faults


def test_field_at_limit_passes(spark, tmp_path):
    base = make_drop(spark, tmp_path, {"o.csv": HEADER + b"\nA," + b"x" * 131_072 + b",,2026-01-02,1.00,paid\n"})
    assert faults_of(spark, base, {})[1] == ([], None)


@pytest.mark.parametrize("header,fault", [
    (b"Order_ID,customer_name,email,order_date,amount,status", "missing_required"),
    (b" order_id,customer_name,email,order_date,amount,status", "missing_required"),
    (b"order_id,customer_name,email,order_date,amount,status,source_row", "reserved_name"),
    (b"order_id,customer_name,email,order_date,amount,status,note,note", "duplicate_name"),
    (b"order_id,customer_name,,order_date,amount,status", "empty_name"),
])
def test_header_faults(spark, tmp_path, header, fault):
    base = make_drop(spark, tmp_path, {"o.csv": header + b"\nA,Ada,,2026-01-02,1.00,paid,x,y\n"})
    rows = P.audit_headers(spark, base).collect()
    assert fault in rows[0]["faults"]


def test_a_dry_run_writes_where_each_rule_is_broken(spark, tmp_path):
    row = b"\nA,Ada,,2026-01-02,1.00,paid"
    wide, broken = HEADER + row + row + b",x" + row + b",y\n", HEADER + b",amount" + row + b'\n"A"x,Ada\n'
    base, root = make_drop(spark, tmp_path, {"a.csv": wide, "b.csv": broken, "c.csv": b"", "d.csv": HEADER + row}), str(tmp_path / "out")
    verdicts = {r["file_name"]: r["faults"] for r in P.audit_file_drop(spark, base, root).collect()}
    assert verdicts == {"a.csv": ["row_too_wide"], "b.csv": ["duplicate_name", "malformed_quoting"],
                        "c.csv": verdicts["c.csv"], "d.csv": []}
    written = {(r["file_name"], r["rule"]): r["source_row"] for r in read_view(spark, root, "Violations").collect()}
    assert written["a.csv", "row_too_wide"] == 3 and written["b.csv", "malformed_quoting"] == 3
    assert written["b.csv", "duplicate_name"] == 1 and written["c.csv", "empty_file"] is None
    assert {(f, r) for f, rules in verdicts.items() for r in rules} == set(written)


def test_gate_fails_whole_delivery(spark, tmp_path):
    good = HEADER + b"\nA,Ada,,2026-01-02,1.00,paid\n"
    base = make_drop(spark, tmp_path, {"a.csv": good, "b.csv": b""})
    g = P.source_gate(spark, base).collect()[0]
    assert (g["passes"], g["first_fault_file"], g["sources"], g["faulty_files"]) == (False, "b.csv", 2, 1)
    assert P.load_order_sources(spark, base).count() == 0
    out = P.consolidate_file_drop(spark, base, str(tmp_path / "report")).collect()[0]
    assert (out["outcome"], out["first_fault_file"], out["total_records"]) == ("failed", "b.csv", None)


def test_file_drop_publishes(spark, tmp_path):
    a = HEADER + b",channel\n00123,Ada,,2026-01-02,10.00,paid,online\nduplicate,Bo,,2026-01-02,20.00,paid,store\n"
    b = HEADER + b"\ninvalid,Cy,bad,2026-01-02,5.00,paid\nduplicate,Di,,2026-01-02,30,paid\n"
    base = make_drop(spark, tmp_path, {"a.csv": a, "b.csv": b})
    out = P.consolidate_file_drop(spark, base, str(tmp_path / "report")).collect()[0]
    assert (out["outcome"], out["total_records"], out["valid_records"], out["invalid_records"],
            out["duplicate_records"], out["paid_total"]) == ("published", 4, 1, 1, 2, "10.00")
    cols = [r["column_name"] for r in P.report_columns(spark, base).orderBy("position").collect()]
    assert cols == ["order_id", "customer_name", "email", "order_date", "amount", "status", "channel",
                    "source_file", "source_sheet", "source_row", "validation_errors"]


def test_failed_delivery_keeps_its_earlier_report(spark, tmp_path):
    root = str(tmp_path / "report")
    row = HEADER + b"\n%s,Ada,,2026-01-02,%s,paid\n"
    other = [(9, "outbox", "c.csv", "file", 0, 5, WHEN, True)]

    def run(name, inbox, outbox):
        base = make_drop(spark, tmp_path / name, {"a.csv": inbox}, other)
        spark.createDataFrame([(9, bytearray(outbox))], SCHEMAS["csv_payloads"]).write.mode("append").parquet(
            f"{base}/csv_payloads.parquet")
        return base

    P.run_file_drop(spark, run("one", row % (b"A", b"1.00"), row % (b"B", b"2.00")), root)
    with pytest.raises(DeliveryFailed, match="a.csv"):
        P.run_file_drop(spark, run("two", b"", row % (b"C", b"3.00")), root)
    view = read_standing_view(spark, root, "Valid Records")
    assert {(r["drop_dir"], r["order_id"], r["amount"]) for r in view.collect()} == {
        ("inbox", "A", "1.00"), ("outbox", "C", "3.00")}


def test_orders_paid_in_two_reports(spark, tmp_path):
    row = HEADER + b"\nA,Ada,,2026-01-02,%s,paid\nonly%s,Bo,,2026-01-02,5.00,paid\n"
    listing = [(9, "outbox", "c.csv", "file", 0, 5, WHEN + dt.timedelta(days=1), True)]
    base = make_drop(spark, tmp_path, {"a.csv": row % (b"1.50", b"1")}, listing)
    spark.createDataFrame([(9, bytearray(row % (b"2.25", b"2")))], SCHEMAS["csv_payloads"]).write.mode(
        "append").parquet(f"{base}/csv_payloads.parquet")
    got = [tuple(r) for r in double_counted_orders(spark, base).collect()]
    assert got == [("A", 2, "inbox", WHEN.date(), "3.75", "2.25")]


def test_loaded_rows_are_compared_with_the_files(spark, tmp_path):
    body = HEADER + b"\nA,Ada,,2026-01-02,1,paid\nB,Bo,,2026-01-02,1,paid\nC,Cy,,2026-01-02,1,paid\n"
    base = make_drop(spark, tmp_path, {"a.csv": body})
    loaded = [(1, "a.csv", 2), (2, "a.csv", 2), (3, "a.csv", 3), (4, "a.csv", 9), (5, "gone.csv", 2)]
    rows = spark.createDataFrame(loaded, "record_id long, source_file string, source_row long")
    empty = spark.createDataFrame([], SCHEMAS["order_records"])
    write_tables(spark, tmp_path, {"order_records": empty.unionByName(rows, allowMissingColumns=True)})
    got = {tuple(r) for r in reconcile_file_loads(spark, base).collect()}
    assert got == {(1, "a.csv", 3, 4, 1, 1, 1, False), (None, "gone.csv", 0, 1, 0, 1, 0, False)}


def test_group_ordinals_match_brute_force(spark):
    from ledgerlint.operators.ordering import group_ordinals

    # One heavy group, a null group, and names that differ only by case.
    rows = [(i, "hot", f"f{i % 7:02d}.csv") for i in range(1, 300)]
    rows += [(400, None, "b.csv"), (401, None, "A.csv"), (402, "cold", "a.csv"), (403, "cold", "A.csv"),
             (404, "cold", "a.csv")]
    df = spark.createDataFrame(rows, "file_id bigint, drop_dir string, file_name string").repartition(5)
    order = [F.lower("file_name").asc(), F.col("file_name").asc(), F.col("file_id").asc()]
    got = {r["file_id"]: r["ordinal"] for r in group_ordinals(df, ["drop_dir"], order, "file_id").collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2].lower(), r[2], r[0]))
        want.update({r[0]: i for i, r in enumerate(members, start=1)})
    assert got == want
