"""Each check of rendered report views fails on a view with that damage, and then nothing is published."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.plans import orders, reports
from ledgerlint.plans.publish import ReportNotPublished, read_view
from ledgerlint.sources.tables import SCHEMAS
from tests.conftest import write_tables

WHEN = dt.datetime(2026, 1, 2)
ROWS = [("1", "12.5", "paid", "=1+1"), ("2", "7", "pending", None), ("3", "x", "paid", "-"), ("3", "1", "paid", "plain"), ("4", "2.25", "paid", "@a"), ("5", "-0.0", "paid", "b")]


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory):
    rows = [(k, "a.csv", None, k + 2, i, "Ann", None, "2026-01-01", amount, status, "web", "eu", note, WHEN) for k, (i, amount, status, note) in enumerate(ROWS)]
    records = spark.createDataFrame(rows, SCHEMAS["order_records"])
    listing = spark.createDataFrame([(1, "inbox", "a.csv", "file", 0, 9, WHEN, True)], SCHEMAS["source_files"])
    folder = tmp_path_factory.mktemp("orders")
    base = write_tables(spark, folder, {"order_records": records, "source_files": listing})
    checks = reports.audit_report(spark, base, str(folder / "report")).collect()
    assert all(c.ok for c in checks) and {c.check for c in checks} == {"view_names", "row_count", "header", "summary_value", "money_text", "formula_trigger"}
    return {name: read_view(spark, str(folder / "report"), name) for name in K.VIEWS}


EXPECTED = {K.VIEW_VALID: 4, K.VIEW_INVALID: 1, K.VIEW_DUPLICATES: 2}


def test_extras_stand_between_fields_and_lineage_in_name_order(views):
    fields = ["order_id", "customer_name", "email", "order_date", "amount", "status", "note", "region", "sales_channel", "source_file", "source_sheet", "source_row"]
    assert views[K.VIEW_VALID].columns == ["record_id", "ordinal", *fields]
    assert {r.note for r in views[K.VIEW_VALID].collect()} == {"'=1+1", None, "'@a", "b"}


DAMAGE = {
    "view_names": lambda v: {k: v[k] for k in reversed(K.VIEWS)},
    "row_count": lambda v: v | {K.VIEW_DUPLICATES: v[K.VIEW_DUPLICATES].limit(1)},
    "header": lambda v: v | {K.VIEW_INVALID: v[K.VIEW_INVALID].withColumnRenamed("region", "area")},
    "summary_value": lambda v: v | {K.VIEW_SUMMARY: v[K.VIEW_SUMMARY].withColumn("value", F.replace("value", F.lit("14.75"), F.lit("14.76")))},
    "money_text": lambda v: v | {K.VIEW_VALID: v[K.VIEW_VALID].withColumn("amount", F.replace("amount", F.lit("7.00"), F.lit("7")))},
    "formula_trigger": lambda v: v | {K.VIEW_VALID: v[K.VIEW_VALID].withColumn("note", F.ltrim("note", F.lit("'")))},
}


@pytest.mark.parametrize("check", DAMAGE)
def test_damage_is_found_and_blocks_the_report(spark, views, tmp_path, check):
    damaged = DAMAGE[check](views)
    failed = {c.check for c in reports.check_views(spark, damaged, EXPECTED).collect() if not c.ok}
    assert check in failed and failed <= {check, "summary_value"}
    with pytest.raises(ReportNotPublished):
        reports.publish_checked(spark, damaged, EXPECTED, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_many_tasks_sort_a_large_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerlint.session.ROWS_PER_TASK", 10)
    # Orders made up for the test.
    rows = [(i, f"{i * 7 % 5}.csv", None, i, f"A{i % 350}", "Ann", None, "2026-01-01", "1", "paid", None, None, None, WHEN) for i in range(400)]
    base = write_tables(spark, tmp_path, {"order_records": spark.createDataFrame(rows, SCHEMAS["order_records"])})
    assert reports.reconcile_views(spark, base).first().asDict() == {
        "records": 400, "in_valid": 300, "in_invalid": 0, "in_duplicate": 100, "uncovered": 0, "repeated": 0, "invented": 0, "ok": True}
    assert all(c.values_match and c.rows_read == c.rows_expected for c in reports.verify_written(spark, base, str(tmp_path / "report")).collect())
    valid = read_view(spark, str(tmp_path / "report"), K.VIEW_VALID)
    assert max(r["count"] for r in valid.groupBy(F.input_file_name()).count().collect()) < 25
    want = [i for i in sorted(range(400), key=lambda i: (i * 7 % 5, i)) if 50 <= i < 350]
    assert [r.record_id for r in valid.orderBy("ordinal").collect()] == want


def test_distinct_ids_of_any_number_of_files(spark, tmp_path):
    """Each file has its own estimate, and no task keeps a large sketch for every file."""
    rows = spark.range(40_000).selectExpr(
        "id AS record_id", "concat(id % 400, '.csv') AS source_file", "CAST(null AS string) AS source_sheet", "id AS source_row",
        # File 7 has no IDs; the others have 50 each, twice.
        "if(id % 400 = 7, null, concat(id % 20000, '')) AS order_id", "'Ann' AS customer_name", "'' AS email", "'2026-02-01' AS order_date",
        "'1.00' AS amount", "'paid' AS status", "'' AS sales_channel", "'' AS region", "'' AS note", "timestamp_ntz '2026-03-01 00:00:00' AS loaded_at")
    rows.write.parquet(f"{tmp_path}/order_records.parquet")
    found = orders.approx_distinct_order_ids(spark, str(tmp_path))
    assert "approx_count_distinct" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.source_file == "7.csv", r.exact_records, r.distinct_ids) for r in found.collect()} == {(True, 100, 0.0), (False, 100, 50.0)}
