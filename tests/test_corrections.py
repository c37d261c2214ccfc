"""Lists of cells to correct: their place in the file, the rule they break and their text."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.plans.corrections import cell_correction_list, cells_to_correct
from ledgerlint.plans.files import CELL_TYPE
from tests.test_exports_and_history import csv_drop


def test_csv_cells_are_named_by_their_own_column(spark, tmp_path):
    # Made up for the test: columns in another order, no email column, a blank line and a short row.
    moved = 'note,status,order_id,amount,order_date,customer_name\nx, Lost ,A,-1,2026-01-01,Ada\n\n"two\nlines",paid,B,1,2026-02-30\n'
    plain = ",".join(K.BUSINESS_FIELDS) + "\nC,Cy,cy@nowhere,2026-01-01,1,paid\nC,Cy,,2026-01-01,1,paid\n"
    base, root = csv_drop(spark, tmp_path / "in", [("a", 1, moved), ("b", 1, plain), ("c", 1, "nothing\n")]), tmp_path / "out"
    got = {(r["drop_dir"], r["source_row"], r["column_number"], r["field"], r["code"], r["value"])
           for r in cell_correction_list(spark, base, str(root)).collect()}
    required = {(3, "order_id"), (6, "customer_name"), (5, "order_date"), (4, "amount"), (2, "status")}
    assert got == {
        ("a", 2, 2, "status", "invalid_status", " Lost "), ("a", 2, 4, "amount", "negative_amount", "-1"),
        ("a", 4, 5, "order_date", "invalid_date", "2026-02-30"), ("a", 4, 6, "customer_name", "required", None),
        ("b", 2, 3, "email", "invalid_email", "cy@nowhere"),
    } | {("a", 3, at, name, "required", None) for at, name in required}
    assert {p.name for p in Path(root).rglob("folder=*")} == {"folder=a", "folder=b"}


def test_formulas_are_named_wherever_they_stand(spark):
    cell = {f: ("text", t) for f, t in zip(K.BUSINESS_FIELDS, ("A", "Ada", "a@b.c", "2026-01-01", "1", "paid"))}
    cell |= {"amount": ("formula", None)}
    schema = ("drop_dir string, file_id long, sheet_index int, source_file string, source_sheet string, source_row long, "
              + ", ".join(f"{f} {CELL_TYPE}" for f in K.BUSINESS_FIELDS) + f", extras map<string,{CELL_TYPE}>, formula_fields array<string>")
    row = ("a", 1, 2, "f.xlsx", "S", 7, *cell.values(), {"rate": ("formula", "=1+1")}, ["rate", "amount"])
    columns = spark.createDataFrame([("rate", 1), ("amount", 9)], "field string, column_number int").select(
        F.lit(1).cast("long").alias("file_id"), F.lit(2).alias("sheet_index"), "*")
    got = cells_to_correct(spark.createDataFrame([row], schema), columns).collect()
    assert {(r["column_number"], r["field"], r["code"], r["value"]) for r in got} == {
        (1, "rate", "formula_not_allowed", "=1+1"), (9, "amount", "formula_not_allowed", None), (9, "amount", "invalid_amount", None)}
