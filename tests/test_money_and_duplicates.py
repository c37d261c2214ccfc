"""Exact money, summaries and duplicate flagging, checked against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlint.functions.money import round_canonical_text
from ledgerlint.operators.aggregates import summarize
from ledgerlint.operators.classify import classify
from ledgerlint.operators.keycount import attach_key_counts
from ledgerlint.operators.money_sum import exact_sum
from ledgerlint.plans import orders
from ledgerlint.sources.tables import SCHEMAS
from tests.conftest import write_tables

FIELDS = ["order_id", "customer_name", "email", "order_date", "amount", "status"]
SCHEMA = "rid long, " + ", ".join(f"{f} string" for f in FIELDS)


def rec(rid, order_id="A", amount="10.00", status="paid", email=None, name="Ada", date="2026-01-02"):
    return (rid, order_id, name, email, date, amount, status)


def summary(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    s = summarize(classify(df, ["rid"])).collect()[0]
    return (s["total_records"], s["valid_records"], s["invalid_records"], s["duplicate_records"], s["paid_total"])


def py_round(text: str) -> str:
    with localcontext(prec=200):
        q = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    s = format(q, "f")
    return s if not text.startswith("-") or s.startswith("-") else "-" + s


@settings(max_examples=60, deadline=None)
@given(st.lists(st.from_regex(r"\A-?[0-9]{1,45}(\.[0-9]{1,6})?\Z"), min_size=1, max_size=40))
def test_rounding_matches_python_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(round_canonical_text(F.col("t"))).collect()]
    assert got == [py_round(t) for t in texts]


def test_exact_sum_forty_digits(spark):
    big = "1234567890123456789012345678901234567890.12"
    df = spark.createDataFrame([(1, big), (1, big), (1, "0.01"), (2, None)], "g int, m string")
    rows = {r["g"]: r["total"] for r in exact_sum(df, ["g"], "m").collect()}
    assert rows == {1: "2469135780246913578024691357802469135780.25"}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.from_regex(r"\A[0-9]{1,40}\.[0-9]{2}\Z"), min_size=1, max_size=60))
def test_exact_sum_matches_python(spark, texts):
    df = spark.createDataFrame([(0, t) for t in texts], "g int, m string")
    got = exact_sum(df, ["g"], "m", "total", "n").collect()[0]
    with localcontext(prec=200):
        want = format(sum(Decimal(t) for t in texts), "f")
    assert got["total"] == want and got["n"] == len(texts)


def test_empty_summary(spark):
    assert summary(spark, []) == (0, 0, 0, 0, "0.00")


def test_summary_overlap(spark):
    rows = [rec(1, "A"), rec(2, "B", email="bad"), rec(3, "C"), rec(4, "C", status="nope")]
    assert summary(spark, rows) == (4, 1, 2, 2, "10.00")


def test_summary_one_id_three_times(spark):
    assert summary(spark, [rec(i, "X", amount="1.00") for i in range(3)]) == (3, 0, 0, 3, "0.00")


def test_summary_paid_eligibility(spark):
    rows = [rec(1, "A", "12.345"), rec(2, "B", "0"), rec(3, "C", status="nope"), rec(4, "D"), rec(5, "D"),
            rec(6, "E", status="pending"), rec(7, "F", status="cancelled"), rec(8, "G", status="refunded")]
    assert summary(spark, rows) == (8, 5, 1, 2, "12.35")


def test_duplicate_cases(spark):
    df = spark.createDataFrame([rec(1, " 001 "), rec(2, "001"), rec(3, "002"), rec(4, ""), rec(5, "  "),
                                rec(6, "1"), rec(7, "ABC"), rec(8, "abc")], SCHEMA)
    flags = {r["rid"]: (r["is_duplicate"], r["is_invalid"]) for r in classify(df, ["rid"]).collect()}
    assert flags == {1: (True, False), 2: (True, False), 3: (False, False), 4: (False, True),
                     5: (False, True), 6: (False, False), 7: (False, False), 8: (False, False)}


def test_hot_key_split_matches_brute_force(spark):
    """A key holding most rows takes the broadcast path; the result equals a plain count."""
    rows = [(i, "HOT") for i in range(300)] + [(1000 + i, f"K{i % 7}") for i in range(50)] + \
        [(2000 + i, None) for i in range(20)]
    df = spark.createDataFrame(rows, "rid long, k string")
    got = {r["rid"]: r["n"] for r in attach_key_counts(df, "k", ["rid"], "n", hot_threshold=40).collect()}
    counts = {}
    for _, k in rows:
        counts[k] = counts.get(k, 0) + 1
    assert got == {rid: (counts[k] if k is not None else None) for rid, k in rows}


def test_result_independent_of_partitioning(spark):
    rows = [rec(i, f"ID{i % 13}", amount=f"{i}.{i % 100:02d}") for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = summarize(classify(df.repartition(1), ["rid"])).collect()
    b = summarize(classify(df.repartition(17), ["rid"], hot_threshold=5)).collect()
    assert a == b


def test_rows_without_a_key_or_with_a_frequent_one_are_spread(spark):
    key = F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).when(F.col("id") % 4 == 1, "frequent")
    rows = spark.range(8000).select("id", key.alias("key"))
    counted = attach_key_counts(rows, "key", ["id"], hot_threshold=1000).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = counted.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {(r["id"] % 4, r["occurrences"]) for r in got} == {(0, 1), (1, 2000), (2, None), (3, None)}
    assert max(Counter(r["task"] for r in got).values()) < 8000 / 8 * 1.5


def test_a_large_table_is_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlint.session.ROWS_PER_TASK", 100)
    rows = spark.range(5000).select("id", F.when(F.col("id") % 5 > 0, (F.col("id") % 4000).cast("string")).alias("key"))
    counted = attach_key_counts(rows, "key", ["id"]).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = counted.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all(r["occurrences"] == (None if r["id"] % 5 == 0 else 2 if r["id"] % 4000 < 1000 else 1) for r in got) and len(got) == 5000
    assert max(Counter(r["task"] for r in got).values()) < 200


def test_equal_records_are_counted_before_their_values_are_told_apart(spark, tmp_path):
    rows = [(i, "a.csv", None, i, k, name, None, "2026-01-02", amount, "paid", None, None, None, dt.datetime(2026, 1, 3))
            for i, (k, name, amount) in enumerate([("A", "Ada", "1"), ("A", "Ada", "1"), ("A", " ", "2"), ("B", "Bo", "1"), ("B", "Bo", "1.00")])]
    base = write_tables(spark, tmp_path, {"order_records": spark.createDataFrame(rows, SCHEMAS["order_records"])})
    found = orders.conflicting_duplicates(spark, base)
    assert [tuple(r) for r in found.collect()] == [("A", 3, 1, 2, 1)]
    # Distinct counts repeat their rows, so below them must come rows that are already counted.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.partition("Expand")[2]
