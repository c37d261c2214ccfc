"""Monthly changes of the report, and stored reports that are found damaged and mended."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators.classify import classify
from ledgerlint.plans import changes, orders
from ledgerlint.plans.publish import ReportNotPublished
from ledgerlint.plans.repair import StoredReport

FEED = "record_id bigint, dup_key string, is_invalid boolean, loaded_at timestamp_ntz"


def loads(spark, *rows):
    """Validated records from (record_id, order ID, is invalid, month of 2026)."""
    return spark.createDataFrame([(i, k, bad, dt.datetime(2026, m, 31 if m == 1 else 1)) for i, k, bad, m in rows], FEED)


def test_a_record_changes_once_when_its_id_comes_again(spark):
    feed = changes.monthly_changes(loads(
        spark, (1, "A", False, 1), (2, "A", True, 3), (3, "A", False, 4), (4, "B", False, 1), (5, "B", False, 1),
        (6, None, True, 1), (7, None, True, 2), (8, "C", False, 2)))
    got = sorted((r["month"].month, r["record_id"], r["change"], r["is_duplicate"], r["is_valid"]) for r in feed.collect())
    assert got == [
        (1, 1, "added", False, True), (1, 4, "added", True, False), (1, 5, "added", True, False), (1, 6, "added", False, False),
        (2, 7, "added", False, False), (2, 8, "added", False, True),
        (3, 1, "changed", True, False), (3, 2, "added", True, False), (4, 3, "added", True, False)]
    assert changes.monthly_changes(loads(spark)).count() == 0


def test_months_are_published_once_and_in_order(spark, tmp_path):
    root, march = str(tmp_path), dt.date(2026, 3, 1)
    early = [(1, "A", False, 1), (2, "B", False, 3)]
    feed = changes.monthly_changes(loads(spark, *early))
    assert changes.publish_months(spark, feed, root) == [dt.date(2026, 1, 1), march]
    assert changes.publish_months(spark, feed, root) == []
    later = changes.monthly_changes(loads(spark, *early, (3, "A", False, 4)))
    assert changes.publish_months(spark, later, root) == [dt.date(2026, 4, 1)]
    for altered in ((3, "B", False, 3), (3, "C", False, 2)):
        with pytest.raises(ReportNotPublished):
            changes.publish_months(spark, changes.monthly_changes(loads(spark, *early, altered)), root)
    assert {r["record_id"]: r["is_valid"] for r in changes.read_month(spark, root, march).collect()} == {1: True, 2: True}
    latest = changes.read_month(spark, root, dt.date(2026, 12, 1)).collect()
    assert {r["record_id"]: r["is_valid"] for r in latest} == {1: False, 2: True, 3: False}


def test_a_month_stored_wrongly_stays_unpublished(spark, tmp_path, monkeypatch):
    feed = changes.monthly_changes(loads(spark, (1, "A", False, 1), (2, "B", False, 2)))
    real, calls = changes._facts, []

    def second_month_lost(rows):
        calls.append(1)
        return real(rows if len(calls) == 1 else rows.where("record_id = 1"))

    monkeypatch.setattr(changes, "_facts", second_month_lost)
    with pytest.raises(ReportNotPublished):
        changes.publish_months(spark, feed, str(tmp_path))
    assert [r["record_id"] for r in changes.read_changes(spark, str(tmp_path)).collect()] == [1]


def test_each_month_reads_as_its_own_report(spark, data_dir, tmp_path):
    base, root = str(data_dir / "sf0.001"), str(tmp_path)
    months = sorted(r[0] for r in changes.publish_report_changes(spark, base, root).select("month").distinct().collect())
    records = orders.order_records(spark, base)
    for month in (months[len(months) // 2], months[-1]):
        then = classify(records.where(F.trunc("loaded_at", "month") <= F.lit(month)), ["record_id"])
        then = then.select("record_id", *changes.FLAGS)
        got = changes.read_month(spark, root, month)
        assert got.exceptAll(then).count() == 0 and then.exceptAll(got).count() == 0


def stored_files(root):
    return {p for p in Path(root).rglob("*.parquet") if "/rows/" in str(p)}


def test_only_damaged_rows_are_named_and_only_their_buckets_rewritten(spark, tmp_path):
    schema = "id bigint, amount string, note string"
    rows = [(i, f"{i}.00", None if i % 2 else "") for i in range(200)]
    # Made-up damage: 3 lost, 4 altered, 5 with an empty text for a null, 6 twice, 900 slipped in.
    bad = [r for r in rows if r[0] not in (3, 4, 5)] + [(4, "0.00", None), (5, "5.00", ""), rows[6], (900, None, None)]
    report = StoredReport(spark, str(tmp_path), "id", buckets=32)
    expected = spark.createDataFrame(rows, schema)
    report.store(spark.createDataFrame(bad, schema))
    before = stored_files(tmp_path)
    damage = {r["id"]: tuple(r)[1:] for r in report.repair(expected).collect()}
    assert damage == {
        3: ("missing", 0, []), 4: ("changed", 1, ["amount", "note"]), 5: ("changed", 1, ["note"]),
        6: ("repeated", 2, []), 900: ("unexpected", 1, [])}
    assert sorted(map(tuple, report.read(expected.schema).collect()), key=lambda r: r[0]) == rows
    written = stored_files(tmp_path) - before
    assert 1 <= len({p.parent.name for p in written}) <= 5
    assert report.repair(expected).count() == 0 and stored_files(tmp_path) == before | written


def test_a_lost_folder_and_an_empty_report_are_mended(spark, tmp_path):
    expected = spark.createDataFrame([(i, "x") for i in range(20)], "id bigint, note string")
    report = StoredReport(spark, str(tmp_path / "one"), "id", buckets=4)
    report.store(expected)
    lost = next(iter(stored_files(tmp_path))).parent
    lost.rename(tmp_path / "elsewhere")
    damage = report.repair(expected).collect()
    assert damage and {r["damage"] for r in damage} == {"missing"}
    assert report.read(expected.schema).count() == 20
    empty = StoredReport(spark, str(tmp_path / "two"), "id")
    empty.store(expected.limit(0))
    assert empty.repair(expected.limit(0)).count() == 0 and empty.repair(expected).count() == 20
    assert {r["damage"] for r in empty.repair(expected.limit(0)).collect()} == {"unexpected"}
    assert empty.read(expected.schema).count() == 0
