"""The order stream: the same classes, alerts and totals as over all rows at once."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlint.operators.aggregates import summarize
from ledgerlint.operators.classify import classify
from ledgerlint.sources.tables import SCHEMAS
from ledgerlint.streaming import order_stream

DAY = dt.datetime(2026, 3, 1)


def order(spark, *rows):
    """Orders made up for the test: record id, order id, minute of loading, amount."""
    given = [(i, "a.csv", None, i, key, "Ann", None, "2026-02-01", amount, "paid", None, None, None, DAY + dt.timedelta(minutes=at))
             for i, key, at, amount in rows]
    return spark.createDataFrame(given, SCHEMAS["order_records"]).coalesce(1)


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("orders")
    batches = [
        order(spark, (1, "A", 1, "1.00"), (2, "B", 2, "2.00"), (3, None, 3, "3.00"), (4, "C", 4, "4.00"), (5, "C", 5, "5.00"), (6, "D", 6, "-6")),
        # B comes again both before and after the record known so far, D once more; E is new.
        order(spark, (7, "B", 0, "7.00"), (8, "B", 8, "8.00"), (9, "D", 9, "9.00"), (10, "E", 10, "123456789012345678901234567890.12")),
        order(spark, (11, "B", 11, "1.00"), (12, "C", 12, "1.00"), (13, None, 13, "1.00"), (14, "F", 14, "0.50")),
    ]
    store = order_stream.OrderStreamStore(f"{root}/store")
    for batch in batches:
        batch.write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(SCHEMAS["order_records"]).parquet(f"{root}/in")
        order_stream.start(stream, store, f"{root}/checkpoint", availableNow=True).awaitTermination()
    return store, classify(spark.read.parquet(f"{root}/in"), ["record_id"])


def test_flags_equal_those_over_all_rows(spark, streamed):
    store, c = streamed
    flags = c.select("record_id", "is_invalid", "is_duplicate", "is_valid")
    assert sorted(order_stream.current_flags(spark, store).collect()) == sorted(flags.collect())


def test_no_python_per_order_id(spark, tmp_path):
    """Millions of IDs in a batch must not each cost a call of a Python function."""
    order(spark, (1, "A", 1, "1.00")).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(SCHEMAS["order_records"]).parquet(f"{tmp_path}/in")
    query = order_stream.start(stream, order_stream.OrderStreamStore(f"{tmp_path}/store"), f"{tmp_path}/checkpoint", availableNow=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_one_alert_per_repeated_id(spark, streamed):
    found = order_stream.alerts(spark, streamed[0]).drop("alert_at").collect()
    assert sorted(map(tuple, found)) == [("B", 7, 2), ("C", 4, 5), ("D", 6, 9)]


def test_summary_equals_that_over_all_rows(spark, streamed):
    store, c = streamed
    got = order_stream.latest_summary(spark, store).first().asDict()
    assert got.pop("last_loaded_at") == DAY + dt.timedelta(minutes=14)
    assert got == summarize(c).select(*got).first().asDict()


def test_money_of_a_day_is_exact(spark, streamed):
    assert [tuple(r) for r in order_stream.paid_by_day(spark, streamed[0]).collect()] == [
        (dt.date(2026, 2, 1), 3, "123456789012345678901234567891.62")]


def state_partitions(query):
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numShufflePartitions"]


@pytest.fixture
def many_tasks(spark, tmp_path):
    """A stream in a session that shuffles into far more partitions than it has cores."""
    order(spark, (1, "A", 1, "1.00"), (2, "A", 2, "1.00")).write.parquet(f"{tmp_path}/in")
    own = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield spark.readStream.schema(SCHEMAS["order_records"]).parquet(f"{tmp_path}/in")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    spark.conf.set("spark.sql.shuffle.partitions", own)


def test_few_state_partitions_for_each_core(spark, many_tasks, tmp_path):
    store = order_stream.OrderStreamStore(f"{tmp_path}/store")
    query = order_stream.start(many_tasks, store, f"{tmp_path}/checkpoint", availableNow=True)
    assert state_partitions(query) == 2 * spark.sparkContext.defaultParallelism
    assert order_stream.alerts(spark, store).count() == 1


def test_few_state_partitions_for_the_hourly_intake(spark, many_tasks, tmp_path):
    query = order_stream.start_hourly_intake(many_tasks, f"{tmp_path}/out", f"{tmp_path}/checkpoint", availableNow=True)
    assert state_partitions(query) == 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("part", ["summary", "totals"])
def test_a_batch_reads_only_the_one_before(spark, tmp_path, part):
    """A stream runs for years, so a batch must not open what all earlier ones wrote."""
    store = order_stream.OrderStreamStore(f"{tmp_path}/store")
    for batch in range(3):
        if batch == 2:
            # Made up for the test: whoever opens this file fails.
            (tmp_path / "store" / part / "batch_id=0" / "broken.parquet").write_text("no table")
        order(spark, (batch, "A", batch, "1.00")).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMAS["order_records"]).parquet(f"{tmp_path}/in")
        order_stream.start(stream, store, f"{tmp_path}/checkpoint", availableNow=True).awaitTermination()
    last = spark.read.parquet(store.path("summary", 2)).first()
    assert (last.total_records, last.duplicate_records, last.paid_total) == (3, 3, "0.00")
