"""Jobs that compare deliveries with each other and with the rows already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.classify import classify
from ledgerlint.operators.money_sum import exact_sum
from ledgerlint.plans.files import RECORD_KEY, loaded_records
from ledgerlint.session import materialize
from ledgerlint.sources.discover import DELIVERY
from ledgerlint.sources.gate import SourceAudit
from ledgerlint.sources.tables import read_table

POSITION = ["source_sheet", "source_row"]


def double_counted_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid orders that several deliveries' reports each count, and the money counted too often.

    Repeats are only flagged within a delivery, so an order sent in two of them is
    paid in both reports. A delivery holds a valid ID once, which bounds each group.
    """
    records = classify(loaded_records(SourceAudit(spark, base_dir)), RECORD_KEY, scope=DELIVERY)
    paid = materialize(records.where("is_valid AND status_n = 'paid'").select(
        F.col("order_id_n").alias("order_id"), *DELIVERY, "amount_text"))
    orders = materialize(paid.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reports"), F.min(F.struct("batch_date", "drop_dir")).alias("first")
    ).where("reports > 1"))
    counted = paid.join(orders, on="order_id")
    later = counted.where(F.struct("batch_date", "drop_dir") > F.col("first"))
    total = exact_sum(counted, ["order_id"], "amount_text", "paid_total")
    excess = exact_sum(later, ["order_id"], "amount_text", "excess_total")
    return orders.join(total, on="order_id").join(excess, on="order_id").select(
        "order_id", "reports", F.col("first.drop_dir").alias("first_drop_dir"),
        F.col("first.batch_date").alias("first_batch_date"), "paid_total", "excess_total")


def reconcile_file_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every record of the dropped files was loaded once, per source file.

    A position is a sheet and row. Rows are counted per position before they meet the
    sources, and positions of both sides are grouped, not joined, so null sheets are equal.
    """
    a = SourceAudit(spark, base_dir)
    sources = a.files.select("file_id", F.col("file_name").alias("source_file")).distinct()
    loaded = read_table(spark, base_dir, "order_records").groupBy("source_file", *POSITION).agg(
        F.count(F.lit(1)).alias("n"))
    in_files = loaded_records(a).select("file_id", *POSITION, F.lit(1).alias("in_file"), F.lit(0).cast("bigint").alias("n"))
    in_table = loaded.join(sources, on="source_file").select("file_id", *POSITION, F.lit(0).alias("in_file"), "n")
    positions = in_files.unionByName(in_table).groupBy("file_id", *POSITION).agg(
        F.max("in_file").alias("in_file"), F.sum("n").alias("n"))
    unnamed = loaded.join(sources, on="source_file", how="left_anti").withColumn("in_file", F.lit(0))

    counts = {
        "file_positions": F.sum("in_file"),
        "loaded_rows": F.sum("n"),
        "missing_positions": F.count_if(F.col("n") == 0),
        "unexpected_positions": F.count_if(F.col("in_file") == 0),
        "repeated_rows": F.sum(F.greatest(F.col("n") - 1, F.lit(0))),
    }
    measured = [c.cast("bigint").alias(name) for name, c in counts.items()]
    known = sources.join(positions.groupBy("file_id").agg(*measured), on="file_id", how="left").fillna(0, list(counts))
    others = unnamed.groupBy("source_file").agg(*measured).withColumn("file_id", F.lit(None).cast("bigint"))
    complete = F.col("missing_positions") + F.col("unexpected_positions") + F.col("repeated_rows") == 0
    return known.unionByName(others).select("file_id", "source_file", *counts, complete.alias("complete"))
