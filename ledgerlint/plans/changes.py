"""The order report as a monthly feed of changes, for books that follow it downstream.

Each month delivers the records loaded in it and those earlier ones whose class they
changed. A month is published once, in order, and all months stay readable: a record has
at most two rows in the feed, and the latest one up to a month is its state in that
month's report.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlint.plans import orders as O
from ledgerlint.plans.publish import ReportNotPublished, commit, open_log, row_checksum
from ledgerlint.session import materialize, work_path

FLAGS = ["is_invalid", "is_duplicate", "is_valid"]
COLUMNS = ["month", "record_id", "change", *FLAGS]


def monthly_changes(validated: DataFrame) -> DataFrame:
    """Every month's new and reclassified records, from one pass over all validated records.

    Only the first record of an order ID can change: it is unique until the ID comes again
    in a later month. So each ID needs no more than its first record and second month, and
    these join the records by ``record_id``, which no record shares, however often an ID repeats.
    """
    v = materialize(validated.select("record_id", "dup_key", "is_invalid", F.trunc("loaded_at", "month").alias("month")))
    loads = v.where("dup_key IS NOT NULL").groupBy("dup_key", "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("record_id").alias("record_id"))
    # One entry per month and ID, so the list of months stays short.
    ids = loads.groupBy("dup_key").agg(
        F.min_by(F.struct("n", "record_id"), "month").alias("first"), F.array_sort(F.collect_list("month")).alias("months"))
    unique = ids.where("first.n = 1").select(
        F.col("first.record_id").alias("record_id"), F.lit(True).alias("_unique"),
        F.try_element_at("months", F.lit(2)).alias("_repeated"))

    def change(month, name: str, is_duplicate):
        return F.struct(month.alias("month"), F.lit(name).alias("change"), is_duplicate.alias("is_duplicate"))

    added = change(F.col("month"), "added", F.col("dup_key").isNotNull() & F.col("_unique").isNull())
    changed = F.when(F.col("_repeated").isNotNull(), change(F.col("_repeated"), "changed", F.lit(True)))
    rows = v.join(unique, on="record_id", how="left").select(
        "record_id", "is_invalid", F.inline(F.array_compact(F.array(added, changed))))
    return rows.withColumn("is_valid", ~F.col("is_invalid") & ~F.col("is_duplicate")).select(*COLUMNS)


def _version(month: dt.date) -> int:
    return 12 * month.year + month.month


def _log(spark: SparkSession, root: str) -> dict[int, Row]:
    """The published months by version."""
    open_log(spark, root)
    log = spark.read.schema("path string, rows bigint, checksum string, version int").json(f"{root}/_commits")
    return {r["version"]: r for r in log.where("path IS NOT NULL").collect()}


def _facts(changes: DataFrame) -> dict[dt.date, tuple[int, str]]:
    """Row count and checksum of each month's changes."""
    per_month = changes.groupBy("month").agg(F.count(F.lit(1)).alias("n"), row_checksum(COLUMNS).cast("string").alias("checksum"))
    return {r["month"]: (r["n"], r["checksum"]) for r in per_month.collect()}


def publish_months(spark: SparkSession, changes: DataFrame, root: str) -> list[dt.date]:
    """Publish the months of ``changes`` that aren't out yet, oldest first; returns them.

    Each becomes current once its stored rows equal the intended ones. A month that fails
    stops the run and leaves the month before it current. Published months are never
    written again: equal rows change nothing, other rows are refused.
    """
    intended, log = _facts(changes), _log(spark, root)
    new = sorted(m for m in intended if _version(m) not in log)
    altered = [m for m, facts in intended.items() if m not in new and facts != (log[_version(m)]["rows"], log[_version(m)]["checksum"])]
    if altered or (new and log and _version(new[0]) < max(log)):
        raise ReportNotPublished(f"months already closed would change: {sorted(altered) or new[0]}")
    if not new:
        return []
    stage = f"{root}/months-{uuid.uuid4().hex}"
    changes.where(F.col("month").isin(new)).withColumn("of", F.col("month")).write.partitionBy("of").parquet(stage)
    written = _facts(spark.read.parquet(stage))
    for month in new:
        if written.get(month) != intended[month]:
            raise ReportNotPublished(f"stored changes of {month} differ from the intended ones")
        rows, checksum = intended[month]
        commit(spark, root, _version(month), f"{stage}/of={month}", rows=rows, checksum=checksum)
    return new


def read_changes(spark: SparkSession, root: str, until: dt.date | None = None) -> DataFrame:
    """The published changes of all months, or of those up to ``until``."""
    paths = [r["path"] for version, r in _log(spark, root).items() if until is None or version <= _version(until)]
    schema = "month date, record_id bigint, change string, is_invalid boolean, is_duplicate boolean, is_valid boolean"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_month(spark: SparkSession, root: str, month: dt.date) -> DataFrame:
    """The whole report as it stood at the end of ``month``: every record with its flags."""
    latest = F.max_by(F.struct(*FLAGS), "month").alias("latest")
    return read_changes(spark, root, month).groupBy("record_id").agg(latest).select("record_id", "latest.*")


def publish_report_changes(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish the report of the loaded orders month by month and return all changes as stored."""
    root = output_root or work_path(spark, "report_changes")
    publish_months(spark, materialize(monthly_changes(O.validated_orders(spark, base_dir))), root)
    return read_changes(spark, root)
