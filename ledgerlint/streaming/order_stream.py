"""Streaming consolidation of order rows: classes, alerts and totals kept current.

Whether a record is a duplicate depends on all rows before it. A streaming aggregate keeps,
for each order ID, its number of records and the one that came first; Spark's state store
holds them. A micro-batch gives its own rows and the new state of their IDs. It then

1. stores both under ``arrivals/batch_id=N``;
2. stores what they change under ``changes/batch_id=N``: records that are alone with their
   ID, earlier ones that a repeat has just turned into duplicates, and alerts;
3. adds this to the small running tables ``totals`` (paid money by order day) and
   ``summary`` (one row), each written anew under its own batch id.

The newest batch id holds what counts. Earlier changes are never read again to do this. A
batch that is repeated after a stop gets the same rows and state from Spark's checkpoint
and replaces its own folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlint.functions.money import cents_to_text
from ledgerlint.operators.aggregates import ZERO_MONEY
from ledgerlint.operators.money_sum import _fold_sql, cents_digits, limbs_little_endian
from ledgerlint.operators.validate import validate_records

RECORD = "record_id bigint, loaded_at timestamp_ntz, is_invalid boolean, order_date date, paid string"
ROWS = "dup_key string, record_id bigint, loaded_at timestamp_ntz, is_invalid boolean"
IDS = f"dup_key string, n bigint, earliest struct<came timestamp, {RECORD}>"
CHANGES = f"change string, dup_key string, {RECORD}, first_record_id bigint"
COUNTS = ["total_records", "valid_records", "invalid_records", "duplicate_records", "both_records"]
SUMMARY = ", ".join(f"{c} bigint" for c in COUNTS) + ", paid_total string, last_loaded_at timestamp_ntz"
TOTALS = "order_date date, pos int, s decimal(38,0), records bigint"

#: One entry per order ID outgrows a heap, so the state lies in RocksDB, whose memory is bounded.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class OrderStreamStore:
    """Folders of one streaming consolidation: arrivals, changes, totals and summary."""

    root: str

    def path(self, part: str, batch_id: int | None = None) -> str:
        return f"{self.root.rstrip('/')}/{part}" + ("" if batch_id is None else f"/batch_id={batch_id}")

    def previous(self, spark: SparkSession, part: str, schema: str, batch_id: int) -> DataFrame:
        """The rows of ``part`` that the batch before ``batch_id`` wrote. Batches are numbered from 0 without gaps."""
        return spark.read.schema(schema).parquet(self.path(part, batch_id - 1)) if batch_id else spark.createDataFrame([], schema)

    def newest(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        """The rows of ``part`` that the newest batch wrote."""
        try:
            log = spark.read.schema(f"{schema}, batch_id bigint").parquet(self.path(part))
        except AnalysisException:
            return spark.createDataFrame([], schema)
        last = log.agg(F.max("batch_id")).first()[0]
        return log.where(F.col("batch_id") == last).drop("batch_id")


def order_arrivals(stream: DataFrame) -> DataFrame:
    """Each row of a stream of order rows (kind 'row'), and the new state of each ID among them (kind 'id')."""
    v = validate_records(stream)
    paid = F.when(~F.col("is_invalid") & (F.col("status_n") == "paid"), F.col("amount_text"))
    # Within a batch this is one moment, the same when the batch is repeated.
    record = F.struct(F.current_timestamp().alias("came"), "record_id", "loaded_at", "is_invalid",
                      F.col("order_date_value").alias("order_date"), paid.alias("paid"))
    ids = v.where("dup_key IS NOT NULL").select("dup_key", record.alias("record")).groupBy("dup_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("record").alias("earliest"))
    rows = v.select(F.lit("row").alias("kind"), "dup_key", "record_id", "loaded_at", "is_invalid")
    return rows.unionByName(ids.withColumn("kind", F.lit("id")), allowMissingColumns=True)


def batch_changes(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """What a batch's ``rows`` and the state of their ``ids`` after it change, as ``CHANGES``.

    A record alone with its ID is 'alone'. When the ID comes again, that record is 'turned',
    and an 'alert' gives the ID's second record and the first one's id.
    """
    keyed = rows.where("dup_key IS NOT NULL")
    now = keyed.groupBy("dup_key").agg(F.count(F.lit(1)).alias("now"))
    state = ids.join(now, on="dup_key").select("dup_key", "n", (F.col("n") - F.col("now")).alias("before"), "earliest.*")
    change = F.when(F.col("n") == 1, "alone").when(F.col("before") == 1, "turned")
    single = state.withColumn("change", change).where("change IS NOT NULL").drop("n", "before", "came")

    # A rank's limit holds before rows are exchanged too, so a very frequent ID sends few of them.
    order = Window.partitionBy("dup_key").orderBy("loaded_at", "record_id")
    known = single.where("change = 'turned'").select("dup_key", "record_id", "loaded_at", "is_invalid")
    two = keyed.unionByName(known).withColumn("at", F.row_number().over(order)).where("at <= 2")
    two = two.join(state.where("before <= 1 AND n > 1").select("dup_key"), on="dup_key", how="left_semi")
    second = F.max_by(F.struct("record_id", "loaded_at", "is_invalid"), "at")
    alerts = two.groupBy("dup_key").agg(second.alias("second"), F.min_by("record_id", "at").alias("first_record_id"))
    alerts = alerts.select(F.lit("alert").alias("change"), "dup_key", "second.*", "first_record_id")
    return single.unionByName(alerts, allowMissingColumns=True)


def add_totals(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Paid money by order day after ``changes``, in 18-digit limbs that stay exact at any magnitude."""
    # Only a valid record has paid money: it counts while it is alone, and no longer once a repeat turned it.
    sign = F.when(F.col("change") == "alone", 1).when(F.col("change") == "turned", -1)
    counted = changes.where(F.col("paid").isNotNull()).withColumn("_sign", sign).where("_sign IS NOT NULL")
    limbs = counted.select("order_date", "_sign", F.posexplode(limbs_little_endian(cents_digits(F.col("paid")))).alias("pos", "limb"))
    added = limbs.select("order_date", "pos", (F.col("limb").cast("decimal(37,0)") * F.col("_sign")).cast("decimal(38,0)").alias("s"),
                         F.when(F.col("pos") == 0, F.col("_sign")).otherwise(0).cast("bigint").alias("records"))
    return before.unionByName(added).groupBy("order_date", "pos").agg(F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("records").alias("records"))


def _money(totals: DataFrame, by: list[str]) -> DataFrame:
    per_pos = totals.groupBy(*by, "pos").agg(F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("records").alias("records"))
    folded = per_pos.groupBy(*by).agg(F.collect_list(F.struct("pos", "s")).alias("_limbs"), F.sum("records").alias("records"))
    return folded.select(*by, "records", cents_to_text(F.expr(_fold_sql("_limbs")), F.lit(False)).alias("amount_total"))


def add_summary(before: DataFrame, rows: DataFrame, changes: DataFrame, totals: DataFrame) -> DataFrame:
    """The one-row summary after a batch's ``rows`` and ``changes``."""
    keyed, invalid = F.col("dup_key").isNotNull(), F.col("is_invalid")
    came = rows.agg(F.count(F.lit(1)).alias("total_records"), F.lit(0).alias("valid_records"), F.count_if(invalid).alias("invalid_records"),
                    F.count_if(keyed).alias("duplicate_records"), F.count_if(keyed & invalid).alias("both_records"), F.max("loaded_at").alias("last_loaded_at"))
    # Every row with an ID was taken for a duplicate above; those alone are none.
    alone = F.when(F.col("change") == "alone", 1).when(F.col("change") == "turned", -1).otherwise(0)
    single = changes.agg(F.lit(0).alias("total_records"), F.sum(F.when(~invalid, alone)).alias("valid_records"), F.lit(0).alias("invalid_records"),
                         F.sum(-alone).alias("duplicate_records"), F.sum(F.when(invalid, -alone)).alias("both_records"),
                         F.lit(None).cast("timestamp_ntz").alias("last_loaded_at"))
    counts = before.drop("paid_total").unionByName(came).unionByName(single).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS], F.max("last_loaded_at").alias("last_loaded_at"))
    money = _money(totals, []).select(F.col("amount_total").alias("paid_total"))
    return counts.join(money, how="left").select(*COUNTS, F.coalesce("paid_total", F.lit(ZERO_MONEY)).alias("paid_total"), "last_loaded_at")


def store_batch(store: OrderStreamStore, arrivals: DataFrame, batch_id: int) -> None:
    """Store a batch's rows and changes and bring totals and summary up to date."""
    spark = arrivals.sparkSession
    arrivals.write.mode("overwrite").partitionBy("kind").parquet(store.path("arrivals", batch_id))
    kinds = spark.read.schema(f"{ROWS}, {IDS.partition(', ')[2]}, kind string").parquet(store.path("arrivals", batch_id))
    rows = kinds.where("kind = 'row'").select("dup_key", "record_id", "loaded_at", "is_invalid")
    ids = kinds.where("kind = 'id'").select("dup_key", "n", "earliest")
    batch_changes(rows, ids).write.mode("overwrite").parquet(store.path("changes", batch_id))
    changes = spark.read.schema(CHANGES).parquet(store.path("changes", batch_id))
    totals = add_totals(store.previous(spark, "totals", TOTALS, batch_id), changes)
    totals.coalesce(1).write.mode("overwrite").parquet(store.path("totals", batch_id))
    totals = spark.read.schema(TOTALS).parquet(store.path("totals", batch_id))
    summary = add_summary(store.previous(spark, "summary", SUMMARY, batch_id), rows, changes, totals)
    summary.coalesce(1).write.mode("overwrite").parquet(store.path("summary", batch_id))


def state_tasks(spark: SparkSession) -> str:
    """Partitions of a new stream's state: two for each core, unless the session asks for fewer.

    Each micro-batch opens, saves and commits every partition, however few of its rows fall
    there, so hundreds of them cost far more than the rows. A stream that goes on keeps its own.
    """
    return str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that a query takes over when it starts; afterwards the session has its own again."""
    own = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in own.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start(stream: DataFrame, store: OrderStreamStore, checkpoint: str, **trigger) -> StreamingQuery:
    """Start consolidating a stream of order rows into ``store``."""
    writer = order_arrivals(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: store_batch(store, df, batch_id))
    spark = stream.sparkSession
    with _settings(spark, STATE_STORE | {"spark.sql.shuffle.partitions": state_tasks(spark)}):
        return (writer.trigger(**trigger) if trigger else writer).start()


# ------------------------------------------------------------------ results

def current_flags(spark: SparkSession, store: OrderStreamStore) -> DataFrame:
    """Every record seen so far with its flags: one that has an ID is a duplicate unless it is alone with it."""
    rows = spark.read.schema(f"{ROWS}, kind string").parquet(store.path("arrivals")).where("kind = 'row'")
    rows = rows.select("record_id", "is_invalid", F.col("dup_key").isNotNull().cast("int").alias("repeats"))
    changes = spark.read.schema(CHANGES).parquet(store.path("changes")).where("change <> 'alert'")
    single = changes.select("record_id", "is_invalid", F.when(F.col("change") == "alone", -1).otherwise(1).alias("repeats"))
    flags = rows.unionByName(single).groupBy("record_id").agg(F.bool_or("is_invalid").alias("is_invalid"), (F.sum("repeats") > 0).alias("is_duplicate"))
    return flags.withColumn("is_valid", ~F.col("is_invalid") & ~F.col("is_duplicate"))


def paid_by_day(spark: SparkSession, store: OrderStreamStore) -> DataFrame:
    """Valid paid records and exact totals per order day."""
    days = _money(store.newest(spark, "totals", TOTALS), ["order_date"])
    return days.where("records > 0")


def alerts(spark: SparkSession, store: OrderStreamStore) -> DataFrame:
    """One row per repeated ID with its first two records."""
    found = spark.read.schema(CHANGES).parquet(store.path("changes")).where("change = 'alert'")
    return found.select("dup_key", "first_record_id", F.col("record_id").alias("second_record_id"), F.col("loaded_at").alias("alert_at"))


def latest_summary(spark: SparkSession, store: OrderStreamStore) -> DataFrame:
    """The summary over all records so far: always one row, of zeros before the first batch."""
    found = store.newest(spark, "summary", SUMMARY)
    return found if not found.isEmpty() else spark.createDataFrame([(0, 0, 0, 0, 0, ZERO_MONEY, None)], SUMMARY)


def hourly_intake(stream: DataFrame) -> DataFrame:
    """Rows and invalid rows per one-hour window of loaded_at, as a streaming aggregation.

    No watermark: the state holds one row per hour that has data, so late rows
    of any age are added to their window instead of being dropped.
    """
    v = validate_records(stream)
    return v.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_invalid").alias("invalid_records")
    ).select(F.col("w.start").alias("window_start"), "records", "invalid_records")


def start_hourly_intake(stream: DataFrame, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Run ``hourly_intake`` in update mode; each batch's changed windows go to ``root/batch_id=N``."""
    def sink(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={bid}")

    writer = hourly_intake(stream).writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    spark = stream.sparkSession
    with _settings(spark, {"spark.sql.shuffle.partitions": state_tasks(spark)}):
        return writer.start()


def hourly_intake_result(spark: SparkSession, root: str) -> DataFrame:
    """Final per-window totals: the newest running total of each window."""
    log = spark.read.parquet(root)
    latest = log.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, on=["window_start", "batch_id"], how="left_semi").select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "records", "invalid_records")
