"""Audit files as they appear in drop folders, one verdict per new file.

The directory listing arrives as a stream. Each micro-batch audits only its
own new entries - the same audits as a dry run over the whole drop - and
appends their verdicts under ``verdicts/batch_id=N``. Files already given a
verdict in an earlier batch are skipped, so a file listed again after a
restart never gets a second row; rewriting a batch's own folder keeps a
replayed batch idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlint.sources.gate import SourceAudit


def _verdicts_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    try:
        v = spark.read.parquet(f"{root.rstrip('/')}/verdicts")
    except AnalysisException:
        return None
    return v.where(F.col("batch_id") < batch_id).select("file_id")


def process_listing_batch(base_dir: str, root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    seen = _verdicts_before(spark, root, batch_id)
    new = batch if seen is None else batch.join(seen, on="file_id", how="left_anti")
    audit = SourceAudit(spark, base_dir, listing=new)
    out = audit.file_verdicts.select("file_id", "drop_dir", "file_name", "passes")
    out.write.mode("overwrite").parquet(f"{root.rstrip('/')}/verdicts/batch_id={batch_id}")


def start(listing_stream: DataFrame, base_dir: str, root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Audit each new listing entry against the file contents stored in ``base_dir``."""
    writer = listing_stream.writeStream.foreachBatch(
        lambda df, bid: process_listing_batch(base_dir, root, df, bid)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/verdicts").select("file_id", "drop_dir", "file_name", "passes")
