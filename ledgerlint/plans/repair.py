"""Stored reports that are checked against what they should hold, and mended where they differ.

Rows lie in buckets by their key. Counts and checksums per bucket tell which buckets
differ, so only their rows are compared one by one. A repair writes just these buckets
anew; its version shares all others with the version before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.plans.publish import ReportNotPublished, commit, current_path, current_version, open_log, row_checksum
from ledgerlint.session import materialize

BUCKET = "_bucket"


@dataclass
class StoredReport:
    """A report under ``root`` whose rows are told apart by ``key``, a column without nulls.

    ``buckets`` is fixed when the report is first written. Large reports want more of them:
    a bucket is the least that a repair compares and rewrites.
    """

    spark: SparkSession
    root: str
    key: str
    buckets: int = 64

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _parts(self) -> dict[int, str]:
        """Folder of each bucket in the current version."""
        path = current_path(self.spark, self.root)
        if path is None:
            raise FileNotFoundError(f"no stored report under {self.root}")
        return {r["bucket"]: r["path"] for r in self.spark.read.parquet(f"{path}/parts").collect()}

    def _read(self, parts: dict[int, str], schema) -> DataFrame:
        """Rows of the given folders with their bucket; a folder that is gone has none."""
        hadoop, conf = self.spark._jvm.org.apache.hadoop.fs, self.spark._jsc.hadoopConfiguration()
        folders = [hadoop.Path(p) for p in parts.values()]
        found = [str(f) for f in folders if f.getFileSystem(conf).exists(f)]
        if not found:
            return self.spark.createDataFrame([], schema).withColumn(BUCKET, F.lit(0))
        bucket = F.regexp_extract("_metadata.file_path", f"/{BUCKET}=([0-9]+)/", 1).cast("int")
        return self.spark.read.schema(schema).parquet(*found).select("*", bucket.alias(BUCKET))

    def read(self, schema) -> DataFrame:
        """All rows of the current version."""
        return self._read(self._parts(), schema).drop(BUCKET)

    def _write(self, rows: DataFrame) -> tuple[str, dict[int, str]]:
        stage = f"{self.root}/versions/{uuid.uuid4().hex}"
        # Rebalancing splits a large bucket among tasks and joins small ones.
        rows.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{stage}/rows")
        held = rows.select(BUCKET).distinct().collect()
        return stage, {r[0]: f"{stage}/rows/{BUCKET}={r[0]}" for r in held}

    def _commit(self, stage: str, parts: dict[int, str]) -> None:
        self.spark.createDataFrame(list(parts.items()), "bucket int, path string").coalesce(1).write.parquet(f"{stage}/parts")
        commit(self.spark, self.root, current_version(self.spark, self.root) + 1, stage)

    def store(self, rows: DataFrame) -> None:
        """Write ``rows`` as the current version of the report."""
        open_log(self.spark, self.root)
        self._commit(*self._write(materialize(self._bucketed(rows))))

    def _differing(self, stored: DataFrame, expected: DataFrame) -> list[int]:
        """Buckets whose rows aren't the expected ones; at most ``buckets`` of them."""
        columns = [c for c in expected.columns if c != BUCKET]

        def sums(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), row_checksum(columns).alias("sum")) \
                .select(BUCKET, F.struct("n", "sum").alias(name))

        both = sums(stored, "stored").join(sums(expected, "expected"), on=BUCKET, how="full_outer")
        return [r[0] for r in both.where(~F.col("stored").eqNullSafe(F.col("expected"))).select(BUCKET).collect()]

    def repair(self, expected: DataFrame) -> DataFrame:
        """Name the rows that differ from ``expected`` and restore them.

        Returns one row per key with its ``damage``: 'missing', 'unexpected', 'repeated' or
        'changed', then with the names of the ``changed_columns``. ``stored_rows`` counts the
        rows that the report held for the key. The mended report becomes current only if it
        holds just the expected rows when read back. Without damage nothing is written.
        """
        schema, parts = expected.schema, self._parts()
        expected = materialize(self._bucketed(expected))
        differing = self._differing(self._read(parts, schema), expected)
        wanted = expected.where(F.col(BUCKET).isin(differing))
        stored = self._read({b: p for b, p in parts.items() if b in differing}, schema)
        damage = materialize(damaged_rows(stored, wanted, self.key))
        if differing:
            stage, mended = self._write(wanted)
            parts = {b: p for b, p in parts.items() if b not in differing} | mended
            left = self._differing(self._read(parts, schema), expected)
            if left:
                raise ReportNotPublished(f"buckets {left} of the repaired report under {self.root} still differ")
            self._commit(stage, parts)
        return damage


def damaged_rows(stored: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """One row per key whose stored rows aren't its one expected row. Nulls equal each other only."""
    columns = sorted(c for c in expected.columns if c not in (key, BUCKET))
    at = [BUCKET, key]
    found = stored.groupBy(*at).agg(F.count(F.lit(1)).alias("stored_rows"), F.any_value(F.struct(*columns)).alias("_found"))
    both = expected.select(*at, F.struct(*columns).alias("_wanted")).join(found, on=at, how="full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col("_found")[c].eqNullSafe(F.col("_wanted")[c]), F.lit(c)) for c in columns]))
    damage = (
        F.when(F.col("_found").isNull(), F.lit("missing"))
        .when(F.col("_wanted").isNull(), F.lit("unexpected"))
        .when(F.col("stored_rows") > 1, F.lit("repeated"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    none = F.array().cast("array<string>")
    return both.select(
        key, damage.alias("damage"), F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.when(damage == "changed", changed).otherwise(none).alias("changed_columns")).where("damage IS NOT NULL")
