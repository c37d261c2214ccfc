"""Write-audit-publish of report views.

Each publish writes every view to a brand-new version folder, reads it back
from storage and compares row counts, header, row order and a checksum of the
contents with what was intended. Only then is one pointer file moved into
``_commits``; the newest pointer is the current version. A failure at any step
leaves the previous version current and untouched, and a live version is
never overwritten.

A version may hold the reports of some groups only, such as the deliveries of
one run. Its ``standing`` table then names the version in which each group's
current report lies, so the reports of all other groups stay as they are.

The intended counts and checksums are observed while the write runs
(``DataFrame.observe``), so verification reads the new files once and never
recomputes the pipeline.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.operators.report import duplicate_view, invalid_view, summary_table, valid_view, view_headers
from ledgerlint.session import lasting_dir, spread_by

VIEW_FOLDERS = {
    "Summary": "summary",
    "Valid Records": "valid_records",
    "Invalid Records": "invalid_records",
    "Duplicates": "duplicates",
}


#: Table of each version that names every group's current report, and the column that ties rows to it.
STANDING, PUBLISHED_IN = "standing", "published_in"


def view_folder(view: str) -> str:
    return VIEW_FOLDERS.get(view) or view.lower().replace(" ", "_")


class ReportNotPublished(RuntimeError):
    """The staged report did not match what was intended; nothing was switched."""


@dataclass
class ViewCheck:
    view: str
    rows_expected: int
    rows_read: int
    columns_match: bool
    values_match: bool

    @property
    def ok(self) -> bool:
        return self.columns_match and self.values_match and self.rows_expected == self.rows_read


@dataclass
class PublishResult:
    version: int
    path: str
    checks: list[ViewCheck]


def report_root(spark: SparkSession, name: str) -> str:
    """Default report location: a folder named for the report under the shared work folder."""
    return f"{lasting_dir(spark).rstrip('/')}/ledgerlint-reports/{name}"


def row_checksum(columns: list[str]) -> Column:
    """Order-independent content checksum: the sum of a 64-bit hash of each row."""
    row = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.sum(F.xxhash64(row).cast("decimal(38,0)"))


def current_version(spark: SparkSession, root: str) -> int:
    try:
        commits = spark.read.json(f"{root}/_commits")
    except AnalysisException:
        return 0
    if "version" not in commits.columns:
        return 0
    v = commits.agg(F.max("version")).collect()[0][0]
    return int(v or 0)


def current_path(spark: SparkSession, root: str) -> str | None:
    v = current_version(spark, root)
    if v == 0:
        return None
    row = spark.read.json(f"{root}/_commits").where(F.col("version") == v).select("path").collect()[0]
    return row[0]


def read_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    """The given view of the current report version."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published report under {root}")
    return spark.read.parquet(f"{path}/{view_folder(view)}")


def read_standing_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    """The given view of every group's current report, whichever version published it."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published report under {root}")
    standing = spark.read.parquet(f"{path}/{STANDING}")
    paths = [r["path"] for r in standing.select("path").distinct().collect()]
    rows = spark.read.parquet(*[f"{p}/{view_folder(view)}" for p in paths])
    keys = [c for c in standing.columns if c != "path"]
    return rows.join(standing, on=keys, how="left_semi").select([c for c in rows.columns if c != PUBLISHED_IN])


def rows_in_order(written: DataFrame, order: Sequence[str], count: int) -> bool:
    """Whether rows read file after file, about ``count`` of them, come in ``order``."""
    rows = written.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"),
                          F.struct(*order).alias("key"))
    before = F.lag("key").over(Window.partitionBy("file").orderBy("at"))
    files = spread_by(rows, count, "file").withColumn("before", before).groupBy("file").agg(
        F.count_if(F.col("before") > F.col("key")).alias("steps_back"),
        F.min("key").alias("least"), F.max("key").alias("greatest"))
    # One row per file is left here, so a single task is enough.
    files = files.withColumn("previous", F.lag("greatest").over(Window.orderBy("file")))
    return files.where((F.col("steps_back") > 0) | (F.col("previous") > F.col("least"))).isEmpty()


def write_view(df: DataFrame, path: str, folders: Sequence[str] = ()) -> dict:
    """Write one view, with subfolders for the values of ``folders``; returns the intended ``rows`` and ``checksum`` seen on the way."""
    obs = Observation(f"intended_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows"), row_checksum(df.columns).alias("checksum")) \
        .write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return obs.get


def stage_and_verify(spark: SparkSession, views: dict[str, DataFrame], stage: str,
                     headers: dict[str, list[str]] | None = None,
                     order: dict[str, list[str]] | None = None, in_order: Collection[str] = ()) -> list[ViewCheck]:
    """Write the views and compare what storage holds with what was intended.

    ``headers`` states each view's columns by the report's rules, apart from the
    frame that is written; ``order`` names the columns that its rows are sorted by.
    Views named ``in_order`` come sorted and are written as they are, then checked like the others.
    """
    checks = []
    for view, df in views.items():
        cols = (headers or {}).get(view, df.columns)
        keys = (order or {}).get(view, [])
        path = f"{stage}/{view_folder(view)}"
        intended = write_view(df.orderBy(*keys) if keys and view not in in_order else df, path)
        back = spark.read.parquet(path)
        got = back.agg(F.count(F.lit(1)).alias("rows"), row_checksum(back.columns).alias("checksum")).collect()[0]
        checks.append(ViewCheck(
            view=view,
            rows_expected=int(intended["rows"]),
            rows_read=int(got["rows"]),
            columns_match=back.columns == cols,
            values_match=got["checksum"] == intended["checksum"] and (not keys or rows_in_order(back, keys, got["rows"])),
        ))
    return checks


def open_log(spark: SparkSession, root: str) -> None:
    """Make the commit log exist before its first read, with an empty version 0; an existing log stays."""
    spark.createDataFrame([], "path string").write.mode("ignore").json(f"{root}/_commits/version=0")


def commit(spark: SparkSession, root: str, version: int, stage: str, **facts) -> None:
    """Make ``stage`` the current version by moving one finished file; only one writer can.

    ``facts`` are kept with the version in the log.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    ready, pointer = hadoop.Path(f"{stage}/commit.json"), hadoop.Path(f"{root}/_commits/version={version}/commit.json")
    files = ready.getFileSystem(conf)
    out = files.create(ready, False)
    out.write(bytearray(json.dumps({"version": version, "path": stage} | facts).encode()))
    out.close()
    files.mkdirs(pointer.getParent())
    plain = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(ready, pointer, plain)
    except Py4JJavaError as error:
        raise ReportNotPublished(f"version {version} under {root} was published by another writer") from error


def publish(spark: SparkSession, views: dict[str, DataFrame], root: str,
            headers: dict[str, list[str]] | None = None, order: dict[str, list[str]] | None = None,
            replaces: DataFrame | None = None, in_order: Collection[str] = ()) -> PublishResult:
    """Stage all views as a new version, verify them, then commit the version.

    Views named ``in_order`` come sorted by their ``order`` and aren't sorted again.

    With ``replaces`` (one row per group, its columns part of every view) only
    these groups' reports are replaced; ``read_standing_view`` reads them all.
    """
    root = root.rstrip("/")
    open_log(spark, root)
    previous = current_path(spark, root)
    version = current_version(spark, root) + 1
    stage = f"{root}/versions/v{version:09d}-{uuid.uuid4().hex}"
    if replaces is not None:
        views = {v: df.withColumn(PUBLISHED_IN, F.lit(version)) for v, df in views.items()}
        headers = {v: [*cols, PUBLISHED_IN] for v, cols in (headers or {}).items()}
        standing = replaces.distinct().withColumns({PUBLISHED_IN: F.lit(version), "path": F.lit(stage)})
        if previous:
            kept = spark.read.parquet(f"{previous}/{STANDING}").join(replaces, on=replaces.columns, how="left_anti")
            standing = standing.unionByName(kept)
        standing.write.parquet(f"{stage}/{STANDING}")
    checks = stage_and_verify(spark, views, stage, headers, order, in_order)
    bad = [c for c in checks if not c.ok]
    if bad:
        raise ReportNotPublished(f"staged report at {stage} failed verification: {bad}")
    commit(spark, root, version, stage)
    return PublishResult(version=version, path=stage, checks=checks)


def publish_table(spark: SparkSession, table: DataFrame, view: str, root: str) -> DataFrame:
    """Publish one table as a report of its own and return it as read back."""
    result = publish(spark, {view: table}, root)
    return spark.read.parquet(f"{result.path}/{view_folder(view)}")


def checks_frame(spark: SparkSession, result: PublishResult) -> DataFrame:
    return spark.createDataFrame(
        [(c.view, c.rows_expected, c.rows_read, c.columns_match, c.values_match) for c in result.checks],
        "view string, rows_expected bigint, rows_read bigint, columns_match boolean, values_match boolean",
    )


def publish_groups(spark: SparkSession, classified: DataFrame, summary: DataFrame, root: str,
                   groups: DataFrame, order: Sequence[str]) -> PublishResult:
    """Publish the four views of each of ``groups``, replacing only these groups' reports.

    ``order`` names columns of the classified records that sort them within a group.
    """
    group = groups.columns
    keep, extras = [*group, *order], ["extras"]
    views = {
        K.VIEW_SUMMARY: summary_table(summary, group),
        K.VIEW_VALID: valid_view(classified, extras, keep),
        K.VIEW_INVALID: invalid_view(classified, extras, keep),
        K.VIEW_DUPLICATES: duplicate_view(classified, extras, keep),
    }
    by = {v: [*keep, "source_row"] for v in views} | {K.VIEW_SUMMARY: [*group, "line"]}
    return publish(spark, views, root, view_headers(extras, keep, group), by, groups)
