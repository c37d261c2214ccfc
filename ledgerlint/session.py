"""Session helpers: the shared work folder and a session for command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, as in a local test session, a fresh folder is
    created and registered so checkpoints still work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="ledgerlint-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder itself, the same in every session, for results that outlast one."""
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that several outputs read (token rows,
    deduplicated cells, classified records), so each is computed once, and a
    lost executor re-reads files instead of recomputing the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared work folder for this job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "ledgerlint", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str, by: str) -> DataFrame:
    """Write ``df`` once to the shared folder, one subfolder for each value of ``by``, and read it back.

    For tables of mixed rows whose readers each want one kind.
    """
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that a task gets of a shuffle that grows with the input, on average.
ROWS_PER_TASK = 200_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks should share ``rows``: the session's number, or more where each would get too many."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def spread_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, dealt out by ``keys`` if about ``rows`` rows need more tasks than the session's number.

    Joins, groups and windows by these keys then use as many tasks.
    """
    tasks = tasks_for(df.sparkSession, rows)
    return df.repartition(tasks, *keys) if tasks > tasks_for(df.sparkSession, 0) else df


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line runs and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerlint")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "12g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
