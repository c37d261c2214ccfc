"""Work files of the corpus jobs, in the folder that every executor shares."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Later steps then read only the columns they need, and a lost executor costs a
    read of files, not the work that made them.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path for files that tasks write themselves, not yet created."""
    return work_path(spark, name)


def file_system(path: str):
    """The Arrow file system that holds ``path`` (a Hadoop-style URI or a plain path), and the path there."""
    from pyarrow import fs

    local = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)
