"""Source discovery: supported files directly inside each drop folder, by delivery.

A delivery is the files of one drop folder modified on one calendar day; it is
the input of one independent run. Discovery is a filter and a numbering over
the directory listing, never a walk of the file system from the driver. The
numbering sorts across many tasks, so one delivery holding most of the files
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.ordering import group_ordinals

DELIVERY = ["drop_dir", "batch_date"]


def source_format(file_name) -> F.Column:
    lower = F.lower(file_name)
    return F.when(lower.endswith(".csv"), F.lit("csv")).when(lower.endswith(".xlsx"), F.lit("xlsx"))


def supported_files(listing: DataFrame) -> DataFrame:
    """Regular files at depth 0 ending in .csv or .xlsx (any case), with their delivery.

    Hidden, underscore, empty and unreadable files are kept: the audits reject
    the bad ones, so a delivery fails loudly instead of silently losing a file.
    Output: drop_dir, batch_date, file_id, file_name, format, size_bytes, readable.
    Readers that only need the files use this; ``discover_sources`` adds the
    source order.
    """
    files = listing.where(
        (F.col("entry_type") == "file") & (F.col("depth") == 0) & source_format(F.col("file_name")).isNotNull()
    )
    return files.select(
        "drop_dir",
        F.to_date("modified_at").alias("batch_date"),
        "file_id",
        "file_name",
        source_format(F.col("file_name")).alias("format"),
        "size_bytes",
        "readable",
    )


def discover_sources(listing: DataFrame) -> DataFrame:
    """``supported_files`` numbered per delivery in source order (column ``ordinal``).

    The order is the lower-cased name, then the exact name, then the file id.
    """
    order = [F.lower(F.col("file_name")).asc(), F.col("file_name").asc(), F.col("file_id").asc()]
    return group_ordinals(supported_files(listing), DELIVERY, order, "file_id").select(
        "drop_dir", "batch_date", "file_id", "file_name", "format", "size_bytes", "readable", "ordinal")
