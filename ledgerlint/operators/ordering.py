"""Gap-free ordinals in the report's source order, computed without one big task.

A ``row_number()`` over an unpartitioned window would pull every row into a
single task. Instead the rows are range-sorted across many partitions, tagged
with ``monotonically_increasing_id`` (partition index in the high bits, row
position in the low bits) and checkpointed so the tags are stable. The row
count of each partition - one small row per partition - gives the offset
that turns the tags into consecutive ordinals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.session import checkpoint_dir, tasks_for

_ROW_BITS = 33


def source_order_keys() -> list[Column]:
    """File (lower-cased, then exact), sheet (null first), row, then record id."""
    return [
        F.lower(F.col("source_file")).asc(),
        F.col("source_file").asc(),
        F.col("source_sheet").asc_nulls_first(),
        F.col("source_row").asc(),
        F.col("record_id").asc(),
    ]


def sorted_by(df: DataFrame, order: list[Column], rows: int) -> DataFrame:
    """``df`` in ``order``, sorted by as many tasks as about ``rows`` rows need."""
    tasks = tasks_for(df.sparkSession, rows)
    if tasks == tasks_for(df.sparkSession, 0):
        return df.orderBy(*order)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def dense_ordinals(df: DataFrame, order: list[Column], id_col: str, out_col: str = "ordinal") -> DataFrame:
    """``(id_col, out_col)`` with ordinals 1..n in ``order``; ``order`` must be total."""
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select(F.col(id_col), F.monotonically_increasing_id().alias("_tag"))
        .checkpoint(eager=True)
    )
    return _numbered(tagged, out_col).select(id_col, out_col)


def _numbered(tagged: DataFrame, out_col: str) -> DataFrame:
    """Stored rows with their ``_tag`` turned into ordinals; they stay where they are."""
    tagged = tagged.withColumn("_part", F.shiftright("_tag", _ROW_BITS))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    low_mask = (1 << _ROW_BITS) - 1
    ordinal = (F.col("_offset") + F.col("_tag").bitwiseAND(F.lit(low_mask)) + 1).cast("bigint")
    return tagged.join(F.broadcast(offsets.select("_part", "_offset")), on="_part").withColumn(out_col, ordinal).drop(
        "_part", "_offset", "_tag")


def in_source_order(records: DataFrame, rows: int, out_col: str = "ordinal") -> DataFrame:
    """``records``, about ``rows`` of them, stored in source order, each with its ordinal.

    For jobs that write whole rows in that order: they are moved once, while joining
    ``source_ordinals`` and sorting by them moves them twice.
    """
    checkpoint_dir(records.sparkSession)
    tagged = sorted_by(records, source_order_keys(), rows).withColumn("_tag", F.monotonically_increasing_id())
    return _numbered(tagged.checkpoint(eager=True), out_col)


def source_ordinals(records: DataFrame) -> DataFrame:
    """``(record_id, ordinal)`` in source order over all records."""
    return dense_ordinals(records, source_order_keys(), "record_id")


def group_ordinals(df: DataFrame, group_cols: Sequence[str], order: list[Column], id_col: str,
                   out_col: str = "ordinal") -> DataFrame:
    """``df`` plus ``out_col``: ordinals 1..n within each group, in ``order``.

    A window partitioned by the group would sort a whole group in one task, and
    one group may hold a large share of all rows. Instead the rows get global
    ordinals sorted by group then ``order`` (see ``dense_ordinals``); each
    group's smallest global ordinal, a map-side aggregate, turns them into
    ordinals within the group. ``id_col`` must be unique; null group values
    form their own group.
    """
    g = list(group_cols)
    glob = dense_ordinals(df, [*[F.col(c).asc() for c in g], *order], id_col, "_global")
    tagged = df.join(glob, on=id_col)
    first = tagged.groupBy(*g).agg(F.min("_global").alias("_first"))
    first = first.select(*[F.col(c).alias(f"_g_{c}") for c in g], "_first")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in g]
    joined = tagged.join(first, on=cond)
    return joined.withColumn(out_col, (F.col("_global") - F.col("_first") + 1).cast("integer")).drop(
        "_global", "_first", *[f"_g_{c}" for c in g])
