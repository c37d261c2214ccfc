"""Attach to every row the number of rows sharing its key, robust to hot keys.

A window ``count(*) over (partition by key)`` sends all rows of one key to one
task, so a key holding a third of the data would stall the job. Instead:

1. ``groupBy(key).count()`` pre-aggregates map-side, so hot keys cost nothing
   in the shuffle.
2. The heaviest keys (count >= ``hot_threshold``, at most ``max_hot_keys`` of
   them, heaviest first) are collected. The list has a proven size bound, so
   it joins by broadcast, without moving the big side.
3. All other rows join the remaining counts in a sort-merge join on
   ``(key, spread)``. Rows whose key is hot or null get a deterministic spread
   value from their own identity and a key that can never match, so they
   scatter over many partitions instead of piling into one. Every key left in
   this join is lighter than every broadcast key, which bounds its task.
4. The count of all rows, found along with the heaviest keys, gives a large
   table more tasks than the session's number, so each task's share stays bounded.

Null keys get a null count. Each input row appears exactly once in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import spread_by

DEFAULT_HOT_THRESHOLD = 200_000
DEFAULT_MAX_HOT_KEYS = 10_000
SPREAD_BUCKETS = 4096

# Join key given to rows that must not match any count row: keys are never ''.
_NO_MATCH_KEY = ""


def hot_keys(counts: DataFrame, key: str, count_col: str,
             hot_threshold: int, max_hot_keys: int) -> tuple[list[tuple[str, int]], int]:
    """The heaviest keys at or above the threshold, at most max_hot_keys of them, and the rows of these and all lighter keys."""
    is_hot = F.col(key).isNotNull() & (F.col(count_col) >= hot_threshold)
    # All others share one row, which comes first.
    found = (
        counts.groupBy(F.when(is_hot, F.col(key)).alias(key)).agg(F.sum(count_col).alias(count_col))
        .orderBy(F.col(key).isNotNull(), F.col(count_col).desc(), F.col(key))
        .limit(max_hot_keys + 1)
        .collect()
    )
    hot = [(r[0], int(r[1])) for r in found if r[0] is not None]
    return hot[:max_hot_keys], sum(int(r[1]) for r in found)


def attach_key_stats(
    df: DataFrame,
    key: str,
    identity: Sequence[str],
    stats: dict[str, Column],
    count_col: str = "_key_rows",
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Add per-key aggregates ``stats`` (name -> aggregate Column) to every row.

    ``count_col`` (rows per key) is always added; rows with a null key get
    nulls. ``identity`` names columns that tell rows apart; it only spreads the
    rows that skip the shuffle join. ``key`` must be a string column.
    """
    spark = df.sparkSession
    names = [count_col, *stats]
    # Not a constant: Spark would drop that from the join keys, and all rows that match nothing would share a task.
    of_key = F.pmod(F.xxhash64(key), F.lit(SPREAD_BUCKETS))
    per_key = df.where(F.col(key).isNotNull()).groupBy(key, of_key.alias("_js")).agg(
        F.count(F.lit(1)).alias(count_col), *[c.alias(n) for n, c in stats.items()]
    )
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    hot, rows = hot_keys(counts, key, count_col, hot_threshold, max_hot_keys)

    hot_names = {n: f"_hot_{n}" for n in names}
    if hot:
        hot_keys_df = spark.createDataFrame(hot, f"`{key}` string, `_hot_n` bigint").select(key)
        hot_stats = per_key.join(F.broadcast(hot_keys_df), on=key, how="left_semi")
        # The hot list is bounded by max_hot_keys, so its stats can be broadcast too.
        hot_df = spark.createDataFrame(hot_stats.collect(), hot_stats.schema).select(
            key, *[F.col(n).alias(hot_names[n]) for n in names]
        )
        df = df.join(F.broadcast(hot_df), on=key, how="left")
        cold = per_key.join(F.broadcast(hot_keys_df), on=key, how="left_anti")
        is_hot = F.col(hot_names[count_col]).isNotNull()
    else:
        df = df.withColumns({hot_names[n]: F.lit(None) for n in names})
        cold = per_key
        is_hot = F.lit(False)

    skip = is_hot | F.col(key).isNull()
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in identity]), F.lit(SPREAD_BUCKETS))
    left = df.withColumns(
        {
            "_jk": F.when(skip, F.lit(_NO_MATCH_KEY)).otherwise(F.col(key)),
            "_js": F.when(skip, spread).otherwise(of_key),
        }
    )
    right = cold.select(
        F.col(key).alias("_jk"), "_js",
        *[F.col(n).alias(f"_cold_{n}") for n in names],
    )
    left, right = (spread_by(side, rows, "_jk", "_js") for side in (left, right))
    joined = left.join(right, on=["_jk", "_js"], how="left")
    out = joined.withColumns(
        {n: F.when(is_hot, F.col(hot_names[n])).otherwise(F.col(f"_cold_{n}")) for n in names}
    )
    return out.drop("_jk", "_js", *hot_names.values(), *[f"_cold_{n}" for n in names])


def attach_key_counts(
    df: DataFrame,
    key: str,
    identity: Sequence[str],
    count_col: str = "occurrences",
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Add ``count_col``: how many rows of ``df`` share this row's non-null ``key``."""
    return attach_key_stats(df, key, identity, {}, count_col, hot_threshold, max_hot_keys)
