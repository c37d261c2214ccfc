"""Duplicate flagging and the three overlapping record classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.keycount import (
    DEFAULT_HOT_THRESHOLD,
    DEFAULT_MAX_HOT_KEYS,
    attach_key_counts,
)
from ledgerlint.operators.validate import validate_records


def flag_duplicates(
    validated: DataFrame,
    identity: Sequence[str],
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Mark every occurrence of a ``dup_key`` seen more than once.

    No occurrence survives as "the original"; invalid records take part;
    missing and non-text IDs never do. With ``scope`` (e.g. the delivery
    columns) IDs only repeat within the same scope values. Adds
    ``occurrences`` and ``is_duplicate``.
    """
    key = "dup_key"
    if scope:
        key = "_scoped_key"
        validated = validated.withColumn(key, F.when(F.col("dup_key").isNotNull(), F.to_json(
            F.struct(*[F.col(c) for c in scope], F.col("dup_key")))))
    counted = attach_key_counts(validated, key, identity, "occurrences", hot_threshold, max_hot_keys)
    if scope:
        counted = counted.drop(key)
    return counted.withColumn("is_duplicate", F.coalesce(F.col("occurrences") > 1, F.lit(False)))


def classify(
    records: DataFrame,
    identity: Sequence[str],
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Validate, flag duplicates and derive ``is_valid``; the row count is unchanged."""
    flagged = flag_duplicates(validate_records(records), identity, hot_threshold, max_hot_keys, scope)
    return flagged.withColumn("is_valid", ~F.col("is_invalid") & ~F.col("is_duplicate"))
