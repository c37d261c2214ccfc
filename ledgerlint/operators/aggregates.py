"""Summary metrics over classified records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.money import cents_to_text
from ledgerlint.operators.money_sum import _fold_sql, cents_digits, limbs_little_endian

ZERO_MONEY = "0.00"


def paid_money(classified: DataFrame) -> Column:
    """Amount text of valid, unique, paid records; null for all others."""
    return F.when(F.col("is_valid") & (F.col("status_n") == "paid"), F.col("amount_text"))


def summarize(classified: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts by class and the exact paid total, per group (one row when ungrouped).

    One pass over the records: each record becomes one row per 18-digit limb
    of its paid amount (exactly one row, with a null limb, when it is not a
    valid paid record). Counts are taken from the first row of each record,
    limbs are summed per position, and the few limb sums of each group are
    folded back into exact text. Columns: group columns, total_records,
    valid_records, invalid_records, duplicate_records, both_records,
    paid_records, paid_total.
    """
    g = list(group_cols)
    paid = paid_money(classified)
    rows = classified.select(
        *g, "is_valid", "is_invalid", "is_duplicate",
        F.posexplode_outer(limbs_little_endian(cents_digits(paid))).alias("pos", "limb"),
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_pos = rows.groupBy(*g, "pos").agg(
        F.count_if(first).alias("t"),
        F.count_if(first & F.col("is_valid")).alias("v"),
        F.count_if(first & F.col("is_invalid")).alias("i"),
        F.count_if(first & F.col("is_duplicate")).alias("d"),
        F.count_if(first & F.col("is_invalid") & F.col("is_duplicate")).alias("b"),
        F.count_if(first & F.col("limb").isNotNull()).alias("p"),
        F.sum(F.col("limb").cast("decimal(38,0)")).alias("s"),
    )
    per_group = per_pos.groupBy(*g).agg(
        *[F.sum(c).cast("bigint").alias(n) for c, n in (
            ("t", "total_records"), ("v", "valid_records"), ("i", "invalid_records"),
            ("d", "duplicate_records"), ("b", "both_records"), ("p", "paid_records"))],
        F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "s"))).alias("_limbs"),
    )
    total = F.when(F.size("_limbs") > 0, cents_to_text(F.expr(_fold_sql("_limbs")), F.lit(False)))
    out = per_group.select(
        *g, "total_records", "valid_records", "invalid_records", "duplicate_records", "both_records",
        "paid_records", F.coalesce(total, F.lit(ZERO_MONEY)).alias("paid_total"))
    if g:
        return out
    # An empty input still has a summary: zeros and 0.00.
    zero = classified.sparkSession.createDataFrame(
        [(0, 0, 0, 0, 0, 0, ZERO_MONEY)],
        "total_records bigint, valid_records bigint, invalid_records bigint, duplicate_records bigint, "
        "both_records bigint, paid_records bigint, paid_total string",
    )
    return out.unionByName(zero).agg(
        *[F.max(c).alias(c) for c in ("total_records", "valid_records", "invalid_records",
                                      "duplicate_records", "both_records", "paid_records")],
        F.coalesce(F.max(F.when(F.col("total_records") > 0, F.col("paid_total"))), F.lit(ZERO_MONEY))
        .alias("paid_total"),
    )
