"""Exact sums of two-place money text, with no loss of digits at any magnitude.

Each amount becomes its value in cents, cut into 18-digit limbs. Limbs are
summed per position as decimal(38,0) (safe for up to 10^20 rows), partially
aggregated map-side, and the few limb totals of each group are folded back
into one digit string with carries. Only built-in expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.money import cents_to_text
from ledgerlint.functions.text import strip_leading_zeros

LIMB = 18
_BASE = "1" + "0" * LIMB


def cents_digits(money_text: Column) -> Column:
    """'-12.30' -> '1230' (sign dropped, leading zeros stripped)."""
    return strip_leading_zeros(F.regexp_replace(money_text, r"[-.]", ""))


def limbs_little_endian(digits: Column) -> Column:
    """Digit string -> array of 18-digit chunks, least significant first."""
    n = F.length(digits)
    width = F.ceil(n / F.lit(LIMB)).cast("int") * F.lit(LIMB)
    padded = F.lpad(digits, width, "0")
    return F.reverse(F.regexp_extract_all(padded, F.lit(f"([0-9]{{{LIMB}}})"), F.lit(1)))


def _fold_sql(col_name: str) -> str:
    """SQL fold of sorted limb sums into digits, carrying between limbs; single sums may be below zero."""
    return f"""
    aggregate(
      array_sort({col_name}),
      named_struct('carry', cast(0 as decimal(38,0)), 'digits', ''),
      (acc, x) -> named_struct(
        'carry', cast((x.s + acc.carry - pmod(x.s + acc.carry, {_BASE})) div {_BASE} as decimal(38,0)),
        'digits', concat(lpad(cast(cast(pmod(x.s + acc.carry, {_BASE}) as decimal(38,0)) as string), {LIMB}, '0'),
                         acc.digits)),
      acc -> concat(cast(acc.carry as string), acc.digits))
    """


def exact_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    money_col: str,
    out_col: str = "total",
    count_col: str | None = None,
) -> DataFrame:
    """Per group, the exact sum of non-negative two-place money text as text.

    Rows whose money is null are ignored (their limb array is null, so they
    explode to nothing; no filter is needed, which keeps Catalyst from copying
    the money expression into a pushed-down predicate). Groups with no
    non-null money give no row, so callers left-join and default to '0.00'.
    ``count_col``, when given, counts the summed rows. A negative non-zero
    amount raises: only valid amounts, which are never below zero, are summed.
    """
    g = list(group_cols)
    m = F.col(money_col)
    checked = F.when(
        F.startswith(m, F.lit("-")) & m.rlike("[1-9]"),
        F.raise_error(F.lit("exact_sum accepts only amounts that are not below zero")),
    ).otherwise(m)
    limbs = df.select(
        *g, F.posexplode(limbs_little_endian(cents_digits(checked))).alias("pos", "limb")
    )
    per_pos = limbs.groupBy(*g, "pos").agg(
        F.sum(F.col("limb").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("_n")
    )
    per_group = per_pos.groupBy(*g).agg(
        F.collect_list(F.struct("pos", "s")).alias("_limbs"),
        F.sum(F.when(F.col("pos") == 0, F.col("_n"))).alias("_rows"),
    )
    digits = F.expr(_fold_sql("_limbs"))
    extra = [F.col("_rows").cast("bigint").alias(count_col)] if count_col else []
    return per_group.select(*g, cents_to_text(digits, F.lit(False)).alias(out_col), *extra)
