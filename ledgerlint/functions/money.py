"""Exact money arithmetic on decimal text, at any magnitude.

Spark decimals stop at 38 digits, while amounts may have 40 or more integer
digits. The two-place text is therefore the authoritative value: rounding is
done on digit strings, and sums are taken over 18-digit limbs (see
``ledgerlint.operators.money_sum``). Everything stays inside built-in
expressions, so whole-stage codegen covers it.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip_leading_zeros

# Canonical decimal text: optional '-', digits, optional '.' and digits (ASCII after mapping).
CANONICAL_ASCII = r"\A-?[0-9]+(\.[0-9]+)?\z"
# The same shape with any Unicode decimal digit.
CANONICAL_UNICODE = r"\A-?\p{Nd}+(\.\p{Nd}+)?\z"


def increment_digits(d: Column) -> Column:
    """Add one to a non-empty string of ASCII digits, carrying over trailing nines."""
    pattern = r"^([0-9]*?)([0-8]?)(9*)$"
    prefix = F.regexp_extract(d, pattern, 1)
    last = F.regexp_extract(d, pattern, 2)
    nines = F.regexp_extract(d, pattern, 3)
    bumped = F.when(last == "", F.lit("1")).otherwise(F.translate(last, "012345678", "123456789"))
    return F.concat(prefix, bumped, F.repeat(F.lit("0"), F.length(nines)))


def cents_to_text(cents: Column, negative_sign: Column) -> Column:
    """Digits of a value in cents -> '[-]I.FF' with no leading zeros in I."""
    stripped = strip_leading_zeros(cents)
    # lpad would cut longer strings, so pad only short ones.
    padded = F.when(F.length(stripped) < 3, F.lpad(stripped, 3, "0")).otherwise(stripped)
    n = F.length(padded)
    int_part = strip_leading_zeros(F.substring(padded, F.lit(1), n - 2))
    frac = F.substring(padded, n - 1, 2)
    return F.concat(F.when(negative_sign, F.lit("-")).otherwise(F.lit("")), int_part, F.lit("."), frac)


def round_canonical_text(t: Column) -> Column:
    """Round canonical ASCII decimal text half away from zero to two places.

    '1.005' -> '1.01', '-0.005' -> '-0.01', '-0.001' -> '-0.00', '007' -> '7.00'.
    The sign of the text is kept even when the rounded value is zero.
    """
    neg = F.startswith(t, F.lit("-"))
    body = F.regexp_replace(t, "^-", "")
    int_part = F.regexp_extract(body, r"^([0-9]+)", 1)
    frac = F.regexp_extract(body, r"\.([0-9]+)$", 1)
    frac2 = F.substring(F.rpad(frac, 2, "0"), 1, 2)
    round_up = F.substring(frac, 3, 1) >= F.lit("5")
    cents = F.concat(strip_leading_zeros(int_part), frac2)
    rounded = F.when(round_up, increment_digits(cents)).otherwise(cents)
    return cents_to_text(rounded, neg)


def with_rounded_money(df, src: str, out: str):
    """Add ``out``: ``src`` (canonical ASCII text or null) rounded to two places.

    The same rounding as ``round_canonical_text``, computed in steps so each
    intermediate is evaluated once per row instead of being inlined repeatedly.
    """
    t = F.col(src)
    step1 = df.withColumns({
        "_m_neg": F.startswith(t, F.lit("-")),
        "_m_int": F.regexp_extract(t, r"^-?([0-9]+)", 1),
        "_m_frac": F.regexp_extract(t, r"\.([0-9]+)$", 1),
    })
    step2 = step1.withColumns({
        "_m_cents": F.concat(strip_leading_zeros(F.col("_m_int")),
                             F.substring(F.rpad(F.col("_m_frac"), 2, "0"), 1, 2)),
        "_m_up": F.substring(F.col("_m_frac"), 3, 1) >= F.lit("5"),
    })
    step3 = step2.withColumn(
        "_m_rounded", F.when(F.col("_m_up"), increment_digits(F.col("_m_cents"))).otherwise(F.col("_m_cents"))
    )
    return step3.withColumn(
        out, F.when(t.isNotNull(), cents_to_text(F.col("_m_rounded"), F.col("_m_neg")))
    ).drop("_m_neg", "_m_int", "_m_frac", "_m_cents", "_m_up", "_m_rounded")


def is_nonzero_negative_text(t: Column) -> Column:
    """True iff canonical text is below zero before rounding ('-0.001' yes, '-0.00' no)."""
    return F.startswith(t, F.lit("-")) & t.rlike("[1-9]")


def money_integer_digits(money_text: Column) -> Column:
    return F.length(F.regexp_extract(money_text, r"^-?([0-9]+)\.", 1))


def money_to_decimal(money_text: Column) -> Column:
    """The two-place text as decimal(38,2); null beyond 36 integer digits."""
    return F.when(
        money_integer_digits(money_text) <= 36, money_text.try_cast("decimal(38,2)")
    )


def expand_exponent(t: Column) -> Column:
    """Plain digits for number text that may use an exponent ('1e+100', '1.5E-7')."""
    pat = r"^(-?)([0-9]+)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
    sign = F.regexp_extract(t, pat, 1)
    ip = F.regexp_extract(t, pat, 2)
    fp = F.regexp_extract(t, pat, 3)
    ex = F.regexp_extract(t, pat, 4)
    exp = F.when(ex == "", F.lit(0)).otherwise(ex.cast("int"))
    digits = F.concat(ip, fp)
    point = F.length(ip) + exp  # position of the decimal point within digits
    nd = F.length(digits)
    plain = (
        F.when(point >= nd, F.concat(digits, F.repeat(F.lit("0"), point - nd)))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, nd)))
    )
    return F.when(F.length(ex) + F.length(fp) + F.length(ip) > 0, F.concat(sign, plain))


def shortest_double_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double (like Python's repr).

    Always plain digits: 100, never 1e+02. Non-finite values give null. Up to 15 digits
    survive every normal double, so 15 to 17 digits are tried and trailing zeros cut; only
    numbers too small for full precision need fewer.
    """
    def first_exact(digits: range) -> Column:
        return F.coalesce(*[F.when(F.format_string(f"%.{p}g", x).try_cast("double") == x, F.format_string(f"%.{p}g", x))
                            for p in digits])

    text = F.coalesce(F.when((x != 0) & (F.abs(x) < sys.float_info.min), first_exact(range(1, 15))), first_exact(range(15, 18)))
    finite = ~(F.isnan(x) | (F.abs(x) == float("inf")))
    # As a lambda's variable the text is found once per number, however often the expansion names it.
    plain = F.transform(F.array(text), lambda t: F.regexp_replace(expand_exponent(t), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1"))
    return F.when(x.isNotNull() & finite, plain[0])
