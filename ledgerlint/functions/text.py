"""Text normalization as JVM-side Column expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint.contract import WHITESPACE

# Regex character class of WHITESPACE, for rlike and regexp_replace.
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]"


def named_values(names: Column, values: Column) -> Column:
    """Map from each name to the value at its position; a repeated name keeps its first value.

    Unlike a plain map it never fails on a repeated name, so one malformed source
    can't stop a job over others. Positions without a value map to null.
    """
    entries = F.transform(names, lambda name, i: F.struct(
        name.alias("name"), F.try_element_at(values, i + 1).alias("value"), i.alias("at")))
    first = F.filter(entries, lambda e: F.array_position(names, e["name"]) == e["at"] + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["name"], e["value"])))


def value_at(names: Column, values: Column, name: Column) -> Column:
    """The value at the first position that holds ``name``, else null.

    As cheap as a scan of ``names``, so it may stand in filters, which Spark copies down to
    where the arrays come from, and in functions over arrays.
    """
    return F.get(values, F.array_position(names, name).cast("int") - 1)


def ws_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, as Python's str.strip does."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_text(c: Column, lowercase: bool = False) -> Column:
    """Trim; optionally lower-case with full Unicode case mapping. Null stays null."""
    t = ws_trim(c)
    return F.lower(t) if lowercase else t


def has_ws(c: Column) -> Column:
    return c.rlike(WS_CLASS)


@lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) paired with its ASCII digit.

    Built from the Unicode database by rule, so amounts written in any script's
    digits read by value, as an exact decimal reader would read them.
    """
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII value."""
    src, dst = decimal_digit_map()
    return F.translate(c, src, dst)


def strip_leading_zeros(c: Column) -> Column:
    """'007' -> '7', '000' -> '0'; keeps at least one digit."""
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")


def full_lower(c: Column) -> Column:
    return F.lower(c)
