"""Field rules as Column expressions over tagged cells.

A cell is a pair of columns: ``kind`` ('text', 'number', 'bool', 'date',
'datetime' or 'formula'; null when the cell is missing) and ``text`` (the value
as sent, or its canonical text). Text loaded from CSV or from string columns
always has kind 'text', and Catalyst folds the kind tests away for it.

Each rule returns either a value column, an error struct column (null when
the field is fine), or both. Errors are ``struct<field, code, message>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.contract import WHITESPACE
from ledgerlint.functions.money import (
    CANONICAL_UNICODE,
    expand_exponent,
    is_nonzero_negative_text,
    money_to_decimal,
    round_canonical_text,
)
from ledgerlint.functions.text import ascii_digits, normalize_text

NON_FINITE_TEXTS = ("NaN", "nan", "Infinity", "-Infinity", "inf", "-inf")


def error(field: str, code: str, message: str | Column) -> Column:
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"), msg.alias("message"))


def is_text(kind: Column) -> Column:
    return kind == F.lit("text")


def normalized(kind: Column, text: Column, lowercase: bool = False) -> Column:
    """Trimmed (and optionally lower-cased) text of a text cell; other kinds pass through."""
    return F.when(is_text(kind), normalize_text(text, lowercase)).otherwise(text)


def is_missing(kind: Column, ntext: Column) -> Column:
    """Null, or text that is empty after trimming. A formula is never missing, even without text."""
    return kind.isNull() | (ntext.isNull() & (kind != F.lit("formula"))) | (is_text(kind) & (ntext == F.lit("")))


def required_error(field: str, kind: Column, ntext: Column) -> Column:
    return F.when(is_missing(kind, ntext), error(field, K.CODE_REQUIRED, K.msg_required(field)))


def text_field_error(field: str, kind: Column, ntext: Column) -> Column:
    """order_id and customer_name: required, and text when present."""
    return (
        F.when(is_missing(kind, ntext), error(field, K.CODE_REQUIRED, K.msg_required(field)))
        .when(~is_text(kind), error(field, K.CODE_INVALID_TYPE, K.msg_type(field)))
    )


def email_ok(nemail: Column) -> Column:
    """Shape of a present, lower-cased email: one '@', a local part, two or more labels.

    No part may hold whitespace. Every whitespace character is first mapped to
    one ASCII space (a table lookup per character), so the pattern tests a
    three-member class instead of the whole Unicode whitespace set.
    """
    one_space = F.translate(nemail, WHITESPACE, " " * len(WHITESPACE))
    return one_space.rlike(r"\A[^@ ]+@[^@. ]+(\.[^@. ]+)+\z")


def email_error(kind: Column, nemail: Column) -> Column:
    bad = F.when(is_missing(kind, nemail), F.lit(False)).when(~is_text(kind), F.lit(True)).otherwise(~email_ok(nemail))
    return F.when(bad, error("email", K.CODE_INVALID_EMAIL, K.MSG_EMAIL))


def date_shape_ok(t: Column) -> Column:
    return t.rlike(r"\A\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\z")


def date_from_text(t: Column) -> Column:
    """The calendar day of trimmed YYYY-MM-DD text, or null (shape, ASCII, year 0000, no such day)."""
    ascii_ok = t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~F.startswith(t, F.lit("0000"))
    return F.when(ascii_ok, t.try_cast("date"))


def order_date(kind: Column, ntext: Column) -> tuple[Column, Column]:
    """(date value, error) for the order_date cell."""
    from_text = date_from_text(ntext)
    value = (
        F.when(kind == "date", F.substring(ntext, 1, 10).try_cast("date"))
        .when(kind == "datetime", F.substring(ntext, 1, 10).try_cast("date"))
        .when(is_text(kind), from_text)
    )
    err = (
        F.when(kind.isin("date", "datetime") & ntext.isNotNull(), F.lit(None))
        .when(is_missing(kind, ntext), error("order_date", K.CODE_REQUIRED, K.msg_required("order_date")))
        .when(~is_text(kind), error("order_date", K.CODE_INVALID_DATE, K.MSG_DATE_SHAPE))
        .when(~date_shape_ok(ntext), error("order_date", K.CODE_INVALID_DATE, K.MSG_DATE_SHAPE))
        .when(from_text.isNull(), error("order_date", K.CODE_INVALID_DATE, K.MSG_DATE_CALENDAR))
    )
    return value, err


def amount_shape_ok(t: Column) -> Column:
    return t.rlike(CANONICAL_UNICODE)


def amount(kind: Column, ntext: Column) -> tuple[Column, Column, Column]:
    """(two-place text, decimal(38,2) value, error) for the amount cell.

    Text must be canonical decimal notation; numbers are read from their
    shortest round-trip text; booleans and every other kind are rejected.
    The sign is tested before rounding, and a negative amount keeps its value.
    """
    text_ascii = ascii_digits(ntext)
    number_plain = expand_exponent(ntext)
    finite_number = (kind == "number") & ntext.isNotNull() & ~ntext.isin(*NON_FINITE_TEXTS)
    text_ok = is_text(kind) & (ntext != "") & amount_shape_ok(ntext)
    exact = F.when(text_ok, text_ascii).when(finite_number, number_plain)
    money = F.when(exact.isNotNull(), round_canonical_text(exact))
    err = (
        F.when(is_missing(kind, ntext), error("amount", K.CODE_REQUIRED, K.msg_required("amount")))
        .when((kind == "number") & ~finite_number, error("amount", K.CODE_INVALID_AMOUNT, K.MSG_AMOUNT_FINITE))
        .when(exact.isNull(), error("amount", K.CODE_INVALID_AMOUNT, K.MSG_AMOUNT_SHAPE))
        .when(is_nonzero_negative_text(exact), error("amount", K.CODE_NEGATIVE_AMOUNT, K.MSG_AMOUNT_NEGATIVE))
    )
    return money, money_to_decimal(money), err


def status_error(kind: Column, nstatus: Column) -> Column:
    return (
        F.when(is_missing(kind, nstatus), error("status", K.CODE_REQUIRED, K.msg_required("status")))
        .when(~is_text(kind) | ~nstatus.isin(*K.VALID_STATUSES),
              error("status", K.CODE_INVALID_STATUS, K.MSG_STATUS))
    )


def formula_errors(formula_fields: Column) -> Column:
    """One formula error per field name, in the order given."""
    return F.transform(
        formula_fields,
        lambda f: F.struct(
            f.alias("field"),
            F.lit(K.CODE_FORMULA).alias("code"),
            F.concat(f, F.lit(" must not contain a formula")).alias("message"),
        ),
    )


def format_errors(errors: Column) -> Column:
    """'<field> [<code>]: <message>' joined by ' | '; null when there are none."""
    rendered = F.transform(
        errors, lambda e: F.concat(e["field"], F.lit(" ["), e["code"], F.lit("]: "), e["message"])
    )
    return F.nullif(F.array_join(rendered, " | "), F.lit(""))
