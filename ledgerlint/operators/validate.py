"""Normalize and validate records: a few narrow projections, no shuffle.

Input is a record frame: the six business columns, each either a string
(text as sent) or a tagged cell ``struct<kind, text>``; a missing column means
every value is missing. An optional ``formula_fields`` array names the fields
holding formulas, in source column order.

Output keeps every input column and adds:

* ``<field>_n``         normalized text of each business field
* ``order_date_value``  parsed date, ``amount_text`` exact two-place text,
  ``amount_value``      the same as decimal(38,2) when it fits
* ``e_<field>``         that field's error struct, or null
* ``errors``            all errors in order (formulas first), ``error_count``
* ``dup_key``           the normalized text ID, null when missing or not text
* ``is_invalid``        derived from the plain predicates, never null

The work is split into stages so that each intermediate (trimmed text, digit
mapping, rounding parts) is computed once per row; Catalyst keeps the stages
apart instead of inlining an expensive expression into every use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import contract as K
from ledgerlint.contract import BUSINESS_FIELDS
from ledgerlint.functions import rules as R
from ledgerlint.functions.money import expand_exponent, money_to_decimal, with_rounded_money
from ledgerlint.functions.text import ascii_digits

_TMP = "_v_"


def cell_of(df: DataFrame, field: str) -> tuple[Column, Column]:
    """(kind, text) columns of a business field in any supported representation."""
    if field not in df.columns:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    dtype = df.schema[field].dataType
    c = F.col(field)
    if isinstance(dtype, T.StructType):
        return c["kind"], c["text"]
    text = c if isinstance(dtype, T.StringType) else c.cast("string")
    return F.when(c.isNotNull(), F.lit("text")), text


def _any_field_bad(kind: dict, n: dict) -> Column:
    """True iff some business field has an error; the same rules as the error structs."""
    def missing(f):
        return R.is_missing(kind[f], n[f])

    text = {f: R.is_text(kind[f]) for f in BUSINESS_FIELDS}
    amount_n = n["amount"]
    finite_number = (kind["amount"] == "number") & amount_n.isNotNull() & ~amount_n.isin(*R.NON_FINITE_TEXTS)
    amount_text_ok = text["amount"] & R.amount_shape_ok(amount_n)
    amount_negative = F.startswith(amount_n, F.lit("-")) & F.when(
        text["amount"], ascii_digits(amount_n)).otherwise(amount_n).rlike("[1-9]")
    date_ok = kind["order_date"].isin("date", "datetime") | (
        text["order_date"] & R.date_from_text(n["order_date"]).isNotNull())
    bad = [
        missing("order_id") | ~text["order_id"],
        missing("customer_name") | ~text["customer_name"],
        ~missing("email") & (~text["email"] | ~R.email_ok(n["email"])),
        missing("order_date") | ~date_ok,
        missing("amount") | ~(amount_text_ok | finite_number) | amount_negative,
        missing("status") | ~text["status"] | ~n["status"].isin(*K.VALID_STATUSES),
    ]
    out = bad[0]
    for b in bad[1:]:
        out = out | b
    return F.coalesce(out, F.lit(True))


def validate_records(df: DataFrame) -> DataFrame:
    """Apply every field rule and keep all errors in field order."""
    kind = {f: F.col(f"{_TMP}k_{f}") for f in BUSINESS_FIELDS}
    n = {f: F.col(f"{f}_n") for f in BUSINESS_FIELDS}

    # Stage 1: kinds and normalized text.
    cols = {}
    for f in BUSINESS_FIELDS:
        k, t = cell_of(df, f)
        cols[f"{_TMP}k_{f}"] = k
        cols[f"{f}_n"] = R.normalized(k, t, lowercase=f in ("email", "status"))
    s1 = df.withColumns(cols)

    # Stage 2: the invalid flag, from cheap predicates over stage-1 columns only.
    # Filters on it are pushed below these projections and inlined there, so
    # it must not depend on the heavier columns of the later stages.
    s1 = s1.withColumn("_v_bad", _any_field_bad(kind, n))

    # Stage 3: shape tests and the exact amount digits.
    amount_text_ok = R.is_text(kind["amount"]) & (n["amount"] != "") & R.amount_shape_ok(n["amount"])
    finite_number = (
        (kind["amount"] == "number") & n["amount"].isNotNull() & ~n["amount"].isin(*R.NON_FINITE_TEXTS)
    )
    s2 = s1.withColumns(
        {
            f"{_TMP}date_text": R.date_from_text(n["order_date"]),
            f"{_TMP}amount_exact": F.when(amount_text_ok, ascii_digits(n["amount"]))
            .when(finite_number, expand_exponent(n["amount"])),
            f"{_TMP}amount_bad_number": (kind["amount"] == "number") & ~finite_number,
        }
    )

    # Stage 4: rounding and typed values.
    s3 = with_rounded_money(s2, f"{_TMP}amount_exact", "amount_text")
    date_value = (
        F.when(kind["order_date"].isin("date", "datetime"), F.substring(n["order_date"], 1, 10).try_cast("date"))
        .when(R.is_text(kind["order_date"]), F.col(f"{_TMP}date_text"))
    )
    s3 = s3.withColumns(
        {
            "order_date_value": date_value,
            "amount_value": money_to_decimal(F.col("amount_text")),
            "dup_key": F.when(R.is_text(kind["order_id"]) & (n["order_id"] != ""), n["order_id"]),
        }
    )

    # Stage 5: one error struct (or null) per field.
    exact = F.col(f"{_TMP}amount_exact")
    e_date = (
        F.when(kind["order_date"].isin("date", "datetime") & n["order_date"].isNotNull(), F.lit(None))
        .when(R.is_missing(kind["order_date"], n["order_date"]),
              R.error("order_date", K.CODE_REQUIRED, K.msg_required("order_date")))
        .when(~R.is_text(kind["order_date"]), R.error("order_date", K.CODE_INVALID_DATE, K.MSG_DATE_SHAPE))
        .when(~R.date_shape_ok(n["order_date"]), R.error("order_date", K.CODE_INVALID_DATE, K.MSG_DATE_SHAPE))
        .when(F.col(f"{_TMP}date_text").isNull(),
              R.error("order_date", K.CODE_INVALID_DATE, K.MSG_DATE_CALENDAR))
    )
    e_amount = (
        F.when(R.is_missing(kind["amount"], n["amount"]), R.error("amount", K.CODE_REQUIRED, K.msg_required("amount")))
        .when(F.col(f"{_TMP}amount_bad_number"), R.error("amount", K.CODE_INVALID_AMOUNT, K.MSG_AMOUNT_FINITE))
        .when(exact.isNull(), R.error("amount", K.CODE_INVALID_AMOUNT, K.MSG_AMOUNT_SHAPE))
        .when(F.startswith(exact, F.lit("-")) & exact.rlike("[1-9]"),
              R.error("amount", K.CODE_NEGATIVE_AMOUNT, K.MSG_AMOUNT_NEGATIVE))
    )
    errs = {
        "order_id": R.text_field_error("order_id", kind["order_id"], n["order_id"]),
        "customer_name": R.text_field_error("customer_name", kind["customer_name"], n["customer_name"]),
        "email": R.email_error(kind["email"], n["email"]),
        "order_date": e_date,
        "amount": e_amount,
        "status": R.status_error(kind["status"], n["status"]),
    }
    s4 = s3.withColumns({f"e_{f}": errs[f] for f in BUSINESS_FIELDS})

    # Stage 6: the ordered error list.
    field_errors = F.array_compact(F.array(*[F.col(f"e_{f}") for f in BUSINESS_FIELDS]))
    if "formula_fields" in df.columns:
        errors = F.concat(F.coalesce(R.formula_errors(F.col("formula_fields")), F.array()), field_errors)
        has_formula = F.coalesce(F.size("formula_fields") > 0, F.lit(False))
    else:
        errors = field_errors
        has_formula = F.lit(False)
    out = s4.withColumns({"errors": errors, "is_invalid": has_formula | F.col("_v_bad")})
    out = out.withColumn("error_count", F.size("errors"))
    return out.drop(*[c for c in out.columns if c.startswith(_TMP)])
