"""Field rules on generated records: one field at a time leaves a clean record, by a stated rule."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.operators.validate import validate_records

CLEAN = {"order_id": "K-7731", "customer_name": "Noor Vale", "email": "noor@vale.test",
         "order_date": "2025-11-03", "amount": "18.4", "status": "pending"}
FIELDS = list(CLEAN)
#: The digits 0 to 9 of three other scripts: Arabic-Indic, Devanagari, full width.
OTHER_DIGITS = [str.maketrans("0123456789", "".join(chr(zero + k) for k in range(10))) for zero in (0x660, 0x966, 0xFF10)]


def run(spark, rows):
    df = spark.createDataFrame([(k, *(r.get(f) for f in FIELDS)) for k, r in enumerate(rows)],
                               "k int, " + ", ".join(f"{f} string" for f in FIELDS))
    return validate_records(df).orderBy("k").collect()


def with_values(spark, field, values):
    """Each value with the checked record that has it in ``field``."""
    values = list(values)
    return list(zip(values, run(spark, [{**CLEAN, field: v} for v in values])))


def codes(row):
    return [(e["field"], e["code"]) for e in row["errors"]]


def messages(row):
    return [(e["code"], e["message"]) for e in row["errors"]]


def test_clean_record_is_normalized(spark):
    padded = {f: f"\u3000\t {v.upper()}\u00a0" for f, v in CLEAN.items()}
    clean, same = run(spark, [CLEAN, padded])
    for row in (clean, same):
        assert codes(row) == [] and not row["is_invalid"]
        assert (row["order_id_n"], row["email_n"], row["status_n"], row["amount_text"]) == ("K-7731", "noor@vale.test", "pending", "18.40")
    assert same["customer_name_n"] == "NOOR VALE"


def test_only_the_email_may_be_missing(spark):
    for field in FIELDS:
        for value, row in with_values(spark, field, [None, "", *K.WHITESPACE, K.WHITESPACE]):
            assert codes(row) == ([] if field == "email" else [(field, "required")]), (field, value)


def test_email_needs_one_at_sign_and_a_dotted_domain(spark):
    name, domain = CLEAN["email"].split("@")
    host, top = domain.split(".")
    bad = [name, domain, f"{name}@", f"@{domain}", f"{name}@@{domain}", f"{name}@{host}@{domain}", f"{name}.{domain}", f"{name}@{host}",
           f"{name}@.{domain}", f"{name}@{host}..{top}", f"{name}@{domain}."]
    bad += [f"{name[:2]}{space}{name[2:]}@{domain}" for space in K.WHITESPACE] + [f"{name}@{host[:2]}{space}{host[2:]}.{top}" for space in K.WHITESPACE]
    for value, row in with_values(spark, "email", bad):
        assert codes(row) == [("email", "invalid_email")], value


def test_status_is_one_of_the_list(spark):
    for value, row in with_values(spark, "status", [*K.VALID_STATUSES, *(s.title() for s in K.VALID_STATUSES)]):
        assert codes(row) == [] and row["status_n"] == value.lower()
    for value, row in with_values(spark, "status", [s[:-1] for s in K.VALID_STATUSES] + ["paid pending", "paid,"]):
        assert codes(row) == [("status", "invalid_status")], value


def test_dates_are_calendar_days_in_one_form(spark):
    # Every day number from 0 to 32 of each month, in a leap year and in common ones.
    days = [f"{year:04d}-{month:02d}-{day:02d}" for year in (0, 1900, 2023, 2024) for month in range(14) for day in (0, 1, 28, 29, 30, 31, 32)]
    for value, row in with_values(spark, "order_date", days):
        try:
            expected = dt.date.fromisoformat(value)
        except ValueError:
            assert messages(row) == [("invalid_date", K.MSG_DATE_CALENDAR)], value
        else:
            assert codes(row) == [] and row["order_date_value"] == expected
    day = dt.date(2025, 3, 7)
    for value, row in with_values(spark, "order_date", [str(day).translate(digits) for digits in OTHER_DIGITS]):
        assert messages(row) == [("invalid_date", K.MSG_DATE_CALENDAR)], value
    forms = ["%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%Y%m%d", "%y-%m-%d", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%d %b %Y"]
    for value, row in with_values(spark, "order_date", [day.strftime(f) for f in forms] + [f"{day.year}-{day.month}-{day.day}"]):
        assert messages(row) == [("invalid_date", K.MSG_DATE_SHAPE)], value


def test_amounts_are_rounded_half_up_at_any_size(spark):
    draw = random.Random(5)
    values = [f"{sign}{whole}{part}" for sign in ("", "-") for whole in ("0", "00", "9", "0099", "9" * 45)
              for part in ("", ".0", ".004", ".005", ".994", ".995", ".0049" + "9" * 20)]
    values += [f"{draw.randrange(10 ** draw.randrange(1, 50))}.{draw.randrange(10**6):06d}" for _ in range(60)]
    values += [values[-1].translate(digits) for digits in OTHER_DIGITS]
    exact = Context(prec=200)
    for value, row in with_values(spark, "amount", values):
        number = Decimal(value)
        assert row["amount_text"] == str(number.quantize(Decimal("0.01"), ROUND_HALF_UP, exact)), value
        # The sign counts before rounding.
        assert codes(row) == ([("amount", "negative_amount")] if number < 0 else []), value


def test_amounts_have_one_notation(spark):
    plain = "31.25"
    bad = [f"+{plain}", f"${plain}", f"{plain} USD", f"({plain})", plain.replace(".", ","), f"1,0{plain}", f"{plain}e1", f"{plain}E+1", "31.", ".25",
           "3 1.25", "--31", "31.2.5", "nan", "NaN", "inf", "Infinity", "-Infinity", "0x1F", "1_000"]
    for value, row in with_values(spark, "amount", bad):
        assert messages(row) == [("invalid_amount", K.MSG_AMOUNT_SHAPE)], value


def test_errors_come_in_field_order(spark):
    (row,) = run(spark, [{"email": "noor", "order_date": "soon", "amount": "much", "status": "lost"}])
    assert [e["field"] for e in row["errors"]] == FIELDS and row["error_count"] == len(FIELDS)


def test_typed_cells(spark):
    """Worksheet cells: numbers read exactly, dates native, booleans and formulas rejected."""
    cell = "struct<kind:string,text:string>"
    rows = [
        (("text", "A1"), ("text", "Ada"), None, ("date", "2026-08-20"), ("number", "10"), ("text", "paid")),
        (("text", "A2"), ("text", "Ada"), None, ("datetime", "2026-08-20T10:00:00"), ("number", "1e+100"),
         ("text", "paid")),
        (("number", "123"), ("text", "Ada"), None, ("number", "45152"), ("bool", "true"), ("text", "paid")),
        (("formula", "=1+1"), ("text", "Ada"), None, ("date", "2026-08-20"), ("number", "NaN"), ("text", "paid")),
        (("text", "A5"), ("text", "Ada"), None, ("date", "2026-08-20"), ("number", "10.005"), ("text", "paid")),
    ]
    schema = ", ".join(f"{f} {cell}" for f in FIELDS)
    df = spark.createDataFrame(rows, schema).withColumn(
        "formula_fields", F.when(F.col("order_id.kind") == "formula", F.array(F.lit("order_id")))
        .otherwise(F.array().cast("array<string>")))
    out = validate_records(df).collect()
    assert codes(out[0]) == [] and out[0]["amount_text"] == "10.00"
    assert codes(out[1]) == [] and out[1]["amount_text"] == "1" + "0" * 100 + ".00"
    assert str(out[1]["order_date_value"]) == "2026-08-20"
    assert codes(out[2]) == [("order_id", "invalid_type"), ("order_date", "invalid_date"),
                             ("amount", "invalid_amount")]
    assert out[2]["dup_key"] is None
    assert codes(out[3]) == [("order_id", "formula_not_allowed"), ("order_id", "invalid_type"),
                             ("amount", "invalid_amount")]
    assert out[3]["errors"][2]["message"] == "amount must be a finite decimal value"
    assert out[4]["amount_text"] == "10.01"


def test_invalid_flag_matches_errors(spark, data_dir):
    from ledgerlint.sources.tables import read_table

    v = validate_records(read_table(spark, str(data_dir / "sf0.01"), "order_records"))
    assert v.where(F.col("is_invalid") != (F.size("errors") > 0)).count() == 0
