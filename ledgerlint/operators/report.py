"""Report shaping: the four views, spreadsheet protection and exportability checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.functions.rules import format_errors


def view_headers(extras: Sequence[str], keep: Sequence[str] = (), group: Sequence[str] = ()) -> dict[str, list[str]]:
    """The columns that each report view must have, in order."""
    record = [*keep, *K.BUSINESS_FIELDS, *extras, *K.LINEAGE_FIELDS]
    return {
        K.VIEW_SUMMARY: [*group, "line", "metric", "value"],
        K.VIEW_VALID: record,
        K.VIEW_INVALID: [*record, K.ERROR_COLUMN, "is_duplicate"],
        K.VIEW_DUPLICATES: [*record, K.ERROR_COLUMN, "is_invalid"],
    }


def valid_view(c: DataFrame, extras: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Valid, unique records: normalized values, parsed date, two-place amount, no errors."""
    return c.where("is_valid").select(
        *keep,
        F.col("order_id_n").alias("order_id"), F.col("customer_name_n").alias("customer_name"),
        F.col("email_n").alias("email"), F.col("order_date_value").alias("order_date"),
        F.col("amount_text").alias("amount"), F.col("status_n").alias("status"),
        *extras, *K.LINEAGE_FIELDS,
    )


def _text_columns(c: DataFrame) -> list[Column]:
    out = []
    for f in K.BUSINESS_FIELDS:
        n = F.col(f"{f}_n")
        out.append(n.alias(f))
    return out


def invalid_view(c: DataFrame, extras: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Records with errors, duplicated or not, normalized text kept as text."""
    return c.where("is_invalid").select(
        *keep, *_text_columns(c), *extras, *K.LINEAGE_FIELDS,
        format_errors(F.col("errors")).alias(K.ERROR_COLUMN), "is_duplicate")


def duplicate_view(c: DataFrame, extras: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """All occurrences of repeated IDs, with any errors they also have."""
    return c.where("is_duplicate").select(
        *keep, *_text_columns(c), *extras, *K.LINEAGE_FIELDS,
        format_errors(F.col("errors")).alias(K.ERROR_COLUMN), "is_invalid")


def summary_table(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Metric/Value lines 1-8 of the Summary view for each summary row."""
    g = list(group_cols)
    metrics = [
        (1, F.lit(K.SUMMARY_HEADER[0]), F.lit(K.SUMMARY_HEADER[1])),
        (2, F.lit(K.SUMMARY_METRICS[0]), F.col("total_records").cast("string")),
        (3, F.lit(K.SUMMARY_METRICS[1]), F.col("valid_records").cast("string")),
        (4, F.lit(K.SUMMARY_METRICS[2]), F.col("invalid_records").cast("string")),
        (5, F.lit(K.SUMMARY_METRICS[3]), F.col("duplicate_records").cast("string")),
        (6, F.lit(K.SUMMARY_METRICS[4]), F.col("paid_total")),
        (7, F.lit(None).cast("string"), F.lit(None).cast("string")),
        (8, F.lit(K.SUMMARY_NOTE), F.lit(None).cast("string")),
    ]
    lines = F.array(*[F.struct(F.lit(i).alias("line"), m.alias("metric"), v.alias("value"))
                      for i, m, v in metrics])
    return summary.select(*g, F.inline(lines))


# Leading characters a spreadsheet skips before deciding a cell is a formula.
FORMULA_TRIGGER = r"\A[ \t\r\n]*[=+\-@]"


def protect(c: Column) -> Column:
    """Prefix an apostrophe when a spreadsheet would run the text as a formula."""
    return F.when(c.rlike(FORMULA_TRIGGER), F.concat(F.lit("'"), c)).otherwise(c)


def utf16_units(c: Column) -> Column:
    """Length in UTF-16 code units: characters beyond U+FFFF count twice."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("bigint")


# Characters XML 1.0 cannot hold: C0 controls but tab, LF and CR; U+FFFE and U+FFFF.
ILLEGAL_XML_CHARS = r"[\x{0}-\x{8}\x{B}\x{C}\x{E}-\x{1F}\x{FFFE}\x{FFFF}]"


def text_faults(cells: str) -> Column:
    """The distinct reasons why a spreadsheet can't hold some text of the array column ``cells``."""
    def some(test) -> Column:
        return F.exists(cells, lambda t: F.coalesce(test(t), F.lit(False)))

    return F.array_compact(F.array(
        F.when(some(lambda t: t.rlike(ILLEGAL_XML_CHARS)), F.lit("illegal_char")),
        F.when(some(lambda t: utf16_units(t) > K.OUTPUT_MAX_CELL_UNITS), F.lit("too_long"))))


def number_fault(x: Column) -> Column:
    """Why a spreadsheet can't hold a number exactly, or null: it keeps 16 digits and no sign of zero."""
    sixteen = F.format_string("%.16g", x).try_cast("double")
    return (
        F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit("non_finite"))
        .when((x == 0) & F.startswith(x.cast("string"), F.lit("-")), F.lit("negative_zero"))
        .when(sixteen != x, F.lit("precision_loss"))
    )


def beyond_exact_integers(x: Column) -> Column:
    """Whether a number is whole and too large for a spreadsheet to tell it from its neighbours."""
    return (F.abs(x) > 2.0**53) & (F.abs(x) < float("inf"))


def time_fault(text: Column) -> Column:
    """Why a spreadsheet can't hold an ISO date or time, or null: it knows no zones and no parts of a millisecond."""
    return (
        F.when(text.rlike(r":[0-9.]+ *([Zz]|[+-][0-9:]+)\z"), F.lit("zoned_time"))
        .when(text.rlike(r"\.[0-9]{3}[0-9]*[1-9]"), F.lit("finer_than_millisecond"))
    )
