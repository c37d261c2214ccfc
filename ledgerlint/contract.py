"""The sales-order contract: fields, rule codes, messages and capacity limits.

Every value here defines a result. Change one and the classification of records
changes with it, so they live in one place and are imported everywhere else.
"""

from __future__ import annotations

# The six business fields, in the order errors and report columns use.
BUSINESS_FIELDS = ("order_id", "customer_name", "email", "order_date", "amount", "status")

# Fields that must be present (email is optional and its column may be absent).
REQUIRED_FIELDS = ("order_id", "customer_name", "order_date", "amount", "status")

# Lineage columns the loader generates; a source may not use these names.
LINEAGE_FIELDS = ("source_file", "source_sheet", "source_row")
RESERVED_NAMES = LINEAGE_FIELDS

# Extra columns the shared order_records table carries besides the business fields.
ORDER_RECORD_EXTRAS = ("sales_channel", "region", "note")

# Accepted order statuses, after trimming and lower-casing.
VALID_STATUSES = ("paid", "pending", "cancelled", "refunded")

# Whitespace trimmed from business cells: the characters Python's str.strip removes.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Error codes and messages, per field.
CODE_FORMULA = "formula_not_allowed"
CODE_REQUIRED = "required"
CODE_INVALID_TYPE = "invalid_type"
CODE_INVALID_EMAIL = "invalid_email"
CODE_INVALID_DATE = "invalid_date"
CODE_INVALID_AMOUNT = "invalid_amount"
CODE_NEGATIVE_AMOUNT = "negative_amount"
CODE_INVALID_STATUS = "invalid_status"

MSG_EMAIL = "email format is invalid"
MSG_DATE_SHAPE = "order_date must use YYYY-MM-DD"
MSG_DATE_CALENDAR = "order_date must be a valid calendar date in YYYY-MM-DD format"
MSG_AMOUNT_SHAPE = "amount must use canonical decimal notation"
MSG_AMOUNT_FINITE = "amount must be a finite decimal value"
MSG_AMOUNT_NEGATIVE = "amount must not be negative"
MSG_STATUS = "status must be one of: paid, pending, cancelled, refunded"


def msg_required(field: str) -> str:
    return f"{field} is required"


def msg_formula(field: str) -> str:
    return f"{field} must not contain a formula"


def msg_type(field: str) -> str:
    return f"{field} must be text"


# Source capacity limits.
CSV_MAX_FIELD_CHARS = 131_072
CSV_SNIFF_CHARS = 8_192
MIB = 1_048_576
WORKBOOK_MAX_FILE_BYTES = 10 * MIB
ZIP_MAX_MEMBERS = 1_000
ZIP_MAX_TOTAL_BYTES = 100 * MIB
ZIP_MAX_MEMBER_BYTES = 50 * MIB
ZIP_MAX_RATIO = 100
ZIP_RATIO_MEMBER_THRESHOLD = 1 * MIB
ZIP_RATIO_PACKAGE_THRESHOLD = 10 * MIB
WORKBOOK_MAX_SHEETS = 50
SHEET_MAX_ROWS = 100_000
SHEET_MAX_COLS = 256
WORKBOOK_MAX_CELLS = 1_000_000

# Spreadsheet output limits.
OUTPUT_MAX_ROWS = 1_048_576  # header row included
OUTPUT_MAX_COLS = 16_384
OUTPUT_MAX_CELL_UNITS = 32_767  # UTF-16 code units, after formula protection

# Report view names, in workbook order.
VIEW_SUMMARY = "Summary"
VIEW_VALID = "Valid Records"
VIEW_INVALID = "Invalid Records"
VIEW_DUPLICATES = "Duplicates"
VIEWS = (VIEW_SUMMARY, VIEW_VALID, VIEW_INVALID, VIEW_DUPLICATES)

ERROR_COLUMN = "validation_errors"

# Summary view labels.
SUMMARY_HEADER = ("Metric", "Value")
SUMMARY_METRICS = (
    "Total Records",
    "Valid Records",
    "Invalid Records",
    "Duplicate Records",
    "Total Paid Amount (USD)",
)
SUMMARY_NOTE = "Invalid and duplicate record counts may overlap."
