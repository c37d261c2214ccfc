"""Reference SQL (DuckDB dialect) for order-row jobs whose result SQL can state.

Tests run these over the same tables, registered as views under their table
names, and compare with the Spark jobs of ``ledgerlint.plans.orders``.
"""

from __future__ import annotations

import unicodedata

from ledgerlint.contract import VALID_STATUSES, WHITESPACE

# The trim set as a SQL expression of code points.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
# The same set as members of a regular-expression class.
_WS_RE = "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE)
# Every Unicode digit worth zero, built from the Unicode database by rule.
_ZERO_RE = "".join(f"\\x{{{cp:X}}}" for cp in range(0x110000)
                   if unicodedata.category(chr(cp)) == "Nd" and unicodedata.decimal(chr(cp)) == 0)
_STATUSES = ", ".join(f"'{s}'" for s in VALID_STATUSES)
# Non-ASCII decimal digits and their ASCII values, for translate().
_DIGITS = [chr(cp) for cp in range(0x80, 0x110000) if unicodedata.category(chr(cp)) == "Nd"]
_DIGITS_FROM = "".join(_DIGITS)
_DIGITS_TO = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)


# Characters skipped when deciding whether a sigma ends a word: apostrophes,
# '.', ':', middle dot, and marks, format characters and modifiers.
_CASE_IGNORABLE = "'.:\\x{B7}\\x{2019}\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}"


def _lower(expr: str) -> str:
    """Full Unicode lower case: U+0130 becomes 'i' and U+0307, and a capital sigma
    that ends a word (a letter before it, no letter after it, ignorables aside)
    becomes final sigma."""
    dotted = f"replace({expr}, chr(304), 'i' || chr(775))"
    ign = f"[{_CASE_IGNORABLE}]*"
    pattern = f"(\\pL{ign})\u03a3({ign})([^\\pL{_CASE_IGNORABLE}]|$)"
    final = f"regexp_replace({dotted}, '{pattern.replace(chr(39), chr(39) * 2)}', '\\1\u03c2\\2\\3', 'g')"
    return f"lower({final})"


def _money(cents: str) -> str:
    """Two-place text of a non-negative whole number of cents."""
    s = f"CAST({cents} AS VARCHAR)"
    padded = f"(CASE WHEN length({s}) < 3 THEN lpad({s}, 3, '0') ELSE {s} END)"
    return f"(left({padded}, length({padded}) - 2) || '.' || right({padded}, 2))"


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


# Required fields missing after trimming, in field order.
CHECK_REQUIRED_SQL = f"""
SELECT record_id,
       list_filter([
         CASE WHEN coalesce({_trim('order_id')}, '') = '' THEN 'order_id' END,
         CASE WHEN coalesce({_trim('customer_name')}, '') = '' THEN 'customer_name' END,
         CASE WHEN coalesce({_trim('order_date')}, '') = '' THEN 'order_date' END,
         CASE WHEN coalesce({_trim('amount')}, '') = '' THEN 'amount' END,
         CASE WHEN coalesce({_trim('status')}, '') = '' THEN 'status' END
       ], lambda x: x IS NOT NULL) AS missing
FROM order_records
"""

# Status trimmed and lower-cased, and whether it is an accepted value.
CHECK_STATUS_SQL = f"""
SELECT record_id, lower({_trim('status')}) AS status,
       CASE WHEN coalesce({_trim('status')}, '') = '' THEN NULL
            ELSE lower({_trim('status')}) IN ('paid', 'pending', 'cancelled', 'refunded') END AS status_ok
FROM order_records
"""

_KEYED = f"""
keyed AS (
  SELECT *, nullif({_trim('order_id')}, '') AS dup_key FROM order_records
),
counts AS (
  SELECT dup_key, count(*) AS occurrences FROM keyed WHERE dup_key IS NOT NULL GROUP BY dup_key
)
"""

# Every occurrence of an ID seen more than once.
FLAG_DUPLICATES_SQL = f"""
WITH {_KEYED}
SELECT k.record_id, k.dup_key, CAST(c.occurrences AS BIGINT) AS occurrences,
       coalesce(c.occurrences > 1, false) AS is_duplicate
FROM keyed k LEFT JOIN counts c USING (dup_key)
"""

# Repeated IDs spanning two or more source files.
CROSS_FILE_DUPLICATES_SQL = f"""
WITH {_KEYED}
SELECT dup_key, list_sort(list(DISTINCT source_file)) AS files, CAST(count(*) AS BIGINT) AS occurrences
FROM keyed WHERE dup_key IS NOT NULL
GROUP BY dup_key
HAVING count(*) > 1 AND count(DISTINCT source_file) >= 2
"""

# Rows loaded again with identical content and lineage.
REDELIVERED_RECORDS_SQL = """
WITH ranked AS (
  SELECT record_id,
         first_value(record_id) OVER w AS first_record_id,
         count(*) OVER (PARTITION BY source_file, source_sheet, source_row, order_id, customer_name,
                        email, order_date, amount, status, sales_channel, region, note) AS copies
  FROM order_records
  WINDOW w AS (PARTITION BY source_file, source_sheet, source_row, order_id, customer_name,
               email, order_date, amount, status, sales_channel, region, note
               ORDER BY loaded_at, record_id)
)
SELECT record_id, first_record_id, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE copies > 1 AND record_id <> first_record_id
"""

# Ordinal of every record in the report's source order.
SOURCE_ORDER_SQL = """
SELECT record_id,
       CAST(row_number() OVER (ORDER BY lower(source_file), source_file, source_sheet NULLS FIRST,
                               source_row, record_id) AS BIGINT) AS ordinal
FROM order_records
"""

# Whole-text patterns: an email of labels with no whitespace, YYYY-MM-DD in any
# digits, canonical decimal notation in any digits.
_EMAIL_RE = f"[^@{_WS_RE}]+@[^@.{_WS_RE}]+(\\.[^@.{_WS_RE}]+)+"
_DATE_SHAPE_RE = "\\p{Nd}{4}-\\p{Nd}{2}-\\p{Nd}{2}"
_AMOUNT_RE = "-?\\p{Nd}+(\\.\\p{Nd}+)?"

# Trimmed fields, the parsed order day, each field's error code, the classes.
_CODED = f"""
trimmed AS (
  SELECT *,
         {_trim('order_id')} AS t_order_id, {_trim('customer_name')} AS t_customer_name,
         {_lower(_trim('email'))} AS t_email, {_trim('order_date')} AS t_order_date,
         {_trim('amount')} AS t_amount, {_lower(_trim('status'))} AS t_status
  FROM order_records
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t_order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND NOT starts_with(t_order_date, '0000')
              THEN try_cast(t_order_date AS DATE) END AS order_day,
         coalesce(t_amount, '') <> '' AND regexp_full_match(t_amount, '{_AMOUNT_RE}') AS amount_shape_ok,
         coalesce(starts_with(t_amount, '-') AND regexp_matches(t_amount, '[^.{_ZERO_RE}-]'), false)
           AS amount_negative
  FROM trimmed
),
digits AS (
  SELECT *,
         CASE WHEN amount_shape_ok THEN translate(ltrim(t_amount, '-'), '{_DIGITS_FROM}', '{_DIGITS_TO}') END
           AS a_body
  FROM parsed
),
money AS (
  SELECT *,
         CAST(split_part(a_body, '.', 1) || left(split_part(a_body, '.', 2) || '00', 2) AS BIGNUM)
         + CAST(CASE WHEN substr(split_part(a_body, '.', 2), 3, 1) >= '5' THEN 1 ELSE 0 END AS BIGNUM) AS cents
  FROM digits
),
coded AS (
  SELECT *,
         nullif(t_order_id, '') AS dup_key,
         CASE WHEN coalesce(t_order_id, '') = '' THEN 'required' END AS c_order_id,
         CASE WHEN coalesce(t_customer_name, '') = '' THEN 'required' END AS c_customer_name,
         CASE WHEN coalesce(t_email, '') <> '' AND NOT regexp_full_match(t_email, '{_EMAIL_RE}')
              THEN 'invalid_email' END AS c_email,
         CASE WHEN coalesce(t_order_date, '') = '' THEN 'required'
              WHEN order_day IS NULL THEN 'invalid_date' END AS c_order_date,
         CASE WHEN coalesce(t_amount, '') = '' THEN 'required'
              WHEN NOT amount_shape_ok THEN 'invalid_amount'
              WHEN amount_negative THEN 'negative_amount' END AS c_amount,
         CASE WHEN coalesce(t_status, '') = '' THEN 'required'
              WHEN t_status NOT IN ({_STATUSES}) THEN 'invalid_status' END AS c_status,
         CASE WHEN a_body IS NOT NULL
              THEN CASE WHEN starts_with(t_amount, '-') THEN '-' ELSE '' END || {_money('cents')} END
           AS amount_text
  FROM money
),
flagged AS (
  SELECT *,
         coalesce(c_order_id, c_customer_name, c_email, c_order_date, c_amount, c_status) IS NOT NULL
           AS is_invalid
  FROM coded
),
classed AS (
  SELECT f.*, coalesce(c.n > 1, false) AS is_duplicate
  FROM flagged f LEFT JOIN (
    SELECT dup_key, count(*) AS n FROM flagged WHERE dup_key IS NOT NULL GROUP BY dup_key
  ) c USING (dup_key)
)
"""

# The three overlapping classes of every record.
CLASSIFY_RECORDS_SQL = f"""
WITH {_CODED}
SELECT record_id, is_invalid, is_duplicate, NOT is_invalid AND NOT is_duplicate AS is_valid
FROM classed
"""

# One row per repeated ID: occurrences, files, invalid ones, first and last load.
DUPLICATE_GROUPS_SQL = f"""
WITH {_CODED}
SELECT dup_key, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count_if(is_invalid) AS BIGINT) AS invalid_occurrences,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM classed WHERE is_duplicate
GROUP BY dup_key
"""

# Records with a parsed order day loaded more than seven whole days after its midnight.
LATE_LOADED_RECORDS_SQL = f"""
WITH {_CODED}
SELECT record_id, order_day AS order_date, loaded_at,
       CAST(floor(date_diff('second', CAST(order_day AS TIMESTAMP), loaded_at) / 86400) AS BIGINT) AS lag_days
FROM parsed
WHERE order_day IS NOT NULL
  AND floor(date_diff('second', CAST(order_day AS TIMESTAMP), loaded_at) / 86400) > 7
"""

# Normalized email and whether it is absent or well formed.
CHECK_EMAIL_SQL = f"""
WITH {_CODED}
SELECT record_id, t_email AS email, c_email IS NULL AS email_ok
FROM coded
"""

# Parsed order day, or which of the two date messages applies.
PARSE_DATE_SQL = f"""
WITH {_CODED}
SELECT record_id, order_day AS order_date,
       CASE WHEN coalesce(t_order_date, '') = '' THEN NULL
            WHEN NOT regexp_full_match(t_order_date, '{_DATE_SHAPE_RE}') THEN 'order_date must use YYYY-MM-DD'
            WHEN order_day IS NULL THEN 'order_date must be a valid calendar date in YYYY-MM-DD format'
       END AS date_error
FROM parsed
"""

# Sign of every well-formed amount, tested before rounding.
CHECK_NON_NEGATIVE_SQL = f"""
WITH {_CODED}
SELECT record_id, amount_negative AS negative,
       CASE WHEN amount_negative THEN 'amount must not be negative' END AS error
FROM parsed WHERE amount_shape_ok
"""

# Records per field and error code, and their share of all records.
ERROR_COUNTS_BY_CODE_SQL = f"""
WITH {_CODED},
errors AS (
  SELECT 'order_id' AS field, c_order_id AS code FROM coded
  UNION ALL SELECT 'customer_name', c_customer_name FROM coded
  UNION ALL SELECT 'email', c_email FROM coded
  UNION ALL SELECT 'order_date', c_order_date FROM coded
  UNION ALL SELECT 'amount', c_amount FROM coded
  UNION ALL SELECT 'status', c_status FROM coded
)
SELECT field, code, CAST(count(*) AS BIGINT) AS records,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM order_records) AS share
FROM errors WHERE code IS NOT NULL
GROUP BY field, code
"""

# Valid records per order month and status, with each status's share of its month.
STATUS_MIX_BY_MONTH_SQL = f"""
WITH {_CODED},
per_status AS (
  SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, t_status AS status,
         CAST(count(*) AS BIGINT) AS records
  FROM classed WHERE NOT is_invalid AND NOT is_duplicate
  GROUP BY 1, 2
)
SELECT month, status, records,
       CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY month) AS share
FROM per_status
"""

# Exact two-place text, decimal value and shape message of every amount.
PARSE_AMOUNT_SQL = f"""
WITH {_CODED}
SELECT record_id, amount_text,
       CASE WHEN length(split_part(a_body, '.', 1)) <= 36 THEN CAST(amount_text AS DECIMAL(38, 2)) END
         AS amount_value,
       CASE WHEN c_amount = 'invalid_amount' THEN 'amount must use canonical decimal notation' END
         AS amount_error
FROM coded
"""

# Rounded text of every well-formed amount.
FORMAT_MONEY_SQL = f"""
WITH {_CODED}
SELECT record_id, amount_text AS money_text FROM coded WHERE amount_shape_ok
"""

_PAID = "NOT is_invalid AND NOT is_duplicate AND t_status = 'paid'"

# Exact sum over valid, unique, paid records.
PAID_TOTAL_SQL = f"""
WITH {_CODED}
SELECT coalesce({_money(f"sum(cents) FILTER (WHERE {_PAID})")}, '0.00') AS paid_total,
       CAST(count_if({_PAID}) AS BIGINT) AS paid_records
FROM classed
"""

# Counts by class and the paid total.
SUMMARY_SQL = f"""
WITH {_CODED}
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count_if(NOT is_invalid AND NOT is_duplicate) AS BIGINT) AS valid_records,
       CAST(count_if(is_invalid) AS BIGINT) AS invalid_records,
       CAST(count_if(is_duplicate) AS BIGINT) AS duplicate_records,
       coalesce({_money(f"sum(cents) FILTER (WHERE {_PAID})")}, '0.00') AS paid_total
FROM classed
"""

# Valid records and their exact amount per order day and status.
PAID_BY_ORDER_DAY_SQL = f"""
WITH {_CODED}
SELECT order_day AS order_date, t_status AS status, CAST(count(*) AS BIGINT) AS records,
       {_money("sum(cents)")} AS amount_total
FROM classed WHERE NOT is_invalid AND NOT is_duplicate
GROUP BY 1, 2
"""

# Per source file: counts by class (duplicates over the whole table) and paid money.
SOURCE_QUALITY_SQL = f"""
WITH {_CODED}
SELECT source_file, CAST(count(*) AS BIGINT) AS total_records,
       CAST(count_if(NOT is_invalid AND NOT is_duplicate) AS BIGINT) AS valid_records,
       CAST(count_if(is_invalid) AS BIGINT) AS invalid_records,
       CAST(count_if(is_duplicate) AS BIGINT) AS duplicate_records,
       coalesce({_money(f"sum(cents) FILTER (WHERE {_PAID})")}, '0.00') AS paid_total,
       count_if(is_invalid) / CAST(count(*) AS DOUBLE) AS invalid_share
FROM classed
GROUP BY source_file
"""

# The twenty customers with the largest exact paid totals.
TOP_CUSTOMERS_BY_PAID_SQL = f"""
WITH {_CODED},
totals AS (
  SELECT t_customer_name AS customer_name, sum(cents) AS total, CAST(count(*) AS BIGINT) AS paid_records
  FROM classed WHERE {_PAID}
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_name) AS INTEGER) AS rank,
       customer_name, {_money("total")} AS paid_total, paid_records
FROM totals
ORDER BY total DESC, customer_name
LIMIT 20
"""

# Business cells trimmed; email and status lower-cased.
NORMALIZE_TEXT_SQL = f"""
WITH {_CODED}
SELECT record_id, t_order_id AS order_id, t_customer_name AS customer_name, t_email AS email,
       t_order_date AS order_date, t_amount AS amount, t_status AS status
FROM trimmed
"""

# Each field's error as '<field> [<code>]: <message>', in field order.
_ERROR_TEXT = f"""nullif(concat_ws(' | ',
         'order_id [' || c_order_id || ']: order_id is required',
         'customer_name [' || c_customer_name || ']: customer_name is required',
         'email [' || c_email || ']: email format is invalid',
         'order_date [' || c_order_date || ']: ' || CASE c_order_date
             WHEN 'required' THEN 'order_date is required'
             WHEN 'invalid_date' THEN CASE WHEN regexp_full_match(t_order_date, '{_DATE_SHAPE_RE}')
                                           THEN 'order_date must be a valid calendar date in YYYY-MM-DD format'
                                           ELSE 'order_date must use YYYY-MM-DD' END END,
         'amount [' || c_amount || ']: ' || CASE c_amount
             WHEN 'required' THEN 'amount is required'
             WHEN 'invalid_amount' THEN 'amount must use canonical decimal notation'
             WHEN 'negative_amount' THEN 'amount must not be negative' END,
         'status [' || c_status || ']: ' || CASE c_status
             WHEN 'required' THEN 'status is required'
             WHEN 'invalid_status' THEN 'status must be one of: paid, pending, cancelled, refunded' END
       ), '')"""

# Every record's errors as one text cell, or null.
FORMAT_ERRORS_SQL = f"""
WITH {_CODED}
SELECT record_id, {_ERROR_TEXT} AS validation_errors FROM coded
"""

_RECORD_COLUMNS = """record_id, t_order_id AS order_id, t_customer_name AS customer_name, t_email AS email,
       t_order_date AS order_date, t_amount AS amount, t_status AS status, sales_channel, region, note,
       source_file, source_sheet, source_row"""

# Records with errors, as trimmed text, with their error text.
INVALID_RECORDS_SQL = f"""
WITH {_CODED}
SELECT {_RECORD_COLUMNS}, {_ERROR_TEXT} AS validation_errors, is_duplicate
FROM classed WHERE is_invalid
"""

# Every occurrence of a repeated ID, with any errors it has.
DUPLICATE_RECORDS_SQL = f"""
WITH {_CODED}
SELECT {_RECORD_COLUMNS}, {_ERROR_TEXT} AS validation_errors, is_invalid
FROM classed WHERE is_duplicate
"""

# Valid, unique records with parsed values and their ordinal over all records.
VALID_RECORDS_SQL = f"""
WITH {_CODED},
ordered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY lower(source_file), source_file, source_sheet NULLS FIRST,
                                    source_row, record_id) AS BIGINT) AS ordinal
  FROM classed
)
SELECT record_id, ordinal, t_order_id AS order_id, t_customer_name AS customer_name, t_email AS email,
       order_day AS order_date, amount_text AS amount, t_status AS status, sales_channel, region, note,
       source_file, source_sheet, source_row
FROM ordered WHERE NOT is_invalid AND NOT is_duplicate
"""

# Repeated IDs whose occurrences disagree on customer, amount or status.
CONFLICTING_DUPLICATES_SQL = f"""
WITH {_CODED},
groups AS (
  SELECT dup_key, CAST(count(*) AS BIGINT) AS occurrences,
         CAST(count(DISTINCT nullif(t_customer_name, '')) AS BIGINT) AS distinct_customers,
         CAST(count(DISTINCT amount_text) AS BIGINT) AS distinct_amounts,
         CAST(count(DISTINCT nullif(t_status, '')) AS BIGINT) AS distinct_statuses
  FROM classed WHERE is_duplicate
  GROUP BY dup_key
)
SELECT * FROM groups
WHERE distinct_customers > 1 OR distinct_amounts > 1 OR distinct_statuses > 1
"""

# Record classes per drop folder their file is listed in (null when unlisted).
QUALITY_BY_DROP_DIR_SQL = f"""
WITH {_CODED}
SELECT f.drop_dir, CAST(count(*) AS BIGINT) AS total_records,
       CAST(count_if(NOT is_invalid AND NOT is_duplicate) AS BIGINT) AS valid_records,
       CAST(count_if(is_invalid) AS BIGINT) AS invalid_records,
       CAST(count_if(is_duplicate) AS BIGINT) AS duplicate_records
FROM classed c LEFT JOIN source_files f ON c.source_file = f.file_name
GROUP BY f.drop_dir
"""

# The Summary view: header, five metrics as text, a blank line, the overlap note.
SUMMARY_TABLE_SQL = f"""
WITH s AS ({SUMMARY_SQL})
SELECT CAST(1 AS INTEGER) AS line, 'Metric' AS metric, 'Value' AS value
UNION ALL SELECT 2, 'Total Records', CAST(total_records AS VARCHAR) FROM s
UNION ALL SELECT 3, 'Valid Records', CAST(valid_records AS VARCHAR) FROM s
UNION ALL SELECT 4, 'Invalid Records', CAST(invalid_records AS VARCHAR) FROM s
UNION ALL SELECT 5, 'Duplicate Records', CAST(duplicate_records AS VARCHAR) FROM s
UNION ALL SELECT 6, 'Total Paid Amount (USD)', paid_total FROM s
UNION ALL SELECT 7, NULL, NULL
UNION ALL SELECT 8, 'Invalid and duplicate record counts may overlap.', NULL
"""
