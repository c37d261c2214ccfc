"""Reference SQL (DuckDB dialect) for file-drop jobs whose result SQL can state.

Tests run these over the same tables, registered as views under their table
names, and compare with the Spark jobs of ``ledgerlint.plans.files``.
"""

from __future__ import annotations

# Supported files directly inside each drop folder, numbered per delivery.
DISCOVER_SOURCES_SQL = """
SELECT drop_dir, CAST(modified_at AS DATE) AS batch_date, file_id, file_name,
       CASE WHEN lower(file_name) LIKE '%.csv' THEN 'csv' ELSE 'xlsx' END AS format,
       CAST(row_number() OVER (PARTITION BY drop_dir, CAST(modified_at AS DATE)
                               ORDER BY lower(file_name), file_name, file_id) AS INTEGER) AS ordinal
FROM source_files
WHERE entry_type = 'file' AND depth = 0
  AND (lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.xlsx')
"""

_MIB = 1_048_576

# Per worksheet: last column holding a value, and last such row below the header.
SHEET_EXTENT_SQL = """
WITH ws AS (
  SELECT DISTINCT file_id, sheet_index FROM workbook_sheets WHERE part_type = 'worksheet'
),
valued AS (
  SELECT file_id, sheet_index, row_num, col_num FROM sheet_cells
  WHERE cell_kind <> 'blank'
    AND CASE cell_kind WHEN 'number' THEN number_value IS NOT NULL
                       WHEN 'bool' THEN bool_value IS NOT NULL
                       WHEN 'formula' THEN coalesce(text_value, formula_type) IS NOT NULL
                       ELSE text_value IS NOT NULL END
)
SELECT ws.file_id, ws.sheet_index, CAST(max(v.col_num) AS INTEGER) AS last_col,
       CAST(max(CASE WHEN v.row_num > 1 THEN v.row_num END) AS BIGINT) AS last_row
FROM ws LEFT JOIN valued v USING (file_id, sheet_index)
GROUP BY ws.file_id, ws.sheet_index
"""

# Per workbook: worksheets, largest extent and logical cells against the caps.
AUDIT_SHEET_LIMITS_SQL = """
WITH sheets AS (SELECT DISTINCT * FROM workbook_sheets),
per_book AS (
  SELECT file_id,
         CAST(count_if(part_type = 'worksheet') AS INTEGER) AS worksheets,
         CAST(max(CASE WHEN part_type = 'worksheet' THEN coalesce(max_row, 0) ELSE 0 END) AS BIGINT) AS max_row,
         CAST(max(CASE WHEN part_type = 'worksheet' THEN coalesce(max_col, 0) ELSE 0 END) AS INTEGER) AS max_col,
         CAST(sum(CASE WHEN part_type = 'worksheet'
                       THEN coalesce(max_row, 0) * coalesce(max_col, 0) ELSE 0 END) AS BIGINT) AS logical_cells
  FROM sheets GROUP BY file_id
)
SELECT *, worksheets <= 50 AND max_row <= 100000 AND max_col <= 256 AND logical_cells <= 1000000 AS passes
FROM per_book
"""

# Per XLSX source: ZIP faults from the central directory alone, sorted.
AUDIT_PACKAGES_SQL = f"""
WITH sources AS (
  SELECT file_id, size_bytes FROM source_files
  WHERE entry_type = 'file' AND depth = 0 AND lower(file_name) LIKE '%.xlsx'
),
mem AS (SELECT DISTINCT * FROM workbook_members),
per_file AS (
  SELECT file_id, count(*) AS members, sum(uncompressed_size) AS total, sum(compressed_size) AS ctotal,
         bool_or(starts_with(member_name, '/') OR contains(member_name, chr(0)) OR contains(member_name, chr(92))
                 OR list_contains(string_split(member_name, '/'), '..')) AS bad_name,
         count(*) <> count(DISTINCT member_name) AS repeated_name,
         bool_or(flags & 1 = 1) AS encrypted,
         bool_or(method NOT IN (0, 8)) AS bad_method,
         bool_or(uncompressed_size > 0 AND compressed_size = 0) AS zero_compressed,
         bool_or(NOT crc_ok) AS bad_crc,
         bool_or(uncompressed_size > {50 * _MIB}) AS member_too_large,
         bool_or(uncompressed_size > 100 * compressed_size AND uncompressed_size > {_MIB}) AS ratio_big_member,
         bool_or(uncompressed_size > 100 * compressed_size) AS ratio_any_member
  FROM mem GROUP BY file_id
),
faulted AS (
  SELECT s.file_id, coalesce(p.members, 0) AS members, coalesce(p.total, 0) AS total,
         list_sort(list_filter([
           CASE WHEN coalesce(p.members, 0) = 0 THEN 'no_members' END,
           CASE WHEN p.bad_name THEN 'bad_name' END,
           CASE WHEN p.repeated_name THEN 'repeated_name' END,
           CASE WHEN p.encrypted THEN 'encrypted' END,
           CASE WHEN p.bad_method THEN 'bad_method' END,
           CASE WHEN p.zero_compressed THEN 'zero_compressed' END,
           CASE WHEN p.bad_crc THEN 'bad_crc' END,
           CASE WHEN coalesce(p.members, 0) > 1000 THEN 'too_many_members' END,
           CASE WHEN p.member_too_large THEN 'member_too_large' END,
           CASE WHEN coalesce(p.total, 0) > {100 * _MIB} THEN 'package_too_large' END,
           CASE WHEN s.size_bytes > {10 * _MIB} THEN 'file_too_large' END,
           CASE WHEN p.ratio_big_member OR (coalesce(p.total, 0) > {10 * _MIB} AND p.ratio_any_member)
                THEN 'member_ratio' END,
           CASE WHEN coalesce(p.total, 0) > {10 * _MIB} AND p.total > 100 * p.ctotal THEN 'package_ratio' END
         ], lambda x: x IS NOT NULL)) AS faults
  FROM sources s LEFT JOIN per_file p USING (file_id)
)
SELECT file_id, len(faults) = 0 AS passes, faults, CAST(members AS INTEGER) AS members,
       CAST(total AS BIGINT) AS uncompressed_total
FROM faulted
"""
