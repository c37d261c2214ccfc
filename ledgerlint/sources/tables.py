"""Fixed schemas of the input tables, and one reader for all of them.

Reading with a declared schema means no inference pass over the files and a
stable result type even when a file holds only nulls in some column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "source_files": (
        "file_id bigint, drop_dir string, file_name string, entry_type string, depth int, "
        "size_bytes bigint, modified_at timestamp_ntz, readable boolean"
    ),
    "csv_payloads": "file_id bigint, content binary",
    "workbook_members": (
        "file_id bigint, ordinal int, member_name string, uncompressed_size bigint, "
        "compressed_size bigint, method int, flags int, crc_ok boolean"
    ),
    "workbook_sheets": (
        "file_id bigint, sheet_index int, sheet_title string, sheet_id int, rel_id string, "
        "part_type string, target string, target_mode string, max_row bigint, max_col int"
    ),
    "sheet_cells": (
        "file_id bigint, sheet_index int, row_num bigint, col_num int, cell_kind string, "
        "text_value string, number_value double, bool_value boolean, formula_type string, "
        "formula_ref string, formula_attrs array<string>, style_id int"
    ),
    "workbook_bytes": "file_id bigint, delivery_id bigint, file_name string, content binary",
    "order_records": (
        "record_id bigint, source_file string, source_sheet string, source_row bigint, "
        "order_id string, customer_name string, email string, order_date string, amount string, "
        "status string, sales_channel string, region string, note string, loaded_at timestamp_ntz"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores.

    Small files are read as one task per row group, which would leave the
    CPU-heavy validation on a core or two. Large inputs already split into
    many more partitions than cores and are returned unchanged, so this never
    adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
