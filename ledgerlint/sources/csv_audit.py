"""CSV structural audit, header audit, profile, records and lineage, over token rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.contract import BUSINESS_FIELDS, CSV_MAX_FIELD_CHARS, REQUIRED_FIELDS, RESERVED_NAMES
from ledgerlint.functions.text import named_values, value_at
from ledgerlint.operators.joins import join_checked
from ledgerlint.sources.csv_scan import tokenize
from ledgerlint.sources.discover import supported_files
from ledgerlint.sources.tables import read_table


def csv_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return supported_files(read_table(spark, base_dir, "source_files")).where(F.col("format") == "csv")


def csv_tokens(spark: SparkSession, base_dir: str, sources: DataFrame | None = None) -> DataFrame:
    """Token rows of every readable CSV source (payload bytes never leave their partition)."""
    sources = sources if sources is not None else csv_sources(spark, base_dir)
    readable = sources.where("readable").select("file_id")
    payloads = read_table(spark, base_dir, "csv_payloads")
    return tokenize(join_checked(payloads, readable, on="file_id", how="left_semi"))


def _sorted_codes(*pairs: tuple[str, Column]) -> Column:
    """Array of the codes whose condition holds, sorted by code point."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in pairs])))


def file_facts(tokens: DataFrame) -> DataFrame:
    """One row per tokenized file with the facts the audits need."""
    rec = F.col("row_type") == "record"
    width_bad = rec & (F.size("cells") > F.size("header"))
    long_bad = F.col("max_field_chars") > CSV_MAX_FIELD_CHARS
    bad_row = F.col("quote_fault") | width_bad | long_bad
    return tokens.groupBy("file_id").agg(
        F.max(F.when(F.col("row_type") == "file", F.col("utf8_ok"))).alias("utf8_ok"),
        F.max(F.when(F.col("row_type") == "file", F.col("has_bom"))).alias("has_bom"),
        F.max(F.when(F.col("row_type") == "file", F.col("is_empty"))).alias("is_empty"),
        F.max(F.when(F.col("row_type") == "file", F.col("first_line"))).alias("first_line"),
        F.max(F.coalesce(F.col("quote_fault"), F.lit(False))).alias("quote_fault"),
        F.max(F.coalesce(width_bad, F.lit(False))).alias("too_wide"),
        F.max(F.coalesce(long_bad, F.lit(False))).alias("too_long"),
        F.count_if(rec & ~F.coalesce(F.col("quote_fault"), F.lit(False))).alias("records"),
        F.min(F.when(bad_row, F.col("source_row"))).alias("first_bad_row"),
        F.max(F.when(F.col("row_type") == "header", F.col("header"))).alias("header"),
        F.count_if(F.col("row_type") == "header").alias("has_header_row"),
        F.collect_set(F.when(F.col("row_type") != "file", F.col("ending"))).alias("endings"),
        F.max(F.when(rec, F.size("cells"))).alias("max_cells"),
        F.max(F.when(F.col("row_type") != "file", F.col("max_field_chars"))).alias("max_field_chars"),
    )


def first_faulty_rows(tokens: DataFrame) -> DataFrame:
    """The first row that breaks each row rule of a file: ``file_id, rule, source_row``."""
    rules = F.array_compact(F.array(
        F.when(F.col("quote_fault"), F.lit("malformed_quoting")),
        F.when((F.col("row_type") == "record") & (F.size("cells") > F.size("header")), F.lit("row_too_wide")),
        F.when(F.col("max_field_chars") > CSV_MAX_FIELD_CHARS, F.lit("field_too_long"))))
    return tokens.select("file_id", "source_row", F.explode(rules).alias("rule")).groupBy("file_id", "rule").agg(
        F.min("source_row").alias("source_row"))


def audit_csv(sources: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per CSV source: structural faults that fail a run."""
    j = sources.join(facts, on="file_id", how="left")
    unreadable = ~F.col("readable") | F.col("utf8_ok").isNull()
    ok = ~unreadable & F.col("utf8_ok")
    line = F.col("first_line")
    bad_delim = ok & ~line.contains(",") & (line.contains(";") | line.contains("\t") | line.contains("|"))
    faults = _sorted_codes(
        ("unreadable", unreadable),
        ("invalid_utf8", ~unreadable & ~F.col("utf8_ok")),
        ("empty_file", ok & F.col("is_empty")),
        ("bad_delimiter", bad_delim),
        ("malformed_quoting", ok & F.col("quote_fault")),
        ("row_too_wide", ok & F.col("too_wide")),
        ("field_too_long", ok & F.col("too_long")),
        ("no_data_rows", ok & ~F.col("is_empty") & ~F.col("quote_fault") & (F.col("records") == 0)),
    )
    return j.select(
        "file_id",
        (F.size(faults) == 0).alias("passes"),
        faults.alias("faults"),
        F.when(ok, F.col("first_bad_row")).alias("first_bad_row"),
    )


def header_faults(header: Column) -> tuple[Column, Column]:
    """(faults in rule order, offending names sorted) for one CSV header row."""
    missing = header.isNull() | (F.size(F.filter(header, lambda c: c != "")) == 0)
    empty = F.exists(header, lambda c: c == "")
    dups = F.array_distinct(F.filter(header, lambda c: F.size(F.filter(header, lambda d: d == c)) > 1))
    reserved = F.array_intersect(header, F.array(*[F.lit(n) for n in RESERVED_NAMES]))
    absent = F.array_except(F.array(*[F.lit(n) for n in REQUIRED_FIELDS]), F.coalesce(header, F.array()))
    faults = F.when(missing, F.array(F.lit("missing_header"))).otherwise(
        F.array_compact(F.array(
            F.when(empty, F.lit("empty_name")),
            F.when(F.size(dups) > 0, F.lit("duplicate_name")),
            F.when(F.size(reserved) > 0, F.lit("reserved_name")),
            F.when(F.size(absent) > 0, F.lit("missing_required")),
        ))
    )
    names = F.when(missing, F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(F.concat(
            F.when(empty, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")),
            dups, reserved, absent,
        )))
    )
    return faults, names


def audit_csv_headers(sources: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per CSV source whose content decodes: header faults (sheet_index 0).

    A line 1 that can't be read for its quoting has no faults here; ``audit_csv`` names that one.
    """
    j = sources.join(facts, on="file_id", how="inner").where(F.col("utf8_ok") & F.col("readable"))
    faults, names = header_faults(F.col("header"))
    unread = F.col("header").isNull() & (F.col("has_header_row") > 0)
    none = F.array().cast("array<string>")
    return j.select("file_id", F.lit(0).alias("sheet_index"), F.when(unread, none).otherwise(faults).alias("faults"),
                    F.when(unread, none).otherwise(names).alias("names"))


def passing_csv_files(sources: DataFrame, facts: DataFrame) -> DataFrame:
    a = audit_csv(sources, facts).where("passes").select("file_id")
    h = audit_csv_headers(sources, facts).where(F.size("faults") == 0).select("file_id")
    return a.join(h, on="file_id", how="inner")


def bind_records(tokens: DataFrame) -> DataFrame:
    """Record tokens -> cells bound to header names (short rows padded with null)."""
    rec = tokens.where((F.col("row_type") == "record") & ~F.col("quote_fault"))
    header, cells = F.col("header"), F.col("cells")
    core = set(BUSINESS_FIELDS)
    return rec.select(
        "file_id", "source_row", "line_count",
        *[value_at(header, cells, F.lit(f)).alias(f) for f in BUSINESS_FIELDS],
        F.map_filter(named_values(header, cells), lambda k, v: ~k.isin(*core)).alias("extras"),
    )


def csv_records(spark: SparkSession, base_dir: str, sources: DataFrame | None = None) -> DataFrame:
    """Records of every CSV source that passes both audits, with file names."""
    sources = sources if sources is not None else csv_sources(spark, base_dir)
    tokens = csv_tokens(spark, base_dir, sources)
    facts = file_facts(tokens)
    passing = passing_csv_files(sources, facts).join(
        sources.select("file_id", F.col("file_name").alias("source_file")), on="file_id")
    return join_checked(bind_records(tokens), passing, on="file_id", how="inner")


def csv_profile(sources: DataFrame, facts: DataFrame) -> DataFrame:
    j = sources.join(facts, on="file_id", how="inner").where(F.col("utf8_ok") & ~F.col("is_empty"))
    endings = F.array_compact(F.col("endings"))
    line_ending = F.when(F.size(endings) == 0, F.lit(None)).when(F.size(endings) == 1, endings[0]).otherwise(
        F.lit("mixed"))
    return j.select(
        "file_id", "has_bom", line_ending.alias("line_ending"),
        F.col("records").cast("bigint").alias("records"),
        F.size("header").alias("header_cells"), F.col("max_cells").cast("int").alias("max_cells"),
        F.col("max_field_chars").cast("bigint").alias("max_field_chars"),
    )
