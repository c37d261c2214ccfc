"""All source audits together: the violations table, per-file verdicts and the gate.

The audits list every violation of every file; the gate then restores
fail-the-run behaviour per delivery: one faulty file fails its whole delivery
and names the first faulty file in source order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources import csv_audit as C
from ledgerlint.sources import workbooks as W
from ledgerlint.sources.discover import DELIVERY, discover_sources, supported_files
from ledgerlint.operators.joins import join_checked
from ledgerlint.session import materialize
from ledgerlint.sources.tables import read_table


class DeliveryFailed(RuntimeError):
    """Raised when a delivery holds a faulty source file."""


@dataclass
class SourceAudit:
    """Lazily built audit frames over the input tables in ``base_dir``."""

    spark: SparkSession
    base_dir: str
    # Audit only these listing rows (e.g. one stream batch) instead of the whole listing.
    listing: DataFrame | None = None

    def _only_listed(self, df: DataFrame) -> DataFrame:
        if self.listing is None:
            return df
        return join_checked(df, self.listing.select("file_id"), on="file_id", how="left_semi")

    @cached_property
    def files(self) -> DataFrame:
        listing = self.listing if self.listing is not None else read_table(self.spark, self.base_dir, "source_files")
        return supported_files(listing)

    @cached_property
    def sources(self) -> DataFrame:
        """The supported files numbered in source order, for verdicts that name the first fault."""
        listing = self.listing if self.listing is not None else read_table(self.spark, self.base_dir, "source_files")
        return discover_sources(listing)

    @cached_property
    def csv_sources(self) -> DataFrame:
        return self.files.where(F.col("format") == "csv")

    @cached_property
    def xlsx_sources(self) -> DataFrame:
        return self.files.where(F.col("format") == "xlsx")

    @cached_property
    def csv_tokens(self) -> DataFrame:
        return materialize(C.csv_tokens(self.spark, self.base_dir, self.csv_sources))

    @cached_property
    def csv_facts(self) -> DataFrame:
        return C.file_facts(self.csv_tokens)

    @cached_property
    def audit_csv(self) -> DataFrame:
        return C.audit_csv(self.csv_sources, self.csv_facts)

    @cached_property
    def csv_headers(self) -> DataFrame:
        return C.audit_csv_headers(self.csv_sources, self.csv_facts)

    @cached_property
    def sheets(self) -> DataFrame:
        return self._only_listed(W.sheets(self.spark, self.base_dir))

    @cached_property
    def worksheets(self) -> DataFrame:
        return self.sheets.where(F.col("part_type") == "worksheet")

    @cached_property
    def cells(self) -> DataFrame:
        return materialize(self._only_listed(W.cells(self.spark, self.base_dir)))

    @cached_property
    def members(self) -> DataFrame:
        return self._only_listed(W.members(self.spark, self.base_dir))

    @cached_property
    def sheet_headers(self) -> DataFrame:
        return W.sheet_header_audit(self.worksheets, self.cells)

    @cached_property
    def audit_headers(self) -> DataFrame:
        return self.csv_headers.unionByName(self.sheet_headers)

    @cached_property
    def audit_packages(self) -> DataFrame:
        return W.audit_packages(self.xlsx_sources, self.members)

    @cached_property
    def audit_links(self) -> DataFrame:
        return W.audit_workbook_links(self.sheets, self.members)

    @cached_property
    def audit_limits(self) -> DataFrame:
        return W.audit_sheet_limits(self.sheets)

    @cached_property
    def sheet_classes(self) -> DataFrame:
        return W.classify_sheets(self.worksheets, self.cells)

    @cached_property
    def violations(self) -> DataFrame:
        """file_id, sheet_index, rule, audit: every structural violation of every source."""
        def file_rules(df: DataFrame, audit: str) -> DataFrame:
            return df.select("file_id", F.lit(0).alias("sheet_index"),
                             F.explode("faults").alias("rule"), F.lit(audit).alias("audit"))

        headers = self.audit_headers.select(
            "file_id", "sheet_index", F.explode("faults").alias("rule"), F.lit("audit_headers").alias("audit"))
        limits = self.audit_limits.where(~F.col("passes")).select(
            "file_id", F.lit(0).alias("sheet_index"), F.lit("sheet_limits").alias("rule"),
            F.lit("audit_sheet_limits").alias("audit"))
        fatal = self.sheet_classes.where(F.col("sheet_class") == "fatal").select(
            "file_id", "sheet_index", F.lit("fatal_sheet").alias("rule"), F.lit("classify_sheets").alias("audit"))
        has_data = self.sheet_classes.groupBy("file_id").agg(F.max("workbook_has_data").alias("has_data"))
        no_data = self.xlsx_sources.select("file_id").join(has_data, on="file_id", how="left").where(
            ~F.coalesce(F.col("has_data"), F.lit(False))).select(
            "file_id", F.lit(0).alias("sheet_index"), F.lit("no_data_sheet").alias("rule"),
            F.lit("classify_sheets").alias("audit"))
        unreadable = self.xlsx_sources.where(~F.col("readable")).select(
            "file_id", F.lit(0).alias("sheet_index"), F.lit("unreadable").alias("rule"),
            F.lit("discover_sources").alias("audit"))
        sources = self.files.select("file_id")
        all_rules = (
            file_rules(self.audit_csv, "audit_csv")
            .unionByName(headers)
            .unionByName(file_rules(self.audit_packages, "audit_packages"))
            .unionByName(file_rules(self.audit_links, "audit_workbook_links"))
            .unionByName(limits).unionByName(fatal).unionByName(no_data).unionByName(unreadable)
        )
        # Only discovered sources can fail a delivery; workbooks elsewhere are audited but not gated.
        return all_rules.join(sources, on="file_id", how="left_semi").dropDuplicates(
            ["file_id", "sheet_index", "rule"])

    @cached_property
    def file_verdicts(self) -> DataFrame:
        """One row per source: pass or the sorted, distinct rules it violates."""
        return materialize(self._file_verdicts())

    def _file_verdicts(self) -> DataFrame:
        per_file = self.violations.groupBy("file_id").agg(F.array_sort(F.collect_set("rule")).alias("_f"))
        j = self.sources.join(per_file, on="file_id", how="left")
        faults = F.coalesce(F.col("_f"), F.array().cast("array<string>"))
        return j.select(
            "file_id", "drop_dir", "batch_date", "file_name", "format", "ordinal",
            (F.size(faults) == 0).alias("passes"), faults.alias("faults"),
            F.size(faults).alias("fault_count"),
        )

    @cached_property
    def gate(self) -> DataFrame:
        """One row per delivery: passes, first faulty file, sources and faulty counts."""
        v = self.file_verdicts
        return v.groupBy(*DELIVERY).agg(
            F.count_if(~F.col("passes")).cast("int").alias("faulty_files"),
            F.count(F.lit(1)).cast("int").alias("sources"),
            F.min_by(F.when(~F.col("passes"), F.col("file_name")),
                     F.when(~F.col("passes"), F.col("ordinal"))).alias("first_fault_file"),
        ).select(*DELIVERY, (F.col("faulty_files") == 0).alias("passes"), "first_fault_file",
                 "sources", "faulty_files")

    @cached_property
    def passing_sources(self) -> DataFrame:
        """Sources of deliveries that pass the gate, with their delivery columns."""
        ok = self.gate.where("passes").select(*DELIVERY)
        return self.sources.join(ok, on=DELIVERY, how="left_semi")


def raise_on_failed_deliveries(gate: DataFrame) -> None:
    """Fail the run naming the first faulty file of the first failing delivery."""
    bad = gate.where(~F.col("passes")).orderBy(*DELIVERY).limit(1).collect()
    if bad:
        row = bad[0]
        raise DeliveryFailed(
            f"delivery {row['drop_dir']} {row['batch_date']} failed: first faulty file {row['first_fault_file']}"
        )
