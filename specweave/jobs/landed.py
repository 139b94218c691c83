"""Jobs over landed raw files (snapshot_docs) and the planned request grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specweave.plans.etl import keep_reports
from specweave.sources import landed
from specweave.sources.tables import load
from specweave.storage import work_dir


def snapshot_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "snapshot_docs")


def json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of landed .json files (all arrays of a file, in order) as 41 text columns."""
    recs = landed.json_array_records(snapshot_docs(spark, tables_dir))
    return recs.select("doc_id", "pos", *landed.catalog_fields("record"))


def json_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of landed .jsonl files, one per good line, as 41 text columns.

    The number of corrupt lines per file is written as a report to the work folder.
    """
    recs, corrupt = landed.json_lines_records(snapshot_docs(spark, tables_dir))
    keep_reports({"corrupt_lines": corrupt}, work_dir(spark, "json_lines_scan"))
    return recs.select("doc_id", "line_no", *landed.catalog_fields("record"))


def json_lines_corrupt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed .jsonl file, the number of non-blank lines that are not a JSON object."""
    _, corrupt = landed.json_lines_records(snapshot_docs(spark, tables_dir))
    return corrupt


def landed_docs_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files or lines that cannot be read as records, with the reason."""
    return landed.quarantine(snapshot_docs(spark, tables_dir))


def snapshot_cache_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned cell: reuse a readable landed file, or extract afresh."""
    grid = load(spark, tables_dir, "request_grid")
    return landed.cache_check(grid, snapshot_docs(spark, tables_dir))


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of readable landed files with doc_id and pos, as 41 text columns."""
    recs = landed.doc_records(snapshot_docs(spark, tables_dir))
    return recs.select("doc_id", "pos", *landed.catalog_fields("record"))
