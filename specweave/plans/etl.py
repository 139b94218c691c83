"""End-to-end catalogue plans, each a chain of DataFrame operators ending in a write.

Every plan checks required columns before it writes, keeps rejected rows as a
quarantine DataFrame instead of failing silently, and returns what it wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave.functions.parse import year_int
from specweave.operators import catalog, quality, records
from specweave.operators import responses as R
from specweave.schema import (
    CATALOG_COLUMNS,
    NARROW_CONTRACT,
    WEIGHT_COLUMNS,
    WIDE_COLUMNS,
    WIDE_CONTRACT,
    WIDE_SCHEMA,
    Contract,
)
from specweave.sinks.files import land_raw, write_json_lines
from specweave.sinks.tables import ParquetTable
from specweave.sources import landed
from specweave.sources.files import read_json_lines, read_or_extract
from specweave.sources.rest import RESPONSE_COLUMNS, fetch_and_land
from specweave.storage import finished_versions

RECORD_SNAPSHOT_SCHEMA = "response_id bigint, make string, year int, pos int, record map<string,string>"


def keep_reports(reports: dict[str, DataFrame], root: str | None) -> dict[str, str]:
    """Write each report or quarantine set as Parquet under ``root/<name>`` (a new folder
    per run); returns the written paths.  Nothing is written when ``root`` is None."""
    if not root:
        return {}
    paths = {}
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.parquet(path)
        paths[name] = path
    return paths


@dataclass
class ExtractResult:
    records: DataFrame  # the landed records, read back
    failed: DataFrame  # make, year, status and reason of each failed request
    snapshot: str  # the landed snapshot version


def extract_and_land(responses: DataFrame, landing_root: str, reports_root: str | None = None) -> ExtractResult:
    """Responses to raw records: report failures, drop empty batches, land the snapshot.

    Failed requests (bad or missing status, a body that is not an array of objects) are
    reported with their make, year and status and the run carries on.  The records are
    landed as JSON Lines in a new snapshot version, which replaces the previous one.
    """
    deduped = R.dedupe_responses(responses)
    usable, failed = R.split_records(deduped)
    recs = R.flatten_records(usable, keep=("response_id", "make", "year"))
    report = failed.select("make", "year", "status", "reason")
    keep_reports({"failed_requests": report}, reports_root)
    path = land_raw(recs, landing_root)
    back = recs.sparkSession.read.schema(RECORD_SNAPSHOT_SCHEMA).json(path)
    return ExtractResult(back, report, path)


@dataclass
class LoadResult:
    loaded: DataFrame  # rows written by this load (or the table after it), read back
    rejected: DataFrame  # rows that failed the required-field check
    reports: dict[str, DataFrame]


def narrow_rows(raw: DataFrame) -> DataFrame:
    """Raw records as narrow rows: 24 columns, typed year, "" optional values as NULL."""
    conformed = records.conform(raw, NARROW_CONTRACT)
    typed = conformed.withColumn("year", year_int(records.column_or_null(raw, "year")))
    optional = [c for c in NARROW_CONTRACT.columns if c not in NARROW_CONTRACT.required]
    return records.nullify_empty(typed, optional)


def narrow_append(raw: DataFrame, table: ParquetTable, reports_root: str | None = None) -> LoadResult:
    """The scripted load: conform, null empty optional values, check, create if absent, append.

    Rows lacking a required field are set aside (written to ``reports_root`` when given)
    before the append.
    """
    rows = narrow_rows(raw)
    accepted, rejected = records.require_columns(rows, NARROW_CONTRACT.required, on_error="return")
    keep_reports({"rejected": rejected}, reports_root)
    table.ensure(NARROW_CONTRACT)
    path = table.append(accepted, stamp=False, verified=True)
    loaded = raw.sparkSession.read.schema(NARROW_CONTRACT.schema).parquet(path)
    return LoadResult(loaded, rejected, {})


def notebook_load(raw: DataFrame, table: ParquetTable, reports_root: str | None = None) -> LoadResult:
    """The notebook's load: profile, duplicate report, transform, overwrite, read back.

    Reports: the column profile and duplicate report of the raw records, the weight
    texts that fail to parse and the rejected rows; also written to ``reports_root`` when
    given.  One pass over the records writes accepted and rejected rows and counts the
    profile on the way; weight texts are read back from the two columns written.  Only
    counting duplicates, which compares whole raw records, takes a pass of its own.
    """
    raw41 = raw.select(*[records.column_or_null(raw, c).alias(c) for c in CATALOG_COLUMNS])
    table.ensure(WIDE_CONTRACT)
    profile = Observation("profile")
    counted = raw41.observe(profile, *quality.profile_counts(raw41.schema))
    rejected = table.overwrite_complete(records.normalize(counted))
    loaded = table.read()
    counts = raw.sparkSession.createDataFrame([profile.get])
    reports = {
        "profile": quality.profile_of(counts, raw41.schema),
        "duplicates": quality.duplicate_report(raw41),
        "weight_errors": quality.weight_parse_errors(loaded.select(WEIGHT_COLUMNS).union(rejected.select(WEIGHT_COLUMNS)), key=()),
    }
    rejected = rejected.withColumn("missing", records.missing_required(rejected))
    keep_reports({**reports, "rejected": rejected}, reports_root)
    return LoadResult(loaded, rejected, reports)


@dataclass
class WorkflowResult(LoadResult):
    quarantined: DataFrame | None = None
    staged: str | None = None


def workflow_load(docs: DataFrame, staging_root: str, table: ParquetTable,
                  reports_root: str | None = None) -> WorkflowResult:
    """The workflow run: landed files -> records -> transform -> stage -> re-read -> load.

    Unreadable files and lines are quarantined.  Transformed rows are staged as JSON
    Lines apart from the raw files and read back with the writer's schema, so no type,
    column or row is lost; required fields are checked before the overwrite.  The
    quarantine findings and rejected rows go to ``reports_root`` when given.
    """
    quarantined = landed.quarantine(docs)
    recs = landed.doc_records(docs)
    raw = recs.select(*landed.catalog_fields("record"))
    wide = records.normalize(raw)
    staged = write_json_lines(wide, staging_root)
    restaged = read_json_lines(docs.sparkSession, staged, WIDE_SCHEMA)
    accepted, rejected = records.require_columns(restaged, WIDE_CONTRACT.required, on_error="return")
    keep_reports({"quarantined": quarantined, "rejected": rejected}, reports_root)
    table.ensure(WIDE_CONTRACT)
    table.overwrite(accepted, verified=True)
    return WorkflowResult(table.read(), rejected, {}, quarantined, staged)


def incremental_append(spec: DataFrame, table: ParquetTable, reports_root: str | None = None) -> LoadResult:
    """Append raw rows landed after the table's last load; reruns append nothing.

    The watermark is the table's largest loaded_at, one scalar read from the table; the
    filter on landed_at is then pushed into the raw scan.  The appended rows are stamped
    no earlier than the newest landed_at they carry, and become part of the table (and
    so advance the watermark) only when the append commits.
    """
    current = table.read()
    mark = current.agg(F.max("loaded_at").alias("m")).first()["m"]
    new = spec if mark is None else spec.filter(F.col("landed_at") > F.lit(mark))
    wide = records.normalize(new.distinct(), keep=("batch_id", "pos"))
    accepted, rejected = records.require_columns(wide, WIDE_CONTRACT.required, on_error="return")
    keep_reports({"rejected": rejected}, reports_root)
    newest = new.agg(F.max("landed_at").alias("m")).first()["m"]
    table.append(accepted, stamp=True, not_before=newest, verified=True)
    return LoadResult(accepted.select(*WIDE_COLUMNS, "batch_id", "pos"), rejected, {})


def upsert_into(current: DataFrame, spec_wide: DataFrame, table: ParquetTable) -> DataFrame:
    """Merge wide raw rows into the current table rows, one row per make, model and year
    (latest wins), and write the merged rows in place of the table's contents.

    ``current`` carries loaded_at and load_id, or updated_at when it is an earlier merge,
    and holds only rows that passed the required-field check when they were loaded; raw
    rows lacking a required field are left out.  In a table defined with load_id and
    loaded_at, each row gets this load's id and the time from which its values are.  Merging
    the same input again gives the same rows.  Returns the table read back.
    """
    if "loaded_at" not in current.columns:
        current = current.withColumnRenamed("updated_at", "loaded_at").withColumn("load_id", F.lit(0).cast("bigint"))
    accepted, _ = records.split_required(spec_wide)
    merged = catalog.upsert(current, accepted).withColumns(
        {"loaded_at": F.col("updated_at"), "load_id": F.lit(table.next_load_id()).cast("bigint")}
    )
    table.overwrite(merged, verified=True)
    return table.read()


# The merged catalogue: the wide columns and the time of each winning row.
UPSERT_CONTRACT = Contract(
    T.StructType(WIDE_SCHEMA.fields + [T.StructField("updated_at", T.TimestampType())]),
    WIDE_CONTRACT.required,
)


def run_etl(raw: DataFrame, table: ParquetTable, variant: str = "wide",
            reports_root: str | None = None) -> LoadResult:
    """Run the catalogue ETL on raw records into ``table``.

    ``"wide"`` types the year, derives kilogram weights and overwrites the 43-column
    table (keeping its definition); ``"narrow"`` conforms to 24 columns, nulls empty
    optional values and appends.  Both reject rows lacking a required field before
    writing and return them alongside the rows written.
    """
    if variant == "wide":
        return notebook_load(raw, table, reports_root)
    if variant == "narrow":
        return narrow_append(raw, table, reports_root)
    raise ValueError("variant must be 'wide' or 'narrow'")


class IncompleteExtract(RuntimeError):
    """Requests failed, so no snapshot was finished; the next run sends only those again."""


def fetch_missing(grid: DataFrame, transport, root: str, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Request those cells of ``grid`` that no earlier fetch landed records for.

    Each fetch lands its responses in a new version folder under ``root``.  Returns the
    responses with records of all fetches, for the cells of ``grid``, and this fetch's
    failed ones.
    """
    spark = grid.sparkSession
    cells = grid.select("make", "year").distinct()

    def with_records() -> DataFrame:
        paths = finished_versions(spark, root)
        landed_so_far = read_json_lines(spark, paths, RESPONSE_COLUMNS) if paths else spark.createDataFrame([], RESPONSE_COLUMNS)
        return R.split_records(landed_so_far)[0]

    missing = cells.join(with_records(), ["make", "year"], "left_anti")
    failed = R.split_records(fetch_and_land(missing, transport, root, partitions))[1]
    return with_records().join(cells, ["make", "year"], "left_semi"), failed


def api_to_table(grid: DataFrame, transport, landing_root: str, staging_root: str,
                 table: ParquetTable, partitions: int | None = None,
                 reports_root: str | None = None, allow_missing: bool = False) -> WorkflowResult:
    """The whole workflow from the API: reuse or extract the raw snapshot, then load.

    When ``landing_root`` holds a finished snapshot it is read and no request is sent;
    otherwise the grid cells without records are fetched from the executors and the raw
    responses are landed under ``_responses`` before anything reads them, so no request is
    sent twice.  Failed requests are reported.  If there are any, the run ends with
    IncompleteExtract and the next one fetches only their cells, unless ``allow_missing``
    accepts the snapshot without them.  The records are landed as JSON Lines, then transformed, staged, re-read with the writer's schema, checked and
    loaded by overwrite, as in :func:`workflow_load`.
    """
    spark = grid.sparkSession

    def extract() -> DataFrame:
        usable, failed = fetch_missing(grid, transport, f"{landing_root.rstrip('/')}/_responses", partitions)
        keep_reports({"failed_requests": failed.select("make", "year", "status", "reason")}, reports_root)
        if not allow_missing and (n := failed.count()):
            raise IncompleteExtract(f"{n} requests failed; run again to send them again, or allow missing cells")
        return R.flatten_records(usable, keep=("make", "year"))

    def read(s, path):
        return s.read.schema("make string, year int, pos int, record map<string,string>").json(path)

    records_df, reused = read_or_extract(spark, landing_root, extract, land_raw, read)
    raw = records_df.select(*landed.catalog_fields("record"))
    wide = records.normalize(raw)
    staged = write_json_lines(wide, staging_root)
    restaged = read_json_lines(spark, staged, WIDE_SCHEMA)
    accepted, rejected = records.require_columns(restaged, WIDE_CONTRACT.required, on_error="return")
    keep_reports({"rejected": rejected}, reports_root)
    table.ensure(WIDE_CONTRACT)
    table.overwrite(accepted, verified=True)
    return WorkflowResult(table.read(), rejected, {"reused": reused}, None, staged)
