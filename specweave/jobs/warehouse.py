"""Jobs that land, stage and load the catalogue, each returning what it wrote, read back.

Outputs go to a fresh folder under the session's checkpoint directory (a folder shared
by the cluster), one per run, so no earlier output is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specweave import storage
from specweave.jobs.analytics import wide_subset
from specweave.jobs.responses import RECORDS_CTE
from specweave.jobs.sqltext import CATALOG, OPTIONAL, WIDE, WIDE_SELECT, kg_sql, year_sql
from specweave.operators import records
from specweave.operators import responses as R
from specweave.plans import etl, maintenance
from specweave.schema import CATALOG_COLUMNS, NARROW_COLUMNS, WIDE_COLUMNS, WIDE_CONTRACT
from specweave.sinks.files import land_raw, write_json_lines, write_sorted
from specweave.sinks.tables import ParquetTable
from specweave.sources.files import read_json_lines, read_landed_arrays
from specweave.sources.tables import load, table_path


def _table(spark: SparkSession, name: str) -> ParquetTable:
    return ParquetTable(spark, storage.work_dir(spark, name))


def _accepted_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """spec_records as wide rows, rejecting NULL make, model, type or converted year."""
    wide = records.normalize(load(spark, tables_dir, "spec_records"))
    accepted, _ = records.split_required(wide)
    return accepted


# spec_records as wide rows, rejecting NULL make, model, type or converted year.
_ACCEPTED_CTE = f"""a AS (SELECT * FROM (SELECT {WIDE_SELECT}, batch_id, pos, landed_at FROM spec_records) t
    WHERE make IS NOT NULL AND model IS NOT NULL AND type IS NOT NULL AND year IS NOT NULL)"""


def ensure_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the wide table if absent (here over the loaded rows); run twice, same result."""
    table = _table(spark, "ensure_wide_table")
    existing = table_path(tables_dir, "catalog_loaded")
    table.ensure(WIDE_CONTRACT, adopt=existing)
    return table.ensure(WIDE_CONTRACT, adopt=existing)


def append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table after appending the transformed raw records as a new load."""
    table = _table(spark, "append_load")
    table.ensure(WIDE_CONTRACT, adopt=table_path(tables_dir, "catalog_loaded"))
    table.append(_accepted_wide(spark, tables_dir), stamp=True, verified=True)
    return table.read()


def overwrite_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table after overwriting it with the transformed raw records."""
    table = _table(spark, "overwrite_load")
    table.ensure(WIDE_CONTRACT)
    table.overwrite(_accepted_wide(spark, tables_dir), verified=True)
    return table.read()


OVERWRITE_LOAD_SQL = f"WITH {_ACCEPTED_CTE} SELECT {WIDE} FROM a"
NOTEBOOK_WIDE_LOAD_SQL = OVERWRITE_LOAD_SQL


def year_sorted_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table rewritten as evenly sized files each sorted by year, read back."""
    path = storage.work_dir(spark, "year_sorted_layout")
    write_sorted(load(spark, tables_dir, "catalog_loaded"), path, ["year"])
    return spark.read.parquet(path)


YEAR_SORTED_LAYOUT_SQL = "SELECT * FROM catalog_loaded"


def staged_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded rows staged as JSON Lines and read back with the writer's schema."""
    loaded = load(spark, tables_dir, "catalog_loaded")
    root = storage.work_dir(spark, "staged_json_roundtrip")
    path = write_json_lines(loaded, root)
    return read_json_lines(spark, path, loaded.schema)


STAGED_JSON_ROUNDTRIP_SQL = "SELECT * FROM catalog_loaded"


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table merged with the raw records: one latest row per make, model, year."""
    table = _table(spark, "catalog_upsert")
    table.ensure(WIDE_CONTRACT, adopt=table_path(tables_dir, "catalog_loaded"))
    spec = wide_subset(load(spark, tables_dir, "spec_records"), WIDE_COLUMNS, distinct=False)
    merged = etl.upsert_into(table.read(), spec.filter(F.col("type").isNotNull()), table)
    return merged.select(*WIDE_COLUMNS, F.col("loaded_at").alias("updated_at"))


CATALOG_UPSERT_SQL = f"""
WITH {_ACCEPTED_CTE},
s AS (SELECT DISTINCT {WIDE}, landed_at AS updated_at, 1 AS src, batch_id AS id, pos FROM a),
c AS (SELECT {WIDE}, loaded_at AS updated_at, 0 AS src, load_id AS id, -1 AS pos FROM catalog_loaded),
u AS (SELECT * FROM s UNION ALL SELECT * FROM c)
SELECT {WIDE}, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY make, model, year ORDER BY updated_at DESC, src DESC, id DESC,
         pos DESC, dry_weight_kg DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in WIDE_COLUMNS[3:])}) AS rn
  FROM u) WHERE rn = 1
"""


def incremental_load_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows landed after the table's last load, appended once (with batch_id, pos)."""
    table = _table(spark, "incremental_load")
    table.ensure(WIDE_CONTRACT, adopt=table_path(tables_dir, "catalog_loaded"))
    reports = storage.work_dir(spark, "incremental_reports")
    return etl.incremental_append(load(spark, tables_dir, "spec_records"), table, reports).loaded


INCREMENTAL_LOAD_NEW_BATCHES_SQL = f"""
WITH {_ACCEPTED_CTE}
SELECT DISTINCT {WIDE}, batch_id, pos FROM a
WHERE landed_at > (SELECT max(loaded_at) FROM catalog_loaded)
"""


def raw_landing_by_make_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed as one JSON array per make and year, read back: counts and keys."""
    recs = R.parse_records(
        load(spark, tables_dir, "api_responses"), keep=("make", "year", "requested_at", "response_id")
    )
    root = storage.work_dir(spark, "raw_landing")
    path = land_raw(recs, root, array_by=["make", "year"], order_by=["requested_at", "response_id", "pos"])
    files = read_landed_arrays(spark, path, "make string, year int")
    per_file = files.select(
        "make", "year", F.size("records").alias("n"),
        F.array_distinct(F.flatten(F.transform("records", lambda r: F.map_keys(r)))).alias("keys"),
    )
    return per_file.groupBy("make", "year").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("keys")))).alias("keys"),
    )


RAW_LANDING_BY_MAKE_YEAR_SQL = f"""
WITH {RECORDS_CTE}
SELECT make, year, count(DISTINCT (response_id, pos)) AS records,
       list_sort(list(DISTINCT k) FILTER (WHERE k IS NOT NULL)) AS keys
FROM (SELECT make, year, response_id, pos, unnest(CASE WHEN len(map_keys(record)) = 0 THEN [NULL]
      ELSE map_keys(record) END) AS k FROM rec)
GROUP BY make, year
"""


def scripted_extract_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses flattened to records and landed as the raw snapshot, read back."""
    root = storage.work_dir(spark, "scripted_extract")
    result = etl.extract_and_land(load(spark, tables_dir, "api_responses"), f"{root}/landing", f"{root}/reports")
    return result.records.select("response_id", "make", "year", "pos", "record")


SCRIPTED_EXTRACT_LAND_SQL = f"WITH {RECORDS_CTE} SELECT response_id, make, year, pos, record FROM rec"


def scripted_narrow_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows appended to the narrow table after conforming and checking the records."""
    table = _table(spark, "narrow_table")
    reports = storage.work_dir(spark, "narrow_reports")
    return etl.narrow_append(load(spark, tables_dir, "spec_records"), table, reports).loaded


SCRIPTED_NARROW_LOAD_SQL = "SELECT " + ", ".join(
    year_sql("year") + " AS year" if c == "year" else (c if c in ("make", "model", "type") else f"NULLIF({c}, '') AS {c}")
    for c in NARROW_COLUMNS
) + f" FROM spec_records WHERE make IS NOT NULL AND model IS NOT NULL AND type IS NOT NULL AND {year_sql('year')} IS NOT NULL"


def notebook_wide_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table as read back after the notebook's overwrite load."""
    table = _table(spark, "notebook_wide")
    reports = storage.work_dir(spark, "notebook_reports")
    return etl.notebook_load(load(spark, tables_dir, "spec_records"), table, reports).loaded


def workflow_wide_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table after the workflow run over the landed raw files."""
    table = _table(spark, "workflow_wide")
    staging = storage.work_dir(spark, "workflow_staging")
    reports = storage.work_dir(spark, "workflow_reports")
    return etl.workflow_load(load(spark, tables_dir, "snapshot_docs"), staging, table, reports).loaded


def spec_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table: every version of each entry's specification and when it held."""
    spec = wide_subset(load(spark, tables_dir, "spec_records"), CATALOG_COLUMNS, distinct=False)
    return maintenance.write_history(spec, _table(spark, "spec_history"))


SPEC_HISTORY_TABLE_SQL = f"""
WITH w AS (SELECT make, model, {year_sql("year")} AS year, landed_at, batch_id, pos, type, {OPTIONAL} FROM spec_records),
s AS (SELECT *, row(type, {OPTIONAL}) AS spec FROM w WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY make, model, year, landed_at ORDER BY batch_id DESC, pos DESC) = 1),
v AS (SELECT * FROM s WINDOW e AS (PARTITION BY make, model, year ORDER BY landed_at)
      QUALIFY lag(spec) OVER e IS DISTINCT FROM spec OR row_number() OVER e = 1)
SELECT make, model, year, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY make, model, year ORDER BY landed_at) AS valid_to, type, {OPTIONAL} FROM v
"""


def catalog_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table without the rows of repeated loads and with its weights corrected;
    the numbers of both are reported beside the table."""
    table = _table(spark, "catalog_repair")
    table.ensure(WIDE_CONTRACT, adopt=table_path(tables_dir, "catalog_loaded"))
    repair = maintenance.repair_table(table)
    report = spark.createDataFrame([repair], "rows_removed long, weights_corrected long")
    etl.keep_reports({"repair": report}, storage.work_dir(spark, "catalog_repair_reports"))
    return table.read()


CATALOG_REPAIR_SQL = f"""
SELECT {CATALOG}, {kg_sql("dry_weight")} AS dry_weight_kg, {kg_sql("total_weight")} AS total_weight_kg, load_id, loaded_at
FROM catalog_loaded QUALIFY row_number() OVER (PARTITION BY {CATALOG} ORDER BY loaded_at, load_id) = 1
"""
