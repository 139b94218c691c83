"""Jobs over raw catalogue records (spec_records): typing, parsing, checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specweave.functions.parse import measure_value, weight_kg, year_int
from specweave.jobs.sqltext import CATALOG, WIDE_SELECT, cols, kg_sql, measure_sql, year_sql
from specweave.operators import quality, records
from specweave.schema import CATALOG_COLUMNS, NARROW_COLUMNS, NARROW_TEXT_CONTRACT, OPTIONAL_COLUMNS
from specweave.sources.tables import load

SPEC = "spec_records"


def spec_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SPEC)


def year_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's text year as an integer (NULL when not a usable number)."""
    df = spec_records(spark, tables_dir)
    return df.select("batch_id", "pos", F.col("year").alias("year_text"), year_int("year").alias("year"))


YEAR_CAST_SQL = f"SELECT batch_id, pos, year AS year_text, {year_sql('year')} AS year FROM spec_records"


def weight_kg_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry and total weight texts of every record as 32-bit kilograms."""
    df = spec_records(spark, tables_dir)
    return df.select(
        "batch_id", "pos", weight_kg("dry_weight").alias("dry_weight_kg"),
        weight_kg("total_weight").alias("total_weight_kg"),
    )


WEIGHT_KG_PARSE_SQL = (
    f"SELECT batch_id, pos, {kg_sql('dry_weight')} AS dry_weight_kg, "
    f"{kg_sql('total_weight')} AS total_weight_kg FROM spec_records"
)


def derive_kg_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All record columns unchanged, then a kilogram column per weight column."""
    return records.derive_columns(spec_records(spark, tables_dir))


DERIVE_KG_COLUMNS_SQL = (
    f"SELECT *, {kg_sql('dry_weight')} AS dry_weight_kg, {kg_sql('total_weight')} AS total_weight_kg "
    "FROM spec_records"
)


def normalize_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue transform over every record: wide columns, then batch_id and pos."""
    return records.normalize(spec_records(spark, tables_dir), keep=("batch_id", "pos"))


NORMALIZE_WIDE_SQL = f"SELECT {WIDE_SELECT}, batch_id, pos FROM spec_records"


def conform_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records conformed to the 24 narrow columns, values unchanged (year stays text)."""
    return records.conform(spec_records(spark, tables_dir), NARROW_TEXT_CONTRACT)


CONFORM_NARROW_SQL = f"SELECT {cols(NARROW_COLUMNS)} FROM spec_records"


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optional text columns equal to "" become NULL; everything else unchanged."""
    return records.nullify_empty(spec_records(spark, tables_dir), OPTIONAL_COLUMNS)


EMPTY_TO_NULL_SQL = "SELECT " + ", ".join(
    [f"NULLIF({c}, '') AS {c}" if c in OPTIONAL_COLUMNS else c for c in CATALOG_COLUMNS]
    + ["batch_id", "pos", "landed_at"]
) + " FROM spec_records"


def required_fields_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lacking make, model, type or a convertible year, with the missing fields."""
    df = spec_records(spark, tables_dir).withColumn("year", year_int("year"))
    _, rejected = records.split_required(df)
    return rejected.select("batch_id", "pos", "missing")


REQUIRED_FIELDS_REJECTS_SQL = f"""
SELECT batch_id, pos, list_filter([
    CASE WHEN make IS NULL THEN 'make' END, CASE WHEN model IS NULL THEN 'model' END,
    CASE WHEN type IS NULL THEN 'type' END, CASE WHEN {year_sql('year')} IS NULL THEN 'year' END],
    lambda x: x IS NOT NULL) AS missing
FROM spec_records
WHERE make IS NULL OR model IS NULL OR type IS NULL OR {year_sql('year')} IS NULL
"""


def weight_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present weight texts that are not a number of kilograms, per column and value."""
    return quality.weight_parse_errors(spec_records(spark, tables_dir))


WEIGHT_PARSE_ERRORS_SQL = f"""
WITH d AS (SELECT DISTINCT batch_id, pos, dry_weight, total_weight FROM spec_records),
v AS (SELECT batch_id, pos, 'dry_weight' AS "column", dry_weight AS value FROM d
      UNION ALL SELECT batch_id, pos, 'total_weight', total_weight FROM d)
SELECT "column", value, count(*) AS rows FROM v
WHERE value IS NOT NULL AND value <> '' AND {kg_sql('value', 'DOUBLE')} IS NULL
GROUP BY ALL
"""

# Measurements parsed from text: output column, source column and unit token.
MEASUREMENTS = [
    ("displacement_ccm", "displacement", "ccm"),
    ("power_hp", "power", "HP"),
    ("torque_nm", "torque", "Nm"),
    ("top_speed_kmh", "top_speed", "km/h"),
    ("fuel_capacity_l", "fuel_capacity", "litres"),
    ("seat_height_mm", "seat_height", "mm"),
    ("wheelbase_mm", "wheelbase", "mm"),
    ("total_length_mm", "total_length", "mm"),
]


def measurements(df: DataFrame, keep=("batch_id", "pos")) -> DataFrame:
    return df.select(*keep, *[measure_value(src, unit).alias(out) for out, src, unit in MEASUREMENTS])


def measurement_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric measurements of every record as numbers (NULL when not number-space-unit)."""
    return measurements(spec_records(spark, tables_dir))


MEASUREMENT_PARSE_SQL = "SELECT batch_id, pos, " + ", ".join(
    f"{measure_sql(src, unit.replace('/', '/'))} AS {out}" for out, src, unit in MEASUREMENTS
) + " FROM spec_records"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw records."""
    return quality.row_count(spec_records(spark, tables_dir))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM spec_records"


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct 41-column record once, with its number of copies."""
    return quality.distinct_rows(spec_records(spark, tables_dir).select(*CATALOG_COLUMNS))


DISTINCT_RECORDS_SQL = f"SELECT {CATALOG}, count(*) AS copies FROM spec_records GROUP BY ALL"


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and duplicate counts of whole 41-column records."""
    return quality.duplicate_report(spec_records(spark, tables_dir).select(*CATALOG_COLUMNS))


DUPLICATE_REPORT_SQL = f"""
SELECT count(*) AS total_rows, count(DISTINCT ({CATALOG})) AS distinct_rows,
       count(*) - count(DISTINCT ({CATALOG})) AS duplicate_rows
FROM spec_records
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of spec_records: position, name, type, non-null, null and empty counts."""
    return quality.column_profile(spec_records(spark, tables_dir))


def rows_at_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records at positions 0, 1, 555 and 749 of the order landed_at, batch_id, pos."""
    df = spec_records(spark, tables_dir)
    return quality.first_rows_at(
        df, ["landed_at", "batch_id", "pos"], [0, 1, 555, 749],
        ["make", "model", "year", "dry_weight", "total_weight", "batch_id", "pos"],
    )


ROWS_AT_POSITIONS_SQL = """
SELECT position, make, model, year, dry_weight, total_weight, batch_id, pos FROM (
  SELECT *, row_number() OVER (ORDER BY landed_at, batch_id, pos) - 1 AS position FROM spec_records)
WHERE position IN (0, 1, 555, 749)
"""


def attribute_coverage_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make and optional attribute: the share of the make's records that fill it."""
    return quality.attribute_coverage(spec_records(spark, tables_dir))


ATTRIBUTE_COVERAGE_BY_MAKE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM spec_records WHERE make IS NOT NULL),
u AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR attribute IN ({', '.join(OPTIONAL_COLUMNS)})))
SELECT make, attribute, count(*) AS records,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '') AS filled,
       (count(*) FILTER (WHERE v IS NOT NULL AND v <> ''))::DOUBLE / count(*) AS share
FROM u GROUP BY make, attribute
"""


def relanded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches landed more than once: rows, distinct positions and extra rows."""
    return quality.relanded_batches(spec_records(spark, tables_dir))


RELANDED_BATCHES_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT pos) AS distinct_rows,
       count(*) - count(DISTINCT pos) AS extra_rows
FROM spec_records GROUP BY batch_id HAVING count(*) > count(DISTINCT pos)
"""


def measurement_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement texts that are present but not "number unit" at their start.

    Per measured column (displacement, power, torque, top speed, fuel capacity, seat
    height, wheelbase, total length) and exact value: the number of distinct records
    holding it.  Finds units or formats the parser does not read before they reach the
    warehouse as NULL.
    """
    df = spec_records(spark, tables_dir)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(src).alias("column"), F.col(src).alias("value"), measure_value(src, unit).alias("parsed"))
        for _, src, unit in MEASUREMENTS
    ]))
    vals = df.select("batch_id", "pos", pairs.alias("p")).select("batch_id", "pos", "p.*")
    bad = vals.filter(F.col("value").isNotNull() & (F.col("value") != "") & F.col("parsed").isNull())
    return bad.groupBy("column", "value").agg(F.count_distinct("batch_id", "pos").alias("rows"))


MEASUREMENT_PARSE_ERRORS_SQL = (
    "WITH d AS (SELECT DISTINCT batch_id, pos, "
    + ", ".join(src for _, src, _ in MEASUREMENTS)
    + " FROM spec_records), v AS ("
    + " UNION ALL ".join(
        f"SELECT batch_id, pos, '{src}' AS \"column\", {src} AS value, {measure_sql(src, unit)} AS parsed FROM d"
        for _, src, unit in MEASUREMENTS
    )
    + ") SELECT \"column\", value, count(*) AS rows FROM v"
    + " WHERE value IS NOT NULL AND value <> '' AND parsed IS NULL GROUP BY ALL"
)


def grid_cell_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planned make and year: raw records and models found, and models loaded.

    Matches cells on the exact make text and the converted year, to show which parts
    of the request plan have no catalogue data yet or are not loaded.
    """
    grid = load(spark, tables_dir, "request_grid").select("make", "year").distinct()
    raw = (
        spec_records(spark, tables_dir)
        .select("batch_id", "pos", "make", "model", year_int("year").alias("year"))
        .distinct()
        .groupBy("make", "year")
        .agg(F.count(F.lit(1)).alias("raw_records"), F.count_distinct("model").alias("raw_models"))
    )
    loaded = (
        load(spark, tables_dir, "catalog_loaded")
        .groupBy("make", "year")
        .agg(F.count_distinct("model").alias("loaded_models"))
    )
    out = grid.join(raw, ["make", "year"], "left").join(loaded, ["make", "year"], "left")
    return out.select(
        "make", "year",
        F.coalesce("raw_records", F.lit(0)).cast("bigint").alias("raw_records"),
        F.coalesce("raw_models", F.lit(0)).cast("bigint").alias("raw_models"),
        F.coalesce("loaded_models", F.lit(0)).cast("bigint").alias("loaded_models"),
    )


GRID_CELL_COVERAGE_SQL = f"""
WITH g AS (SELECT DISTINCT make, year FROM request_grid),
r AS (SELECT make, y AS year, count(*) AS raw_records, count(DISTINCT model) AS raw_models FROM (
      SELECT DISTINCT batch_id, pos, make, model, {year_sql('year')} AS y FROM spec_records) GROUP BY make, y),
l AS (SELECT make, year, count(DISTINCT model) AS loaded_models FROM catalog_loaded GROUP BY make, year)
SELECT g.make, g.year, COALESCE(r.raw_records, 0) AS raw_records, COALESCE(r.raw_models, 0) AS raw_models,
       COALESCE(l.loaded_models, 0) AS loaded_models
FROM g LEFT JOIN r ON r.make = g.make AND r.year = g.year LEFT JOIN l ON l.make = g.make AND l.year = g.year
"""
