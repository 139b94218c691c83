"""Catalogue analytics jobs over raw records and the loaded wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specweave.functions.parse import weight_kg, year_int
from specweave.jobs.sqltext import WIDE, WIDE_SELECT, kg_sql, measure_sql, year_sql
from specweave.operators import catalog, comparable, history, sheets
from specweave.schema import KG_SUFFIX, WIDE_COLUMNS
from specweave.plans.etl import keep_reports
from specweave.sources.tables import load
from specweave.storage import work_dir

PROVENANCE = ["batch_id", "pos", "landed_at"]


def wide_subset(raw: DataFrame, columns: Sequence[str], key: Sequence[str] = PROVENANCE,
                distinct: bool = True) -> DataFrame:
    """Raw records reduced to ``columns`` of their wide form, copies removed.

    Only the needed columns (plus the row key) are projected before the distinct, so the
    shuffle carries a few columns instead of 44.  Copies share batch_id and pos, so the
    distinct removes exactly the repeated rows.  Jobs whose result cannot change with
    copies (a maximum, a latest row, a set of values, consecutive-version differences)
    pass ``distinct=False`` and skip that shuffle.  Rows whose make, model or converted
    year is NULL are skipped.
    """
    def wide_col(c: str):
        if c == "year":
            return year_int("year").alias("year")
        if c.endswith(KG_SUFFIX):
            return weight_kg(c[: -len(KG_SUFFIX)]).alias(c)
        return F.col(c)

    wanted = list(dict.fromkeys(["make", "model", "year", *columns]))
    out = raw.select(*key, *[wide_col(c) for c in wanted])
    if distinct:
        out = out.distinct()
    return out.filter(F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull())


def spec_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "spec_records")


def catalog_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "catalog_loaded")


# Distinct raw records as wide rows, skipping NULL make, model or converted year.
_WIDE_CTE = f"""w AS (SELECT * FROM (SELECT DISTINCT batch_id, pos, landed_at, {WIDE_SELECT} FROM spec_records) t
    WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL)"""


def make_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make and model year: records, models and dry-weight statistics in kilograms."""
    wide = wide_subset(spec_records(spark, tables_dir), ["dry_weight_kg"])
    return catalog.make_year_summary(wide)


MAKE_YEAR_SUMMARY_SQL = f"""
WITH {_WIDE_CTE}
SELECT make, year, count(*) AS records, count(DISTINCT model) AS models,
       avg(dry_weight_kg::DOUBLE) AS dry_weight_kg_avg, min(dry_weight_kg::DOUBLE) AS dry_weight_kg_min,
       max(dry_weight_kg::DOUBLE) AS dry_weight_kg_max, count(dry_weight_kg) AS weighed
FROM w GROUP BY make, year
"""


def type_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct models per type and model year, with each type's share of the year."""
    wide = wide_subset(spec_records(spark, tables_dir), ["type"], distinct=False)
    return catalog.type_mix_by_year(wide)


TYPE_MIX_BY_YEAR_SQL = f"""
WITH {_WIDE_CTE},
t AS (SELECT DISTINCT year, COALESCE(NULLIF(type, ''), '(none)') AS type, make, model FROM w),
y AS (SELECT year, count(*) AS n FROM (SELECT DISTINCT year, make, model FROM w) GROUP BY year)
SELECT t.year, t.type, count(*) AS models, count(*)::DOUBLE / any_value(y.n) AS share
FROM t JOIN y USING (year) GROUP BY t.year, t.type
"""


def heaviest_models_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 heaviest models of each make by their largest dry weight."""
    wide = wide_subset(spec_records(spark, tables_dir), ["dry_weight_kg"], distinct=False)
    return catalog.heaviest_models(wide, n=10)


HEAVIEST_MODELS_TOP10_SQL = f"""
WITH {_WIDE_CTE},
m AS (SELECT make, model, max(dry_weight_kg) AS dry_weight_kg FROM w WHERE dry_weight_kg IS NOT NULL GROUP BY make, model)
SELECT make, model, dry_weight_kg, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY make ORDER BY dry_weight_kg DESC, model COLLATE "C") AS rank FROM m)
WHERE rank <= 10
"""


def power_to_weight_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest model-year entries ranked by horsepower per kilogram within each type."""
    wide = wide_subset(spec_records(spark, tables_dir), ["type", "power", "dry_weight_kg"], distinct=False)
    return catalog.power_to_weight(wide)


POWER_TO_WEIGHT_RANK_SQL = f"""
WITH {_WIDE_CTE},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY make, model, year
        ORDER BY landed_at DESC, batch_id DESC, pos DESC) AS rn FROM w) WHERE rn = 1),
s AS (SELECT type, make, model, year, {measure_sql('power', 'HP')} / dry_weight_kg::DOUBLE AS hp_per_kg FROM l
      WHERE dry_weight_kg > 0 AND type IS NOT NULL AND type <> '' AND {measure_sql('power', 'HP')} IS NOT NULL)
SELECT type, make, model, year, hp_per_kg,
       CAST(rank() OVER (PARTITION BY type ORDER BY hp_per_kg DESC) AS INTEGER) AS rank FROM s
"""


def model_year_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive model years per make and model."""
    wide = wide_subset(spec_records(spark, tables_dir), [], distinct=False)
    return catalog.model_year_spans(wide)


MODEL_YEAR_SPANS_SQL = f"""
WITH {_WIDE_CTE},
y AS (SELECT DISTINCT make, model, year FROM w),
i AS (SELECT *, year - row_number() OVER (PARTITION BY make, model ORDER BY year) AS island FROM y)
SELECT make, model, min(year) AS first_year, max(year) AS last_year,
       CAST(max(year) - min(year) + 1 AS INTEGER) AS years
FROM i GROUP BY make, model, island
"""


def spec_changes_between_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute values that changed between consecutive landings of a make, model and year."""
    wide = wide_subset(spec_records(spark, tables_dir), catalog.COMPARED_COLUMNS, distinct=False)
    return catalog.spec_changes(wide)


SPEC_CHANGES_BETWEEN_VERSIONS_SQL = f"""
WITH {_WIDE_CTE},
u AS (SELECT make, model, year, landed_at, batch_id, pos, attribute, v FROM w
      UNPIVOT INCLUDE NULLS (v FOR attribute IN ({', '.join(catalog.COMPARED_COLUMNS)}))),
p AS (SELECT *, lag(v) OVER (PARTITION BY make, model, year, attribute ORDER BY landed_at, batch_id, pos) AS old_value,
             row_number() OVER (PARTITION BY make, model, year, attribute ORDER BY landed_at, batch_id, pos) AS rn FROM u)
SELECT make, model, year, attribute, old_value, v AS new_value, landed_at AS changed_at
FROM p WHERE rn > 1 AND old_value IS DISTINCT FROM v
"""


def near_duplicate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make and model spellings that differ only by case or white space."""
    raw = spec_records(spark, tables_dir)
    distinct = raw.select("batch_id", "pos", "make", "model").distinct()
    return catalog.near_duplicate_models(distinct)


NEAR_DUPLICATE_MODELS_SQL = r"""
WITH d AS (SELECT DISTINCT batch_id, pos, make, model FROM spec_records WHERE make IS NOT NULL AND model IS NOT NULL),
n AS (SELECT lower(trim(regexp_replace(make, '\s+', ' ', 'g'))) AS make_key,
             lower(trim(regexp_replace(model, '\s+', ' ', 'g'))) AS model_key, make, model FROM d)
SELECT make_key, model_key, count(DISTINCT (make, model)) AS spellings, count(*) AS records,
       list_sort(list(DISTINCT model)) AS variants
FROM n GROUP BY make_key, model_key HAVING count(DISTINCT (make, model)) > 1
"""


def latest_spec_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest raw record of each make, model and year, as a wide row."""
    wide = wide_subset(spec_records(spark, tables_dir), WIDE_COLUMNS, distinct=False)
    latest = catalog.latest_entries(wide)
    return latest.select(*WIDE_COLUMNS, "batch_id", "pos")


LATEST_SPEC_PER_MODEL_SQL = f"""
WITH {_WIDE_CTE}
SELECT {WIDE}, batch_id, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY make, model, year ORDER BY landed_at DESC, batch_id DESC, pos DESC) AS rn FROM w)
WHERE rn = 1
"""


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries added, removed or changed between the raw snapshot and the loaded table."""
    snap = wide_subset(spec_records(spark, tables_dir), catalog.COMPARED_COLUMNS, distinct=False)
    return catalog.snapshot_diff(snap, catalog_loaded(spark, tables_dir))


_CMP = ", ".join(catalog.COMPARED_COLUMNS)
# Rows tied on loaded_at and load_id are ordered by their values, NULL last.
_CMP_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in catalog.COMPARED_COLUMNS)
CATALOG_SNAPSHOT_DIFF_SQL = f"""
WITH {_WIDE_CTE},
s AS (SELECT * FROM (SELECT make, model, year, ({_CMP}) AS v, row_number() OVER (PARTITION BY make, model, year
        ORDER BY landed_at DESC, batch_id DESC, pos DESC) AS rn FROM w) WHERE rn = 1),
t AS (SELECT make, model, year, list(({_CMP}) ORDER BY loaded_at DESC, load_id DESC, {_CMP_DESC}) AS vs
      FROM catalog_loaded GROUP BY make, model, year),
j AS (SELECT COALESCE(s.make, t.make) AS make, COALESCE(s.model, t.model) AS model, COALESCE(s.year, t.year) AS year,
             CASE WHEN t.make IS NULL THEN 'added' WHEN s.make IS NULL THEN 'removed'
                  WHEN s.v IS DISTINCT FROM t.vs[1] THEN 'changed' END AS change
      FROM s FULL OUTER JOIN t ON s.make = t.make AND s.model = t.model AND s.year = t.year)
SELECT * FROM j WHERE change IS NOT NULL
"""


def loaded_weight_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows whose stored kilogram weights disagree with their weight text."""
    return catalog.weight_consistency(catalog_loaded(spark, tables_dir))


LOADED_WEIGHT_CONSISTENCY_SQL = f"""
WITH c AS (SELECT load_id, make, model, year, dry_weight_kg, {kg_sql('dry_weight')} AS dry_x,
                  total_weight_kg, {kg_sql('total_weight')} AS total_x FROM catalog_loaded)
SELECT load_id, make, model, year, 'dry_weight_kg' AS "column", dry_weight_kg AS stored, dry_x AS expected
FROM c WHERE dry_weight_kg IS DISTINCT FROM dry_x
UNION ALL
SELECT load_id, make, model, year, 'total_weight_kg', total_weight_kg, total_x FROM c
WHERE total_weight_kg IS DISTINCT FROM total_x
"""


def table_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table read in full and summarised per load."""
    return catalog.load_summary(catalog_loaded(spark, tables_dir))


TABLE_READ_BACK_SQL = """
SELECT load_id, min(loaded_at) AS loaded_at, count(*) AS rows, count(DISTINCT make) AS makes,
       min(year) AS min_year, max(year) AS max_year, sum(dry_weight_kg::DOUBLE) AS dry_weight_kg_sum
FROM catalog_loaded GROUP BY load_id
"""


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads that repeat rows already loaded, with their repeated row counts."""
    return catalog.duplicate_loads(catalog_loaded(spark, tables_dir))


DUPLICATE_LOADS_SQL = f"""
WITH r AS (SELECT load_id, row_number() OVER (PARTITION BY {WIDE} ORDER BY loaded_at, load_id) AS rn FROM catalog_loaded)
SELECT load_id, count(*) AS rows, count(*) FILTER (WHERE rn > 1) AS repeated_rows
FROM r GROUP BY load_id HAVING count(*) FILTER (WHERE rn > 1) > 0
"""


def model_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling-variant clusters of model names per make (names one edit apart linked)."""
    from specweave.operators.clusters import model_clusters

    return model_clusters(spec_records(spark, tables_dir).select("make", "model"))


def approx_distinct_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct models per make and year text, for dashboards."""
    from specweave.operators.approx import approx_distinct

    rows = spec_records(spark, tables_dir).filter(F.col("make").isNotNull() & F.col("model").isNotNull())
    return approx_distinct(rows, ["make", "year"], "model", rsd=0.01)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of dry weight (kg) per type."""
    from specweave.functions.parse import weight_value
    from specweave.operators.approx import approx_quantiles

    rows = spec_records(spark, tables_dir).select("type", weight_value("dry_weight").alias("w"))
    rows = rows.filter(F.col("type").isNotNull() & F.col("w").isNotNull())
    return approx_quantiles(rows, ["type"], "w", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"])


def approx_frequent_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine descriptions in more than 1% of the non-empty rows, with their counts."""
    from specweave.operators.approx import heavy_hitters

    return heavy_hitters(spec_records(spark, tables_dir), "engine", support=0.01)


def stratified_record_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of raw records from every make (at least one row each)."""
    from specweave.operators.approx import stratified_sample

    return stratified_sample(spec_records(spark, tables_dir), "make", rate=0.01, seed=20250101)


def golden_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean entry per model and year, each attribute with its latest published value."""
    return history.golden_entries(spec_records(spark, tables_dir))


_KEY_SQL = r"lower(trim(regexp_replace({}, '\s+', ' ', 'g')))"
GOLDEN_CATALOGUE_SQL = f"""
WITH k AS (SELECT * REPLACE ({_KEY_SQL.format("make")} AS make, {_KEY_SQL.format("model")} AS model, {year_sql("year")} AS year)
           FROM spec_records)
SELECT make AS make_key, model AS model_key, year, {", ".join(
    rf"arg_max({c}, row(landed_at, batch_id, pos)) FILTER (WHERE regexp_matches({c}, '\S')) AS {c}"
    for c in catalog.COMPARED_COLUMNS)}
FROM k WHERE make <> '' AND model <> '' AND year IS NOT NULL GROUP BY make, model, year
"""


def loaded_rows_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded row's source record, their differences, and since when it is outdated."""
    wide = wide_subset(spec_records(spark, tables_dir), catalog.COMPARED_COLUMNS, distinct=False)
    return history.loaded_lineage(catalog_loaded(spark, tables_dir), wide)


_DIFFERENCES_SQL = " + ".join(f"(s.{c} IS DISTINCT FROM l.{c})::INT" for c in catalog.COMPARED_COLUMNS)
LOADED_ROWS_LINEAGE_SQL = f"""
WITH {_WIDE_CTE},
l AS (SELECT *, row_number() OVER () AS row FROM catalog_loaded),
p AS (SELECT l.row, s.batch_id, s.pos, s.landed_at, s.landed_at <= l.loaded_at AS past, {_DIFFERENCES_SQL} AS differences
      FROM l JOIN w s USING (make, model, year)),
source AS (SELECT * FROM p WHERE past
           QUALIFY row_number() OVER (PARTITION BY row ORDER BY landed_at DESC, batch_id DESC, pos DESC) = 1),
newer AS (SELECT row, min(landed_at) AS outdated_since FROM p WHERE NOT past AND differences > 0 GROUP BY row)
SELECT load_id, loaded_at, make, model, year, batch_id, pos, landed_at, differences, outdated_since
FROM l LEFT JOIN source USING (row) LEFT JOIN newer USING (row)
"""


def model_datasheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data sheet per model from the makers' sheets; the misprints are reported beside it."""
    figures = sheets.read_figures(load(spark, tables_dir, "spec_sheets"))
    keep_reports({"misprints": sheets.misprints(figures)}, work_dir(spark, "datasheet_reports"))
    return sheets.datasheets(figures)


def _figure_sql(measure: str) -> str:
    unit, factor = sheets.MEASURES[measure]
    printed = measure_sql(measure, unit)
    bracket = rf"TRY_CAST(NULLIF(regexp_extract({measure}, '\(\s*([0-9.]+)', 1), '') AS DOUBLE)"
    return f"""{printed} AS {measure}_p, CASE WHEN {printed} * {factor}::DOUBLE > 1.5 * {bracket}
        OR {printed} * {factor}::DOUBLE < {bracket} * 2 / 3 THEN {bracket} / {factor}::DOUBLE ELSE {printed} END AS {measure}_f"""


def _most_frequent_sql(name: str) -> str:
    return f"""(SELECT {name} FROM spec_sheets s WHERE s.model_id = f.model_id AND trim({name}) <> ''
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS {name}"""


MODEL_DATASHEETS_SQL = f"""
WITH f AS (SELECT model_id, {", ".join(map(_figure_sql, sheets.MEASURES))} FROM spec_sheets)
SELECT model_id, count(*) AS sheets, sum({" + ".join(f"COALESCE({m}_p <> {m}_f, false)::INT" for m in sheets.MEASURES)}) AS misprints,
       {", ".join(map(_most_frequent_sql, ("make", "model", "type")))},
       {", ".join(f"median({m}_f) AS {sheets.measure_column(m)}" for m in sheets.MEASURES)}
FROM f GROUP BY model_id
"""


def comparable_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every model, the five models of other makes whose measures are most alike."""
    return comparable.comparable_models(comparable.model_points(load(spark, tables_dir, "spec_sheets")))


COMPARABLE_MODELS_SQL = f"""
WITH m AS (
    SELECT model_id, first(make ORDER BY sheet_id) AS make,
           {", ".join(f"median({v}) FILTER ({v} > 0) AS {m}" for m in comparable.COMPARED for v in [measure_sql(m, sheets.MEASURES[m][0])])}
    FROM spec_sheets GROUP BY model_id
), d AS (
    SELECT a.model_id, b.model_id AS similar_id, {" + ".join(f"abs(ln(a.{m} / b.{m}))" for m in comparable.COMPARED)} AS distance
    FROM m a JOIN m b ON a.make IS DISTINCT FROM b.make
)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY distance, similar_id)::INT AS rank, similar_id, distance
FROM d WHERE distance IS NOT NULL QUALIFY rank <= 5
"""
