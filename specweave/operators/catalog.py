"""Catalogue analytics over wide rows and the loaded warehouse table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specweave.functions.parse import measure_value, normal_text, weight_kg
from specweave.operators.groups import latest_per_key, rank_by_range, top_n_per_group
from specweave.schema import KG_COLUMNS, OPTIONAL_COLUMNS, WIDE_COLUMNS

KEY = ["make", "model", "year"]
SPEC_ORDER = ["landed_at", "batch_id", "pos"]
# Attributes compared between versions of an entry: type and the 37 optional columns.
COMPARED_COLUMNS = ["type"] + OPTIONAL_COLUMNS


def make_year_summary(wide: DataFrame) -> DataFrame:
    """Per make and year: records, distinct models, dry-weight avg/min/max (double), weighed."""
    kg = F.col("dry_weight_kg").cast("double")
    return wide.groupBy("make", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("model").alias("models"),
        F.avg(kg).alias("dry_weight_kg_avg"),
        F.min(kg).alias("dry_weight_kg_min"),
        F.max(kg).alias("dry_weight_kg_max"),
        F.count(kg).alias("weighed"),
    )


def type_mix_by_year(wide: DataFrame, none_label: str = "(none)") -> DataFrame:
    """Distinct models per year and type, with the type's share of the year's models.

    NULL and "" types form one group.  Both counts come from the same distinct set of
    (year, type, make, model); the per-year totals are a small aggregate joined back.
    """
    typed = wide.select(
        "year", F.coalesce(F.nullif("type", F.lit("")), F.lit(none_label)).alias("type"), "make", "model"
    )
    per_type = typed.groupBy("year", "type").agg(F.count_distinct("make", "model").alias("models"))
    per_year = typed.groupBy("year").agg(F.count_distinct("make", "model").alias("_year_models"))
    return per_type.join(per_year, "year").select(
        "year", "type", "models", (F.col("models") / F.col("_year_models")).cast("double").alias("share")
    )


def heaviest_models(wide: DataFrame, n: int = 10) -> DataFrame:
    """Per make, the ``n`` models with the largest dry weight (their maximum over all rows).

    Ties are broken by model text ascending.
    """
    per_model = (
        wide.filter(F.col("dry_weight_kg").isNotNull())
        .groupBy("make", "model")
        .agg(F.max("dry_weight_kg").alias("dry_weight_kg"))
    )
    order = [F.col("dry_weight_kg").desc(), F.col("model").asc()]
    top = top_n_per_group(per_model, ["make"], order, n)
    return top.select("make", "model", "dry_weight_kg", F.col("rank").cast("int"))


def latest_entries(wide: DataFrame, order: Sequence[str] = SPEC_ORDER) -> DataFrame:
    """The latest row per make, model and year (greatest landed_at, batch_id, pos)."""
    return latest_per_key(wide, KEY, list(order))


def power_to_weight(wide: DataFrame) -> DataFrame:
    """Rank latest model-year entries by horsepower per kilogram within each type.

    Equal values share a rank and the next rank skips (SQL RANK).  The ranking is
    range-partitioned, so a type holding most entries is still ranked by many tasks.
    """
    latest = latest_entries(wide.select(*KEY, "type", "power", "dry_weight_kg", *SPEC_ORDER))
    scored = latest.select(
        "type", "make", "model", "year",
        # Guarded here, as the filter below may run after the division.
        F.when(
            F.col("dry_weight_kg") > 0, measure_value("power", "HP") / F.col("dry_weight_kg").cast("double")
        ).alias("hp_per_kg"),
        "dry_weight_kg",
    ).filter(
        F.col("hp_per_kg").isNotNull() & (F.col("dry_weight_kg") > 0)
        & F.col("type").isNotNull() & (F.col("type") != "")
    )
    ranked = rank_by_range(scored.drop("dry_weight_kg"), ["type"], "hp_per_kg", descending=True)
    return ranked.select("type", "make", "model", "year", "hp_per_kg", "rank")


def model_year_spans(wide: DataFrame) -> DataFrame:
    """Maximal runs of consecutive years per make and model (gaps and islands)."""
    years = wide.select("make", "model", "year").distinct()
    w = Window.partitionBy("make", "model").orderBy("year")
    islands = years.withColumn("_island", F.col("year") - F.row_number().over(w))
    return (
        islands.groupBy("make", "model", "_island")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .select(
            "make", "model", "first_year", "last_year",
            (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("years"),
        )
    )


def spec_changes(wide: DataFrame, attributes: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Attribute values that changed between consecutive versions of an entry.

    Versions of a make, model and year are its rows ordered by landed_at, batch_id, pos.
    One row per entry, attribute and consecutive pair whose values differ (NULL equal to
    NULL), with the newer version's landed_at.  Exact copies of a version sit next to each
    other and differ in nothing, so they add no rows.  One shuffle brings
    the versions of an entry together.
    """
    cols = list(attributes)
    versions = Window.partitionBy(*KEY).orderBy(*SPEC_ORDER)
    prev = wide.select(*KEY, *SPEC_ORDER, *cols, F.lag(F.struct(*cols)).over(versions).alias("_prev"))
    prev = prev.filter(F.col("_prev").isNotNull())
    changes = F.array(*[
        F.when(
            ~F.col(a).eqNullSafe(F.col("_prev")[a]),
            F.struct(F.lit(a).alias("attribute"), F.col("_prev")[a].alias("old_value"), F.col(a).alias("new_value")),
        )
        for a in cols
    ])
    return prev.select(*KEY, "landed_at", F.explode(F.array_compact(changes)).alias("c")).select(
        *KEY, "c.attribute", "c.old_value", "c.new_value", F.col("landed_at").alias("changed_at")
    )


def near_duplicate_models(records: DataFrame) -> DataFrame:
    """Groups of records whose make and model differ only by case or white space."""
    spelled = records.filter(F.col("make").isNotNull() & F.col("model").isNotNull()).select(
        normal_text("make").alias("make_key"), normal_text("model").alias("model_key"), "make", "model"
    )
    per_spelling = spelled.groupBy("make_key", "model_key", "make", "model").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_spelling.groupBy("make_key", "model_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("_rows").cast("bigint").alias("records"),
            F.array_sort(F.collect_set("model")).alias("variants"),
        )
        .filter(F.col("spellings") > 1)
    )


def weight_consistency(
    loaded: DataFrame, keep: Sequence[str] = ("load_id", "make", "model", "year")
) -> DataFrame:
    """Rows of the loaded table whose stored kilogram weights disagree with their text."""
    checks = []
    for text, stored in zip(["dry_weight", "total_weight"], KG_COLUMNS):
        expected = weight_kg(text)
        differs = (F.col(stored).isNull() != expected.isNull()) | (F.col(stored) != expected)
        checks.append(
            F.when(
                F.coalesce(differs, F.lit(False)),
                F.struct(F.lit(stored).alias("column"), F.col(stored).alias("stored"), expected.alias("expected")),
            )
        )
    return loaded.select(*keep, F.explode(F.array_compact(F.array(*checks))).alias("c")).select(
        *keep, "c.column", "c.stored", "c.expected"
    )


def load_summary(loaded: DataFrame) -> DataFrame:
    """Per load: first loaded_at, rows, distinct makes, year range and dry-weight sum."""
    return loaded.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("make").alias("makes"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sum(F.col("dry_weight_kg").cast("double")).alias("dry_weight_kg_sum"),
    )


def duplicate_loads(loaded: DataFrame, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
    """Loads that repeat rows already loaded: per load_id, rows and repeated_rows.

    Within a set of equal rows (NULL equal to NULL) the first by loaded_at then load_id is
    the original; every other copy is repeated.  Rows are first counted per (row, load),
    so the window only ranks the loads that hold one row value.
    """
    cols = list(columns)
    per_load = loaded.groupBy(*cols, "loaded_at", "load_id").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*cols).orderBy("loaded_at", "load_id")
    flagged = per_load.withColumn("_first", F.row_number().over(w) == 1)
    repeated = F.col("_n") - F.when(F.col("_first"), 1).otherwise(0)
    per = flagged.groupBy("load_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.sum(repeated).cast("bigint").alias("repeated_rows")
    )
    return per.filter(F.col("repeated_rows") > 0)


def snapshot_diff(
    snapshot: DataFrame, loaded: DataFrame, compared: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Added, removed and changed entries between the raw snapshot and the loaded table.

    Each side is reduced to its latest row per key with an aggregate, then the two are
    full-outer joined one-to-one on make, model and year.
    """
    snap = latest_per_key(snapshot.select(*KEY, *compared, *SPEC_ORDER), KEY, SPEC_ORDER, compared)
    table = latest_per_key(
        loaded.select(*KEY, *compared, "loaded_at", "load_id"), KEY, ["loaded_at", "load_id"], compared
    )
    s = snap.select(*KEY, F.struct(*compared).alias("_s"))
    t = table.select(*KEY, F.struct(*compared).alias("_t"))
    j = s.join(t, KEY, "full_outer")
    change = (
        F.when(F.col("_t").isNull(), F.lit("added"))
        .when(F.col("_s").isNull(), F.lit("removed"))
        .when(~F.col("_s").eqNullSafe(F.col("_t")), F.lit("changed"))
    )
    return j.select(*KEY, change.alias("change")).filter(F.col("change").isNotNull())


def upsert(
    loaded: DataFrame, incoming_wide: DataFrame, columns: Sequence[str] = WIDE_COLUMNS
) -> DataFrame:
    """Merge incoming wide rows into the loaded table: one row per make, model and year.

    The winner per key is the latest timestamp; then an incoming row over a loaded row;
    then the higher batch or load id; then the higher pos; then the larger dry weight
    (NULL last).  ``incoming_wide`` carries landed_at, batch_id and pos; ``loaded``
    carries loaded_at and load_id.  Idempotent: merging the same input again changes
    nothing.
    """
    cols = list(columns)
    inc = incoming_wide.select(
        *cols, F.col("landed_at").alias("updated_at"), F.lit(1).alias("_src"),
        F.col("batch_id").alias("_id"), F.col("pos").alias("_pos"),
    )
    old = loaded.select(
        *cols, F.col("loaded_at").alias("updated_at"), F.lit(0).alias("_src"),
        F.col("load_id").alias("_id"), F.lit(-1).alias("_pos"),
    )
    both = inc.unionByName(old).withColumn("_dry", F.col("dry_weight_kg"))
    order = ["updated_at", "_src", "_id", "_pos", "_dry"]
    best = latest_per_key(both, KEY, order, [c for c in cols if c not in KEY])
    return best.select(*cols, "updated_at")
