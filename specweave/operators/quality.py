"""Profiling and data-quality reports: counts, duplicates, column profile, positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave.functions.parse import decimal_text
from specweave.storage import checkpoint_dir
from specweave.schema import OPTIONAL_COLUMNS, WEIGHT_COLUMNS


def row_count(df: DataFrame) -> DataFrame:
    """One row: total_rows, every row counted (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row once (NULL equal to NULL), with ``copies``, its input count."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: total_rows, distinct_rows and duplicate_rows over whole rows.

    One scan and one shuffle: a grouped count (with a map-side partial aggregate), then a
    global sum.  Texts are compared by 128 bits of their hashes, so that a task holds a few
    numbers for each distinct row and not its texts.  NULLs compare equal, unlike
    ``count(DISTINCT ...)``.
    """
    rows = df.select(*(columns or df.columns))
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    # A NULL leaves a hash unchanged, so whether there is one is hashed too.
    values = [value for c in texts for value in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]
    others = [F.col(f"`{c}`") for c in rows.columns if c not in texts]
    return rows.groupBy(*hashes, *others).agg(F.count(F.lit(1)).alias("copies")).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def profile_counts(schema: T.StructType) -> list[Column]:
    """The counts behind a column profile, as aggregates over rows of ``schema``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(schema.fields):
        c = F.col(f"`{f.name}`")
        empty = c == "" if isinstance(f.dataType, T.StringType) else F.lit(False)
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_if(empty).alias(f"_em{i}")]
    return aggs


def profile_of(counts: DataFrame, schema: T.StructType) -> DataFrame:
    """The column profile from one row of :func:`profile_counts`."""
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_em{i}").alias("empty"),
        )
        for i, f in enumerate(schema.fields)
    ]
    return counts.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column, type, non_null, nulls, empty.

    All counts come from a single aggregate over the input; the per-column rows are made
    by ``inline`` on the one result row.
    """
    return profile_of(df.agg(*profile_counts(df.schema)), df.schema)


def first_rows_at(
    df: DataFrame, order_by: Sequence[str | Column], positions: Sequence[int], columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows at 0-based ``positions`` near the start of the total order ``order_by``.

    Every task keeps its first rows up to the largest position, and one task merges them;
    use :func:`rows_at` for positions far into a large table.  Positions past the end give
    no row.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    head = df.orderBy(*order).limit(max(positions, default=-1) + 1)
    at = (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint")
    return _picked(head.withColumn("position", at), positions, columns or df.columns)


def rows_at(
    df: DataFrame, order_by: Sequence[str | Column], positions: Sequence[int], columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows at any 0-based ``positions`` of the total order ``order_by``.

    The rows are numbered by a range-partitioned sort and per-partition offsets, so no task
    holds more than its own range.  Positions past the end give no row.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    return _picked(_numbered_by_range(df, order), positions, columns or df.columns)


def _picked(numbered: DataFrame, positions: Sequence[int], columns: Sequence[str]) -> DataFrame:
    return numbered.filter(F.col("position").isin(list(positions))).select("position", *columns)


def _numbered_by_range(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
        .checkpoint()
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per partition: a size bounded by the partition count.
    return ranged.join(F.broadcast(offsets), "_pid").withColumn(
        "position", F.col("_offset") + F.col("_local")
    )


def weight_parse_errors(
    df: DataFrame, columns: Sequence[str] = WEIGHT_COLUMNS, key: Sequence[str] = ("batch_id", "pos")
) -> DataFrame:
    """Weight texts that are present but not a number of kilograms.

    One row per column and exact value: rows counts the distinct input rows (by ``key``)
    holding it, or all rows when ``key`` is empty.  Only failing values reach the shuffle.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    )
    vals = df.select(*key, pairs.alias("p")).select(*key, "p.column", "p.value")
    head = decimal_text(F.substring_index(F.col("value"), " kg", 1))
    bad = vals.filter(F.col("value").isNotNull() & (F.col("value") != "") & (head == ""))
    rows = F.count_distinct(*key) if key else F.count(F.lit(1))
    return bad.groupBy("column", "value").agg(rows.alias("rows"))


def attribute_coverage(
    df: DataFrame,
    group: str = "make",
    attributes: Sequence[str] = OPTIONAL_COLUMNS,
    key: Sequence[str] = ("batch_id", "pos"),
) -> DataFrame:
    """Share of each group's distinct rows holding a non-empty value, per attribute.

    Rows are first reduced to their key, group and one filled flag per attribute, so
    removing copies shuffles booleans rather than text.  Then a single grouped aggregate
    with one counter per attribute (map-side combined, so a hot group costs no more than
    any other) is unpivoted to one row per attribute.
    """
    flags = df.filter(F.col(group).isNotNull()).select(
        *key, group, *[(F.col(a).isNotNull() & (F.col(a) != "")).alias(a) for a in attributes]
    )
    if key:
        flags = flags.distinct()
    aggs = [F.count(F.lit(1)).alias("records")] + [F.count_if(F.col(a)).alias(a) for a in attributes]
    per = flags.groupBy(group).agg(*aggs)
    long = per.select(
        group,
        "records",
        F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("filled")) for a in attributes])),
    )
    return long.select(
        group, "attribute", "records", "filled",
        (F.col("filled") / F.col("records")).cast("double").alias("share"),
    )


def relanded_batches(df: DataFrame, batch: str = "batch_id", pos: str = "pos") -> DataFrame:
    """Batches with more rows than distinct positions: rows, distinct_rows, extra_rows."""
    per_pos = df.groupBy(batch, pos).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_pos.groupBy(batch).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_batch.filter(F.col("rows") > F.col("distinct_rows")).withColumn(
        "extra_rows", F.col("rows") - F.col("distinct_rows")
    )
