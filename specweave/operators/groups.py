"""Per-group operators that stay distributed when one group holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specweave.llm.stages import written
from specweave.storage import checkpoint_dir


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """First ``n`` rows of each group under ``order``, numbered 1..n in ``rank_col``.

    Catalyst cuts every group to ``n`` rows in each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a large group never meets whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    The greatest ``order`` of each key is found first, from these columns alone, and only
    rows that have it are then compared whole: finding a maximum of structs sorts the rows
    of a task, which takes much memory when they carry a whole record.  The first step has a
    map-side partial step, so a hot key is reduced inside each task before the shuffle.  The
    rows left are dealt over all tasks before they are compared: the latest ones often lie
    together in a few files, whose tasks would sort them all.  Rows of one key from different
    files may go to different tasks, so a hot key is reduced there before the last shuffle.
    Remaining payload columns break ties deterministically.  NULL sorts lowest.
    """
    payload = [c for c in (payload or df.columns) if c not in keys and c not in order]
    greatest = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_order"))
    greatest = greatest.select(F.struct(*keys, *[F.col("_order")[c].alias(c) for c in order]).alias("_greatest"))
    # Spark knows the size of a written table, and sends it to all workers if it is small.
    first = df.join(written(greatest, "latest_keys"), F.struct(*keys, *order) == F.col("_greatest"), "left_semi")
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    dealt = first.withColumn("_read_by", F.spark_partition_id()).repartition(*keys, "_read_by")
    best = dealt.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in list(order) + payload])


def rank_by_range(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """SQL RANK of ``value`` within each group (ties share a rank, the next one skips).

    Instead of sending a whole group to one task, the rows are range-partitioned on
    (group, value), so a large group is split over many tasks; equal values always fall
    in the same range.  Each task ranks its own range, and adds the number of rows of the
    same group in earlier ranges, taken from a per-range count table (one row per range
    and group).  The input is checkpointed first so both passes see the same ranges.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_pid", *keys).orderBy(order))
    )
    sizes = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    before = before.select(F.col("_pid").alias("_of"), "_before", *[F.col(k).alias(f"_of_{k}") for k in keys])
    same = F.col("_pid") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    rank = (F.col("_before") + F.col("_local")).cast("int").alias(rank_col)
    return local.join(before, same).select(*df.columns, rank)
