"""File sinks: raw landing, staged JSON Lines and the year-sorted table layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specweave import storage

# Timestamps keep their microseconds in JSON text (the default format stops at millis).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, root: str) -> str:
    """Stage rows as JSON Lines in a new version folder under ``root``; returns its path.

    Earlier versions and any raw snapshot elsewhere are left untouched; readers take the
    newest finished version, so this replaces the staged data without deleting it.
    """
    path = storage.new_version(root)
    df.write.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return path


def land_raw(
    df: DataFrame,
    root: str,
    array_by: Sequence[str] | None = None,
    record: str = "record",
    order_by: Sequence[str | Column] = (),
) -> str:
    """Land raw records as a new snapshot version under ``root``; returns its path.

    Without ``array_by`` the rows are written as JSON Lines.  With ``array_by`` every
    group (e.g. make and year) becomes one file ``<col>=<value>/.../part-*.txt`` holding
    one JSON array, one element per line.  The array is streamed, never built in memory:
    each record becomes a line prefixed by "[" or ",", and the group's last one is closed
    by "]".  The lines are hash-partitioned by the group and sorted, so each group is
    written by one task as one file; equal records and NULL keys are kept.  The snapshot
    counts as finished only when Spark's ``_SUCCESS`` marker appears after all files are
    written.  ``order_by`` orders the records; their text breaks ties.
    """
    path = storage.new_version(root)
    if not array_by:
        df.write.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
        return path
    keys = list(array_by)
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    text = F.to_json(F.col(record))
    group = Window.partitionBy(*keys).orderBy(*order, text)
    lines = df.repartition(*keys).select(
        *keys,
        F.concat(
            F.when(F.row_number().over(group) == 1, F.lit("[")).otherwise(F.lit(",")),
            text,
            F.when(F.lead(F.lit(1)).over(group).isNull(), F.lit("\n]")).otherwise(F.lit("")),
        ).alias("value"),
    )
    lines.write.partitionBy(*keys).text(path)
    return path


def write_sorted(
    df: DataFrame, path: str, sort_by: Sequence[str] = ("year",), partitions: int | None = None
) -> str:
    """Write evenly sized files, each sorted by ``sort_by``, so range filters skip data.

    A round-robin exchange spreads rows evenly (no file holds a whole make), then a local
    sort orders every file; Parquet min/max statistics per file and row group then let
    filters on the sort columns skip data.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    df.repartition(n).sortWithinPartitions(*sort_by).write.parquet(path)
    return path
