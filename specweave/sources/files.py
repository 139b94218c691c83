"""File sources: JSON Lines with an explicit schema, landed snapshots and array files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave import storage
from specweave.functions.jsonbody import joined_arrays, json_object_arrays
from specweave.sinks.files import TIMESTAMP_FORMAT


def read_json_lines(spark: SparkSession, uri: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON Lines with the writer's schema: types, column order and all-NULL columns
    come back as written, and no inference pass runs."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(uri)


def read_json_array(spark: SparkSession, uri: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read files of one or more JSON arrays, one row per element of each array.

    A file is read whole by one task, so land many bounded arrays rather than one large
    one; a file that is not wholly arrays gives no rows.  Without ``schema`` the columns are
    all keys of all elements: the elements are staged as JSON Lines in the session's work
    folder first, whose reader infers from every line.  ``recursiveFileLookup`` stops
    partition discovery from retyping folder values such as years.
    """
    files = spark.read.option("recursiveFileLookup", True).text(uri, wholetext=True)

    def elements(kind: T.DataType) -> Column:
        return F.flatten(F.from_json(joined_arrays("value"), T.ArrayType(T.ArrayType(kind))))

    if schema is None:
        staged = storage.work_dir(spark, "array_elements")
        files.select(F.explode(elements(T.StringType()))).write.text(staged)
        return spark.read.json(staged)
    return files.select(F.inline(elements(schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema))))


def read_landed_arrays(
    spark: SparkSession, path: str, partition_schema: T.StructType | str
) -> DataFrame:
    """Read a snapshot landed with ``land_raw(array_by=...)``: one row per file.

    Returns the partition columns and ``records``, the file's JSON array of record maps
    (NULL for a file that is not wholly arrays of objects).
    """
    if isinstance(partition_schema, str):
        partition_schema = T.DataType.fromDDL(partition_schema)
    schema = T.StructType([T.StructField("value", T.StringType())] + partition_schema.fields)
    files = spark.read.schema(schema).text(path, wholetext=True)
    return files.select(
        *[f.name for f in partition_schema.fields], F.flatten(json_object_arrays("value")).alias("records")
    )


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest finished snapshot version under ``root`` (None when there is none)."""
    return storage.latest_version(spark, root)


def read_or_extract(
    spark: SparkSession,
    root: str,
    extract: Callable[[], DataFrame],
    land: Callable[[DataFrame, str], str],
    read: Callable[[SparkSession, str], DataFrame],
) -> tuple[DataFrame, bool]:
    """Reuse the landed snapshot when a finished one exists, else extract and land it.

    Only an absent or unfinished snapshot is a miss; a hit writes nothing and sends no
    request.  Returns the snapshot's rows and whether it was reused.
    """
    current = latest_snapshot(spark, root)
    if current is not None:
        return read(spark, current), True
    path = land(extract(), root)
    return read(spark, path), False
