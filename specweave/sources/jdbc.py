"""Reading a warehouse table over JDBC in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, column: str, lower: int, upper: int,
                 num_partitions: int, fetchsize: int = 10_000) -> dict[str, str]:
    """Options of a partitioned read: ``num_partitions`` range queries over ``column``.

    The bounds only decide the stride; rows outside them still land in the first or last
    range, so no row is lost.
    """
    return {
        "url": url, "dbtable": table, "partitionColumn": column,
        "lowerBound": str(lower), "upperBound": str(upper),
        "numPartitions": str(max(1, num_partitions)), "fetchsize": str(fetchsize),
    }


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Min and max of ``column``, computed by the database (one row comes back)."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", q)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
               properties: dict[str, str] | None = None,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read the whole table in parallel: one query per range of ``column`` on the executors."""
    lo, hi = bounds or column_bounds(spark, url, table, column, properties)
    reader = spark.read.format("jdbc")
    for k, v in {**jdbc_options(url, table, column, lo, hi + 1, num_partitions), **(properties or {})}.items():
        reader = reader.option(k, v)
    return reader.load()
