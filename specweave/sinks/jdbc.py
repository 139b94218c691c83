"""JDBC warehouse sinks: create-if-absent, append and overwrite-by-truncate.

Each writer runs on the executors, one connection per partition, batching inserts with
bound parameters (quotes and Unicode need no escaping).  Spark commits per partition, so
a failed load may leave part of its rows; check required columns before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from specweave.operators.records import conform
from specweave.schema import Contract


def _writer(df: DataFrame, url: str, table: str, properties: dict[str, str] | None,
            batchsize: int, num_partitions: int | None):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    return w


def contract_schema(contract: Contract) -> T.StructType:
    """The contract's schema with required columns non-nullable, so Spark's JDBC writer
    declares them NOT NULL when it creates the table."""
    return T.StructType([
        T.StructField(f.name, f.dataType, f.name not in contract.required) for f in contract.schema.fields
    ])


def ensure_table(spark: SparkSession, url: str, table: str, contract: Contract,
                 properties: dict[str, str] | None = None) -> None:
    """Create the table with the contract's types and NOT NULL columns if it is absent."""
    empty = spark.createDataFrame([], contract_schema(contract))
    _writer(empty, url, table, properties, 1000, 1).mode("ignore").save()


def append_table(df: DataFrame, url: str, table: str, contract: Contract | None = None,
                 properties: dict[str, str] | None = None, batchsize: int = 10_000,
                 num_partitions: int | None = None) -> None:
    """Append rows; a second run appends them again.  Empty input writes nothing."""
    rows = conform(df, contract, cast=True) if contract else df
    _writer(rows, url, table, properties, batchsize, num_partitions).mode("append").save()


def overwrite_table(df: DataFrame, url: str, table: str, contract: Contract | None = None,
                    properties: dict[str, str] | None = None, keep_definition: bool = True,
                    batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace the rows.  ``keep_definition`` truncates instead of dropping, so column
    types, NOT NULL constraints and table layout survive."""
    rows = conform(df, contract, cast=True) if contract else df
    w = _writer(rows, url, table, properties, batchsize, num_partitions).mode("overwrite")
    w.option("truncate", keep_definition).save()
