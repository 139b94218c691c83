"""Plans that keep the warehouse tables right: history and repair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave.operators.catalog import COMPARED_COLUMNS
from specweave.operators.history import repaired_rows, spec_history
from specweave.schema import Contract
from specweave.sinks.tables import ParquetTable

# The history table: entry, period and the attributes that make a version.
HISTORY_CONTRACT = Contract(
    T.StructType(
        [T.StructField("make", T.StringType()), T.StructField("model", T.StringType()), T.StructField("year", T.IntegerType())]
        + [T.StructField(c, T.TimestampType()) for c in ("valid_from", "valid_to")]
        + [T.StructField(c, T.StringType()) for c in COMPARED_COLUMNS]
    ),
    ("make", "model", "year", "valid_from"),
)


def write_history(wide: DataFrame, table: ParquetTable) -> DataFrame:
    """Replace the history table with the versions found in ``wide`` records; read back."""
    table.ensure(HISTORY_CONTRACT)
    table.overwrite(spec_history(wide), verified=True)
    return table.read()


@dataclass
class Repair:
    rows_removed: int
    weights_corrected: int


def repair_table(table: ParquetTable) -> Repair:
    """Remove the rows that repeated loads added and correct stale weights, in place.

    The repaired rows are a new version of the table under its old definition; readers keep
    the earlier version until it is complete.  Both counts are observed while writing, so
    the table is read once.  Repairing a repaired table changes nothing.
    """
    before, after = Observation("loaded rows"), Observation("repaired rows")
    loaded = table.read().observe(before, F.count(F.lit(1)).alias("rows"))
    repaired = repaired_rows(loaded).observe(
        after, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("corrected"), F.lit(0)).alias("corrected")
    )
    table.overwrite(repaired, verified=True)
    return Repair(before.get["rows"] - after.get["rows"], after.get["corrected"])
