"""Versions, best known values and repairs of small catalogues made up for the tests."""

import datetime as dt
import random
import tempfile

import pytest

from specweave.operators.catalog import COMPARED_COLUMNS
from specweave.plans.maintenance import Repair, repair_table
from specweave.schema import CATALOG_COLUMNS, WIDE_CONTRACT
from specweave.sinks.tables import ParquetTable


def day(n):
    return dt.datetime(2026, 1, n)


@pytest.fixture
def records(spark):
    """Raw records from (make, model, year, day, batch_id, pos, attributes)."""
    def build(rows):
        schema = ", ".join(f"{c} string" for c in CATALOG_COLUMNS) + ", landed_at timestamp, batch_id long, pos int"
        full = [
            (make, model, year, *[spec.get(c) for c in COMPARED_COLUMNS], day(at), batch, pos)
            for make, model, year, at, batch, pos, spec in rows
        ]
        return spark.createDataFrame(full, schema)
    return build


def test_repair_removes_repeats_and_corrects_weights_once(spark):
    columns = [*CATALOG_COLUMNS, "dry_weight_kg", "total_weight_kg", "load_id", "loaded_at"]
    schema = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in CATALOG_COLUMNS)
    schema += ", dry_weight_kg float, total_weight_kg float, load_id long, loaded_at timestamp"

    def row(model, dry, stored, load, at):
        values = {"make": "Orvane", "model": model, "year": 2020, "type": "Trial", "dry_weight": dry}
        return tuple({**values, "dry_weight_kg": stored, "load_id": load, "loaded_at": day(at)}.get(c) for c in columns)

    rows = [
        row("Lark", "80.5 kg", 80.5, 7, 2), row("Lark", "80.5 kg", 1.0, 3, 1), row("Lark", "80.5 kg", 80.5, 2, 2),
        row("Wren", None, None, 1, 1), row("Wren", None, None, 1, 1), row("Wren ", "", 4.0, 1, 1),
    ]
    base = tempfile.mkdtemp(prefix="specweave-loaded-") + "/rows"
    spark.createDataFrame(rows, schema).write.parquet(base)
    table = ParquetTable(spark, tempfile.mkdtemp(prefix="specweave-repair-"))
    definition = table.ensure(WIDE_CONTRACT, adopt=base).collect()
    assert repair_table(table) == Repair(rows_removed=3, weights_corrected=2)
    repaired = sorted((r.model, r.dry_weight_kg, r.load_id, r.loaded_at) for r in table.read().collect())
    assert repaired == [("Lark", 80.5, 3, day(1)), ("Wren", None, 1, day(1)), ("Wren ", None, 1, day(1))]
    assert repair_table(table) == Repair(0, 0)
    assert sorted((r.model, r.dry_weight_kg, r.load_id, r.loaded_at) for r in table.read().collect()) == repaired
    assert table.definition().collect() == definition
