"""Catalogue schemas: the raw record keys, the wide and narrow table contracts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 41 keys of a raw catalogue record, in warehouse (wide table) order.
CATALOG_COLUMNS = [
    "make", "model", "year", "type", "bore_stroke", "clutch", "compression", "cooling",
    "displacement", "dry_weight", "emission", "engine", "frame", "front_brakes",
    "front_suspension", "front_tire", "front_wheel_travel", "fuel_capacity",
    "fuel_consumption", "fuel_control", "fuel_system", "gearbox", "ground_clearance",
    "ignition", "lubrication", "power", "rear_brakes", "rear_suspension", "rear_tire",
    "rear_wheel_travel", "seat_height", "starter", "top_speed", "torque", "total_height",
    "total_length", "total_weight", "total_width", "transmission", "valves_per_cylinder",
    "wheelbase",
]

# Columns every loaded row must hold.
REQUIRED_COLUMNS = ["make", "model", "year", "type"]

# The 37 optional attributes, bore_stroke to wheelbase.
OPTIONAL_COLUMNS = CATALOG_COLUMNS[4:]

# Weight columns and the suffix of their parsed kilogram columns.
WEIGHT_COLUMNS = ["dry_weight", "total_weight"]
KG_SUFFIX = "_kg"
KG_COLUMNS = [c + KG_SUFFIX for c in WEIGHT_COLUMNS]

# The 24 columns of the narrow table, in its order.
NARROW_COLUMNS = [
    "make", "model", "year", "type", "displacement", "engine", "power", "top_speed",
    "compression", "bore_stroke", "cooling", "fuel_consumption", "emission",
    "front_suspension", "rear_suspension", "front_tire", "rear_tire", "front_brakes",
    "rear_brakes", "dry_weight", "total_height", "total_length", "total_width", "starter",
]

# Provenance columns of landed raw records.
RECORD_PROVENANCE = ["batch_id", "pos", "landed_at"]


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


RAW_RECORD_SCHEMA = T.StructType([_field(c, T.StringType()) for c in CATALOG_COLUMNS])

WIDE_SCHEMA = T.StructType(
    [_field(c, T.IntegerType() if c == "year" else T.StringType()) for c in CATALOG_COLUMNS]
    + [_field(c, T.FloatType()) for c in KG_COLUMNS]
)
WIDE_COLUMNS = [f.name for f in WIDE_SCHEMA.fields]

NARROW_SCHEMA = T.StructType(
    [_field(c, T.IntegerType() if c == "year" else T.StringType()) for c in NARROW_COLUMNS]
)

RESPONSE_SCHEMA = T.StructType([
    _field("response_id", T.LongType()), _field("run_id", T.LongType()),
    _field("make", T.StringType()), _field("year", T.IntegerType()),
    _field("attempt", T.IntegerType()), _field("requested_at", T.TimestampType()),
    _field("received_at", T.TimestampType()), _field("status", T.IntegerType()),
    _field("body", T.StringType()),
])

SNAPSHOT_DOC_SCHEMA = T.StructType([
    _field("doc_id", T.LongType()), _field("path", T.StringType()),
    _field("landed_at", T.TimestampType()), _field("content", T.StringType()),
])


@dataclass(frozen=True)
class Contract:
    """A table definition: its schema and the columns that may not be NULL."""

    schema: T.StructType
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def definition_rows(self) -> list[tuple[int, str, str, bool]]:
        return [
            (i + 1, f.name, f.dataType.simpleString(), f.name in self.required)
            for i, f in enumerate(self.schema.fields)
        ]


# The narrow columns as raw text, before typing.
NARROW_TEXT_CONTRACT = Contract(T.StructType([_field(c, T.StringType()) for c in NARROW_COLUMNS]))

WIDE_CONTRACT = Contract(WIDE_SCHEMA, tuple(REQUIRED_COLUMNS))
NARROW_CONTRACT = Contract(NARROW_SCHEMA, tuple(REQUIRED_COLUMNS))
