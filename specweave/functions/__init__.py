"""Column-level functions: each maps Columns to a Column, built from Spark SQL built-ins."""

from specweave.functions.parse import (
    decimal_text,
    measure_value,
    normal_text,
    parse_quantity,
    weight_kg,
    weight_value,
    year_int,
)
from specweave.functions.jsonbody import (
    array_length,
    is_json_array,
    json_objects,
    record_field,
    strip_bom,
)

__all__ = [
    "array_length", "decimal_text", "is_json_array", "json_objects", "measure_value",
    "normal_text", "parse_quantity", "record_field", "strip_bom", "weight_kg", "weight_value", "year_int",
]
