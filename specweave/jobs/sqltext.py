"""SQL fragments shared by the statements that state each job's result in plain SQL."""

from specweave.schema import CATALOG_COLUMNS, OPTIONAL_COLUMNS, WIDE_COLUMNS


def year_sql(x: str) -> str:
    """Text year to INTEGER: trimmed sign-digits-fraction text gives its integer part."""
    return rf"TRY_CAST(regexp_extract({x}, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER)"


def decimal_sql(x: str) -> str:
    return rf"NULLIF(regexp_extract({x}, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '')"


def kg_sql(x: str, dtype: str = "FLOAT") -> str:
    """Weight text to kilograms: the text before the first ' kg', trimmed, as a number."""
    return f"TRY_CAST({decimal_sql(f'split_part({x}, {chr(39)} kg{chr(39)}, 1)')} AS {dtype})"


def measure_sql(x: str, unit: str) -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract({x}, '^\s*([+-]?[0-9]+(\.[0-9]+)?) {unit}', 1), '') AS DOUBLE)"


def cols(names) -> str:
    return ", ".join(names)


CATALOG = cols(CATALOG_COLUMNS)
OPTIONAL = cols(OPTIONAL_COLUMNS)

# The 43 wide columns computed from a raw record.
WIDE_SELECT = ", ".join(
    [year_sql("year") + " AS year" if c == "year" else c for c in CATALOG_COLUMNS]
    + [kg_sql("dry_weight") + " AS dry_weight_kg", kg_sql("total_weight") + " AS total_weight_kg"]
)
WIDE = cols(WIDE_COLUMNS)

# Usable responses: status 200 and a body that is wholly one JSON array.
OK_SQL = "(status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false))"

# Element count of a body that is valid JSON.
LEN_SQL = "CASE WHEN json_valid(body) THEN json_array_length(body) END"
