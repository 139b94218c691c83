"""Parsing of text fields: model years, weights and other metric measurements.

All functions return Spark Columns made of built-in expressions (regexp_extract,
substring_index, try_cast), so they stay inside whole-stage code generation and behave the
same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# Whole text (surrounding white space allowed) that is an integer part with an optional fraction.
_YEAR_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
_DECIMAL_ONLY = r"^\s*(" + DECIMAL_PATTERN + r")\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_int(c: str | Column) -> Column:
    """Text year to int: trimmed sign-digits-fraction text gives its integer part, else NULL.

    " 2019 " and "2019.0" give 2019 and "2022.7" gives 2022; "", "n/a", "1e3", "TBA" and
    values that do not fit 32 bits give NULL.
    """
    return F.regexp_extract(_col(c), _YEAR_PATTERN, 1).try_cast("int")


def decimal_text(c: str | Column) -> Column:
    """The trimmed text if it is a decimal number, else "" (NULL stays NULL)."""
    return F.regexp_extract(_col(c), _DECIMAL_ONLY, 1)


def _weight_number(c: str | Column) -> Column:
    # Text before the first " kg" (the whole text when absent), checked to be a decimal.
    return decimal_text(F.substring_index(_col(c), " kg", 1))


def weight_kg(c: str | Column) -> Column:
    """Weight text to kilograms as a 32-bit float.

    NULL and "" give NULL.  Otherwise the text before the first " kg" (case-sensitive, the
    whole text when absent), trimmed, must be a decimal number; its nearest float is
    returned.  "128.0 kg (282.2 pounds)" and "128" give 128.0; "128kg", "12 KG",
    "1,200 kg", "12f kg", " ", "nan" and "inf" give NULL.
    """
    return _weight_number(c).try_cast("float")


def weight_value(c: str | Column) -> Column:
    """Like :func:`weight_kg`, but as a double parsed straight from the text."""
    return _weight_number(c).try_cast("double")


def parse_quantity(c: str | Column, unit: str = "kg", on_error: str = "null",
                   dtype: str = "float") -> Column:
    """Number written before the first " <unit>" (or the whole text), as ``dtype``.

    NULL and "" give NULL.  Text that is present but not a decimal number gives NULL with
    ``on_error="null"``; with ``"raise"`` it fails the job with the offending text, as a
    strict load would.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    text = _col(c)
    num = decimal_text(F.substring_index(text, f" {unit}", 1))
    value = F.when(num != "", num.try_cast(dtype))
    if on_error == "null":
        return value
    bad = text.isNotNull() & (text != "") & (num == "")
    message = F.concat(F.lit(f"not a number of {unit}: "), text)
    return F.when(bad, F.raise_error(message).cast(dtype)).otherwise(value)


def measure_value(c: str | Column, unit: str) -> Column:
    """Number written before ``unit`` at the start of the trimmed text, as a double.

    The text must begin with a decimal number, one space and the (case-sensitive) unit
    token, e.g. "412.5 ccm (25.17 cubic inches)" gives 412.5 for unit "ccm".  Anything
    else gives NULL.
    """
    pattern = r"^\s*(" + DECIMAL_PATTERN + r") " + _quote(unit)
    # Text that doesn't match gives "", whose cast is NULL; testing for it would match twice.
    return F.regexp_extract(_col(c), pattern, 1).try_cast("double")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def normal_text(c: str | Column) -> Column:
    """Trim, collapse runs of white space to one space and lower-case (Unicode-aware)."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
