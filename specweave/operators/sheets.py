"""Makers' specification sheets reconciled into one data sheet per model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specweave.functions.parse import DECIMAL_PATTERN, measure_value

# Measurement: its unit, and the factor to the figure that sheets print in brackets.
MEASURES = {
    "displacement": ("ccm", 0.0610237),
    "power": ("HP", 0.7457),
    "torque": ("Nm", 0.7376),
    "top_speed": ("km/h", 0.621371),
    "dry_weight": ("kg", 2.20462),
    "total_weight": ("kg", 2.20462),
    "seat_height": ("mm", 1 / 25.4),
    "wheelbase": ("mm", 1 / 25.4),
}


def measure_column(measure: str) -> str:
    """The column of a measurement's number, such as ``top_speed_kmh``."""
    return f"{measure}_{MEASURES[measure][0].replace('/', '').lower()}"


def read_figures(sheets: DataFrame) -> DataFrame:
    """``sheets`` with a struct (printed, figure) for each measurement, named as in MEASURES.

    ``printed`` is the number before the unit.  It is a misprint if the number in brackets,
    the same value in another unit, is more than half as large again or as small;
    ``figure`` is then worked out from the brackets, and otherwise the printed number.
    """
    def read(measure: str) -> Column:
        unit, factor = MEASURES[measure]
        printed = measure_value(measure, unit)
        bracket = F.regexp_extract(measure, rf"\(\s*({DECIMAL_PATTERN})", 1).try_cast("double")
        wrong = (printed * factor > 1.5 * bracket) | (printed * factor < bracket * 2 / 3)
        return F.struct(printed.alias("printed"), F.when(wrong, bracket / factor).otherwise(printed).alias("figure"))

    return sheets.withColumns({m: read(m) for m in MEASURES})


def misprints(figures: DataFrame) -> DataFrame:
    """(sheet_id, measurement, printed, corrected) for every misprint of :func:`read_figures`."""
    found = [F.struct(F.lit(m).alias("measurement"), f"{m}.printed", F.col(f"{m}.figure").alias("corrected")) for m in MEASURES]
    return figures.select("sheet_id", F.inline(F.array(*found))).filter("printed != corrected")


def datasheets(figures: DataFrame) -> DataFrame:
    """One row per model: sheets, misprints, the most frequent make, model and type, and the
    median of each measurement over the sheets that have it."""
    wrong = [F.when(F.col(f"{m}.printed") != F.col(f"{m}.figure"), 1).otherwise(0) for m in MEASURES]
    names = [F.mode(F.when(F.col(c).rlike(r"\S"), F.col(c)), True).alias(c) for c in ("make", "model", "type")]
    return figures.groupBy("model_id").agg(
        F.count("*").alias("sheets"), F.sum(sum(wrong[1:], wrong[0])).alias("misprints"), *names,
        *[F.median(f"{m}.figure").alias(measure_column(m)) for m in MEASURES],
    )
