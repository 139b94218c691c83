"""Transforms of raw catalogue records: typing, kilogram weights, conforming and checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave.functions.parse import weight_kg, year_int
from specweave.schema import (
    CATALOG_COLUMNS,
    KG_SUFFIX,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    WEIGHT_COLUMNS,
    Contract,
)


class RequiredFieldError(ValueError):
    """Raised when rows lack a required field and the caller asked the load to stop."""

    def __init__(self, violations: int, columns: Sequence[str]):
        super().__init__(
            f"{violations} row(s) lack a required field among {', '.join(columns)}"
        )
        self.violations = violations


def column_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """The named column, or a typed NULL when the input lacks it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Retype columns in place; "int" on text uses the year rule (integer part, else NULL)."""
    exprs = {}
    for name, dtype in types.items():
        src = column_or_null(df, name)
        exprs[name] = year_int(src) if dtype in ("int", "integer") else src.try_cast(dtype)
    return df.withColumns(exprs)


def derive_columns(
    df: DataFrame,
    columns: Iterable[str] = WEIGHT_COLUMNS,
    fn: Callable[[Column], Column] = weight_kg,
    suffix: str = KG_SUFFIX,
) -> DataFrame:
    """Append ``fn(column)`` as ``<column><suffix>`` for each column, keeping the originals.

    A named column missing from the input counts as all NULL.
    """
    return df.withColumns({c + suffix: fn(column_or_null(df, c)) for c in columns})


def normalize(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The catalogue transform: 41 columns in wide order with year typed, then kg weights.

    Every row is kept.  Text columns are unchanged; ``keep`` columns follow the 43 wide
    columns.  Missing keys become NULL.
    """
    cols = [
        (year_int(column_or_null(df, c)) if c == "year" else column_or_null(df, c)).alias(c)
        for c in CATALOG_COLUMNS
    ]
    kg = [weight_kg(column_or_null(df, c)).alias(c + KG_SUFFIX) for c in WEIGHT_COLUMNS]
    return df.select(*cols, *kg, *[F.col(k) for k in keep])


def conform(df: DataFrame, contract: Contract, cast: bool = False) -> DataFrame:
    """Pick the contract's columns in its order, dropping others and adding missing as NULL."""
    out = []
    for f in contract.schema.fields:
        c = column_or_null(df, f.name, f.dataType.simpleString())
        if cast:
            c = year_int(c) if f.name == "year" and f.dataType == T.IntegerType() else c.cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def nullify_empty(df: DataFrame, columns: Iterable[str] = OPTIONAL_COLUMNS) -> DataFrame:
    """Turn "" (text) or 0 (numbers) into NULL in the given columns; nothing is trimmed."""
    types = dict(df.dtypes)
    exprs = {}
    for c in columns:
        if c not in types:
            continue
        empty = F.lit("") if types[c] == "string" else F.lit(0)
        exprs[c] = F.nullif(F.col(c), empty)
    return df.withColumns(exprs)


def missing_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Sorted array of the required columns that are NULL (or absent) in the row."""
    names = sorted(required)
    flags = [F.when(column_or_null(df, c).isNull(), F.lit(c)) for c in names]
    return F.array_compact(F.array(*flags))


def split_required(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows carry ``missing``, the violated columns."""
    cond = F.lit(True)
    for c in required:
        cond = cond & column_or_null(df, c).isNotNull()
    accepted = df.filter(cond)
    rejected = df.filter(~cond).withColumn("missing", missing_required(df, required))
    return accepted, rejected


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, on_error: str = "raise"
) -> tuple[DataFrame, DataFrame]:
    """Check required fields before a write.

    Counts the violations with one aggregate.  ``on_error="raise"`` raises
    :class:`RequiredFieldError` when any row fails; ``"return"`` returns
    ``(accepted, rejected)`` so the caller can quarantine the rejects.
    """
    if on_error not in ("raise", "return"):
        raise ValueError("on_error must be 'raise' or 'return'")
    accepted, rejected = split_required(df, required)
    if on_error == "raise":
        cond = F.lit(False)
        for c in required:
            cond = cond | column_or_null(df, c).isNull()
        bad = df.agg(F.count_if(cond).alias("n")).first()["n"]
        if bad:
            raise RequiredFieldError(bad, required)
    return accepted, rejected


def wide_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw records as wide rows, skipping rows whose make, model or converted year is NULL."""
    wide = normalize(df, keep)
    return wide.filter(F.col("make").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull())


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop exact copies of rows.

    A hash distinct over the row: no sort, and rows sharing their identity (batch_id
    and pos for raw records) are copies, so nothing else is merged.
    """
    return df.distinct()
