"""JSON text handling for API response bodies and landed raw files.

Spark's JSON reader stops after the first root value, so "[...] junk" would parse.  To
check that a text is *wholly* one JSON value, it is put into an outer array before an end
marker: trailing text, a second value or a stray bracket then hides the marker.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

RECORD_MAP = "map<string,string>"
_BOM = "﻿"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: str | Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^" + _BOM, "")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end_of_text"


def _only_value(c: Column, kind: str, marker: str) -> Column:
    """The text's value when it is wholly one value of type ``kind``, else NULL."""
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit(f",{marker}]")), f"array<{kind}>", _STRICT)
    end = F.to_json(F.array(F.get(parsed, F.lit(1))))
    return F.when((F.size(parsed) == 2) & (end == f"[{marker}]"), parsed.getItem(0))


def array_length(c: str | Column) -> Column:
    """Element count when the whole text is exactly one JSON array, else NULL."""
    value = _only_value(_col(c), "array<string>", f'["{_END}"]')
    return F.when(value.isNotNull(), F.size(value))


def is_json_array(c: str | Column) -> Column:
    """True when the whole text is exactly one JSON array (NULL text gives False)."""
    return F.coalesce(array_length(c).isNotNull(), F.lit(False))


def _drop_null_values(records: Column) -> Column:
    return F.transform(records, lambda m: F.map_filter(m, lambda k, v: v.isNotNull()))


def json_objects(c: str | Column) -> Column:
    """Records of a text that is wholly one JSON array of objects, else NULL.

    Each record is a map from key to its value as text; keys holding JSON null are left
    out.  A JSON object, a truncated array or an array holding non-objects gives NULL.
    """
    records = _only_value(_col(c), f"array<{RECORD_MAP}>", f'[{{"{_END}":"1"}}]')
    valid = F.when(~F.exists(records, lambda r: r.isNull()), records)
    return _drop_null_values(valid)


_SPACE = re.compile(r"[ \t\r\n]*")


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


@F.pandas_udf(StringType())
def joined_arrays(texts: pd.Series) -> pd.Series:
    """One array of all the arrays that a text holds between white space, else NULL."""
    decoder = json.JSONDecoder(parse_constant=_refuse)

    def joined(text: str | None) -> str | None:
        parts, at = [], 0
        while text and (at := _SPACE.match(text, at).end()) < len(text):
            try:
                value, end = decoder.raw_decode(text, at)
            except (ValueError, RecursionError):
                return None
            if not isinstance(value, list):
                return None
            parts.append(text[at:end])
            at = end
        return f"[{','.join(parts)}]" if parts else None

    return texts.map(joined, na_action="ignore").astype(object).where(lambda x: x.notna(), None)


def json_object_arrays(c: str | Column) -> Column:
    """Arrays of a text holding one or more JSON arrays of objects separated by white space.

    Returns an array of record arrays (NULL when the text does not parse wholly so).  Only
    texts that are not simply one array go through the Python parser.
    """
    c = _col(c)
    one = json_objects(c)
    several = F.from_json(joined_arrays(F.when(one.isNull(), c)), f"array<array<{RECORD_MAP}>>", _STRICT)
    ok = (F.size(several) >= 1) & ~F.exists(several, lambda a: a.isNull() | F.exists(a, lambda r: r.isNull()))
    return F.when(one.isNotNull(), F.array(one)).otherwise(F.when(ok, F.transform(several, _drop_null_values)))


def json_object(c: str | Column) -> Column:
    """Record of a text that is wholly one JSON object, else NULL (null values left out)."""
    rec = _only_value(_col(c), RECORD_MAP, f'{{"{_END}":"1"}}')
    return F.map_filter(rec, lambda k, v: v.isNotNull())


def record_field(record: str | Column, key: str) -> Column:
    """Text value of ``key`` in a record map (NULL when absent)."""
    return _col(record).getItem(key)
