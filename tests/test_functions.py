"""Scalar parsing functions over small rows built here, odd values included."""

import pytest
from pyspark.sql import functions as F

from specweave.functions import jsonbody, parse


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


YEARS = [
    ("2022", 2022), (" 2022 ", 2022), ("2022.7", 2022), ("2019.0", 2019), ("+2019", 2019),
    ("-5", -5), (None, None), ("", None), ("n/a", None), ("1e3", None), ("99999999999", None),
    ("TBA", None), ("2022.", None), (".5", None), ("20 22", None), ("\t2021\n", 2021),
]


def test_year_int(spark):
    got = _one(spark, [v for v, _ in YEARS], parse.year_int)
    assert got == [w for _, w in YEARS]


WEIGHTS = [
    ("99.0 kg (218.3 pounds)", 99.0), ("128", 128.0), ("0 kg", 0.0), ("128.5 kg", 128.5),
    (" 140 kg", 140.0), (None, None), ("", None), ("128kg", None), ("12 KG", None),
    ("1,200 kg", None), ("12f kg", None), (" ", None), ("n/a", None), ("-", None),
    ("approx. 140 kg", None), ("nan", None), ("inf", None), ("-3.5 kg", -3.5),
]


def test_weight_kg(spark):
    got = _one(spark, [v for v, _ in WEIGHTS], parse.weight_kg)
    assert [None if g is None else round(g, 4) for g in got] == [w for _, w in WEIGHTS]


def test_weight_kg_is_nearest_float(spark):
    import struct

    got = _one(spark, ["128.1 kg"], parse.weight_kg)[0]
    assert got == struct.unpack("f", struct.pack("f", 128.1))[0]
    df = spark.createDataFrame([("1.5",)], "v string")
    assert dict(df.select(parse.weight_kg("v").alias("w")).dtypes)["w"] == "float"


def test_measure_value(spark):
    cases = [
        ("412.5 ccm (25.17 cubic inches)", "ccm", 412.5),
        ("37.5 HP (28.0  kW)) @ 6400 RPM", "HP", 37.5),
        ("100.0 km/h (62.1 mph)", "km/h", 100.0),
        ("815 mm (32.1 inches)", "mm", 815.0),
        ("815mm", "mm", None), ("about 815 mm", "mm", None), ("15 hp", "HP", None), (None, "mm", None),
    ]
    for text, unit, want in cases:
        assert _one(spark, [text], lambda c: parse.measure_value(c, unit)) == [want]


def test_normal_text(spark):
    got = _one(spark, ["  Lark   410 ", "ÉLEX\t250", "a"], parse.normal_text)
    assert got == ["lark 410", "élex 250", "a"]


BODIES = [
    ('[{"a": "1", "b": null}]', 1, [{"a": "1"}]),
    ("[]", 0, []),
    ("  [ ] ", 0, []),
    ('[{"a": "1"}] junk', None, None),
    ('[{"a": "1"}]\n[{"c": "2"}]', None, None),
    ('{"error": "x"}', None, None),
    ("", None, None),
    (None, None, None),
    ('[{"a": "1"}, {"b": ', None, None),
    ("Internal Server Error", None, None),
    ('[{"n": 12, "o": {"x": 1}}]', 1, [{"n": "12", "o": '{"x":1}'}]),
]


def test_json_bodies(spark):
    texts = [b for b, _, _ in BODIES]
    assert _one(spark, texts, jsonbody.array_length) == [n for _, n, _ in BODIES]
    got = _one(spark, texts, jsonbody.json_objects)
    assert [None if g is None else [dict(r) for r in g] for g in got] == [r for _, _, r in BODIES]


def test_json_object_arrays(spark):
    cases = [
        ('[{"a": "1"}]\n[{"b": "2"}]', [[{"a": "1"}], [{"b": "2"}]]),
        ('[\n  {\n    "a": "1"\n  }\n]\n\n[]', [[{"a": "1"}], []]),
        ('[{"a": "x ] [y"}]', [[{"a": "x ] [y"}]]),
        ('[{"a": "1"}] [', None),
        ("", None),
        ('{"a": "1"}', None),
    ]
    got = _one(spark, [c for c, _ in cases], jsonbody.json_object_arrays)
    norm = [None if g is None else [[dict(r) for r in a] for a in g] for g in got]
    assert norm == [w for _, w in cases]


def test_strip_bom(spark):
    assert _one(spark, ["﻿[]", "[]"], jsonbody.strip_bom) == ["[]", "[]"]


def test_parse_quantity_null_and_raise(spark):
    df = spark.createDataFrame([("12 kg",), (None,), ("",)], "v string")
    assert [r[0] for r in df.select(parse.parse_quantity("v", on_error="raise")).collect()] == [12.0, None, None]
    bad = spark.createDataFrame([("12 KG",)], "v string")
    assert bad.select(parse.parse_quantity("v")).first()[0] is None
    with pytest.raises(Exception, match="not a number of kg"):
        bad.select(parse.parse_quantity("v", on_error="raise")).collect()
    assert spark.createDataFrame([("7 ccm (x)",)], "v string").select(
        parse.parse_quantity("v", unit="ccm", dtype="double")).first()[0] == 7.0


def test_json_is_read_strictly(spark):
    """Texts made up for the test: near misses of one JSON array, object or several arrays."""
    from pyspark.sql import functions as F

    from specweave.functions import jsonbody as J

    texts = ['[{"a":"1"}]', '[{"a":"1"}]] junk', "[{'a':'1'}]", '[{"a":"x ] [] y"}] [{"a":"2"}]', '[{"a":"1"}],[{"a":"2"}]',
             '{"a":"1"}', '{"a":"1"}] junk', "[1,2]", "[]", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = df.select(
        "i", J.is_json_array("t"), J.json_objects("t"), J.json_object("t"),
        F.flatten(J.json_object_arrays("t")).alias("all"),
    ).orderBy("i").collect()
    assert [r[1] for r in rows] == [True, False, False, False, False, False, False, True, True, False]
    assert [r[2] for r in rows] == [[{"a": "1"}], *[None] * 7, [], None]
    assert [r[3] for r in rows] == [*[None] * 5, {"a": "1"}, *[None] * 4]
    assert rows[3]["all"] == [{"a": "x ] [] y"}, {"a": "2"}]
    assert [rows[k]["all"] for k in (1, 2, 4, 6, 7)] == [None] * 5
