"""Operators over small rows built in the tests, with odd rows (NULLs, copies, hot keys)."""

import json
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from specweave.operators import groups, quality, records, responses, runs
from specweave.schema import CATALOG_COLUMNS, NARROW_COLUMNS, NARROW_TEXT_CONTRACT, WIDE_COLUMNS

# A record made up for these tests, written the way the API writes its values.
SAMPLE = {
    "make": "Testora", "model": "Falke 310", "year": "2022", "type": "Touring",
    "power": "27.5 HP (20.1  kW)) @ 9100 RPM", "displacement": "312.4 ccm (19.06 cubic inches)",
    "dry_weight": "128.0 kg (282.2 pounds)", "engine": "Twin, four-stroke", "cooling": "Liquid",
    "front_tire": "100/80-18 ", "starter": "Electric",
}


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in CATALOG_COLUMNS))


def test_conform_sample_to_narrow(spark):
    out = records.conform(_raw(spark, [SAMPLE]), NARROW_TEXT_CONTRACT).first().asDict()
    assert list(out) == NARROW_COLUMNS
    assert "fuel_system" not in out and "transmission" not in out and "fuel_capacity" not in out
    assert out["fuel_consumption"] is None and out["emission"] is None
    assert out["front_tire"] == "100/80-18 "


def test_conform_adds_missing_columns(spark):
    df = spark.createDataFrame([("Orvane", "x")], "make string, extra string")
    out = records.conform(df, NARROW_TEXT_CONTRACT)
    assert out.columns == NARROW_COLUMNS and out.first()["model"] is None


def test_nullify_empty_keeps_spaces_and_zero_text(spark):
    df = spark.createDataFrame([("", "0", " ", "a ", "")], "engine string, power string, cooling string, starter string, make string")
    out = records.nullify_empty(df, ["engine", "power", "cooling", "starter"]).first()
    assert (out["engine"], out["power"], out["cooling"], out["starter"], out["make"]) == (None, "0", " ", "a ", "")


def test_nullify_empty_numbers(spark):
    df = spark.createDataFrame([(0, 5)], "a int, b int")
    assert tuple(records.nullify_empty(df, ["a", "b"]).first()) == (None, 5)


def test_require_columns(spark):
    df = spark.createDataFrame(
        [("m", "x", 2020, "t"), (None, "x", 2020, "t"), ("m", "", 2021, ""), ("m", None, None, None)],
        "make string, model string, year int, type string",
    )
    with pytest.raises(records.RequiredFieldError) as err:
        records.require_columns(df, on_error="raise")
    assert err.value.violations == 2
    ok, bad = records.require_columns(df, on_error="return")
    assert ok.count() == 2
    assert sorted(tuple(r["missing"]) for r in bad.collect()) == [("make",), ("model", "type", "year")]


def test_derive_columns_missing_input(spark):
    df = spark.createDataFrame([("128 kg",)], "dry_weight string")
    out = records.derive_columns(df).first()
    assert out["dry_weight_kg"] == 128.0 and out["total_weight_kg"] is None


def test_normalize_keeps_every_row(spark):
    raw = _raw(spark, [SAMPLE, SAMPLE, {"year": "n/a"}])
    out = records.normalize(raw)
    assert out.columns == WIDE_COLUMNS and out.count() == 3
    assert sorted((r["year"] is None) for r in out.collect()) == [False, False, True]


def test_duplicate_report_cases(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", "x")], "p string, q string")
    assert tuple(quality.duplicate_report(df).first()) == (4, 2, 2)
    empty = spark.createDataFrame([], "p string, q string")
    assert tuple(quality.duplicate_report(empty).first()) == (0, 0, 0)
    assert quality.row_count(empty).first()["total_rows"] == 0


def test_column_profile(spark):
    df = spark.createDataFrame([("", 1), (None, 2), ("x", None)], "s string, n int")
    rows = {r["column"]: r.asDict() for r in quality.column_profile(df).collect()}
    assert rows["s"] == {"position": 1, "column": "s", "type": "string", "non_null": 2, "nulls": 1, "empty": 1}
    assert rows["n"] == {"position": 2, "column": "n", "type": "int", "non_null": 2, "nulls": 1, "empty": 0}


@pytest.mark.parametrize("rows_at", [quality.first_rows_at, quality.rows_at])
def test_rows_at_positions_of_an_order(spark, rows_at):
    data = [(i % 7, i) for i in range(300)]
    df = spark.createDataFrame(data, "a int, b int")
    want = sorted(data)
    got = rows_at(df, ["a", "b"], [0, 1, 150, 299, 300], ["a", "b"]).collect()
    assert sorted((r["position"], r["a"], r["b"]) for r in got) == [
        (p, *want[p]) for p in [0, 1, 150, 299]
    ]
    assert rows_at(df, ["a", "b"], []).count() == 0


def test_weight_parse_errors_count_distinct_rows(spark):
    df = spark.createDataFrame(
        [(1, 0, "128kg", None), (1, 0, "128kg", None), (2, 0, "128kg", "n/a"), (3, 0, "5", "")],
        "batch_id long, pos int, dry_weight string, total_weight string",
    )
    got = {(r["column"], r["value"]): r["rows"] for r in quality.weight_parse_errors(df).collect()}
    assert got == {("dry_weight", "128kg"): 2, ("total_weight", "n/a"): 1}


def _responses(spark, rows):
    return spark.createDataFrame(
        [Row(response_id=i, run_id=1, make=m, year=2020, attempt=a, requested_at=None, received_at=None,
             status=s, body=b) for i, (m, a, s, b) in enumerate(rows)],
        "response_id long, run_id long, make string, year int, attempt int, requested_at timestamp, "
        "received_at timestamp, status int, body string",
    )


def test_split_and_flatten_responses(spark):
    df = _responses(spark, [
        ("A", 1, 200, json.dumps([{"model": "x"}, {"model": "y", "n": None}])),
        ("B", 1, 200, "[]"),
        ("C", 1, 400, '{"error": "x"}'),
        ("D", 1, 200, "oops"),
        ("E", 1, None, None),
    ])
    recs = responses.parse_records(df, keep=("make",)).collect()
    assert sorted((r["make"], r["pos"], dict(r["record"])) for r in recs) == [
        ("A", 0, {"model": "x"}), ("A", 1, {"model": "y"})]
    failed = {r["make"]: r["reason"] for r in responses.failed_responses(df).collect()}
    assert failed == {"C": "status", "D": "malformed", "E": "transport"}
    assert [r["records"] for r in responses.batch_sizes(df).collect()] == [2]


def test_first_records_keeps_thirty(spark):
    body = json.dumps([{"model": f"m{i}"} for i in range(35)])
    df = _responses(spark, [("A", 1, 200, body), ("A", 2, 200, json.dumps([{"model": "late"}]))])
    got = responses.first_records(df, n=30).collect()
    assert len(got) == 30 and sorted(r["rank"] for r in got) == list(range(1, 31))
    assert {r["pos"] for r in got} == set(range(30))


def test_records_to_table_union_of_keys(spark):
    df = _responses(spark, [("A", 1, 200, json.dumps([{"make": "A", "Make": "a"}, {"model": "x", "gone": None}]))])
    table = responses.records_to_table(responses.parse_records(df))
    assert table.columns == ["response_id", "pos", "Make", "make", "model"]
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == [(0, 0, "a", "A", None), (0, 1, None, None, "x")]


def test_top_n_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [("hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(data, "k string, v int, id int")
    got = groups.top_n_per_group(df, ["k"], [F.col("v").desc(), F.col("id")], 7)
    want = {}
    for k, v, i in sorted(data, key=lambda t: (t[0], -t[1], t[2])):
        want.setdefault(k, []).append(i)
    assert {(r["k"], r["rank"], r["id"]) for r in got.collect()} == {
        (k, j + 1, i) for k, ids in want.items() for j, i in enumerate(ids[:7])}


def test_latest_per_key_prefers_non_null(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("a", 0, "z"), ("b", 5, None)], "k string, t int, p string")
    got = {r["k"]: (r["t"], r["p"]) for r in groups.latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": (1, "x"), "b": (5, None)}


def test_planned_cells_distinct_makes_and_empty_range(spark):
    df = spark.createDataFrame(
        [(1, ["A", "A", "B"], 2015, 2016), (2, ["C"], 2018, 2017)],
        "run_id long, makes array<string>, year_from int, year_to int",
    )
    got = sorted(tuple(r) for r in runs.planned_cells(df).collect())
    assert got == [(1, "A", 2015), (1, "A", 2016), (1, "B", 2015), (1, "B", 2016)]


@pytest.mark.parametrize("descending", [True, False])
def test_rank_by_range_matches_window_rank(spark, descending):
    rnd = random.Random(11)
    data = [("hot" if rnd.random() < 0.7 else rnd.choice(["t0", "t1", None]), float(rnd.randint(0, 40)), i) for i in range(1500)]
    df = spark.createDataFrame(data, "k string, v double, id int")
    got = {r["id"]: r["rank"] for r in groups.rank_by_range(df, ["k"], "v", descending=descending, partitions=6).collect()}
    want = {}
    for k in {d[0] for d in data}:
        vals = [d for d in data if d[0] == k]
        for d in vals:
            better = sum(1 for e in vals if (e[1] > d[1] if descending else e[1] < d[1]))
            want[d[2]] = better + 1
    assert got == want


def test_top_n_above_group_limit_threshold(spark):
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    try:
        data = [("hot" if i % 4 else "cold", i % 97, i) for i in range(1200)]
        df = spark.createDataFrame(data, "k string, v int, id int")
        got = groups.top_n_per_group(df, ["k"], [F.col("v").desc(), F.col("id")], 5)
        want = {}
        for k, v, i in sorted(data, key=lambda t: (t[0], -t[1], t[2])):
            want.setdefault(k, []).append(i)
        assert {(r["k"], r["rank"], r["id"]) for r in got.collect()} == {
            (k, j + 1, i) for k, ids in want.items() for j, i in enumerate(ids[:5])}
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")


def test_top_n_plan_limits_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    plan = groups.top_n_per_group(df, ["k"], [F.col("v").desc()], 4)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
