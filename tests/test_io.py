"""Sources, sinks and tables: round trips in fresh folders, and landed-file parsing."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specweave import storage
from specweave.jobs import landed as landed_jobs
from specweave.operators.records import RequiredFieldError
from specweave.schema import CATALOG_COLUMNS, WIDE_CONTRACT, Contract
from specweave.sinks.files import land_raw, write_json_lines, write_sorted
from specweave.sinks.tables import ParquetTable
from specweave.sources import landed
from specweave.sources.files import read_json_array, read_json_lines, read_landed_arrays, read_or_extract
from tests import landed_python as ref
from tests.conftest import data_root


def fresh():
    return tempfile.mkdtemp(prefix="specweave-io-")


def test_json_lines_roundtrip_keeps_schema(spark):
    ts = dt.datetime(2026, 5, 16, 7, 45, 26, 248514)
    df = spark.createDataFrame(
        [(1, 128.1, None, "it's ünïcode ", ts), (2, None, None, "x", None)],
        "i int, f float, n string, s string, t timestamp",
    )
    root = fresh()
    write_json_lines(df, root)
    path = write_json_lines(df, root)
    back = read_json_lines(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert storage.latest_version(spark, root) == path


def test_land_raw_one_array_per_group(spark):
    recs = spark.createDataFrame(
        [("A", 2020, i, {"model": f"m{i}", "k": "v"}) for i in range(5)]
        + [("B c", 2021, 0, {"model": "only"}), ("A", 2020, 9, {"model": "m9"})],
        "make string, year int, pos int, record map<string,string>",
    )
    root = fresh()
    path = land_raw(recs, root, array_by=["make", "year"], order_by=["pos"])
    files = read_landed_arrays(spark, path, "make string, year int").collect()
    got = {(r["make"], r["year"]): [dict(x)["model"] for x in r["records"]] for r in files}
    assert got == {("A", 2020): ["m0", "m1", "m2", "m3", "m4", "m9"], ("B c", 2021): ["only"]}
    assert storage.finished(spark, path)
    local = path.replace("file:", "", 1)
    for group in ["make=A/year=2020", "make=B c/year=2021"]:
        assert len([f for f in os.listdir(os.path.join(local, group)) if f.endswith(".txt")]) == 1


def test_write_sorted_files_are_sorted(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 13).alias("year"), F.col("id"))
    path = os.path.join(fresh(), "t")
    write_sorted(df, path, ["year"], partitions=4)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    sizes = []
    for f in files:
        years = pq.read_table(os.path.join(path, f)).column("year").to_pylist()
        assert years == sorted(years)
        sizes.append(len(years))
    assert len(files) == 4 and max(sizes) <= 1.1 * min(sizes)
    assert spark.read.parquet(path).count() == 5000


def _wide_rows(spark, n=3, make="M"):
    rows = [{c: None for c in WIDE_CONTRACT.columns} for _ in range(n)]
    for i, r in enumerate(rows):
        r.update(make=make, model=f"O'Neil {i}", year=2020, type="t")
    return spark.createDataFrame([tuple(r.values()) for r in rows], WIDE_CONTRACT.schema)


def test_table_ensure_append_overwrite(spark):
    table = ParquetTable(spark, fresh())
    d1 = [tuple(r) for r in table.ensure(WIDE_CONTRACT).collect()]
    d2 = [tuple(r) for r in table.ensure(WIDE_CONTRACT).collect()]
    assert d1 == d2 and d1[0] == (1, "make", "string", True) and d1[2] == (3, "year", "int", True)
    rows = _wide_rows(spark)
    table.append(rows, stamp=False)
    table.append(rows, stamp=False)
    assert table.read().count() == 6
    assert sorted(r["model"] for r in table.read().collect())[0] == "O'Neil 0"
    table.overwrite(rows)
    table.overwrite(rows)
    assert table.read().count() == 3
    assert [tuple(r) for r in table.definition().collect()] == d1


def test_table_rejects_missing_required_before_writing(spark):
    table = ParquetTable(spark, fresh())
    table.ensure(WIDE_CONTRACT)
    table.overwrite(_wide_rows(spark))
    bad = _wide_rows(spark).withColumn("make", F.lit(None).cast("string"))
    with pytest.raises(RequiredFieldError):
        table.overwrite(bad)
    assert table.read().count() == 3


def test_table_append_stamps_new_load_ids(spark):
    fields = WIDE_CONTRACT.schema.fields + [T.StructField("load_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
    schema = Contract(T.StructType(fields), WIDE_CONTRACT.required)
    table = ParquetTable(spark, fresh())
    table.ensure(schema)
    table.append(_wide_rows(spark, 2))
    table.append(_wide_rows(spark, 2))
    ids = sorted(r["load_id"] for r in table.read().collect())
    assert ids == [1, 1, 2, 2]


def test_read_or_extract_hit_sends_nothing(spark):
    root = fresh()
    calls = []

    def extract():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    def land(df, r):
        return write_json_lines(df, r)

    def read(s, p):
        return read_json_lines(s, p, "x int")

    df, reused = read_or_extract(spark, root, extract, land, read)
    assert not reused and df.count() == 1 and len(calls) == 1
    df, reused = read_or_extract(spark, root, extract, land, read)
    assert reused and df.count() == 1 and len(calls) == 1
    os.makedirs(os.path.join(root, "v=99999999T000000000000-unfinished"))
    _, reused = read_or_extract(spark, root, extract, land, read)
    assert reused and len(calls) == 1


# Landed files made up for the tests: a BOM, two arrays, blank and broken lines.
DOCS = [
    (1, "landing/motorcycles/make=a-b/year=2020/batch-1.json", '﻿[{"make": "A B", "year": "2020"}]'),
    (2, "landing/motorcycles/make=a-b/year=2020/batch-2.json", '[{"make": "x"}]\n[\n {"make": "y"}\n]'),
    (3, "landing/motorcycles/make=c/year=2021/batch-3.json", '[{"make": "x"}, {"make": '),
    (4, "landing/motorcycles/make=c/year=2021/batch-4.jsonl", '{"make": "p"}\n\n{"make": "q", "model": null}\nnot json\n'),
    (5, "landing/motorcycles/make=c/year=2021/batch-5.jsonl", "   \n"),
    (6, "landing/motorcycles/make=d/year=2022/batch-6.json", "[]"),
]


def _docs(spark, docs=DOCS):
    return spark.createDataFrame(
        [(i, p, dt.datetime(2026, 1, 1), c) for i, p, c in docs],
        "doc_id long, path string, landed_at timestamp, content string",
    )


def test_quarantine_findings(spark):
    got = sorted((r["doc_id"], r["line_no"] or 0, r["reason"]) for r in landed.quarantine(_docs(spark)).collect())
    assert got == [(2, 0, "multiple_arrays"), (3, 0, "malformed"), (4, 4, "malformed"), (5, 0, "empty")]


def test_doc_records_and_positions(spark):
    recs = landed.doc_records(_docs(spark)).collect()
    got = sorted((r["doc_id"], r["pos"], r["record"]["make"]) for r in recs)
    assert got == [(1, 0, "A B"), (2, 0, "x"), (2, 1, "y"), (4, 0, "p"), (4, 1, "q")]
    lines, corrupt = landed.json_lines_records(_docs(spark))
    assert sorted((r["doc_id"], r["line_no"]) for r in lines.collect()) == [(4, 1), (4, 3)]
    assert {r["doc_id"]: r["corrupt_lines"] for r in corrupt.collect()} == {4: 1, 5: 0}


def test_cache_check(spark):
    grid = spark.createDataFrame([("A B", 2020), ("C", 2021), ("D", 2022), ("E", 2015)], "make string, year int")
    got = {(r["make"], r["year"]): (r["files"], r["readable_files"], r["records"], r["action"])
           for r in landed.cache_check(grid, _docs(spark)).collect()}
    assert got == {
        ("A B", 2020): (2, 2, 3, "reuse"),
        ("C", 2021): (3, 1, 0, "reuse"),
        ("D", 2022): (1, 1, 0, "reuse"),
        ("E", 2015): (0, 0, 0, "extract"),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_scans_match_python_reading(spark, scale):
    tables = os.path.join(data_root(), scale)
    docs = pq.read_table(os.path.join(tables, "snapshot_docs.parquet")).to_pylist()
    arrays, lines = [], []
    for d in docs:
        if d["path"].endswith(".json"):
            found = ref.arrays(d["content"])
            for i, r in enumerate([r for a in (found or []) for r in a]):
                rr = ref.record(r)
                arrays.append((d["doc_id"], i) + tuple(rr.get(k) for k in CATALOG_COLUMNS))
        else:
            for n, rr in ref.lines(d["content"]):
                if rr is not None:
                    lines.append((d["doc_id"], n) + tuple(rr.get(k) for k in CATALOG_COLUMNS))
    assert sorted(tuple(r) for r in landed_jobs.json_array_scan(spark, tables).collect()) == sorted(arrays)
    assert sorted(tuple(r) for r in landed_jobs.json_lines_scan(spark, tables).collect()) == sorted(lines)


def test_read_json_array_files(spark):
    root = fresh()
    os.makedirs(os.path.join(root, "make=a", "year=2020"))
    # An indented array file and a one-line one, as landed by the API extract.
    with open(os.path.join(root, "make=a", "year=2020", "one.json"), "w") as fh:
        fh.write('[\n  {"make": "A", "year": "2020"},\n  {"make": "A", "model": "x"}\n]\n')
    with open(os.path.join(root, "two.json"), "w") as fh:
        fh.write('[{"make": "B", "year": "2021"}]')
    df = read_json_array(spark, root, "make string, model string, year string")
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted([("A", None, "2020"), ("A", "x", None), ("B", None, "2021")], key=str)


def test_request_grid_and_union(spark):
    from specweave.operators import responses, runs

    makes = spark.createDataFrame([("Orvane",), ("Tarn",)], "make string")
    years = spark.range(2015, 2023).selectExpr("CAST(id AS INT) AS year")
    assert runs.request_grid(makes, years).count() == 16
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, "y")], "id int, b string")
    assert sorted(tuple(r) for r in responses.union_batches(a, b).collect()) == [(1, "x", None), (2, None, "y")]


def test_table_adopts_rows_without_copying(spark):
    src = os.path.join(fresh(), "old")
    rows = _wide_rows(spark, 4).withColumn("load_id", F.lit(7).cast("bigint"))
    rows.write.parquet(src)
    table = ParquetTable(spark, fresh())
    definition = [tuple(r) for r in table.ensure(WIDE_CONTRACT, adopt=src).collect()]
    assert definition[-1] == (44, "load_id", "bigint", False)
    assert table.read().count() == 4 and not os.path.exists(os.path.join(table.root, "load=0"))
    table.append(_wide_rows(spark, 2).withColumn("load_id", F.lit(None).cast("bigint")), stamp=False)
    assert table.read().count() == 6
    assert table.next_load_id() == 9
    table.overwrite(_wide_rows(spark, 1).withColumn("load_id", F.lit(1).cast("bigint")))
    assert table.read().count() == 1
    assert spark.read.parquet(src).count() == 4


def _python_readability(doc):
    """(readable, records, findings) of one landed file, read in plain Python."""
    text = doc["content"][1:] if doc["content"].startswith("﻿") else doc["content"]
    findings = []
    if doc["path"].endswith(".json"):
        arrays = ref.arrays(doc["content"])
        if not text.strip():
            findings.append((None, "empty"))
        elif arrays is None:
            findings.append((None, "malformed"))
        elif len(arrays) > 1:
            findings.append((None, "multiple_arrays"))
        recs = [ref.record(r) for a in (arrays or []) for r in a]
        return arrays is not None, recs, findings
    lines = ref.lines(doc["content"])
    if not text.strip():
        findings.append((None, "empty"))
    else:
        findings += [(n, "malformed") for n, r in lines if r is None]
    good = [r for _, r in lines if r is not None]
    return all(r is not None for _, r in lines), good, findings


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_jobs_match_python_reading(spark, scale):
    tables = os.path.join(data_root(), scale)
    docs = pq.read_table(os.path.join(tables, "snapshot_docs.parquet")).to_pylist()
    grid = {(r["make"], r["year"]) for r in pq.read_table(os.path.join(tables, "request_grid.parquet")).to_pylist()}
    findings, cells, corrupt, streamed = [], {}, {}, []
    for d in docs:
        readable, recs, found = _python_readability(d)
        findings += [(d["doc_id"], n, why) for n, why in found]
        if d["path"].endswith(".jsonl"):
            corrupt[d["doc_id"]] = sum(1 for _, r in ref.lines(d["content"]) if r is None)
        if readable:
            streamed += [(d["doc_id"], i, r.get("make"), r.get("model"), r.get("year")) for i, r in enumerate(recs)]
        slug = d["path"].split("make=")[1].split("/")[0]
        year = int(d["path"].split("/year=")[1][:4])
        for make, y in grid:
            if make.lower().replace(" ", "-") == slug and y == year:
                c = cells.setdefault((make, y), [0, 0, 0])
                c[0] += 1
                c[1] += int(readable)
                c[2] += len(recs) if readable else 0
    got = sorted((r["doc_id"], r["line_no"] or 0, r["reason"]) for r in landed_jobs.landed_docs_quarantine(spark, tables).collect())
    assert got == sorted((i, n or 0, why) for i, n, why in findings)
    check = {(r["make"], r["year"]): (r["files"], r["readable_files"], r["records"], r["action"])
             for r in landed_jobs.snapshot_cache_check(spark, tables).collect()}
    assert set(check) == grid
    for cell in grid:
        files, readable, recs = cells.get(cell, [0, 0, 0])
        assert check[cell] == (files, readable, recs, "reuse" if readable else "extract")
    counts = {r["doc_id"]: r["corrupt_lines"] for r in landed_jobs.json_lines_corrupt_counts(spark, tables).collect()}
    assert counts == corrupt

    from specweave.jobs import streams

    got_stream = [tuple(r) for r in streams.stream_landed_docs_ingest(spark, tables).collect()]
    assert sorted(got_stream, key=str) == sorted(streamed, key=str)


def test_land_raw_with_null_order_values(spark):
    recs = spark.createDataFrame(
        [("A", 2020, None, {"model": "n"}), ("A", 2020, 1, {"model": "m1"}), ("A", 2020, 0, {"model": "m0"})],
        "make string, year int, pos int, record map<string,string>",
    )
    path = land_raw(recs, fresh(), array_by=["make", "year"], order_by=["pos"])
    files = read_landed_arrays(spark, path, "make string, year int").collect()
    assert [dict(x)["model"] for x in files[0]["records"]] == ["n", "m0", "m1"]
    assert len(files) == 1


def test_array_files_lose_no_record(spark, tmp_path):
    """Equal records and NULL keys survive landing; every array of a file is read."""
    rows = [("m", 2020, {"a": "1"})] * 2 + [("m", 2020, {"a": "2"}), (None, 2021, {"a": "3"})]
    df = spark.createDataFrame(rows, "make string, year int, record map<string,string>")
    path = land_raw(df, str(tmp_path / "raw"), array_by=["make", "year"])
    back = read_landed_arrays(spark, path, "make string, year int").collect()
    assert sorted(len(r["records"]) for r in back) == [1, 3]
    (tmp_path / "several").mkdir()
    (tmp_path / "several" / "x.json").write_text('[{"a":"1"}]\n[{"a":"2"},{"a":"3"}] []\n[{"a":"4"}]')
    assert sorted(r["a"] for r in read_json_array(spark, str(tmp_path / "several")).collect()) == ["1", "2", "3", "4"]


def test_array_files_without_a_schema_keep_every_key(spark, tmp_path):
    (tmp_path / "one.json").write_text('[{"a":"1"}]\n[{"b":"2"}]')
    (tmp_path / "two.json").write_text('[{"c":{"d":3}, "a":"x\\ny"}, {}]')
    got = read_json_array(spark, str(tmp_path))
    assert got.columns == ["a", "b", "c"]
    rows = sorted(((r["a"], r["b"], r["c"] and r["c"]["d"]) for r in got.collect()), key=str)
    assert rows == sorted([("1", None, None), (None, "2", None), ("x\ny", None, 3), (None, None, None)], key=str)


def test_many_arrays_in_a_file_take_linear_time(spark, tmp_path):
    (tmp_path / "many.json").write_text('[{"a":"1"}]\n' * 200_000)
    assert read_json_array(spark, str(tmp_path), "a string").count() == 200_000
