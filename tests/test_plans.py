"""End-to-end plans: loads run twice, reruns, idempotent merges, and plan shapes."""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from specweave.jobs import analytics, records as record_jobs
from specweave.plans import etl
from specweave.schema import WIDE_COLUMNS, WIDE_CONTRACT
from specweave.sinks.tables import ParquetTable
from tests import landed_python as ref
from tests.conftest import data_root


def fresh_table(spark):
    return ParquetTable(spark, tempfile.mkdtemp(prefix="specweave-plan-"))


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def _spec(spark, tables):
    return spark.read.parquet(os.path.join(tables, "spec_records.parquet"))


def test_narrow_load_appends_twice(spark, tables):
    table = fresh_table(spark)
    first = etl.narrow_append(_spec(spark, tables), table)
    etl.narrow_append(_spec(spark, tables), table)
    n = first.loaded.count()
    assert table.read().count() == 2 * n
    assert n + first.rejected.count() == _spec(spark, tables).count()


def test_notebook_load_twice_same_rows(spark, tables):
    table = fresh_table(spark)
    a = sorted(map(str, etl.notebook_load(_spec(spark, tables), table).loaded.collect()))
    result = etl.notebook_load(_spec(spark, tables), table)
    assert sorted(map(str, result.loaded.collect())) == a
    dup = result.reports["duplicates"].first()
    assert dup["total_rows"] == _spec(spark, tables).count()
    assert result.reports["profile"].count() == 41


def test_notebook_load_reads_its_input_once_beside_the_duplicate_count(spark, tables):
    raw, read = _spec(spark, tables), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = fresh_table(spark)
    reports = tempfile.mkdtemp(prefix="specweave-reports-")
    result = etl.notebook_load(raw.mapInArrow(counted, raw.schema), table, f"{reports}/run")
    n = raw.count()
    assert read.value == 2 * n
    assert result.loaded.count() + result.rejected.count() == n and not result.rejected.isEmpty()
    assert result.rejected.filter("size(missing) = 0").isEmpty() and read.value == 2 * n

    from specweave.operators import quality, records
    raw41 = raw.select(WIDE_COLUMNS[:41])
    for name, want in {
        "profile": quality.column_profile(raw41), "weight_errors": quality.weight_parse_errors(raw41, key=()),
        "rejected": records.split_required(records.normalize(raw))[1],
    }.items():
        assert sorted(map(str, spark.read.parquet(f"{reports}/run/{name}").collect())) == sorted(map(str, want.collect()))


def test_loading_only_incomplete_rows_empties_the_table(spark, tables):
    table = fresh_table(spark)
    assert etl.notebook_load(_spec(spark, tables), table).loaded.count() > 0
    incomplete = _spec(spark, tables).filter("make IS NULL")
    result = etl.notebook_load(incomplete, table)
    assert table.read().isEmpty() and result.rejected.count() == incomplete.count()
    loaded = etl.run_etl(_spec(spark, tables), table).loaded.count()
    os.makedirs(os.path.join(table.current_version(), "load=99"))  # an append that never finished
    table.append(table.read().limit(5), stamp=False)
    assert loaded > 0 and table.read().count() == loaded + 5


def test_workflow_matches_python_reading(spark, tables):
    docs = pq.read_table(os.path.join(tables, "snapshot_docs.parquet")).to_pylist()
    want = 0
    for d in docs:
        recs = []
        if d["path"].endswith(".json"):
            found = ref.arrays(d["content"]) or []
            recs = [ref.record(r) for a in found for r in a]
        else:
            recs = [r for _, r in ref.lines(d["content"]) if r is not None]
        want += sum(1 for r in recs if r.get("make") is not None and r.get("model") is not None
                    and r.get("type") is not None and _year(r.get("year")) is not None)
    staging = tempfile.mkdtemp(prefix="specweave-stage-")
    out = etl.workflow_load(spark.read.parquet(os.path.join(tables, "snapshot_docs.parquet")), staging, fresh_table(spark))
    assert out.loaded.count() == want
    assert out.loaded.columns == WIDE_COLUMNS


def _year(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def test_incremental_rerun_appends_nothing(spark, tables):
    table = fresh_table(spark)
    table.ensure(WIDE_CONTRACT, adopt=os.path.join(tables, "catalog_loaded.parquet"))
    first = etl.incremental_append(_spec(spark, tables), table).loaded.count()
    before = table.read().count()
    again = etl.incremental_append(_spec(spark, tables), table).loaded.count()
    assert first > 0 and again == 0 and table.read().count() == before


def test_upsert_is_idempotent(spark, tables):
    table = fresh_table(spark)
    table.ensure(etl.UPSERT_CONTRACT)
    spec = analytics.wide_subset(_spec(spark, tables), WIDE_COLUMNS).filter("type IS NOT NULL")
    loaded = spark.read.parquet(os.path.join(tables, "catalog_loaded.parquet"))
    once = sorted(map(str, etl.upsert_into(loaded, spec, table).collect()))
    twice = sorted(map(str, etl.upsert_into(table.read(), spec, table).collect()))
    assert once == twice
    keys = table.read().select("make", "model", "year")
    assert keys.count() == keys.distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_plan_has_no_python_and_no_exchange(spark, tables):
    plan = _plan(record_jobs.normalize_wide(spark, tables))
    assert "Python" not in plan and "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    df = record_jobs.year_cast(spark, tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<year:string,batch_id:bigint,pos:int>" in plan


def test_duplicate_report_scans_once(spark, tables):
    plan = _plan(record_jobs.duplicate_report(spark, tables))
    assert plan.count("FileScan") == 1


def test_record_parse_matches_python(spark):
    # Bodies made up for the test; keys keep their case and values their text exactly.
    bodies = [json.dumps([{"Make": "Ñ", "make": " a "}, {"v": None}]), "[]", "[{}]"]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    from specweave.operators import responses

    got = sorted((r["response_id"], r["pos"], dict(r["record"])) for r in responses.flatten_records(responses.with_records(df)).collect())
    assert got == [(0, 0, {"Make": "Ñ", "make": " a "}), (0, 1, {}), (2, 0, {})]


def test_run_etl_variants(spark, tables):
    wide = etl.run_etl(_spec(spark, tables), fresh_table(spark), "wide")
    narrow = etl.run_etl(_spec(spark, tables), fresh_table(spark), "narrow")
    assert wide.loaded.columns == WIDE_COLUMNS and len(narrow.loaded.columns) == 24
    total = _spec(spark, tables).count()
    assert wide.loaded.count() + wide.rejected.count() == total
    with pytest.raises(ValueError):
        etl.run_etl(_spec(spark, tables), fresh_table(spark), "other")


class CountingApi:
    """A made-up API for the test: two records per cell, an error or numbers for the makes in
    ``broken``; every call is logged to a file so calls made on executors can be counted."""

    def __init__(self, log_dir, broken=()):
        self.log_dir, self.broken = log_dir, dict(broken)

    def __call__(self, make, year):
        import uuid

        open(os.path.join(self.log_dir, uuid.uuid4().hex), "w").close()
        if make in self.broken:
            return self.broken[make]
        recs = [{"make": make, "model": f"{make} {year} {i}", "year": str(year), "type": "Sport",
                 "dry_weight": f"{100 + i}.5 kg (221.6 pounds)"} for i in range(2)]
        return 200, json.dumps(recs)


BROKEN = {"Broken": (500, "Internal Server Error"), "Odd": (200, "[1, 2]")}


def _api_grid(spark):
    return spark.createDataFrame([(m, y) for m in ["Orvane", "Broken", "Odd"] for y in (2021, 2022)], "make string, year int")


def test_api_to_table_completes_a_snapshot_before_reusing_it(spark):
    calls, landing, staging = (tempfile.mkdtemp(prefix="specweave-calls-") for _ in range(3))
    reports = os.path.join(tempfile.mkdtemp(), "reports")
    grid = _api_grid(spark)
    with pytest.raises(etl.IncompleteExtract):
        etl.api_to_table(grid, CountingApi(calls, BROKEN), landing, staging, fresh_table(spark), 2, reports)
    assert len(os.listdir(calls)) == 6
    failed = spark.read.parquet(os.path.join(reports, "failed_requests")).collect()
    assert sorted((r["make"], r["reason"]) for r in failed) == [("Broken", "status")] * 2 + [("Odd", "not records")] * 2
    second = etl.api_to_table(grid, CountingApi(calls), landing, staging, fresh_table(spark), 2)
    assert not second.reports["reused"] and len(os.listdir(calls)) == 6 + 4
    assert second.loaded.count() == 12 and {r["dry_weight_kg"] for r in second.loaded.collect()} == {100.5, 101.5}
    third = etl.api_to_table(grid, CountingApi(calls), landing, staging, fresh_table(spark), 2)
    assert third.reports["reused"] and third.loaded.count() == 12 and len(os.listdir(calls)) == 10


def test_api_to_table_may_accept_missing_cells(spark):
    calls, landing, staging = (tempfile.mkdtemp(prefix="specweave-calls-") for _ in range(3))
    done = etl.api_to_table(_api_grid(spark), CountingApi(calls, BROKEN), landing, staging, fresh_table(spark), 2,
                            allow_missing=True)
    assert done.loaded.count() == 4


def _exec_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_reduces_before_the_shuffle(spark, tables):
    plan = _exec_plan(analytics.latest_spec_per_model(spark, tables))
    exchange = plan.index("Exchange hashpartitioning(make")
    assert "partial_max" in plan[exchange:]


def test_summaries_combine_before_the_shuffle(spark, tables):
    plan = _exec_plan(analytics.make_year_summary(spark, tables))
    assert plan.count("Exchange") == 3 and "partial_count" in plan
    assert "ReadSchema: struct<make:string,model:string,year:string,dry_weight:string,batch_id:bigint,pos:int" in plan


def test_parse_jobs_have_no_exchange(spark, tables):
    for job in (record_jobs.year_cast, record_jobs.weight_kg_parse, record_jobs.measurement_parse):
        plan = _exec_plan(job(spark, tables))
        assert "Exchange" not in plan and "Python" not in plan


def test_incremental_filter_reaches_the_scan(spark, tables):
    from pyspark.sql import functions as F

    mark = spark.read.parquet(os.path.join(tables, "catalog_loaded.parquet")).agg(F.max("loaded_at")).first()[0]
    df = _spec(spark, tables).filter(F.col("landed_at") > F.lit(mark))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at," in _exec_plan(df)
