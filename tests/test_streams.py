"""Streaming jobs: restarts on the same checkpoint give the batch result, nothing twice."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from specweave.jobs import responses as response_jobs
from specweave.operators import responses as R
from specweave.schema import RESPONSE_SCHEMA, SNAPSHOT_DOC_SCHEMA
from specweave.streaming import streams as S
from tests.conftest import data_root


def _split_by_arrival(src: str, parts: int):
    """Response log rows in received_at order as ``parts`` files; the last file repeats
    some earlier rows, as a re-sent log would."""
    table = pq.read_table(src).sort_by("received_at")
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], table.slice(0, 5)])
    return chunks


def _out(root, name):
    return S.StreamOutput(os.path.join(root, name, "out"), os.path.join(root, name, "checkpoint"))


@pytest.fixture
def feed():
    src = os.path.join(data_root(), "sf0.01", "api_responses.parquet")
    root = tempfile.mkdtemp(prefix="specweave-stream-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    chunks = _split_by_arrival(src, 4)

    def deliver(i):
        pq.write_table(chunks[i], os.path.join(inbox, f"part-{i:03d}.parquet"))

    return root, inbox, deliver, src


def _stream(spark, inbox):
    return S.table_stream(spark, inbox, RESPONSE_SCHEMA, max_files_per_trigger=1)


def test_landing_survives_restart(spark, feed):
    root, inbox, deliver, src = feed
    out = _out(root, "landing")
    deliver(0)
    deliver(1)
    S.land_responses(_stream(spark, inbox), out, once=True).awaitTermination()
    deliver(2)
    deliver(3)
    S.land_responses(_stream(spark, inbox), out, once=True).awaitTermination()
    got = spark.read.parquet(out.path)
    want = R.parse_records(spark.read.parquet(src), keep=("response_id",))
    assert got.count() == want.count()
    assert got.select("response_id", "pos").distinct().count() == got.count()
    assert got.select("response_id", "pos").subtract(want.select("response_id", "pos")).count() == 0


def test_status_windows_across_restarts(spark, feed):
    root, inbox, deliver, src = feed
    out = _out(root, "windows")
    for i in range(2):
        deliver(i)
    S.emit_status_windows(_stream(spark, inbox), out, once=True).awaitTermination()
    for i in range(2, 4):
        deliver(i)
    q = S.emit_status_windows(_stream(spark, inbox), out, once=True)
    q.awaitTermination()
    got = S.status_windows_result(spark, out, spark.read.parquet(src), S.final_watermark(q))
    want = S.window_counts(spark.read.parquet(src).dropDuplicates(["response_id"])).select(
        F.col("window.start").alias("window_start"), *S.WINDOW_COUNTS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_records_per_make_and_progress_across_restarts(spark, feed):
    root, inbox, deliver, src = feed
    totals, progress = _out(root, "totals"), _out(root, "progress")
    tables = os.path.join(data_root(), "sf0.01")
    runs = spark.read.parquet(os.path.join(tables, "extract_runs.parquet"))
    for i in range(4):
        deliver(i)
        S.update_records_per_make(_stream(spark, inbox), totals, once=True).awaitTermination()
        S.track_run_progress(_stream(spark, inbox), runs, progress, once=True).awaitTermination()
    batch = spark.read.parquet(src)
    got = S.latest_totals(spark, totals).select("make", "responses", "records", "last_requested_at")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, S.records_per_make(batch).collect()))
    prog = {r["run_id"]: r["answered_cells"] for r in S.run_progress(spark, progress, runs).collect()}
    done = response_jobs.run_completeness(spark, tables)
    assert prog == {r["run_id"]: r["answered"] for r in done.collect() if r["run_id"] in prog}


def test_late_responses_and_landed_docs(spark, feed):
    root, inbox, deliver, src = feed
    for i in range(4):
        deliver(i)
    late = _out(root, "late")
    S.flag_late_responses(_stream(spark, inbox), late, once=True).awaitTermination()
    batch = spark.read.parquet(src).dropDuplicates(["response_id"])
    slow = batch.filter((F.unix_micros("received_at") - F.unix_micros("requested_at")) > 3_600_000_000).count()
    assert spark.read.parquet(late.path).count() == slow

    docs_path = os.path.join(data_root(), "sf0.01", "snapshot_docs.parquet")
    recs, bad = _out(root, "docs"), _out(root, "docs_bad")
    stream = S.table_stream(spark, docs_path, SNAPSHOT_DOC_SCHEMA)
    for q in S.ingest_landed_docs(stream, recs, bad, once=True):
        q.awaitTermination()
    again = S.table_stream(spark, docs_path, SNAPSHOT_DOC_SCHEMA)
    for q in S.ingest_landed_docs(again, recs, bad, once=True):
        q.awaitTermination()
    got = spark.read.parquet(recs.path)
    assert got.count() == got.select("doc_id", "pos").distinct().count() > 0
