"""Streaming jobs run over the response log or the landed files until caught up.

Each job streams the table's files, runs the query until every available file is
processed (``availableNow``), and returns the final result read from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specweave.jobs.responses import CELLS_CTE, DEDUPED_CTE, RECORDS_CTE
from specweave.jobs.sqltext import LEN_SQL, OK_SQL
from specweave.schema import RESPONSE_SCHEMA, SNAPSHOT_DOC_SCHEMA
from specweave.sources.tables import load, table_path
from specweave.streaming import streams as S


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.table_stream(spark, table_path(tables_dir, "api_responses"), RESPONSE_SCHEMA)


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_response_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed from the response stream, each response exactly once."""
    out = S.outputs(spark, "stream_response_landing")
    _wait(S.land_responses(_responses(spark, tables_dir), out, once=True))
    return spark.read.parquet(out.path)


def stream_status_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly outcome counts by request time, from the response stream."""
    out = S.outputs(spark, "stream_status_windows")
    query = S.emit_status_windows(_responses(spark, tables_dir), out, once=True)
    _wait(query)
    source = load(spark, tables_dir, "api_responses")
    return S.status_windows_result(spark, out, source, S.final_watermark(query))


def stream_late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses received more than an hour after they were requested."""
    out = S.outputs(spark, "stream_late_responses")
    _wait(S.flag_late_responses(_responses(spark, tables_dir), out, once=True))
    return spark.read.parquet(out.path)


def stream_records_per_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of usable responses and records per make."""
    out = S.outputs(spark, "stream_records_per_make")
    _wait(S.update_records_per_make(_responses(spark, tables_dir), out, once=True))
    return S.latest_totals(spark, out).select("make", "responses", "records", "last_requested_at")


def stream_run_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live progress of each extract run: answered cells, planned cells, last answer."""
    out = S.outputs(spark, "stream_run_progress")
    runs = load(spark, tables_dir, "extract_runs")
    _wait(S.track_run_progress(_responses(spark, tables_dir), runs, out, once=True))
    return S.run_progress(spark, out, runs)


def stream_landed_docs_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of newly landed files, each file once; unreadable files set aside."""
    recs, bad = S.outputs(spark, "landed_ingest_records"), S.outputs(spark, "landed_ingest_quarantine")
    docs = S.table_stream(spark, table_path(tables_dir, "snapshot_docs"), SNAPSHOT_DOC_SCHEMA)
    _wait(*S.ingest_landed_docs(docs, recs, bad, once=True))
    return spark.read.parquet(recs.path)


STREAM_RESPONSE_LANDING_SQL = f"""
WITH {RECORDS_CTE}
SELECT response_id, make, year, pos, record, requested_at FROM rec
"""

STREAM_STATUS_WINDOWS_SQL = f"""
WITH {DEDUPED_CTE}
SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status = 500) AS server_errors, count(*) FILTER (WHERE status = 400) AS client_errors,
       count(*) FILTER (WHERE status IS NULL) AS transport_errors
FROM r GROUP BY 1
"""

STREAM_LATE_RESPONSES_SQL = f"""
WITH {DEDUPED_CTE}
SELECT response_id, run_id, make, year, requested_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM r WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000
"""

STREAM_RECORDS_PER_MAKE_SQL = f"""
WITH {DEDUPED_CTE}
SELECT make, count(*) AS responses, CAST(sum({LEN_SQL}) AS BIGINT) AS records,
       max(requested_at) AS last_requested_at
FROM r WHERE {OK_SQL} GROUP BY make
"""

STREAM_RUN_PROGRESS_SQL = f"""
WITH {CELLS_CTE}, {DEDUPED_CTE},
a AS (SELECT r.run_id, r.make, r.year, r.requested_at,
             {OK_SQL.replace('status', 'r.status').replace('body', 'r.body')} AND c.run_id IS NOT NULL AS answering
      FROM r LEFT JOIN cells c ON c.run_id = r.run_id AND c.make = r.make AND c.year = r.year),
p AS (SELECT run_id, count(*) AS planned_cells FROM cells GROUP BY run_id)
SELECT a.run_id, count(DISTINCT (a.make, a.year)) FILTER (WHERE answering) AS answered_cells,
       COALESCE(any_value(p.planned_cells), 0) AS planned_cells,
       max(a.requested_at) FILTER (WHERE answering) AS last_answer_at
FROM a LEFT JOIN p ON p.run_id = a.run_id GROUP BY a.run_id
"""
