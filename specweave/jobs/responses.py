"""Jobs over the API response log (api_responses) and extract runs (extract_runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specweave.jobs.sqltext import LEN_SQL, OK_SQL
from specweave.operators import responses as R
from specweave.operators import runs
from specweave.sources.tables import load


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "api_responses")


def extract_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "extract_runs")


# Responses once each (rows sharing response_id are copies), with the usable flag.
DEDUPED_CTE = "r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)"
RECORDS_CTE = f"""{DEDUPED_CTE},
ok AS (SELECT * FROM r WHERE {OK_SQL}),
e AS (SELECT ok.response_id, ok.run_id, ok.make, ok.year, ok.requested_at,
             CAST(je.key AS INTEGER) AS pos, je.value AS elem
      FROM ok, json_each(ok.body::JSON) je),
kv AS (SELECT e.response_id, e.pos, k.key AS k, k.value ->> '$' AS v
       FROM e, json_each(e.elem) k WHERE json_type(k.value) <> 'NULL'),
rec AS (SELECT e.response_id, e.run_id, e.make, e.year, e.requested_at, e.pos,
               COALESCE(map_from_entries(list({{'key': kv.k, 'value': kv.v}}) FILTER (WHERE kv.k IS NOT NULL)), MAP {{}}) AS record
        FROM e LEFT JOIN kv ON kv.response_id = e.response_id AND kv.pos = e.pos
        GROUP BY ALL)"""


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable requests and why: transport error, bad status or malformed body."""
    return R.failed_responses(api_responses(spark, tables_dir))


FAILED_RESPONSES_SQL = f"""
WITH {DEDUPED_CTE}
SELECT response_id, run_id, make, year, attempt, status,
       CASE WHEN status IS NULL THEN 'transport' WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS reason
FROM r WHERE NOT COALESCE({OK_SQL}, false)
"""


def response_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable non-empty response batches and their record counts."""
    return R.batch_sizes(api_responses(spark, tables_dir))


RESPONSE_BATCH_SIZES_SQL = f"""
WITH {DEDUPED_CTE}
SELECT response_id, make, year, CAST({LEN_SQL} AS INTEGER) AS records
FROM r WHERE {OK_SQL} AND {LEN_SQL} > 0
"""


def response_parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every usable response as a key-to-text map."""
    return R.parse_records(api_responses(spark, tables_dir))


RESPONSE_PARSE_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT response_id, pos, record FROM rec"


def first_records_per_make_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 30 records per make and year in request order, then array order."""
    return R.first_records(api_responses(spark, tables_dir), n=30)


FIRST_RECORDS_PER_MAKE_YEAR_SQL = f"""
WITH {RECORDS_CTE}
SELECT make, year, response_id, pos, CAST(rank AS INTEGER) AS rank, record FROM (
  SELECT *, row_number() OVER (PARTITION BY make, year ORDER BY requested_at, response_id, pos) AS rank FROM rec)
WHERE rank <= 30
"""


def ragged_records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response records as one table whose columns are the union of their keys."""
    return R.records_to_table(R.parse_records(api_responses(spark, tables_dir)))


def record_keys_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request make, the keys its records carry, how often and since when."""
    return R.keys_by_make(api_responses(spark, tables_dir))


RECORD_KEYS_BY_MAKE_SQL = f"""
WITH {RECORDS_CTE},
k AS (SELECT rec.make, rec.requested_at, unnest(map_keys(rec.record)) AS key FROM rec)
SELECT make, key, count(*) AS records, min(requested_at) AS first_seen FROM k GROUP BY make, key
"""


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract run: requests, retries, outcomes, empty batches and records returned."""
    return R.status_summary(api_responses(spark, tables_dir))


RESPONSE_STATUS_SUMMARY_SQL = f"""
WITH {DEDUPED_CTE}, c AS (SELECT *, COALESCE({OK_SQL}, false) AS ok,
  CASE WHEN COALESCE({OK_SQL}, false) THEN {LEN_SQL} END AS n FROM r)
SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE ok) AS ok, count(*) FILTER (WHERE ok AND n = 0) AS empty,
       count(*) - count(*) FILTER (WHERE ok) AS failed,
       count(*) FILTER (WHERE status IS NULL) AS transport_errors,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS records,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM c GROUP BY run_id
"""


def response_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response log with each request once and its number of copies."""
    return R.log_dedupe(api_responses(spark, tables_dir))


RESPONSE_LOG_DEDUPE_SQL = """
SELECT response_id, run_id, make, year, attempt, requested_at, received_at, status, body, count(*) AS copies
FROM api_responses GROUP BY ALL
"""


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failure status, how often a later attempt of the same cell succeeded."""
    return R.retry_outcomes(api_responses(spark, tables_dir))


RETRY_OUTCOMES_SQL = f"""
WITH {DEDUPED_CTE}, c AS (SELECT *, COALESCE({OK_SQL}, false) AS ok FROM r)
SELECT COALESCE(f.status, -1) AS status, count(*) AS failures,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c o WHERE o.ok AND o.run_id = f.run_id
           AND o.make = f.make AND o.year = f.year AND o.attempt > f.attempt)) AS rescued,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c o WHERE o.ok AND o.run_id = f.run_id
           AND o.make = f.make AND o.year = f.year AND o.attempt > f.attempt)))::DOUBLE / count(*) AS rescue_rate
FROM c f WHERE NOT f.ok GROUP BY 1
"""


def request_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request plan: each run's makes paired with each year of its range."""
    return runs.planned_cells(extract_runs(spark, tables_dir))


CELLS_CTE = """cells AS (SELECT DISTINCT run_id, m AS make, y AS year FROM (
    SELECT run_id, unnest(makes) AS m, year_from, year_to FROM extract_runs) t,
    range(t.year_from, t.year_to + 1) AS g(y) WHERE m IS NOT NULL)"""

REQUEST_GRID_CELLS_SQL = f"WITH {CELLS_CTE} SELECT run_id, make, CAST(year AS INTEGER) AS year FROM cells"


def extract_restart_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells a stopped run still has to request, with the attempts already spent."""
    return runs.restart_cells(extract_runs(spark, tables_dir), api_responses(spark, tables_dir))


EXTRACT_RESTART_CELLS_SQL = f"""
WITH {CELLS_CTE}, {DEDUPED_CTE}
SELECT c.run_id, c.make, CAST(c.year AS INTEGER) AS year, count(r.response_id) AS attempts
FROM cells c JOIN extract_runs x ON x.run_id = c.run_id AND x.finished_at IS NULL
LEFT JOIN r ON r.run_id = c.run_id AND r.make = c.make AND r.year = c.year
GROUP BY c.run_id, c.make, c.year
HAVING NOT COALESCE(bool_or({OK_SQL.replace('status', 'r.status').replace('body', 'r.body')}), false)
"""


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: planned and answered cells, off-plan requests and a complete flag."""
    return runs.run_completeness(extract_runs(spark, tables_dir), api_responses(spark, tables_dir))


RUN_COMPLETENESS_SQL = f"""
WITH {CELLS_CTE}, {DEDUPED_CTE},
ans AS (SELECT run_id, make, year, bool_or(COALESCE({OK_SQL}, false)) AS answered FROM r GROUP BY ALL),
plan AS (SELECT c.run_id, count(*) AS planned, count(*) FILTER (WHERE a.answered) AS answered
         FROM cells c LEFT JOIN ans a USING (run_id, make, year) GROUP BY c.run_id),
off AS (SELECT r.run_id, count(*) AS unplanned FROM r ANTI JOIN cells c USING (run_id, make, year) GROUP BY r.run_id)
SELECT x.run_id, COALESCE(p.planned, 0) AS planned, COALESCE(p.answered, 0) AS answered,
       COALESCE(o.unplanned, 0) AS unplanned_requests,
       COALESCE(p.answered, 0) = COALESCE(p.planned, 0) AND x.finished_at IS NOT NULL AS complete
FROM extract_runs x LEFT JOIN plan p USING (run_id) LEFT JOIN off o USING (run_id)
"""
