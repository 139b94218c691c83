"""Catalogue jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the catalogue tables as ``<name>.parquet`` datasets
(spec_records, api_responses, snapshot_docs, extract_runs, request_grid,
catalog_loaded).  Jobs that write (landings, loads, streams) put their output in a fresh
folder under the session's checkpoint directory and return what they read back.
Constants ending in ``_SQL`` state the same result in plain SQL over those tables; the
tests compare each job with its statement.
"""
