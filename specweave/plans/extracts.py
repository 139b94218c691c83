"""Extracts that take up where an earlier one stopped and request only what is missing.

``send`` stands for the API.  It takes the cells to request as rows of (make, year,
attempt) and returns rows of (make, year, status, body), such as
:func:`specweave.sources.rest.fetch_responses` with a transport; a cell without a row got
no answer.  Answers are written before anything reads them, so none is asked for twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specweave import storage
from specweave.operators import responses as R
from specweave.operators.runs import planned_cells
from specweave.sources.landed import latest_files

CELL = ["make", "year"]
ANSWERS = "make string, year int, status int, body string, reason string"
Send = Callable[[DataFrame], DataFrame]


@dataclass
class Extract:
    """What an extract has so far: its landed records, this run's failed requests, and the
    cells that still lack an answer.  It is finished when there are none."""

    records: DataFrame
    failed: DataFrame
    open_cells: DataFrame
    finished: bool


def _land_answers(answers: DataFrame, folder: str) -> DataFrame:
    """Answers written with the reason why they can't be used, if any, and read back."""
    path = storage.new_version(folder)
    usable, failed = R.split_records(answers)
    columns = [*CELL, "status", "body", "reason"]
    usable.select(columns).union(failed.select(columns)).write.parquet(path)
    return answers.sparkSession.read.schema(ANSWERS).parquet(path)


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    paths = storage.finished_versions(spark, folder)
    return spark.read.schema(ANSWERS).parquet(*paths) if paths else spark.createDataFrame([], ANSWERS)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    path = storage.new_version(folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def complete_snapshot(grid: DataFrame, docs: DataFrame, send: Send, root: str, rounds: int | None = 3) -> Extract:
    """The records of every make and year of ``grid``, from landed files or the API.

    A cell with readable files among ``docs`` takes the records of the latest one.  The
    other cells are requested, and those that fail are requested again, up to ``rounds``
    times in a run (None: as long as any answer comes).  Answers are kept under ``root``,
    so the next run requests only cells that are still open, and counts their attempts on.

    Each run lands the records as a new version of ``root/records``.  Only when no cell is
    open is the snapshot marked as finished; later runs then return it and request nothing.
    The records hold make, year, pos, source ("landed" or "fetched") and record.
    """
    spark, root = grid.sparkSession, root.rstrip("/")
    schema = "make string, year int, pos int, source string, record map<string,string>"
    none = spark.createDataFrame([], ANSWERS)
    if storage.finished(spark, f"{root}/finished"):
        path = spark.read.schema("snapshot string").json(f"{root}/finished").first()["snapshot"]
        return Extract(spark.read.schema(schema).json(path), none.drop("body"), none.select(CELL), True)

    cells = grid.select(CELL).distinct()
    landed = _written(latest_files(cells, docs), f"{root}/landed")
    lacking = cells.join(landed, CELL, "left_anti")

    def open_cells(answers: DataFrame) -> DataFrame:
        return lacking.join(answers.filter("reason IS NULL"), CELL, "left_anti")

    failed, sent = none, 0
    while rounds is None or sent < rounds:
        so_far = _answers(spark, f"{root}/answers")
        attempts = so_far.groupBy(CELL).agg(F.count("*").alias("n"))
        waiting = open_cells(so_far).join(attempts, CELL, "left").select(
            *CELL, (F.coalesce("n", F.lit(0)) + 1).cast("int").alias("attempt")
        )
        if waiting.isEmpty():
            break
        answers = _land_answers(send(waiting), f"{root}/answers")
        if answers.isEmpty():
            break
        failed, sent = failed.union(answers.filter("reason IS NOT NULL")), sent + 1

    answers = _answers(spark, f"{root}/answers")
    fetched = R.with_records(answers.filter("reason IS NULL").join(lacking, CELL, "left_semi"))
    rows = landed.withColumn("source", F.lit("landed")).unionByName(
        fetched.select(*CELL, "records", F.lit("fetched").alias("source"))
    )
    path = storage.new_version(f"{root}/records")
    R.flatten_records(rows, [*CELL, "source"]).write.json(path)
    still_open = open_cells(answers)
    finished = still_open.isEmpty()
    if finished:
        spark.createDataFrame([(path,)], "snapshot string").coalesce(1).write.json(f"{root}/finished")
    return Extract(spark.read.schema(schema).json(path), failed.drop("body"), still_open, finished)


def resume_runs(runs: DataFrame, responses: DataFrame, send: Send, root: str) -> Extract:
    """The whole snapshot of every run that stopped before it finished.

    A planned cell with a usable answer of its run keeps the latest one.  The others are
    requested now; a make and year that several runs lack is requested once for all.  Each
    run's snapshot lands in its own folder ``run_id=<id>`` of a new version of ``root/runs``.

    The records hold run_id, make, year, pos, resumed (requested now) and record.  Cells
    whose request failed are open; the next call requests them again.
    """
    spark, root, key = runs.sparkSession, root.rstrip("/"), ["run_id", *CELL]
    planned = planned_cells(runs.filter("finished_at IS NULL"))
    usable = R.with_records(responses.join(planned, key, "left_semi")).filter("records IS NOT NULL")
    kept = _written(
        usable.groupBy(key).agg(F.max_by("records", F.struct("requested_at", "response_id")).alias("records")),
        f"{root}/kept",
    )
    lacking = planned.join(kept, key, "left_anti")
    wanted = lacking.select(CELL).distinct().withColumn("attempt", F.lit(1))
    answers = _land_answers(send(wanted), f"{root}/answers")
    fetched = R.with_records(answers.filter("reason IS NULL")).select(*CELL, "records")

    rows = kept.withColumn("resumed", F.lit(False)).unionByName(
        lacking.join(fetched, CELL).withColumn("resumed", F.lit(True))
    )
    path = storage.new_version(f"{root}/runs")
    R.flatten_records(rows, [*key, "resumed"]).write.partitionBy("run_id").json(path)
    schema = "run_id long, make string, year int, pos int, resumed boolean, record map<string,string>"
    still_open = lacking.join(fetched, CELL, "left_anti").select(key)
    return Extract(
        spark.read.schema(schema).json(path).select("run_id", *CELL, "pos", "resumed", "record"),
        answers.filter("reason IS NOT NULL").drop("body"), still_open, still_open.isEmpty(),
    )
