"""Extract-run operators: the request plan of each run and how much of it was answered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.operators.responses import classify


def request_grid(*dimensions: DataFrame) -> DataFrame:
    """Cartesian request grid of small dimension tables (e.g. makes x years).

    Each dimension after the first is broadcast; callers pass bounded lists such as the
    makes and years of a plan, never data tables.
    """
    grid = dimensions[0]
    for d in dimensions[1:]:
        grid = grid.crossJoin(F.broadcast(d))
    return grid


def planned_cells(runs: DataFrame) -> DataFrame:
    """One row per run, distinct make of its list and year of its inclusive range.

    A make listed twice gives one row per year; a range whose end is below its start
    gives no rows.  Generated row by row with ``explode``; no join is needed.
    """
    years = F.when(
        F.col("year_to") >= F.col("year_from"), F.sequence("year_from", "year_to")
    ).otherwise(F.array().cast("array<int>"))
    return (
        runs.select("run_id", F.explode(F.array_distinct("makes")).alias("make"), years.alias("_years"))
        .filter(F.col("make").isNotNull())
        .select("run_id", "make", F.explode("_years").alias("year"))
    )


def cell_answers(responses: DataFrame, cell: Sequence[str] = ("run_id", "make", "year")) -> DataFrame:
    """Per cell that was requested: attempts (distinct responses), answered flag, last answer."""
    c = classify(responses).select(
        "response_id", *cell, "ok", "requested_at"
    ).distinct()
    return c.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("ok").cast("int")).cast("boolean").alias("answered"),
        F.max(F.when(F.col("ok"), F.col("requested_at"))).alias("last_answer_at"),
    )


def restart_cells(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Cells of stopped runs (finished_at NULL) without a usable answer, with attempts spent."""
    stopped = runs.filter(F.col("finished_at").isNull())
    cells = planned_cells(stopped)
    answers = cell_answers(responses)
    joined = cells.join(answers, ["run_id", "make", "year"], "left")
    return joined.filter(~F.coalesce("answered", F.lit(False))).select(
        "run_id", "make", "year", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    )


def run_completeness(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: planned cells, answered cells, requests outside the plan, complete flag."""
    cells = planned_cells(runs)
    answers = cell_answers(responses)
    plan = cells.join(answers, ["run_id", "make", "year"], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.coalesce("answered", F.lit(False))).alias("answered"),
    )
    unplanned = (
        answers.join(cells, ["run_id", "make", "year"], "left_anti")
        .groupBy("run_id")
        .agg(F.sum("attempts").cast("bigint").alias("unplanned_requests"))
    )
    return (
        runs.select("run_id", "finished_at")
        .join(plan, "run_id", "left")
        .join(unplanned, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("planned", F.lit(0)).cast("bigint").alias("planned"),
            F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
            F.coalesce("unplanned_requests", F.lit(0)).cast("bigint").alias("unplanned_requests"),
            (
                (F.coalesce("answered", F.lit(0)) == F.coalesce("planned", F.lit(0)))
                & F.col("finished_at").isNotNull()
            ).alias("complete"),
        )
    )
