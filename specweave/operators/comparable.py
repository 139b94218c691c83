"""The models of other makes whose measures are most alike.

Models are points of logarithms of their measures.  Median cuts of a sample divide the
space into cells of about equally many models.  Each model is first compared with its own
cell; the distance found there tells which other cells can hold anything nearer, and only
those are searched.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specweave.functions.parse import measure_value
from specweave.operators.sheets import MEASURES
from specweave.storage import checkpoint_dir

COMPARED = ("displacement", "power", "dry_weight", "seat_height", "wheelbase")
CELL_ROWS = 2000
#: The cuts are learnt from at most this many models, enough for 50 million models.
SAMPLE_ROWS = 100_000
#: So many models of the sample give a first bound where a cell holds one make only.
BOUND_ROWS = 1000
FOUND = "model_id long, similar_id long, distance double"


def model_points(sheets: DataFrame) -> DataFrame:
    """(model_id, make, point) of the models with all measures: the make of the smallest
    sheet_id and the logarithms of the medians over the sheets.  Numbers not above 0 and
    texts that are no measurement are ignored."""
    values = {m: measure_value(m, MEASURES[m][0]) for m in COMPARED}
    medians = [F.median(F.when(v > 0, v)).alias(m) for m, v in values.items()]
    models = sheets.filter("model_id IS NOT NULL").groupBy("model_id").agg(F.min_by("make", "sheet_id").alias("make"), *medians)
    return models.dropna(subset=COMPARED).select("model_id", "make", F.array(*map(F.log, COMPARED)).alias("point"))


def _cuts(points: np.ndarray, cells: float, first: int = 0) -> tuple | int:
    """Nested cuts (dimension, value, part up to the value, part above), or a cell's number."""
    spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
    if cells <= 1 or not spread.max():
        return first
    along = points[:, spread.argmax()]
    value = min(np.median(along), along[along < along.max()].max())
    low = along <= value
    below = _cuts(points[low], cells / 2, first)
    return int(spread.argmax()), float(value), below, _cuts(points[~low], cells / 2, _last(below) + 1)


def _last(cuts: tuple | int) -> int:
    return cuts if isinstance(cuts, int) else _last(cuts[3])


def _cells_within(cuts, points: np.ndarray, reach: np.ndarray, rows=None, gaps=None) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows) of the points in each cell or at most ``reach`` away from it."""
    if rows is None:
        rows, gaps = np.arange(len(points)), np.zeros_like(points)
    if not len(rows):
        return
    if isinstance(cuts, int):
        yield cuts, rows
        return
    along, value, *parts = cuts
    offset = points[rows, along] - value
    for part, inside in zip(parts, (offset <= 0, offset > 0)):
        away = gaps.copy()
        away[~inside, along] = np.maximum(away[~inside, along], np.abs(offset[~inside]))
        near = inside | (away.sum(axis=1) <= reach[rows] + 1e-9)
        yield from _cells_within(part, points, reach, rows[near], away[near])


def _in_cells(rows: DataFrame, cuts, reach: str | None = None) -> DataFrame:
    """``rows`` with their ``cell``; with ``reach``, once for each other cell within it."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"])
                for cell, found in _cells_within(cuts, points, batch[reach].to_numpy() if reach else np.full(len(batch), -1.0)):
                    part = batch.iloc[found]
                    yield part[part["cell"] != cell].assign(cell=cell) if reach else part.assign(cell=cell)

    return rows.mapInPandas(assign, rows.withColumn("cell", F.lit(0)).schema)


def _nearest(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest candidates of another make in each query's cell (see FOUND)."""
    parts = queries.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))
    asked = queries.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("model_id"), "parts"))
    offered = candidates.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("model_id")
            others, ids, makes = np.stack(right["point"]), right["model_id"].to_numpy(), right["make"].to_numpy()
            for row in left.itertuples():
                distance = np.where(makes == row.make, np.inf, np.abs(others - row.point).sum(axis=1))
                best = np.argsort(distance, kind="stable")[:count]
                found += [(row.model_id, ids[k], distance[k]) for k in best if distance[k] < np.inf]
        return pd.DataFrame(found, columns=["model_id", "similar_id", "distance"])

    # Both sides come from the same rows; new names for their columns tell them apart.
    columns = [F.col(c).alias(c) for c in ("cell", "part", "model_id", "make", "point")]
    groups = [side.select(columns).groupBy("cell", "part") for side in (asked, offered)]
    return groups[0].cogroup(groups[1]).applyInPandas(search, FOUND)


def comparable_models(models: DataFrame, count: int = 5) -> DataFrame:
    """(model_id, rank, similar_id, distance): each model's ``count`` nearest models of
    another make, or all if there are fewer; ties go to the smaller id.

    ``models`` are those of :func:`model_points`.  The distance is the sum of the absolute
    logarithms of the measures' ratios.  A missing make counts as a make of its own.
    """
    checkpoint_dir(models.sparkSession)
    models = models.withColumn("make", F.coalesce(F.concat(F.lit("="), "make"), F.lit(""))).checkpoint()
    sample = models.orderBy(F.xxhash64("model_id"), "model_id").limit(SAMPLE_ROWS).select("make", "point").toPandas()
    points = np.stack(sample["point"]) if len(sample) else np.zeros((0, len(COMPARED)))
    cuts = _cuts(points, models.count() / CELL_ROWS)
    few, few_makes = points[:BOUND_ROWS], sample["make"].to_numpy()[:BOUND_ROWS]

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = []
            for row in batch.itertuples():
                distance = np.abs(few - row.point).sum(axis=1)[few_makes != row.make]
                reach.append(np.partition(distance, count - 1)[count - 1] if len(distance) >= count else np.inf)
            yield batch.assign(reach=np.minimum(batch["reach"], reach))

    placed = _in_cells(models.withColumn("cell", F.lit(0)), cuts).checkpoint()
    # Of equal models of one make, only the smallest ids can be among the nearest.
    equal = Window.partitionBy("make", "point").orderBy("model_id")
    candidates = placed.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= count).drop("copy").checkpoint()
    home = _nearest(placed, candidates, count).checkpoint()
    farthest = home.groupBy("model_id").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"))
    reach = F.when(F.col("n") == count, F.col("farthest")).otherwise(float("inf"))
    asking = placed.join(farthest, "model_id", "left").select(*placed.columns, reach.alias("reach"))
    away = _nearest(_in_cells(asking.mapInPandas(bound, asking.schema), cuts, "reach").drop("reach"), candidates, count)
    order = Window.partitionBy("model_id").orderBy("distance", "similar_id")
    return home.unionByName(away).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "model_id", "rank", "similar_id", "distance"
    )
