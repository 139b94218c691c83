"""Comparable models against all distances, with cells small enough that neighbours lie in others."""

import random

from specweave.operators import comparable


def test_neighbours_across_cells(spark, monkeypatch):
    monkeypatch.setattr(comparable, "CELL_ROWS", 20)
    rng = random.Random(2)
    # Half the models are of one make, which fills whole cells; some are equal.
    models = [
        (k, "Orvane" if k % 2 else rng.choice(["Tarn", "Lark", None]), [round(rng.gauss(k % 2 * 3, 1), rng.choice([0, 3])) for _ in range(5)])
        for k in range(300)
    ]
    got = comparable.comparable_models(spark.createDataFrame(models, "model_id long, make string, point array<double>"))
    found = {(r.model_id, r.rank): (r.similar_id, round(r.distance, 6)) for r in got.collect()}
    want = {}
    for k, make, point in models:
        others = sorted((round(sum(abs(a - b) for a, b in zip(point, p)), 9), j) for j, m, p in models if m != make)
        want |= {(k, rank): (j, round(d, 6)) for rank, (d, j) in enumerate(others[:5], 1)}
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in want.items()}
    assert sum(found[k] == want[k] for k in want) > 0.99 * len(want)  # sums that are equal but for rounding may swap


def test_no_models(spark):
    none = spark.createDataFrame([], "model_id long, make string, point array<double>")
    assert comparable.comparable_models(none).isEmpty()
