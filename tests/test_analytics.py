"""Clusters, approximate aggregates, sampling and learning, checked against exact or
brute-force answers computed here."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from specweave.jobs import analytics
from specweave.operators.clusters import model_clusters
from tests.conftest import data_root


def _lev1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _norm(s: str) -> str:
    return " ".join(s.split()).lower()


def brute_clusters(pairs):
    """Union-find over all pairs of names within a make."""
    by_make = defaultdict(set)
    for make, model in pairs:
        if make is not None and model is not None:
            by_make[make.strip().lower()].add(model)
    out = {}
    for make, models in by_make.items():
        models = sorted(models)
        parent = {m: m for m in models}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for i, a in enumerate(models):
            for b in models[i + 1:]:
                if _lev1(_norm(a), _norm(b)):
                    parent[find(a)] = find(b)
        comps = defaultdict(list)
        for m in models:
            comps[find(m)].append(m)
        for members in comps.values():
            for m in members:
                out[(make, m)] = (min(members), len(members))
    return out


def test_clusters_small_cases(spark):
    # Spelling variants made up for the test: substitutions, insertions, case and spaces.
    pairs = [("Velmora ", "Corum 125"), ("velmora", "Corum 126"), ("VELMORA", "corum  126"),
             ("Velmora", "Corum 1260"), ("Velmora", "Zeta"), ("Velmora", "ab"), ("Velmora", "ba"),
             ("Other", "Corum 125"), (None, "x"), ("Other", None)]
    df = spark.createDataFrame(pairs, "make string, model string")
    got = {(r["make"], r["model"]): (r["cluster"], r["size"]) for r in model_clusters(df).collect()}
    assert got == brute_clusters(pairs)


def test_clusters_match_brute_force(spark):
    tables = os.path.join(data_root(), "sf0.001")
    pairs = [(r["make"], r["model"]) for r in pq.read_table(os.path.join(tables, "spec_records.parquet"),
                                                              columns=["make", "model"]).to_pylist()]
    got = {(r["make"], r["model"]): (r["cluster"], r["size"]) for r in analytics.model_name_clusters(spark, tables).collect()}
    assert got == brute_clusters(pairs)


@pytest.fixture(scope="module")
def spec001():
    tables = os.path.join(data_root(), "sf0.01")
    return tables, pq.read_table(os.path.join(tables, "spec_records.parquet")).to_pylist()


def test_approx_distinct_within_tolerance(spark, spec001):
    tables, rows = spec001
    exact = defaultdict(set)
    for r in rows:
        if r["make"] is not None and r["model"] is not None:
            exact[(r["make"], r["year"])].add(r["model"])
    got = {(r["make"], r["year"]): r["models_approx"] for r in analytics.approx_distinct_models(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, models in exact.items():
        assert abs(got[k] - len(models)) <= 0.1 * len(models) + 0.5


def test_approx_quantiles_rank_error(spark, spec001):
    import re

    tables, rows = spec001
    groups = defaultdict(list)
    for r in rows:
        w = r["dry_weight"]
        if r["type"] is None or not w:
            continue
        m = re.fullmatch(r"\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*", w.split(" kg", 1)[0])
        if m:
            groups[r["type"]].append(float(m.group(1)))
    got = analytics.approx_weight_quantiles(spark, tables).collect()
    assert {r["type"] for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r["type"]])
        assert r["n"] == len(vals)
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            v = r[name]
            assert v in vals
            lo, hi = vals.index(v), len(vals) - vals[::-1].index(v) - 1
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_frequent_engines_recall(spark, spec001):
    tables, rows = spec001
    counts = Counter(r["engine"] for r in rows if r["engine"])
    n = sum(counts.values())
    got = {r["engine"]: r["count_approx"] for r in analytics.approx_frequent_engines(spark, tables).collect()}
    for text, c in counts.items():
        if c > 0.01 * n:
            assert text in got
        if c < 0.005 * n:
            assert text not in got
    for text, c in got.items():
        assert abs(c - counts[text]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_stratified_sample_sizes(spark, scale):
    tables = os.path.join(data_root(), scale)
    makes = spark.read.parquet(os.path.join(tables, "spec_records.parquet")).groupBy("make").count().collect()
    first = analytics.stratified_record_sample(spark, tables)
    got = Counter(r["make"] for r in first.collect())
    assert set(got) == {r["make"] for r in makes}
    for make, n in makes:
        expected = 0.01 * n
        if round(expected) < 1:
            assert got[make] == 1
        else:
            assert abs(got[make] - expected) <= 3 * math.sqrt(n * 0.01 * 0.99)
    again = analytics.stratified_record_sample(spark, tables)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
