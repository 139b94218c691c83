"""Extracts taken up again, against an API made up for the tests that counts its requests."""

import json
import tempfile

import pytest

from specweave.plans.extracts import complete_snapshot, resume_runs


class Api:
    """Gives each cell its listed answers in turn and notes every request."""

    def __init__(self, spark, answers):
        self.spark, self.answers, self.requests = spark, answers, []

    def __call__(self, cells):
        rows = [tuple(r) for r in cells.select("make", "year", "attempt").collect()]
        self.requests.append(sorted(rows))
        got = [(m, y, *self.answers[m, y][n - 1]) for m, y, n in rows if len(self.answers.get((m, y), [])) >= n]
        return self.spark.createDataFrame(got, "make string, year int, status int, body string")


def body(*models):
    return 200, json.dumps([{"model": m, "power": None} for m in models])


@pytest.fixture
def grid(spark):
    cells = [("Old Bell", 2020), ("Orvane", 2020), ("Orvane", 2021), ("Tarn", 2020)]
    return spark.createDataFrame(cells, "make string, year int")


@pytest.fixture
def docs(spark):
    files = [
        (1, "raw/make=old-bell/year=2020/a.json", 5, '[{"model": "Early"}]'),
        (2, "raw/make=old-bell/year=2020/b.jsonl", 6, '{"model": "Late"}\n\n{"model": "Later", "type": null}'),
        (3, "raw/make=old-bell/year=2020/c.json", 7, '[{"model": "Cut'),
        (4, "raw/make=orvane/year=2021/d.json", 1, "[]"),
    ]
    return spark.createDataFrame(files, "doc_id long, path string, landed_at int, content string")


def _rows(extract):
    return sorted((r.make, r.year, r.pos, r.source, r.record) for r in extract.records.collect())


LANDED = [("Old Bell", 2020, 0, "landed", {"model": "Late"}), ("Old Bell", 2020, 1, "landed", {"model": "Later"})]


def test_only_open_cells_are_requested_until_all_are_answered(spark, grid, docs):
    root = tempfile.mkdtemp(prefix="specweave-extract-")
    api = Api(spark, {
        ("Orvane", 2020): [(500, "down"), (200, '[{"model": '), body("Lark", "Wren"), body("Never asked")],
        ("Tarn", 2020): [(429, "{}"), (None, None), (200, "[1]")],
    })
    first = complete_snapshot(grid, docs, api, root, rounds=None)
    assert api.requests == [[("Orvane", 2020, n), ("Tarn", 2020, n)] for n in (1, 2, 3)] + [[("Tarn", 2020, 4)]]
    fetched = [("Orvane", 2020, n, "fetched", {"model": m}) for n, m in enumerate(("Lark", "Wren"))]
    assert _rows(first) == LANDED + fetched
    assert [tuple(r) for r in first.open_cells.collect()] == [("Tarn", 2020)] and not first.finished
    assert sorted((r.make, r.reason) for r in first.failed.collect()) == [
        ("Orvane", "malformed"), ("Orvane", "status"), ("Tarn", "not records"), ("Tarn", "status"), ("Tarn", "transport"),
    ]

    api.requests, api.answers["Tarn", 2020] = [], [*api.answers["Tarn", 2020], body()]
    second = complete_snapshot(grid, docs, api, root)
    assert api.requests == [[("Tarn", 2020, 4)]] and second.finished and second.failed.isEmpty()
    assert _rows(second) == _rows(first)

    api.requests = []
    third = complete_snapshot(grid, docs, api, root)
    assert api.requests == [] and third.finished and _rows(third) == _rows(first)


def test_a_run_sends_no_more_rounds_than_allowed(spark, grid, docs):
    api = Api(spark, {("Tarn", 2020): [(500, "")] * 9, ("Orvane", 2020): [body("Lark")]})
    extract = complete_snapshot(grid, docs, api, tempfile.mkdtemp(prefix="specweave-extract-"), rounds=2)
    assert [len(r) for r in api.requests] == [2, 1] and not extract.finished


def test_resumed_runs_request_only_what_they_lack(spark):
    runs = spark.createDataFrame(
        [(1, None, ["Orvane", "Tarn", "Orvane"], 2020, 2021), (2, None, ["Tarn"], 2021, 2021), (3, "done", ["Tarn"], 2019, 2021)],
        "run_id long, finished_at string, makes array<string>, year_from int, year_to int",
    )
    logged = [
        (1, 1, "Orvane", 2020, 5, *body("Old")), (2, 1, "Orvane", 2020, 6, *body("New")), (3, 1, "Orvane", 2020, 7, 500, ""),
        (4, 1, "Orvane", 2021, 5, *body()), (5, 1, "Tarn", 2020, 5, 200, "{}"), (6, 3, "Tarn", 2021, 5, *body("Other run")),
        (7, 1, "Unplanned", 2020, 5, *body("None")), (2, 1, "Orvane", 2020, 6, *body("New")),
    ]
    responses = spark.createDataFrame(
        logged, "response_id long, run_id long, make string, year int, requested_at int, status int, body string"
    )
    api = Api(spark, {("Tarn", 2020): [(500, "")], ("Tarn", 2021): [body("Heron", "Heron")]})
    extract = resume_runs(runs, responses, api, tempfile.mkdtemp(prefix="specweave-runs-"))
    assert api.requests == [[("Tarn", 2020, 1), ("Tarn", 2021, 1)]]
    assert sorted((r.run_id, r.make, r.year, r.pos, r.resumed, r.record["model"]) for r in extract.records.collect()) == [
        (1, "Orvane", 2020, 0, False, "New"),
        (1, "Tarn", 2021, 0, True, "Heron"), (1, "Tarn", 2021, 1, True, "Heron"),
        (2, "Tarn", 2021, 0, True, "Heron"), (2, "Tarn", 2021, 1, True, "Heron"),
    ]
    assert [tuple(r) for r in extract.open_cells.collect()] == [(1, "Tarn", 2020)] and not extract.finished
