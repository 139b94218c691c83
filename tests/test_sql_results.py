"""Every job that states its result as SQL must match that statement run by DuckDB."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.sql_check import assert_same

MODULES = ["records", "responses", "landed", "analytics", "warehouse", "streams"]
HELPERS = {"OK_SQL", "LEN_SQL"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"specweave.jobs.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and name not in HELPERS:
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    out.append((m, fn, name))
    return out


PAIRS = _pairs()


def test_statements_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,statement", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, module, job, statement, scale):
    tables = os.path.join(data_root(), scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    mod = importlib.import_module(f"specweave.jobs.{module}")
    assert_same(getattr(mod, job)(spark, tables), tables, getattr(mod, statement))
