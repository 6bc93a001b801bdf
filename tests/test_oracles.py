"""Each job that has a SQL statement of its result matches DuckDB running that
statement over the same tables, on the smallest scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from gavel.plans.oracles import oracle_queries
from tests.compare import diff, duck

PLAN_MODULES = ("auctions", "catalog", "accounts", "orders", "reports", "maintenance", "notifications", "eventlog",
                "activity")


def job(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"gavel.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, name, scale):
    location = str(data_dir / scale)
    df = job(name)(spark, location)
    cols, expected = duck(location, ORACLES[name])
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    problems = diff(df.collect(), expected)
    assert not problems, problems
