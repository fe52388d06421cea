"""The DuckDB statements beside the queries against the Spark queries."""

import importlib
import math
import pkgutil

import duckdb
import pytest

from conftest import data_dir
from helpers import assert_same_rows, rows_of

import flockstat.plans as plans
from flockstat.plans.oracles import oracle_statements

VIEWS = ["tweet_lines", "user_lines", "post_history_lines", "history_types"]
STATEMENTS = oracle_statements()


def runner(name):
    for mod in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"flockstat.plans.{mod.name}")
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def con(request):
    root = data_dir() / request.param
    c = duckdb.connect()
    for v in VIEWS:
        c.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{root / v}.parquet')")
    return c, str(root)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_statement_matches_query(spark, con, name):
    c, root = con
    expected = [tuple(_norm(x) for x in r) for r in c.execute(STATEMENTS[name]).fetchall()]
    got = rows_of(runner(name)(spark, root))
    assert_same_rows(got, expected)
