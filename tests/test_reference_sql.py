"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows

PLAN_MODULES = [
    "reports", "indices", "serving", "anomalies", "forecasts", "cleaning", "feeds", "collection", "streams", "steps",
    "publish",
]


def _cases():
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"fareindex.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if callable(getattr(mod, query, None)):
                    out.append(pytest.param(m, query, name, id=query))
    return out


CASES = _cases()


def test_every_plan_module_has_reference_sql():
    assert len(CASES) >= 70


@pytest.mark.parametrize("module,query,sql_name", CASES)
@pytest.mark.parametrize("dataset", ["tables_small", "tables_odd"])
def test_query_matches_reference_sql(spark, request, dataset, module, query, sql_name):
    tables = request.getfixturevalue(dataset)
    mod = importlib.import_module(f"fareindex.plans.{module}")
    got = spark_rows(getattr(mod, query)(spark, tables))
    want = duck_rows(duck(tables), getattr(mod, sql_name))
    problem = diff(got, want)
    assert problem is None, f"{query} on {dataset}: {problem}"
