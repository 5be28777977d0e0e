"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from stepflow import queries
from tests.support import assert_matches_sql


def _collect_sql_query_cases() -> list:
    cases = []
    for module in iter_modules(queries.__path__, prefix=f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            statements = vars(import_module(module.name))
            for name, query in vars(
                import_module(module.name.removesuffix("_sql"))
            ).items():
                if callable(query) and name.upper() in statements:
                    cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


@pytest.mark.parametrize(("query", "statement"), _collect_sql_query_cases())
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)
