"""Every job with a reference query (a module constant NAME_SQL beside the job
function NAME) must return the same rows as that query run by DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tessera.plans
from helpers import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_query(spark, tables, fn, sql):
    assert_same(fn(spark, tables), sql, tables)
