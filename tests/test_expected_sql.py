"""Each job with packaged SQL agrees with DuckDB over the same tables."""

import importlib
import pkgutil

import pytest

import ledgerspark.plans
from ledgerspark.plans.expected_sql import load_all
from tests.compare import diff
from tests.conftest import data_dir, duck_views

SQL = load_all()


def job_for(name):
    for mod in pkgutil.iter_modules(ledgerspark.plans.__path__):
        m = importlib.import_module(f"ledgerspark.plans.{mod.name}")
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


_DUCK = {}


def _duck(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck_views(folder)
    return _DUCK[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    df = job_for(name)(spark, base)
    got = df.collect()
    cols = df.columns
    want = _duck(base).execute(f"SELECT {', '.join(cols)} FROM ({SQL[name]})").fetchall()
    d = diff(got, want)
    assert d is None, d
