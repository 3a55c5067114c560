"""Every job that has reference SQL returns the same rows as DuckDB at sf0.01."""

import importlib

import pytest

from tests.compare import assert_same

MODULES = ["store", "profiles", "scoring", "requests", "training", "loading", "quality"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"outcomelab.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower() + "_job"):
                out.append((m, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("module,name", _cases())
def test_matches_reference_sql(spark, sf_dir, con, module, name):
    mod = importlib.import_module(f"outcomelab.plans.{module}")
    df = getattr(mod, name + "_job")(spark, sf_dir)
    assert_same(df, con, getattr(mod, name.upper() + "_SQL"))
