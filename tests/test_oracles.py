"""Every job that states its result as reference SQL must match DuckDB at two sizes and on the odd copy."""

import importlib
import os

import pytest

import oracle

MODULES = ["collab", "sequences", "photo", "notes", "evaluation", "io"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"feedrank.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    out.append((m, fn, name))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,fn,const", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, fn, const, folder):
    mod = importlib.import_module(f"feedrank.plans.{module}")
    data_dir = os.path.join(oracle.data_root(), folder)
    oracle.assert_matches(getattr(mod, fn)(spark, data_dir), data_dir, getattr(mod, const))


def test_every_query_has_cases():
    assert len(CASES) >= 60
