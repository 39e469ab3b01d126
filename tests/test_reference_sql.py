"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from shopfloor.plans import analyses, cleaning, feed_checks, loading, reports, revisions
from shopfloor.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck, same_rows
from tests.conftest import data_dir

JOB_MODULES = [reports, analyses, feed_checks, loading, revisions, cleaning]


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None) or getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = job(name)(spark, folder).collect()
    want = duck(folder).execute(REFERENCE_SQL[name]).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
