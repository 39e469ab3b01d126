"""Jobs whose rows carry the load time match their reference SQL on every other column."""

import pytest

from shopfloor.plans import feed_checks, loading
from shopfloor.plans.reference_sql import REFERENCE_SQL_WITHOUT_LOAD_TIME
from tests.compare import duck, same_rows
from tests.conftest import data_dir

JOBS = {
    "deduplicated_facts": feed_checks.deduplicated_facts,
    "load_production_records": loading.load_production_records_job,
    "load_star_full": loading.load_star_full,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL_WITHOUT_LOAD_TIME))
def test_matches_without_load_time(spark, name):
    folder = data_dir("sf0.01")
    df = JOBS[name](spark, folder).drop("created_at")
    want = duck(folder).execute(REFERENCE_SQL_WITHOUT_LOAD_TIME[name])
    cols = [d[0] for d in want.description]
    ok, why = same_rows(df.select(*cols).collect(), want.fetchall())
    assert ok, f"{name}: {why}"
