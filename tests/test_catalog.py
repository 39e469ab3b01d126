"""Reports published by name give the rows of the jobs of that name, in any session."""

import pytest

from shopfloor.plans import catalog, loading
from shopfloor.plans.star import build_star
from shopfloor.session import work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables
from tests.compare import same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def published(spark):
    t = Tables(spark, data_dir("odd"))
    base = work_dir(spark, "catalog-test")
    catalog.publish_star(spark, build_star(t.feed(), t.masters()).tables(), base, "plant_test")
    return base


@pytest.mark.parametrize("name", catalog.REPORT_VIEWS)
def test_named_reports_equal_the_jobs(spark, published, name):
    want = loading.report_views(star_io.read_star(spark, published))[name]
    got = spark.newSession().table(f"plant_test.{name}")
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_names_show_a_further_load(spark):
    t = Tables(spark, data_dir("odd"))
    feed, masters, base = t.feed(), t.masters(), work_dir(spark, "catalog-test")
    later = spark.newSession()
    counts = []
    for part in (feed.where("pmod(xxhash64(seq), 2) = 0"), feed):
        catalog.publish_star(spark, build_star(part, masters).tables(), base, "plant_growing")
        rows = {r.view_name: r for r in catalog.reconciliation(later, "plant_growing").collect()}
        counts.append(rows["manufacturing_dashboard"].n_rows)
        assert set(rows) == set(catalog.REPORT_VIEWS)
        left_out = {name for name, r in rows.items() if r.unreported_qty != 0}
        assert left_out <= {"customer_analysis", "department_performance", "quality_analysis"}
    assert 0 < counts[0] < counts[1]
    # Another catalog gets the same names from the storage location alone.
    catalog.open_star(later, base, "plant_reopened")
    assert later.table("plant_reopened.manufacturing_dashboard").count() == counts[1]


def test_unpublished_location(spark):
    with pytest.raises(ValueError):
        catalog.open_star(spark, work_dir(spark, "nothing"), "plant_nothing")


def test_extract_is_read_by_name_and_by_folder(spark):
    schema = "production_year int, production_month int, total_value decimal(12,2), doc_num string"
    # Made-up rows; the second run lacks a month that the first one wrote.
    first = spark.createDataFrame([(2024, 1, 1, "a"), (2024, 2, 2, "b")], "production_year int, production_month int, v int, doc_num string")
    first = first.selectExpr("production_year", "production_month", "cast(v as decimal(12,2)) total_value", "doc_num")
    out = work_dir(spark, "extract-test")
    for rows in (first, first.where("production_month = 2")):
        loading.export_extract(spark, rows, out, name="dashboard_extract_test")
        want = rows.collect()
        plain = spark.read.parquet(loading.newest_extract(spark, out)).select(*rows.columns)
        for got in (plain, spark.newSession().table("dashboard_extract_test")):
            ok, why = same_rows(got.collect(), want)
            assert ok, why
        assert spark.read.schema(schema).parquet(loading.newest_extract(spark, out)).count() == len(want)
