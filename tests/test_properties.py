"""Properties that hold across reports: results do not depend on how the input
is partitioned, every fact appears once in the record views, and total output
agrees across reports that cut it differently."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.operators import analyses as an
from shopfloor.operators import reports as rep
from shopfloor.operators.facts import load_production_records
from shopfloor.plans.star import merged_dimensions, report_facts
from shopfloor.sources.feed import Tables
from tests.compare import same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    t = Tables(spark, data_dir("odd"))
    return t.feed(), t.masters()


@settings(max_examples=4, deadline=None)
@given(n=st.integers(min_value=1, max_value=13))
def test_results_do_not_depend_on_partitioning(inputs, n):
    feed, masters = inputs
    shuffled = feed.repartition(n, "doc_num")
    for build in (rep.department_performance, rep.manufacturing_kpis, an.quarterly_production):
        ok, why = same_rows(build(report_facts(shuffled)).collect(), build(report_facts(feed)).collect())
        assert ok, why
    got = load_production_records(shuffled).drop("created_at").collect()
    want = load_production_records(feed).drop("created_at").collect()
    ok, why = same_rows(got, want)
    assert ok, why


def test_record_views_have_one_row_per_fact(inputs):
    feed, masters = inputs
    facts = load_production_records(feed)
    dims = merged_dimensions(feed, masters)
    n = facts.count()
    for view in (rep.manufacturing_dashboard, rep.manufacturing_dashboard_nullable):
        df = view(facts, dims)
        assert df.count() == n
        assert df.select("record_id").distinct().count() == n


def test_total_output_agrees_across_reports(inputs):
    feed, masters = inputs
    facts = report_facts(feed)
    dims = merged_dimensions(feed, masters)
    total = facts.agg(F.sum("produced_qty")).first()[0]
    sums = {
        "quality_metrics": rep.quality_metrics(facts, dims).agg(F.sum("total_produced")).first()[0],
        "production_summary": rep.production_summary(facts, dims).agg(F.sum("daily_production")).first()[0],
        "machine_utilization": rep.machine_utilization(facts, dims).agg(F.sum("total_units_produced")).first()[0],
        "manufacturing_kpis": rep.manufacturing_kpis(facts).first()["total_production"],
        "daily_department_summary": rep.daily_department_summary(facts).agg(F.sum("daily_production")).first()[0],
        "customer_summary": rep.customer_summary(facts).agg(F.sum("total_production")).first()[0],
        "daily_production_summary": rep.daily_production_summary(facts).agg(F.sum("total_produced")).first()[0],
        "monthly_production_trends": rep.monthly_production_trends(facts).agg(F.sum("total_produced")).first()[0],
        "quarterly_production": an.quarterly_production(facts).agg(F.sum("produced_qty")).first()[0],
    }
    assert all(v == total for v in sums.values()), (total, sums)
    grains = an.manufactured_vs_rejected(facts).groupBy("grain").agg(F.sum("rejected_qty").alias("r")).collect()
    rejected = facts.agg(F.sum("rejected_qty")).first()[0]
    assert {g["grain"]: g["r"] for g in grains} == {"day": rejected, "month": rejected, "quarter": rejected}
