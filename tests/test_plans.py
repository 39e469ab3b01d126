"""Physical plans: no Python in the report path, pruned scans, pushed filters,
pruned month partitions, and held-out quality of the risk score."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import models
from shopfloor.plans import analyses, loading, reports
from shopfloor.plans.star import report_facts
from shopfloor.session import work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.manufacturing_dashboard, reports.quality_metrics, reports.department_performance,
     reports.customer_analysis, analyses.rolling_rejection_rate, analyses.production_comparison,
     analyses.top_rejection_sources],
)
def test_reports_stay_in_the_jvm(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(n in text for n in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark):
    text = plan(reports.department_performance(spark, data_dir("sf0.001")))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for col in ["cust_name", "item_name", "per_day_machine_cost", "designer"]:
        assert col not in schema, schema


def test_slice_filters_reach_the_scan(spark):
    text = plan(analyses.sliced_department_performance(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(department_name)" in text or "IsNotNull(department_name)" in text


def test_stored_facts_prune_month_partitions(spark):
    feed = Tables(spark, data_dir("sf0.001")).feed()
    out = work_dir(spark, "test-prune")
    loading.load_star_full_to(spark, feed, out)
    _, folder = star_io.published(spark, out)
    bounds = {"since": dt.date(2024, 7, 5), "until": dt.date(2024, 8, 5)}
    sliced = star_io.read_facts(spark, f"{folder}/production_records", **bounds)
    assert "PartitionFilters: [isnotnull(doc_month" in plan(sliced)
    whole = star_io.read_facts(spark, f"{folder}/production_records")
    assert sliced.count() == whole.where(F.col("doc_date").between(bounds["since"], bounds["until"])).count() > 0


def test_risk_score_ranks_held_out_records(spark):
    graded = models.critical_flag(report_facts(Tables(spark, data_dir("sf0.1")).feed()))
    train = graded.where(F.col("doc_date") < F.lit("2024-10-01").cast("date"))
    test = graded.where(F.col("doc_date") >= F.lit("2024-10-01").cast("date"))
    model = models.fit_risk_model(train)
    auc = models.auc(models.score_risk(test, model))
    # Better than chance on records the fit never saw.
    assert auc > 0.52, auc


def test_facts_are_not_shuffled_to_meet_small_dimensions(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (reports.manufacturing_dashboard, reports.manufacturing_dashboard_nullable):
            text = plan(job(spark, data_dir("sf0.001")))
            assert "SortMergeJoin" not in text, text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cube_groups_each_choice_of_slicers_by_itself(spark):
    text = plan(analyses.dashboard_cube(spark, data_dir("sf0.001")))
    assert "Expand" not in text, text
