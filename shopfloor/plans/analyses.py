"""Analysis jobs over one dataset folder: ``job(spark, folder) -> DataFrame``.

Facts are those of the fact load (without ids, which no analysis needs);
dimension attributes come from the masters with the feed merged in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import analyses as an
from shopfloor.operators import approx, comparisons, models
from shopfloor.operators.dimensions import latest_by_code, merge_into_master
from shopfloor.operators.reports import department_scorecard
from shopfloor.plans.star import report_facts
from shopfloor.schema import EMPLOYEES, ITEMS, MACHINES
from shopfloor.sources.feed import Tables


def _facts(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t, t.feed(), report_facts(t.feed())


def _dim(t: Tables, feed: DataFrame, dim) -> DataFrame:
    return merge_into_master(t.master(dim.master), latest_by_code(feed, dim), dim.key, change=None)


def quantity_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return an.quantity_kpis(_facts(spark, folder)[2])


def rejections_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _facts(spark, folder)
    return an.rejections_by_employee(facts, _dim(t, feed, EMPLOYEES))


def rejections_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _facts(spark, folder)
    return an.rejections_by_machine(facts, _dim(t, feed, MACHINES))


def rejections_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _facts(spark, folder)
    return an.rejections_by_product(facts, _dim(t, feed, ITEMS))


def top_rejection_sources(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_rejection_sources(_facts(spark, folder)[2], 10)


def quarterly_production(spark: SparkSession, folder: str) -> DataFrame:
    return an.quarterly_production(_facts(spark, folder)[2])


def manufactured_vs_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return an.manufactured_vs_rejected(_facts(spark, folder)[2])


def production_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return an.production_comparison(_facts(spark, folder)[2], "department_name")


def production_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return an.production_funnel(_facts(spark, folder)[2])


def rejection_share(spark: SparkSession, folder: str) -> DataFrame:
    return an.rejection_share(_facts(spark, folder)[2], "department_name")


# The slice the dashboard example uses: watched items in the second half of 2024.
SLICE_START = dt.date(2024, 7, 1)
SLICE_END = dt.date(2024, 12, 31)


def sliced_department_performance(spark: SparkSession, folder: str) -> DataFrame:
    t, _feed, facts = _facts(spark, folder)
    items = t.watch_list().where(F.col("code_kind") == "item").select("watch_code")
    return department_scorecard(an.slice_facts(facts, items, SLICE_START, SLICE_END))


def watch_list_monitor(spark: SparkSession, folder: str) -> DataFrame:
    t, _feed, facts = _facts(spark, folder)
    return an.watch_list_monitor(facts, t.watch_list()).select(
        "watch_code", "code_kind", "year", "quarter", "n_records", "produced_qty",
        "rejected_qty", "rejection_rate_percent",
    )


def machine_cost_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _facts(spark, folder)
    return an.machine_cost_per_unit(facts, _dim(t, feed, MACHINES))


def employee_quarterly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return an.employee_quarterly_ranking(_facts(spark, folder)[2])


def document_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.document_summary(_facts(spark, folder)[2])


def repeat_order_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return an.repeat_order_analysis(_facts(spark, folder)[2])


def delivery_period_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return an.delivery_period_analysis(_facts(spark, folder)[2])


def designer_quality(spark: SparkSession, folder: str) -> DataFrame:
    return an.designer_quality(_facts(spark, folder)[2])


def wastage_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    return an.wastage_by_department_month(_facts(spark, folder)[2])


def rolling_rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    return an.rolling_rejection_rate(_facts(spark, folder)[2], 7)


def cumulative_production_ytd(spark: SparkSession, folder: str) -> DataFrame:
    return an.cumulative_production_ytd(_facts(spark, folder)[2])


def employee_machine_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return an.employee_machine_rejections(_facts(spark, folder)[2])


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return an.late_arrivals_by_month(_facts(spark, folder)[2], 7)


def approx_distinct_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_monthly(_facts(spark, folder)[2])


def approx_rejection_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rejection_rate_quantiles(_facts(spark, folder)[2])


def approx_top_rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_rejected_items(_facts(spark, folder)[2], 0.01)


def quarterly_output_trend(spark: SparkSession, folder: str) -> DataFrame:
    return models.quarterly_output_trend(_facts(spark, folder)[2], "department_name")


def machine_rejection_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return models.machine_rejection_anomalies(_facts(spark, folder)[2], 3.0)


def rejection_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the critical-grade risk model on the older facts and score the newest
    quarter of document dates, which the fit has not seen.

    The quarter before it decides which combinations of codes the model uses."""
    _t, _feed, facts = _facts(spark, folder)
    graded = models.critical_flag(facts)
    last = graded.agg(F.max("doc_date").alias("d")).first()["d"]
    if last is None:
        cutoff = dt.date(1970, 1, 1)
    else:
        cutoff = (dt.date(last.year, 3 * ((last.month - 1) // 3) + 1, 1))
    train = graded.where(F.col("doc_date") < F.lit(cutoff))
    test = graded.where(F.col("doc_date") >= F.lit(cutoff))
    recent = F.col("doc_date") >= F.add_months(F.lit(cutoff), -3)
    pairs = models.choose_pairs(train.where(~recent), train.where(recent))
    model = models.fit_pair_risk_model(train, pairs)
    return models.score_risk(test, model).select(
        "seq", "doc_date", *models.RISK_FEATURES, "critical", "risk_score"
    )


def machine_idle_days(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _facts(spark, folder)
    return an.machine_idle_days(facts, _dim(t, feed, MACHINES))


def work_order_margin(spark: SparkSession, folder: str) -> DataFrame:
    _, feed, facts = _facts(spark, folder)
    return comparisons.work_order_margin(feed, facts)


def matched_rejection_rates(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.matched_rejection_rates(_facts(spark, folder)[2])


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.customer_concentration(_facts(spark, folder)[2])


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    _, feed, facts = _facts(spark, folder)
    return comparisons.dashboard_cube(facts, latest_by_code(feed, ITEMS))
