"""Report jobs over one dataset folder: ``job(spark, folder) -> DataFrame``.

``folder`` holds the feed (``raw_manufacturing_data.parquet``) and the master
snapshots.  Facts are those of the fact load; dimensions are the masters with
the feed merged in, matched to facts by exact code.  Aggregate reports read
facts without ids, so no numbering pass runs for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import reports as rep
from shopfloor.plans.star import merged_dimensions, report_facts, stored_dimensions
from shopfloor.operators.facts import load_production_records
from shopfloor.sources.feed import Tables


def _inputs(spark: SparkSession, folder: str, *, ids: bool = False):
    t = Tables(spark, folder)
    feed = t.feed()
    facts = load_production_records(feed) if ids else report_facts(feed)
    return t, feed, facts


def _dims(t: Tables, feed: DataFrame, *names: str) -> dict[str, DataFrame]:
    masters = t.masters()
    return {k: v for k, v in merged_dimensions(feed, masters).items() if not names or k in names}


def manufacturing_dashboard_nullable(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _inputs(spark, folder, ids=True)
    return rep.manufacturing_dashboard_nullable(facts, stored_dimensions(feed, t.masters()))


def manufacturing_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _inputs(spark, folder, ids=True)
    return rep.manufacturing_dashboard(facts, stored_dimensions(feed, t.masters()))


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _inputs(spark, folder)
    return rep.quality_metrics(facts, _dims(t, feed, "customers", "items", "operations"))


def production_summary(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _inputs(spark, folder)
    return rep.production_summary(facts, _dims(t, feed, "employees"))


def machine_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _inputs(spark, folder)
    return rep.machine_utilization(facts, _dims(t, feed, "machines", "operations"))


def manufacturing_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rep.manufacturing_kpis(_inputs(spark, folder)[2])


def daily_department_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_department_summary(_inputs(spark, folder)[2])


def customer_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t, feed, facts = _inputs(spark, folder)
    return rep.customer_analysis(facts, _dims(t, feed, "customers")["customers"])


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.customer_summary(_inputs(spark, folder)[2])


def daily_production_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_production_summary(_inputs(spark, folder)[2])


def monthly_production_trends(spark: SparkSession, folder: str) -> DataFrame:
    return rep.monthly_production_trends(_inputs(spark, folder)[2])


def department_performance(spark: SparkSession, folder: str) -> DataFrame:
    return rep.department_performance(_inputs(spark, folder)[2])


def quality_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return rep.quality_analysis(_inputs(spark, folder)[2])
