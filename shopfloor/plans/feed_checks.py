"""Feed and star quality jobs over one dataset folder: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import checks, clusters, feed_quality
from shopfloor.operators.facts import load_production_records
from shopfloor.plans.loading import quarantine_table
from shopfloor.plans.star import build_star, report_facts
from shopfloor.schema import FOREIGN_KEYS
from shopfloor.session import work_dir
from shopfloor.sources.feed import Tables


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys of the star built from the whole feed (none when correct)."""
    return checks.check_unique_keys(build_star(Tables(spark, folder).feed()).tables())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_required(build_star(Tables(spark, folder).feed()).tables())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact codes that the current masters lack, before the feed is merged in."""
    t = Tables(spark, folder)
    refs = {col: t.master(dim.master) for col, dim in FOREIGN_KEYS.items()}
    return checks.check_foreign_keys(report_facts(t.feed()), refs)


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_types(Tables(spark, folder).feed())


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.dimension_conflicts(Tables(spark, folder).feed())


def code_variants(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.code_variants(Tables(spark, folder).feed())


def duplicate_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.duplicate_feed_lines(Tables(spark, folder).feed())


def deduplicated_facts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.deduplicated_facts(load_production_records(Tables(spark, folder).feed()))


def machine_cost_periods(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.machine_cost_periods(Tables(spark, folder).feed())


def department_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed_quality.department_name_resolution(t.feed(), t.master("department_master"))


def customer_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return clusters.customer_name_clusters(t.feed(), t.master("customer_master"))


def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row the fact load drops or alters, with its reasons, written
    as a table of its own (under the shared folder) and read back."""
    return quarantine_table(spark, Tables(spark, folder).feed(), work_dir(spark, "quarantine"))
