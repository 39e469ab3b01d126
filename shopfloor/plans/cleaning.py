"""Jobs that clean the feed and the codes in it, and store what they make.

Each writes its tables to a new folder under the shared one and returns the stored
result, so that figures and tables always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import cleaning
from shopfloor.operators.clusters import customer_name_clusters
from shopfloor.operators.facts import fact_rows
from shopfloor.session import sized, stored, work_dir
from shopfloor.sources.feed import Tables


def write_cleaned(feed: DataFrame, departments: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write ``cleaned_records`` and ``rejected_rows`` to ``folder``, which must be new, and read them back.

    Together they account for every feed row: the sum of ``n_copies`` plus the rejected rows.
    """
    tables = {
        "cleaned_records": cleaning.without_copies(cleaning.cleaned_rows(feed, departments)),
        "rejected_rows": cleaning.rejected_rows(feed),
    }
    return _written(tables, folder)


def _written(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    out = {}
    for name, df in tables.items():
        sized(df).write.parquet(f"{folder}/{name}")
        out[name] = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return out


def cleaned_production_records(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records of the whole feed; rejected rows go to a table of their own."""
    t = Tables(spark, folder)
    return write_cleaned(t.feed(), t.master("department_master"), work_dir(spark, "cleaned"))["cleaned_records"]


def cleaning_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How each cleaning step changes the figures of a month and department."""
    t = Tables(spark, folder)
    cleaned = stored(cleaning.cleaned_rows(t.feed(), t.master("department_master")), "cleaned-rows")
    kept = stored(cleaning.without_copies(cleaned), "kept-rows")
    return cleaning.cleaning_steps(t.feed(), cleaned, kept)


def recover_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Missing codes that names give away; facts with these codes filled in are written beside them."""
    t = Tables(spark, folder)
    out = work_dir(spark, "recovered")
    recovered = _written({"recovered_codes": cleaning.recovered_codes(t.feed(), t.masters())}, out)["recovered_codes"]
    _written({"production_records": cleaning.with_recovered_codes(fact_rows(t.feed()).drop("arrived_at"), recovered)}, out)
    return recovered


def consolidated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer, whatever codes it goes by, with its business.

    Writes the map from old to merged codes, the facts with merged codes and the customers.
    """
    t = Tables(spark, folder)
    feed, master = t.feed(), t.master("customer_master")
    out = work_dir(spark, "merged-customers")
    codes = _written({"customer_codes": cleaning.merged_customer_map(feed, master, customer_name_clusters(feed, master))}, out)["customer_codes"]
    facts = _written({"production_records": cleaning.with_merged_customers(fact_rows(feed).drop("arrived_at"), codes)}, out)["production_records"]
    return _written({"customers": cleaning.merged_customers(feed, master, codes, facts)}, out)["customers"]
