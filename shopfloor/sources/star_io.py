"""Writing and reading the star's tables as parquet.

Facts are stored partitioned by calendar month of ``doc_date`` (column
``doc_month``), sorted by date within each written file.  Date bounds given to
:func:`read_facts` prune month folders; other date filters skip row groups.

A rebuild writes a new version folder and publishes it when it is complete, so
readers never see half of one, and earlier versions stay untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.dates import month_start
from shopfloor.session import sized
from shopfloor.schema import (
    CUSTOMERS_SCHEMA,
    DEPARTMENTS_SCHEMA,
    EMPLOYEES_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    ITEMS_SCHEMA,
    MACHINES_SCHEMA,
    OPERATIONS_SCHEMA,
)

TABLE_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "items": ITEMS_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "operations": OPERATIONS_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}
FACT_PARTITION = "doc_month"
STORED_FACT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField(FACT_PARTITION, T.DateType())])


PUBLISHED_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("path", T.StringType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The parquet table at ``path``, or no rows before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def published(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version under ``base``."""
    newest = read_or_empty(spark, f"{base.rstrip('/')}/_published", PUBLISHED_SCHEMA).agg(F.max(F.struct("version", "path"))).first()[0]
    return newest and tuple(newest)


def publish(spark: SparkSession, base: str, write) -> str:
    """Call ``write(folder)`` with a new version folder under ``base``, then publish it."""
    last = published(spark, base)
    version = last[0] + 1 if last else 1
    path = f"{base.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:12]}"
    write(path)
    spark.createDataFrame([(version, path)], PUBLISHED_SCHEMA).write.mode("append").parquet(f"{base.rstrip('/')}/_published")
    return path


def write_facts(facts: DataFrame, path: str, *, mode: str = "errorifexists", extra: list | None = None) -> None:
    """Write facts partitioned by document month.

    ``mode="append"`` adds files to a table.  ``extra`` names additional data columns to keep.  Facts come
    out of the id assignment partitioned by ranges of seq, which follow arrival
    time, so each task already holds a few neighbouring months; rows are only
    sorted within each task before the write, without another shuffle.
    """
    cols = [*FACT_COLUMNS, *(extra or [])]
    out = (
        facts.select(*cols)
        .withColumn(FACT_PARTITION, month_start(F.col("doc_date")))
        .sortWithinPartitions(FACT_PARTITION, "doc_date", "seq")
    )
    out.write.mode(mode).partitionBy(FACT_PARTITION).parquet(path)


def read_facts(
    spark: SparkSession, path: str, extra: T.StructType | None = None, *, since: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Facts with their declared types; the month partition column is dropped.

    ``since`` and ``until`` bound ``doc_date``, both included, and prune the months outside.
    """
    schema = STORED_FACT_SCHEMA
    if extra is not None:
        schema = T.StructType([*FACT_SCHEMA.fields, *extra.fields, T.StructField(FACT_PARTITION, T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if since is not None:
        df = df.where((F.col(FACT_PARTITION) >= F.lit(since.replace(day=1))) & (F.col("doc_date") >= F.lit(since)))
    if until is not None:
        df = df.where((F.col(FACT_PARTITION) <= F.lit(until)) & (F.col("doc_date") <= F.lit(until)))
    keep = [*FACT_COLUMNS, *([f.name for f in extra.fields] if extra is not None else [])]
    return df.select(*keep)


def read_dimension(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def write_star(tables: dict[str, DataFrame], base: str) -> str:
    """Write the six dimension tables and the facts as a new version, and publish it.

    The six dimension writes are independent Spark jobs, submitted together from
    driver threads so they share the cluster; the fact write starts once all of
    them have finished.  Returns the version's folder.
    """

    def write(path: str) -> None:
        with ThreadPoolExecutor(max_workers=len(TABLE_SCHEMAS)) as pool:
            done = [pool.submit(sized(tables[name]).write.parquet, f"{path}/{name}") for name in TABLE_SCHEMAS]
            for job in done:
                job.result()
        write_facts(tables["production_records"], f"{path}/production_records")

    return publish(tables["production_records"].sparkSession, base, write)


def read_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The seven tables of the newest version that :func:`write_star` published."""
    newest = published(spark, base)
    if newest is None:
        raise ValueError(f"no star has been published at {base}")
    out = {name: read_dimension(spark, name, f"{newest[1]}/{name}") for name in TABLE_SCHEMAS}
    out["production_records"] = read_facts(spark, f"{newest[1]}/production_records")
    return out
