"""A stored monthly department report that follows the feed, with a log of its changes.

Each call merges the feed rows that came since the last one into the report and
publishes report, log and progress together as a new version.  A stop before that
leaves the last version in place, and the next call starts from the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import ratios as r
from shopfloor.functions.dates import month_start, utc_date
from shopfloor.operators.facts import fact_rows
from shopfloor.session import work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables

_KEY = [T.StructField("month_start", T.DateType()), T.StructField("department_name", T.StringType())]
_MONEY = T.DecimalType(22, 2)
FIGURES = {"produced": T.LongType(), "rejected": T.LongType(), "revenue": _MONEY}
REPORT_SCHEMA = T.StructType([*_KEY, *(T.StructField(c, t) for c, t in FIGURES.items())])
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_month", T.DateType()), *_KEY, T.StructField("n_facts", T.LongType()),
        *(T.StructField(f"{c}_{when}", t) for c, t in FIGURES.items() for when in ("before", "after")),
    ]
)
_PROGRESS = T.StructType([T.StructField("max_seq", T.LongType())])


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The stored report: sums per calendar month of document date and department."""
    newest = star_io.published(spark, out)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{newest[1]}/report") if newest else spark.createDataFrame([], REPORT_SCHEMA)


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """One row for each month of arrival and report row to which it brought facts, from all published versions."""
    paths = [f"{row.path}/log" for row in star_io.read_or_empty(spark, f"{out}/_published", star_io.PUBLISHED_SCHEMA).collect()]
    return spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LOG_SCHEMA)


def update_report(spark: SparkSession, feed: DataFrame, out: str) -> None:
    """Merge the feed rows after the last one applied into the report at ``out``, and log every figure they change.

    ``feed`` may be the grown feed or its new rows alone.  One pass over the new facts
    sums them per month of arrival and report row; the figures before and after each
    batch follow from these few rows and the stored report.
    """
    newest = star_io.published(spark, out)
    if newest:
        done = spark.read.schema(_PROGRESS).parquet(f"{newest[1]}/progress").first().max_seq
        feed = feed.where(F.col("seq") > done)
    last = feed.agg(F.max("seq")).first()[0]
    if last is None:
        return
    keys = ["month_start", "department_name"]
    new = fact_rows(feed).groupBy(F.trunc(utc_date("arrived_at"), "month").alias("batch_month"), month_start(F.col("doc_date")).alias("month_start"), "department_name").agg(
        F.count("*").alias("n_facts"), r.big_sum("produced_qty").alias("produced"), r.big_sum("rejected_qty").alias("rejected"), r.money_sum("total_value").alias("revenue")
    )
    # What is stored counts as a batch before all others.
    stored = read_report(spark, out).withColumns({"batch_month": F.lit(None).cast("date"), "n_facts": F.lit(None).cast("long")})
    both = stored.unionByName(new)
    order = Window.partitionBy(*keys).orderBy(F.col("batch_month").asc_nulls_first())
    spans = {"before": order.rowsBetween(Window.unboundedPreceding, -1), "after": order.rowsBetween(Window.unboundedPreceding, 0)}
    log = both.select("batch_month", *keys, "n_facts", *[F.sum(c).over(w).cast(t).alias(f"{c}_{when}") for c, t in FIGURES.items() for when, w in spans.items()])
    report = both.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in FIGURES.items()])

    def write(path: str) -> None:
        log.where("batch_month is not null").write.parquet(f"{path}/log")
        report.write.parquet(f"{path}/report")
        spark.createDataFrame([(last,)], _PROGRESS).write.parquet(f"{path}/progress")

    star_io.publish(spark, out, write)


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the report up to date after each quarter of arrivals, and return the log of its months."""
    feed, out = Tables(spark, folder).feed(), work_dir(spark, "department-months")
    arrived = F.trunc(utc_date("arrived_at"), "quarter")
    for (until,) in feed.select(arrived.alias("q")).distinct().orderBy("q").collect():
        update_report(spark, feed.where(arrived == F.lit(until)), out)
    return read_log(spark, out)
