"""Structured Streaming jobs over the production feed.

The feed arrives as parquet files in a folder; :func:`feed_stream` reads it
oldest file first.  Every job keeps its progress in a checkpoint folder, so a
stopped query restarted with the same checkpoint resumes at the first
unprocessed file.

Sinks never rewrite or delete files.  A ``foreachBatch`` writer appends the
batch's rows tagged with the batch id and a fresh attempt id, then appends one
row to a small ``_commits`` table.  Readers keep, per batch, only the rows of
its latest committed attempt, so a batch that Spark replays after a failure
is counted once and the files of an interrupted attempt are never read.  The
graded record stream uses Spark's own exactly-once file sink.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopfloor.functions import ratios as r
from shopfloor.functions.dates import before_day_start, month_start, parse_doc_date
from shopfloor.operators.dimensions import latest_by_code, merge_into_master
from shopfloor.operators.facts import CODE_COLUMNS, fact_rows, keep_condition, quarantine_rows
from shopfloor.operators.ids import assign_ids
from shopfloor.operators.reports import quality_grade
from shopfloor.schema import CUSTOMERS, FACT_COLUMNS, FACT_SCHEMA, FEED_SCHEMA
from shopfloor.session import sized
from shopfloor.sources.star_io import read_or_empty

BATCH = "stream_batch"
LATENESS_DAYS = 4


def feed_stream(spark: SparkSession, path: str, *, files_per_batch: int = 1) -> DataFrame:
    """The feed as a stream: parquet files under ``path`` (a folder or glob),
    read with the declared feed schema, oldest file first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(path)
    )


def _run(writer, *, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


ATTEMPT = "stream_attempt"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("n_facts", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def _append(df: DataFrame, path: str, batch_id: int, attempt: str, partition_by: list[str] | None = None) -> None:
    """Append one attempt of one micro-batch, tagged with both ids."""
    tagged = df.withColumn(BATCH, F.lit(batch_id).cast("long")).withColumn(ATTEMPT, F.lit(attempt))
    sized(tagged).write.mode("append").partitionBy(*(partition_by or [])).parquet(path)


def _commit(spark: SparkSession, base: str, batch_id: int, attempt: str, *, n_facts=None, snapshot=None) -> None:
    row = spark.createDataFrame([(batch_id, attempt, n_facts, snapshot)], T.StructType(COMMIT_SCHEMA.fields[:-1]))
    row.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{base}/_commits")


def _commits(spark: SparkSession, base: str) -> DataFrame:
    """The latest committed attempt of each batch (one row per batch)."""
    c = read_or_empty(spark, f"{base}/_commits", COMMIT_SCHEMA)
    return c.groupBy(BATCH).agg(
        F.max_by(F.struct(ATTEMPT, "n_facts", "snapshot"), "committed_at").alias("c")
    ).select(BATCH, "c.*")


def _committed(spark: SparkSession, path: str, base: str, schema: T.StructType) -> DataFrame:
    """Rows of ``path`` that belong to committed attempts.  The commit table has
    one row per batch, so broadcasting it is bounded by the number of batches."""
    keys = _commits(spark, base).select(BATCH, ATTEMPT)
    return read_or_empty(spark, path, schema).join(F.broadcast(keys), [BATCH, ATTEMPT], "left_semi")


# --- fact ingest -----------------------------------------------------------------------

STREAM_FACT_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA.fields,
        T.StructField(BATCH, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("doc_month", T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(BATCH, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
    ]
)


def ingest_facts(
    stream: DataFrame, facts_path: str, quarantine_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving batch's kept rows as facts and its dropped or
    altered rows to the quarantine.

    record_id continues in seq order from the facts of earlier batches: each
    commit records its batch's fact count, and a batch's ids start after the
    sum of the counts committed for the batches before it.  Facts are
    partitioned by document month.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = _new_attempt()
        before = _commits(spark, facts_path).where(F.col(BATCH) < batch_id).agg(F.sum("n_facts")).first()[0] or 0
        _append(quarantine_rows(batch), quarantine_path, batch_id, attempt)
        rows = fact_rows(batch).drop("arrived_at")
        n = rows.count()
        facts = assign_ids(rows, "seq", "record_id", before + 1)
        facts = facts.withColumn("created_at", F.current_timestamp()).select(*FACT_COLUMNS)
        _append(facts.withColumn("doc_month", month_start(F.col("doc_date"))), facts_path, batch_id, attempt, ["doc_month"])
        _commit(spark, facts_path, batch_id, attempt, n_facts=n)

    return _run(
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), available_now=available_now
    )


def read_ingested_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    return _committed(spark, facts_path, facts_path, STREAM_FACT_SCHEMA).select(*FACT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str, facts_path: str) -> DataFrame:
    return _committed(spark, quarantine_path, facts_path, QUARANTINE_SCHEMA).select("seq", "reason", "column_name", "value")


# --- graded records --------------------------------------------------------------------

GRADED_COLUMNS = [
    "seq", "doc_date", "cust_code", "department_name", "machine_code", "operation_code",
    "produced_qty", "rejected_qty", "rejection_rate_percent", "total_value", "quality_grade",
]


def graded_records(stream: DataFrame) -> DataFrame:
    facts = fact_rows(stream)
    p, rj = F.col("produced_qty"), F.col("rejected_qty")
    return facts.where((p > 0) | (rj > 0)).select(
        "seq", "doc_date", "cust_code", "department_name", "machine_code", "operation_code",
        "produced_qty", "rejected_qty",
        r.percent_if_positive("rejected_qty", p.cast("long") + rj.cast("long"), 2).alias("rejection_rate_percent"),
        "total_value", quality_grade().alias("quality_grade"),
    )


def grade_stream(stream: DataFrame, out: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append graded records to parquet files at ``out``, each exactly once."""
    return append_stream(graded_records(stream), out, checkpoint, available_now=available_now)


# --- customer dimension ----------------------------------------------------------------

def current_snapshot(spark: SparkSession, base: str, initial: DataFrame | None = None, schema=None) -> DataFrame | None:
    """The latest committed snapshot under ``base``, or ``initial`` before any."""
    return _snapshot_before(spark, base, None, initial, schema)


def _snapshot_before(spark, base, batch_id, initial, schema):
    commits = _commits(spark, base)
    if batch_id is not None:
        commits = commits.where(F.col(BATCH) < batch_id)
    row = commits.orderBy(F.col(BATCH).desc()).limit(1).collect()
    if not row:
        return initial
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(row[0]["snapshot"])


def _publish(spark: SparkSession, df: DataFrame, base: str, batch_id: int) -> str:
    """Write ``df`` as a new snapshot folder and commit it for ``batch_id``."""
    attempt = _new_attempt()
    path = f"{base}/snapshots/{BATCH}={batch_id:08d}-{attempt}"
    sized(df).write.mode("errorifexists").parquet(path)
    _commit(spark, base, batch_id, attempt, snapshot=path)
    return path


def upsert_customers_stream(
    stream: DataFrame, master: DataFrame, base: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the customer dimension current: after each batch, the codes of the
    batch overwrite the previous snapshot (latest seq wins, NULLs included),
    and the new snapshot is published.  Snapshots are never rewritten in place;
    a replayed batch writes and commits a new folder, which then wins."""
    spark = stream.sparkSession
    schema = CUSTOMERS.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = _snapshot_before(spark, base, batch_id, master, schema)
        merged = merge_into_master(prev, latest_by_code(batch, CUSTOMERS), CUSTOMERS.key, change=None)
        _publish(spark, merged, base, batch_id)

    return _run(
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), available_now=available_now
    )


# --- days that close ------------------------------------------------------------------------

#: How far rows may arrive out of order before a day closes too early for them.
DISORDER = "1 hour"
_DAY_STATE = "n_records long, produced_qty long, rejected_qty long"
_DAY = f"key string, production_date date, {_DAY_STATE}"


def heartbeat(spark: SparkSession, at: dt.datetime) -> DataFrame:
    """A feed row that holds nothing but its time of arrival.

    Sent to a stream, it tells that time has passed, so that days close while the
    plant stands still.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in FEED_SCHEMA.fields])
    return spark.createDataFrame([tuple(at if f.name == "arrived_at" else None for f in schema.fields)], schema)


def closed_days(stream: DataFrame, key: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per ``key`` value and document date, the facts and units of each day that has closed, once.

    A day closes at 00:00 UTC of its date + ``lateness_days``; facts that arrive later
    are left out.  An open day is three numbers in the state store with a timer on the
    time of arrival.  When the timer fires, the day's row is emitted and its state
    removed, so the state holds the open days only.
    """
    keep, in_time = keep_condition(), before_day_start("arrived_at", parse_doc_date("doc_date"), lateness_days)
    beat = F.col("seq").isNull() & F.col("doc_num").isNull()
    value = F.when(F.col(key) != "", F.col(key)) if key in CODE_COLUMNS else F.col(key)
    units = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("produced_qty", "rejected_qty")]
    rows = stream.withWatermark("arrived_at", DISORDER).where((keep & in_time) | beat)
    rows = rows.select(value.alias("key"), parse_doc_date("doc_date").alias("production_date"), "arrived_at", *units)

    def follow(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        day = group[1]
        if state.hasTimedOut:
            total = state.get
            state.remove()
            yield pd.DataFrame([(*group, *total)], columns=["key", "production_date", "n_records", "produced_qty", "rejected_qty"])
            return
        if day is None:  # heartbeats
            return
        n, produced, rejected = state.get if state.exists else (0, 0, 0)
        for part in parts:
            n, produced, rejected = n + len(part), produced + int(part.produced_qty.sum()), rejected + int(part.rejected_qty.sum())
        state.update((n, produced, rejected))
        state.setTimeoutTimestamp(((day - dt.date(1970, 1, 1)).days + lateness_days) * 86_400_000)

    return rows.groupBy("key", "production_date").applyInPandasWithState(follow, _DAY, _DAY_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def append_stream(rows: DataFrame, out: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to parquet files at ``out`` through Spark's file
    sink, whose commit log makes each row appear exactly once."""
    return _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out), available_now=available_now)


def daily_kpis(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("production_date"), F.col("key").alias("department_name"), "n_records", "produced_qty", "rejected_qty",
        r.pooled_rate("rejected_qty", "produced_qty").alias("rejection_rate_percent"),
    )


def machine_alerts(totals: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Machine-days whose share R/(P+R) is above ``threshold``, compared exactly."""
    p = r.as_int_decimal("produced_qty")
    rj = r.as_int_decimal("rejected_qty")
    t = p + rj
    return totals.where(F.col("key").isNotNull() & (t > 0) & (rj / t > F.lit(threshold).cast("decimal(4,2)"))).select(
        F.col("key").alias("machine_code"), "production_date", "produced_qty", "rejected_qty",
        r.pooled_rate("rejected_qty", "produced_qty").alias("rejection_rate_percent"),
    )


# --- headline KPIs -------------------------------------------------------------------------

KPI_STATE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("p", T.LongType()),
        T.StructField("r", T.LongType()),
        T.StructField("v", T.DecimalType(22, 2)),
        T.StructField("rate_sum", T.DecimalType(38, 12)),
        T.StructField("eff_sum", T.DecimalType(38, 12)),
    ]
)


def _kpi_state(facts: DataFrame) -> DataFrame:
    """State rows: one 'totals' row of sums, and one row per distinct code of
    each kind ('cust', 'item', 'emp'), which the exact distinct counts need."""
    totals = facts.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("produced_qty").cast("long")).alias("p"),
        F.sum(F.col("rejected_qty").cast("long")).alias("r"),
        F.sum("total_value").cast("decimal(22,2)").alias("v"),
        F.sum(r.rate_term("rejected_qty", "produced_qty")).cast("decimal(38,12)").alias("rate_sum"),
        F.sum(r.rate_term("produced_qty", "wo_qty")).cast("decimal(38,12)").alias("eff_sum"),
    ).select(F.lit("totals").alias("kind"), F.lit(None).cast("string").alias("code"), "*")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in KPI_STATE_SCHEMA.fields[2:]]
    codes = None
    for kind, col in (("cust", "cust_code"), ("item", "item_code"), ("emp", "emp_code")):
        part = facts.where(F.col(col).isNotNull()).select(F.lit(kind).alias("kind"), F.col(col).alias("code"), *nulls)
        codes = part if codes is None else codes.unionByName(part)
    return totals.unionByName(codes)


def _merge_kpi_state(prev: DataFrame, batch: DataFrame) -> DataFrame:
    both = prev.unionByName(batch)
    totals = both.where(F.col("kind") == "totals").groupBy("kind", "code").agg(
        *[F.sum(c).cast(KPI_STATE_SCHEMA[c].dataType).alias(c) for c in ["n", "p", "r", "v", "rate_sum", "eff_sum"]]
    )
    codes = both.where(F.col("kind") != "totals").dropDuplicates(["kind", "code"])
    return totals.unionByName(codes)


def kpi_row(state: DataFrame) -> DataFrame:
    """The manufacturing_kpis row from the state; distinct counts are exact."""
    n = F.coalesce(F.sum("n"), F.lit(0))
    agg = state.agg(
        n.alias("total_orders"),
        F.count_if(F.col("kind") == "cust").alias("unique_customers"),
        F.count_if(F.col("kind") == "item").alias("unique_items"),
        F.count_if(F.col("kind") == "emp").alias("active_employees"),
        F.sum("p").alias("total_production"),
        F.sum("r").alias("total_rejections"),
        F.sum("v").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("rate_sum").alias("_rs"),
        F.sum("eff_sum").alias("_es"),
    )
    d = F.col("total_orders").cast("decimal(20,0)")
    return agg.select(
        F.col("total_orders").cast("long"), F.col("unique_customers").cast("long"),
        F.col("unique_items").cast("long"), F.col("active_employees").cast("long"),
        F.col("total_production").cast("long"), F.col("total_rejections").cast("long"), "total_revenue",
        F.when(F.col("total_orders") > 0, F.round(F.col("_rs") / d, 8).cast("double")).alias("avg_rejection_rate"),
        F.when(F.col("total_orders") > 0, F.round(F.col("_es") / d, 8).cast("double")).alias("avg_efficiency"),
    )


def kpi_stream(stream: DataFrame, base: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep the headline KPI row current: after each batch, merge the batch's
    sums and distinct codes into the state snapshot and publish the KPI row.

    The state is one row of sums plus the set of distinct codes, bounded by
    the number of customers, items and employees."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        empty = spark.createDataFrame([], KPI_STATE_SCHEMA)
        prev = _snapshot_before(spark, f"{base}/state", batch_id, empty, KPI_STATE_SCHEMA)
        state = _merge_kpi_state(prev, _kpi_state(fact_rows(batch)))
        path = _publish(spark, state, f"{base}/state", batch_id)
        _publish(spark, kpi_row(spark.read.schema(KPI_STATE_SCHEMA).parquet(path)), base, batch_id)

    return _run(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), available_now=available_now)
