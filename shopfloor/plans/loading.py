"""Load jobs: dimensions, facts, master upserts, full and incremental star loads,
the strict gate, row ids, report views and the dashboard extract.

Jobs that write take an output folder; called as ``job(spark, folder)`` they
write under a new folder inside the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.dates import utc_date
from shopfloor.operators import checks
from shopfloor.operators import reports as rep
from shopfloor.operators.dimensions import add_departments, department_names, latest_by_code, merge_into_master
from shopfloor.operators.facts import CODE_COLUMNS, fact_rows, keep_condition, load_production_records, quarantine_rows
from shopfloor.operators.ids import add_row_id, assign_ids
from shopfloor.plans.star import build_star, merged_dimensions, stored_dimensions
from shopfloor.schema import CODE_DIMENSIONS, CUSTOMERS, EMPLOYEES, ITEMS, MACHINES, OPERATIONS
from shopfloor.session import sized, stored, work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables

# --- dimensions and facts from the feed alone ---------------------------------


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_code(Tables(spark, folder).feed(), CUSTOMERS)


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_code(Tables(spark, folder).feed(), EMPLOYEES)


def load_items(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_code(Tables(spark, folder).feed(), ITEMS)


def load_machines(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_code(Tables(spark, folder).feed(), MACHINES)


def load_operations(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_code(Tables(spark, folder).feed(), OPERATIONS)


def load_departments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return add_departments(t.feed(), t.master("department_master"))


def load_production_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_production_records(Tables(spark, folder).feed())


# --- master upserts -------------------------------------------------------------


def upsert_master(spark: SparkSession, feed: DataFrame, master: DataFrame, dim, out: str) -> DataFrame:
    """Merge the feed's dimension rows into ``master`` and write the result as
    a new snapshot at ``out``; the input master is never written."""
    merged = merge_into_master(master, latest_by_code(feed, dim), dim.key)
    sized(merged).write.mode("errorifexists").parquet(out)
    schema = T.StructType([*dim.schema.fields, T.StructField("change", T.StringType())])
    return spark.read.schema(schema).parquet(out)


def _upsert_job(spark: SparkSession, folder: str, dim) -> DataFrame:
    t = Tables(spark, folder)
    return upsert_master(spark, t.feed(), t.master(dim.master), dim, work_dir(spark, f"{dim.master}-snapshot"))


def upsert_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, CUSTOMERS)


def upsert_employee_master(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, EMPLOYEES)


def upsert_item_master(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, ITEMS)


def upsert_machine_master(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, MACHINES)


def upsert_operation_master(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert_job(spark, folder, OPERATIONS)


# --- full rebuild -----------------------------------------------------------------


def load_star_full_to(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Rebuild all seven tables at ``out`` from the feed and validate them.

    Dimensions are written before facts; a re-run publishes a new version of
    every table.  The unique-key, not-null and type reports on what was written
    are kept beside them in ``quality_report``.  Returns the facts as read back.
    """
    star = build_star(feed)
    version = star_io.write_star(star.tables(), out)
    written = star_io.read_star(spark, out)
    report = (
        checks.check_unique_keys(written)
        .unionByName(checks.check_required(written))
        .unionByName(checks.check_types(feed))
    )
    sized(report).write.parquet(f"{version}/quality_report")
    return written["production_records"]


def load_star_full(spark: SparkSession, folder: str) -> DataFrame:
    return load_star_full_to(spark, Tables(spark, folder).feed(), work_dir(spark, "star-full"))


# --- incremental load in arrival batches --------------------------------------------

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.IntegerType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("batch_month", T.DateType()),
        T.StructField("max_seq", T.LongType()),
        T.StructField("max_record_id", T.LongType()),
        T.StructField("snapshot", T.StringType()),
    ]
)

# Month of arrival, which makes a row's batch.
BATCH_MONTH = "batch_month"

# One snapshot folder per batch holds all six dimension tables, partitioned by
# table name, so a batch publishes its dimensions with a single write.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("per_day_cost", T.DecimalType(10, 2)),
        T.StructField("department_id", T.LongType()),
        T.StructField("table", T.StringType()),
    ]
)
# Snapshot column of each table column.
SNAPSHOT_COLUMNS = {
    "customers": {"cust_code": "code", "cust_name": "name", "buyer": "buyer"},
    "employees": {"emp_code": "code", "emp_name": "name"},
    "items": {"item_code": "code", "item_name": "name"},
    "machines": {"machine_code": "code", "per_day_cost": "per_day_cost"},
    "operations": {"operation_code": "code", "operation_name": "name"},
    "departments": {"department_id": "department_id", "department_name": "name"},
}


def _to_snapshot(table: str, df: DataFrame, *by: str) -> DataFrame:
    mapping = SNAPSHOT_COLUMNS[table]
    cols = []
    for field in SNAPSHOT_SCHEMA.fields[:-1]:
        src = next((c for c, dst in mapping.items() if dst == field.name), None)
        cols.append((F.col(src) if src else F.lit(None)).cast(field.dataType).alias(field.name))
    return df.select(*by, *cols, F.lit(table).alias("table"))


def _from_snapshot(snapshot: DataFrame, table: str) -> DataFrame:
    schema = star_io.TABLE_SCHEMAS[table]
    mapping = SNAPSHOT_COLUMNS[table]
    return snapshot.where(F.col("table") == table).select(
        *[F.col(mapping[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@dataclass
class IncrementalState:
    path: str
    applied: dict  # batch -> log row

    @property
    def last(self):
        return self.applied[max(self.applied)] if self.applied else None


def _read_log(spark: SparkSession, path: str) -> IncrementalState:
    rows = star_io.read_or_empty(spark, f"{path}/_log", LOG_SCHEMA).collect()
    return IncrementalState(path, {r["batch"]: r for r in rows})


def _stacked_masters(masters: dict[str, DataFrame]) -> DataFrame:
    parts = [_to_snapshot(d.table, masters[d.master]) for d in CODE_DIMENSIONS]
    parts.append(
        _to_snapshot(
            "departments",
            masters["department_master"].select(F.col("department_id").cast("long"), "department_name"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked_latest(feed: DataFrame, *by: str) -> DataFrame:
    """The five code dimensions of a feed in snapshot layout.

    With columns ``by``, one set of dimensions for each of their values.  Each
    dimension is grouped by itself and reads its own columns only.
    """
    out = None
    for d in CODE_DIMENSIONS:
        part = _to_snapshot(d.table, latest_by_code(feed, d, *by), *by)
        out = part if out is None else out.unionByName(part)
    return out


def merge_stacked(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert stacked code-dimension rows: batch rows replace equal (table, code)."""
    attrs = [f.name for f in SNAPSHOT_SCHEMA.fields[1:-1]]
    cur = current.where(F.col("table") != "departments")
    b = batch.select("table", "code", *[F.col(a).alias(f"_b_{a}") for a in attrs], F.lit(True).alias("_in_batch"))
    j = cur.join(b, ["table", "code"], "full_outer")
    pick = F.col("_in_batch").isNotNull()
    return j.select(
        "code", *[F.when(pick, F.col(f"_b_{a}")).otherwise(F.col(a)).alias(a) for a in attrs], "table"
    )


def add_stacked_departments(current: DataFrame, part: DataFrame) -> DataFrame:
    """Departments of the current snapshot plus the batch's unseen names, which
    take the next ids in code-point order.  The window spans the department
    table only (one row per department), never the feed."""
    known = _from_snapshot(current, "departments")
    new = department_names(part).join(known.select("department_name"), "department_name", "left_anti")
    both = known.select("department_id", "department_name", F.lit(False).alias("_new")).unionByName(
        new.select(F.lit(None).cast("long").alias("department_id"), "department_name", F.lit(True).alias("_new"))
    )
    top = F.coalesce(F.max("department_id").over(Window.partitionBy(F.lit(0))), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("_new").orderBy("department_name"))
    ids = both.select(F.coalesce("department_id", top + rank).cast("long").alias("department_id"), "department_name")
    return _to_snapshot("departments", ids)


def _current_snapshot(spark: SparkSession, state: IncrementalState, masters: dict[str, DataFrame]) -> DataFrame:
    if state.last is None:
        return _stacked_masters(masters)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(state.last["snapshot"])


def load_star_incremental_to(
    spark: SparkSession, feed: DataFrame, masters: dict[str, DataFrame], out: str
) -> IncrementalState:
    """Apply the feed to the masters in calendar months of arrival, oldest first.

    Only rows later than the last committed one are applied, by ``seq``, which
    follows arrival.  A later call may so pass the grown feed or its new rows
    alone, even if the feed was cut within a month.

    Each batch upserts the five code dimensions, adds new department names
    (next ids, code-point order within the batch) and appends its facts with
    record ids continuing from the stored maximum.  A batch writes its six
    dimension tables as one new snapshot folder before its facts, tags its
    facts with a fresh attempt id, and commits by appending one row to the
    ``_log`` table.  Readers see only committed attempts, so a stop at any
    point leaves the star as of the last committed batch, and a re-run resumes
    with the first uncommitted row.

    The feed is read for all batches together: its facts are numbered and stored
    in order of arrival month and ``seq``, and the codes and department names of
    each month are stored by month.  Per batch there remain one join of the month's
    codes with the previous snapshot, one write of its facts, and the log row.
    """
    state = _read_log(spark, out)
    if state.last is not None:
        feed = feed.where(F.col("seq") > state.last["max_seq"])
    month = F.trunc(utc_date("arrived_at"), "month")
    feed = feed.withColumn(BATCH_MONTH, month)
    batches = feed.groupBy(BATCH_MONTH).agg(F.max("seq").alias("max_seq")).orderBy(BATCH_MONTH).collect()
    if not batches:
        return state
    last_id = state.last["max_record_id"] if state.last is not None else 0
    codes = _stored_by_month(stacked_latest(feed, BATCH_MONTH), "batch-codes")
    names = stored(feed.select(BATCH_MONTH, "department_name").distinct(), "batch-departments")
    rows = fact_rows(feed).withColumn(BATCH_MONTH, month).drop("arrived_at")
    numbered = assign_ids(rows, [BATCH_MONTH, "seq"], "record_id", last_id + 1)
    n_facts = {r[BATCH_MONTH]: r["count"] for r in numbered.groupBy(BATCH_MONTH).count().collect()}
    for batch, arrived in enumerate(batches, start=max(state.applied, default=0) + 1):
        attempt = uuid.uuid4().hex[:12]
        in_batch = F.col(BATCH_MONTH).eqNullSafe(F.lit(arrived[BATCH_MONTH]).cast("date"))
        current = _current_snapshot(spark, state, masters)
        snapshot_df = merge_stacked(current, codes.where(in_batch)).unionByName(
            add_stacked_departments(current, names.where(in_batch))
        )
        snapshot = f"{out}/dimensions/batch={batch:05d}-{attempt}"
        snapshot_df.write.partitionBy("table").parquet(snapshot)
        facts = (
            numbered.where(in_batch)
            .withColumn("created_at", F.current_timestamp())
            .withColumn("load_batch", F.lit(batch))
            .withColumn("load_attempt", F.lit(attempt))
        )
        star_io.write_facts(facts, f"{out}/production_records", mode="append", extra=["load_batch", "load_attempt"])
        last_id += n_facts.get(arrived[BATCH_MONTH], 0)
        _commit_batch(spark, state, (batch, attempt, arrived[BATCH_MONTH], arrived["max_seq"], last_id, snapshot))
    return state


def _stored_by_month(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` in a folder per arrival month, so that a batch reads its own only."""
    path = work_dir(rows.sparkSession, name)
    sized(rows, BATCH_MONTH).write.partitionBy(BATCH_MONTH).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _commit_batch(spark: SparkSession, state: IncrementalState, row: tuple) -> None:
    spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(f"{state.path}/_log")
    state.applied[row[0]] = dict(zip(LOG_SCHEMA.fieldNames(), row))


def _committed_facts(spark: SparkSession, out: str, attempts: set) -> DataFrame:
    extra = T.StructType([T.StructField("load_batch", T.IntegerType()), T.StructField("load_attempt", T.StringType())])
    facts = star_io.read_facts(spark, f"{out}/production_records", extra)
    keys = spark.createDataFrame(sorted(attempts), "load_batch int, load_attempt string")
    # One row per committed batch: bounded by the number of batches.
    return facts.join(F.broadcast(keys), ["load_batch", "load_attempt"], "left_semi")


def incremental_star(spark: SparkSession, state: IncrementalState) -> dict[str, DataFrame]:
    """The star as of the last committed batch."""
    if state.last is None:
        raise ValueError("no batch has been committed")
    snap = spark.read.schema(SNAPSHOT_SCHEMA).parquet(state.last["snapshot"])
    out = {t: _from_snapshot(snap, t) for t in SNAPSHOT_COLUMNS}
    committed = {(r["batch"], r["attempt"]) for r in state.applied.values()}
    out["production_records"] = _committed_facts(spark, state.path, committed).drop("load_batch", "load_attempt")
    return out


def incremental_report(feed: DataFrame, masters: dict[str, DataFrame], star: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before (in the master), updated (master keys the feed
    carries), inserted (new keys or facts) and after (rows of the stored star).

    One grouping by table and key counts the rows of masters, feed and star;
    the fact figures come from the committed facts.
    """
    key = F.when(F.col("table") == "departments", F.col("name")).otherwise(F.col("code")).alias("key")

    def marked(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("table", key, *[F.lit(int(side == s)).alias(s) for s in ("before", "fed", "after")])

    stored_rows = None
    for table in SNAPSHOT_COLUMNS:
        part = _to_snapshot(table, star[table])
        stored_rows = part if stored_rows is None else stored_rows.unionByName(part)
    rows = marked(_stacked_masters(masters), "before").unionByName(marked(stored_rows, "after"))
    fed = stacked_latest(feed).select("table", "code", F.lit(None).cast("string").alias("name"))
    keys = rows.unionByName(marked(fed, "fed"))
    keys = keys.groupBy("table", "key").agg(*[F.sum(c).alias(c) for c in ("before", "fed", "after")])
    known = F.col("before") > 0
    tables = keys.groupBy(F.col("table").alias("table_name")).agg(
        F.sum("before").alias("rows_before"),
        F.count_if(known & (F.col("fed") > 0)).alias("rows_updated"),
        F.sum(F.when(~known, F.col("after")).otherwise(0)).alias("rows_inserted"),
        F.sum("after").alias("rows_after"),
    )
    n = F.count(F.lit(1))
    zero = F.lit(0).cast("long")
    facts = star["production_records"].agg(
        F.lit("production_records").alias("table_name"), zero.alias("rows_before"), zero.alias("rows_updated"),
        n.alias("rows_inserted"), n.alias("rows_after"),
    )
    return tables.unionByName(facts)


def load_star_incremental(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    feed, masters = t.feed(), t.masters()
    state = load_star_incremental_to(spark, feed, masters, work_dir(spark, "star-incremental"))
    return incremental_report(feed, masters, incremental_star(spark, state))


# --- the star of the incremental load, computed in one pass -------------------------


def incremental_departments(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Department ids as the monthly incremental load assigns them.

    A new name gets its id in the batch (arrival month, UTC) of its first feed
    row; within a batch, in code-point order of name; ids continue from the
    master's maximum.  Equal to running the batches, without running them.
    """
    top = master.agg(F.max("department_id")).first()[0] or 0
    first = (
        feed.where(F.col("department_name").isNotNull() & (F.col("department_name") != ""))
        .groupBy("department_name")
        .agg(F.min(F.trunc(utc_date("arrived_at"), "month")).alias("_m"))
        .join(master.select("department_name"), "department_name", "left_anti")
        .withColumn("_order", F.concat(F.date_format("_m", "yyyyMM"), F.lit("\u0000"), F.col("department_name")))
    )
    new = assign_ids(first, "_order", "department_id", top + 1).select("department_id", "department_name")
    return master.select(F.col("department_id").cast("long"), "department_name").unionByName(new)


def incremental_star_tables(feed: DataFrame, masters: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        **merged_dimensions(feed, masters),
        "departments": incremental_departments(feed, masters["department_master"]),
        "production_records": load_production_records(feed),
    }


ROW_ID_KEYS = {
    "customers": "cust_code",
    "employees": "emp_code",
    "items": "item_code",
    "machines": "machine_code",
    "operations": "operation_code",
    "departments": "department_id",
    "production_records": "record_id",
}


def row_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, key_value) for every row of every table, ids 1..n in key order."""
    out = None
    for table, key in ROW_ID_KEYS.items():
        part = add_row_id(tables[table].select(key), key).select(
            F.lit(table).alias("table_name"), "id", F.col(key).cast("string").alias("key_value")
        )
        out = part if out is None else out.unionByName(part)
    return out


def add_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return row_ids(incremental_star_tables(t.feed(), t.masters()))


# --- strict load gate ----------------------------------------------------------------


class StrictLoadError(RuntimeError):
    """Raised by a strict load when a declared constraint is broken."""

    def __init__(self, report):
        self.report = report
        failed = [r["rule"] for r in report if not r["passed"]]
        super().__init__(f"strict load refused; broken rules: {', '.join(failed)}")


def gate_report(feed: DataFrame) -> DataFrame:
    """One row per rule with its violation count and whether it passed."""
    star = build_star(feed).tables()
    nn = checks.check_required(star).agg(F.sum("n_rows").alias("n")).select(F.lit("not_null").alias("rule"), "n")
    un = checks.check_unique_keys(star).agg(F.sum("n_rows").alias("n")).select(F.lit("unique").alias("rule"), "n")
    ty = checks.check_types(feed).agg(F.sum("n_rows").alias("n")).select(F.lit("type").alias("rule"), "n")
    blank = None
    for c in CODE_COLUMNS:
        cond = F.col(c) == ""
        blank = cond if blank is None else (blank | cond)
    fk = feed.where(keep_condition() & F.coalesce(blank, F.lit(False))).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("foreign_key").alias("rule"), "n"
    )
    out = nn.unionByName(un).unionByName(ty).unionByName(fk)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("rule", n.alias("n_violations"), (n == 0).alias("passed"))


def strict_load(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Load the star at ``out`` only when every rule passes; otherwise write
    nothing and raise :class:`StrictLoadError` carrying the report rows."""
    report = gate_report(feed).collect()
    if not all(r["passed"] for r in report):
        raise StrictLoadError(report)
    return load_star_full_to(spark, feed, out)


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's report; the star is written only when every rule passed."""
    feed = Tables(spark, folder).feed()
    report = gate_report(feed)
    rows = report.collect()
    if all(r["passed"] for r in rows):
        load_star_full_to(spark, feed, work_dir(spark, "star-strict"))
    return spark.createDataFrame(rows, report.schema)


# --- publishing views and the dashboard extract ------------------------------------------

FINAL_VIEWS = [
    "manufacturing_dashboard",
    "quality_metrics",
    "production_summary",
    "machine_utilization",
    "manufacturing_kpis",
    "daily_production_summary",
    "customer_analysis",
    "customer_summary",
    "monthly_production_trends",
    "department_performance",
    "quality_analysis",
]


def report_views(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven final report names over a star; the later definition of a
    name that was defined twice is the one published."""
    facts = star["production_records"]
    dims = {k: star[k] for k in ["customers", "employees", "items", "machines", "operations"]}
    return {
        "manufacturing_dashboard": rep.manufacturing_dashboard(facts, dims),
        "quality_metrics": rep.quality_metrics(facts, dims),
        "production_summary": rep.production_summary(facts, dims),
        "machine_utilization": rep.machine_utilization(facts, dims),
        "manufacturing_kpis": rep.manufacturing_kpis(facts),
        "daily_production_summary": rep.daily_production_summary(facts),
        "customer_analysis": rep.customer_analysis(facts, dims["customers"]),
        "customer_summary": rep.customer_summary(facts),
        "monthly_production_trends": rep.monthly_production_trends(facts),
        "department_performance": rep.department_performance(facts),
        "quality_analysis": rep.quality_analysis(facts),
    }


def register_views(spark: SparkSession, star: dict[str, DataFrame]) -> list[str]:
    """Register each final report name as a temporary view, replacing any
    earlier registration of that name."""
    views = report_views(star)
    for name in FINAL_VIEWS:
        views[name].createOrReplaceTempView(name)
    return list(FINAL_VIEWS)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, n_rows) by querying each registered name through SQL, as one job."""
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, COUNT(*) AS n_rows FROM {n}" for n in names)
    return spark.sql(sql)


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star once and publish the reports as views over its tables."""
    t = Tables(spark, folder)
    out = work_dir(spark, "star-views")
    star_io.write_star(build_star(t.feed(), t.masters()).tables(), out)
    return view_row_counts(spark, register_views(spark, star_io.read_star(spark, out)))


def export_extract(spark: SparkSession, dashboard: DataFrame, out: str, name: str | None = None) -> DataFrame:
    """Write the dashboard rows partitioned by production year and month.

    Each run writes a whole new folder under ``out`` (:func:`newest_extract`), which any
    parquet reader can read by itself; months that an earlier run wrote and this one
    lacks are gone from it.  ``name`` is a view that always shows the newest folder.
    Adaptive execution splits large months over tasks.  Returns one row per written
    partition with its row count and value, read back.
    """
    months = ["production_year", "production_month"]
    folder = star_io.publish(spark, out, dashboard.hint("rebalance", *months).write.partitionBy(*months).parquet)
    if name:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(dashboard.columns)} FROM parquet.`{folder}`")
    back = read_extract(spark, out, dashboard.schema)
    return back.groupBy("production_year", "production_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total_value").cast("decimal(22,2)").alias("total_value")
    )


def newest_extract(spark: SparkSession, out: str) -> str:
    """The folder of the newest extract under ``out``."""
    return star_io.published(spark, out)[1]


def read_extract(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest extract at ``out``."""
    return spark.read.schema(schema).parquet(newest_extract(spark, out))


def export_dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    feed = t.feed()
    dims = stored_dimensions(feed, t.masters())
    dashboard = rep.manufacturing_dashboard(load_production_records(feed), dims)
    return export_extract(spark, dashboard, work_dir(spark, "dashboard-extract"))


def quarantine_table(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Write the quarantine rows as their own table and read them back."""
    sized(quarantine_rows(feed)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

