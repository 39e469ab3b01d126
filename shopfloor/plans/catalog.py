"""The stored star and its reports as names in Spark's catalog.

The reports are SQL views over the stored tables, so they outlive the session that
publishes them: any session of the same catalog can query them by name.  With a
persistent metastore that includes later applications; without one,
:func:`open_star` gives a new application the same names from the storage location
alone.  The views read the tables each time, never the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans.loading import incremental_star_tables
from shopfloor.schema import FACT_COLUMNS
from shopfloor.session import work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables


def _int(c: str) -> str:
    return f"CAST({c} AS DECIMAL(20,0))"


def _percent(n: str, d: str, places: int, otherwise: str = "0.0D", when: str = ">") -> str:
    """100 * n / d rounded to ``places`` where d is positive (or, with ``<>``, not 0)."""
    return f"CASE WHEN ({d}) {when} 0 THEN CAST(ROUND({_int(n)} * 100 / {_int(d)}, {places}) AS DOUBLE) ELSE {otherwise} END"


def _term(n: str, d: str, when: str, otherwise: str) -> str:
    """A record's unrounded percentage, as a term of a mean."""
    return f"CASE WHEN {d} {when} 0 THEN CAST({_int(n)} * 100 / {_int(d)} AS DECIMAL(32,12)) ELSE {otherwise} END"


def _mean(total: str, n: str, places: int) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST(ROUND({total} / {_int(n)}, {places}) AS DOUBLE) END"


_ZERO = "CAST(0 AS DECIMAL(32,12))"
_REJECTION = _term("rejected_qty", "produced_qty", ">", _ZERO)
_EFFICIENCY = _term("produced_qty", "wo_qty", ">", _ZERO)
_POOLED = _percent("SUM(rejected_qty)", "SUM(CAST(produced_qty AS BIGINT) + rejected_qty)", 2, "NULL", "<>")
_VALUE = "CAST(SUM(total_value) AS DECIMAL(22,2))"
_MEAN_VALUE = f"{_VALUE} / {_int('COUNT(total_value)')}"
_SHARE = f"{_int('rejected_qty')} / ({_int('produced_qty')} + {_int('rejected_qty')})"

#: The reports by name, over the tables of the star.
REPORT_VIEWS = {
    "manufacturing_dashboard": f"""
SELECT f.record_id, f.doc_num, f.doc_date, c.cust_name, c.buyer, e.emp_name, i.item_name, m.machine_code, m.per_day_cost AS machine_cost, o.operation_name,
  f.department_name, f.designer, f.delivery_period, f.press_qty, f.processed_qty, f.produced_qty, f.rejected_qty, f.today_manufactured_qty, f.total_qty,
  f.wo_qty, f.total_value, f.repeat_order, {_percent('f.rejected_qty', 'f.produced_qty', 4)} AS rejection_rate_percent,
  {_percent('f.produced_qty', 'f.wo_qty', 4)} AS production_efficiency_percent,
  CASE WHEN f.total_qty > 0 THEN CAST(ROUND(CAST(f.total_value AS DECIMAL(22,2)) / {_int('f.total_qty')}, 6) AS DOUBLE) ELSE 0.0D END AS value_per_unit,
  YEAR(f.doc_date) AS production_year, MONTH(f.doc_date) AS production_month, DATE_FORMAT(f.doc_date, 'MMMM') AS production_month_name,
  DATE_FORMAT(f.doc_date, 'EEEE') AS production_day_name
FROM production_records f LEFT JOIN customers c ON c.cust_code = f.cust_code LEFT JOIN employees e ON e.emp_code = f.emp_code
  LEFT JOIN items i ON i.item_code = f.item_code LEFT JOIN machines m ON m.machine_code = f.machine_code
  LEFT JOIN operations o ON o.operation_code = f.operation_code""",
    "quality_metrics": f"""
WITH codes AS (SELECT cust_code, item_code, operation_code, department_name, SUM(CAST(produced_qty AS BIGINT)) AS p, SUM(CAST(rejected_qty AS BIGINT)) AS r,
    SUM({_term('rejected_qty', 'produced_qty', '<>', 'NULL')}) AS rates, COUNT_IF(produced_qty <> 0) AS n_rates, COUNT(*) AS n
  FROM production_records GROUP BY cust_code, item_code, operation_code, department_name)
SELECT c.cust_name, i.item_name, o.operation_name, f.department_name, SUM(f.p) AS total_produced, SUM(f.r) AS total_rejected,
  {_mean('SUM(f.rates)', 'SUM(f.n_rates)', 8)} AS avg_rejection_rate, SUM(f.n) AS total_orders
FROM codes f LEFT JOIN customers c ON c.cust_code = f.cust_code LEFT JOIN items i ON i.item_code = f.item_code
  LEFT JOIN operations o ON o.operation_code = f.operation_code
GROUP BY c.cust_name, i.item_name, o.operation_name, f.department_name""",
    "production_summary": f"""
WITH codes AS (SELECT doc_date, department_name, emp_code, item_code, SUM(CAST(produced_qty AS BIGINT)) AS p, SUM(CAST(rejected_qty AS BIGINT)) AS r, {_VALUE} AS v
  FROM production_records GROUP BY doc_date, department_name, emp_code, item_code)
SELECT f.doc_date AS production_date, f.department_name, e.emp_name, SUM(f.p) AS daily_production, SUM(f.r) AS daily_rejections,
  CAST(SUM(f.v) AS DECIMAL(22,2)) AS daily_value, COUNT(DISTINCT f.item_code) AS unique_items_produced
FROM codes f LEFT JOIN employees e ON e.emp_code = f.emp_code GROUP BY f.doc_date, f.department_name, e.emp_name""",
    "machine_utilization": f"""
WITH codes AS (SELECT machine_code, operation_code, COUNT(*) AS n, SUM(CAST(produced_qty AS BIGINT)) AS p, {_VALUE} AS v
  FROM production_records GROUP BY machine_code, operation_code)
SELECT m.machine_code, m.per_day_cost, o.operation_name, SUM(f.n) AS total_operations, SUM(f.p) AS total_units_produced,
  CAST(SUM(f.v) AS DECIMAL(22,2)) AS total_value_generated, CAST(ROUND({_int('SUM(f.p)')} / {_int('SUM(f.n)')}, 4) AS DOUBLE) AS avg_units_per_operation
FROM codes f LEFT JOIN machines m ON m.machine_code = f.machine_code LEFT JOIN operations o ON o.operation_code = f.operation_code
GROUP BY m.machine_code, m.per_day_cost, o.operation_name""",
    "manufacturing_kpis": f"""
SELECT COUNT(*) AS total_orders, COUNT(DISTINCT cust_code) AS unique_customers, COUNT(DISTINCT item_code) AS unique_items,
  COUNT(DISTINCT emp_code) AS active_employees, SUM(CAST(produced_qty AS BIGINT)) AS total_production, SUM(CAST(rejected_qty AS BIGINT)) AS total_rejections,
  {_VALUE} AS total_revenue, {_mean(f'SUM({_REJECTION})', 'COUNT(*)', 8)} AS avg_rejection_rate, {_mean(f'SUM({_EFFICIENCY})', 'COUNT(*)', 8)} AS avg_efficiency
FROM production_records""",
    "daily_production_summary": f"""
SELECT doc_date AS production_date, cust_code, department_name, COUNT(*) AS total_records, SUM(CAST(produced_qty AS BIGINT)) AS total_produced,
  SUM(CAST(rejected_qty AS BIGINT)) AS total_rejected, SUM(CAST(today_manufactured_qty AS BIGINT)) AS daily_manufactured, {_VALUE} AS total_value,
  CAST(ROUND({_MEAN_VALUE}, 6) AS DOUBLE) AS avg_value
FROM production_records GROUP BY doc_date, cust_code, department_name""",
    "customer_analysis": f"""
WITH codes AS (SELECT cust_code, COUNT(*) AS n, {_VALUE} AS v, SUM(CAST(produced_qty AS BIGINT)) AS p, SUM({_REJECTION}) AS rates, MAX(doc_date) AS last_day,
    COUNT(DISTINCT item_code) AS items FROM production_records WHERE cust_code IS NOT NULL GROUP BY cust_code)
SELECT c.cust_name, c.buyer, COALESCE(f.n, 1L) AS total_orders, f.v AS total_revenue, f.p AS total_units,
  CASE WHEN f.n IS NULL THEN 0.0D ELSE CAST(ROUND(f.rates / {_int('f.n')}, 8) AS DOUBLE) END AS avg_rejection_rate, f.last_day AS last_order_date,
  COALESCE(f.items, 0L) AS unique_items_ordered
FROM customers c LEFT JOIN codes f ON f.cust_code = c.cust_code ORDER BY total_revenue DESC NULLS LAST""",
    "customer_summary": f"""
SELECT cust_code, COUNT(*) AS total_orders, SUM(CAST(produced_qty AS BIGINT)) AS total_production, SUM(CAST(rejected_qty AS BIGINT)) AS total_rejected,
  {_VALUE} AS total_business_value, CAST(ROUND({_MEAN_VALUE}, 6) AS DOUBLE) AS avg_order_value
FROM production_records GROUP BY cust_code""",
    "monthly_production_trends": f"""
SELECT YEAR(doc_date) AS year, MONTH(doc_date) AS month, DATE_FORMAT(doc_date, 'MMMM') AS month_name, COUNT(*) AS total_operations,
  SUM(CAST(produced_qty AS BIGINT)) AS total_produced, SUM(CAST(rejected_qty AS BIGINT)) AS total_rejected, {_VALUE} AS monthly_revenue,
  CAST(ROUND({_MEAN_VALUE}, 2) AS DOUBLE) AS avg_order_value
FROM production_records GROUP BY YEAR(doc_date), MONTH(doc_date), DATE_FORMAT(doc_date, 'MMMM') ORDER BY year, month""",
    "department_performance": f"""
SELECT department_name, COUNT(*) AS total_operations, COUNT(DISTINCT cust_code) AS unique_customers, COUNT(DISTINCT emp_code) AS unique_employees,
  SUM(CAST(produced_qty AS BIGINT)) AS total_produced, SUM(CAST(rejected_qty AS BIGINT)) AS total_rejected, {_POOLED} AS rejection_rate_percent,
  {_VALUE} AS department_revenue
FROM production_records WHERE department_name IS NOT NULL GROUP BY department_name""",
    "quality_analysis": f"""
SELECT doc_date, cust_code, department_name, machine_code, operation_code, produced_qty, rejected_qty,
  {_percent('rejected_qty', 'CAST(produced_qty AS BIGINT) + rejected_qty', 2)} AS rejection_rate_percent, total_value,
  CASE WHEN rejected_qty = 0 THEN 'Perfect' WHEN CAST(produced_qty AS BIGINT) + rejected_qty = 0 THEN 'Critical' WHEN {_SHARE} <= 0.05 THEN 'Excellent'
    WHEN {_SHARE} <= 0.10 THEN 'Good' WHEN {_SHARE} <= 0.20 THEN 'Needs Improvement' ELSE 'Critical' END AS quality_grade
FROM production_records WHERE produced_qty > 0 OR rejected_qty > 0""",
}
#: The column of produced units of each report.
PRODUCED = {
    "manufacturing_dashboard": "produced_qty", "quality_metrics": "total_produced", "production_summary": "daily_production",
    "machine_utilization": "total_units_produced", "manufacturing_kpis": "total_production", "daily_production_summary": "total_produced",
    "customer_analysis": "total_units", "customer_summary": "total_production", "monthly_production_trends": "total_produced",
    "department_performance": "total_produced", "quality_analysis": "produced_qty",
}


def _in(database: str, sql: str) -> str:
    """``sql`` with the star's tables named in ``database``."""
    for table in [*star_io.TABLE_SCHEMAS, "production_records"]:
        for word in ("FROM", "JOIN"):
            sql = sql.replace(f"{word} {table} ", f"{word} {database}.{table} ").replace(f"{word} {table}\n", f"{word} {database}.{table}\n")
            if sql.endswith(f"{word} {table}"):
                sql = sql[: -len(table)] + f"{database}.{table}"
    return sql


def open_star(spark: SparkSession, base: str, database: str) -> list[str]:
    """Name the newest star stored at ``base``, and its reports, in ``database``.

    Replaces earlier definitions of these names, in any session.  Returns the names
    of the reports.
    """
    newest = star_io.published(spark, base)
    if newest is None:
        raise ValueError(f"no star has been published at {base}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = {t: schema.fieldNames() for t, schema in star_io.TABLE_SCHEMAS.items()} | {"production_records": FACT_COLUMNS}
    for table, names in columns.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT {', '.join(names)} FROM parquet.`{newest[1]}/{table}`")
    for name, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {_in(database, sql)}")
    return list(REPORT_VIEWS)


def publish_star(spark: SparkSession, tables: dict[str, DataFrame], base: str, database: str) -> list[str]:
    """Store the star's tables as a new version at ``base`` and point the names in ``database`` to it."""
    star_io.write_star(tables, base)
    return open_star(spark, base, database)


def reconciliation(spark: SparkSession, database: str) -> DataFrame:
    """Rows and produced units of each report, and the units of stored facts that it leaves out."""
    facts = f"(SELECT COALESCE(SUM(CAST(produced_qty AS BIGINT)), 0L) FROM {database}.production_records)"
    each = " UNION ALL ".join(f"SELECT '{n}' AS view_name, COUNT(*) AS n_rows, COALESCE(SUM({c}), 0L) AS produced_qty FROM {database}.{n}" for n, c in PRODUCED.items())
    return spark.sql(f"SELECT view_name, n_rows, produced_qty, {facts} - produced_qty AS unreported_qty FROM ({each})")


def stored_star_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star, publish it by name, and reconcile the reports as a later session sees them."""
    t = Tables(spark, folder)
    base = work_dir(spark, "star")
    database = base.rsplit("/", 1)[1].replace("-", "_")
    publish_star(spark, incremental_star_tables(t.feed(), t.masters()), base, database)
    return reconciliation(spark.newSession(), database)
