"""DuckDB SQL stating what the queries return, over the input tables registered
as views under their names.  The tests run each statement in DuckDB and
compare it with the Spark job of the same name.

Rates are rounded half away from zero with integer arithmetic, so DuckDB's
double division cannot tip a value that lies exactly on a rounding boundary.
"""

from __future__ import annotations


def _exact(n: str, d: str, k: int, scale: int = 100) -> str:
    """round(scale * n / d, k) half away from zero, as a DOUBLE; n, d integers."""
    p = 10**k
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (
        f"CAST(sign({nn}) * sign({dd}) * ((2 * abs({nn}) * {scale} * {p} + abs({dd})) // (2 * abs({dd}))) AS DOUBLE) / {p}"
    )


def pct(n: str, d: str, k: int) -> str:
    """100 * n / d rounded to k places; NULL when d = 0."""
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE {_exact(n, d, k)} END)"


def pct_pos(n: str, d: str, k: int) -> str:
    """100 * n / d rounded to k places when d > 0, else 0."""
    return f"(CASE WHEN ({d}) > 0 THEN {_exact(n, d, k)} ELSE 0.0 END)"


def money_ratio(v: str, d: str, k: int) -> str:
    """money v / integer d rounded to k places; NULL when d = 0."""
    cents = f"CAST(round(({v}) * 100) AS HUGEINT)"
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE {_exact(cents, f'({d}) * 100', k, 1)} END)"


def money_ratio_pos(v: str, d: str, k: int) -> str:
    cents = f"CAST(round(({v}) * 100) AS HUGEINT)"
    return f"(CASE WHEN ({d}) > 0 THEN {_exact(cents, f'({d}) * 100', k, 1)} ELSE 0.0 END)"


def pooled(r: str, p: str) -> str:
    """100 * ΣR / Σ(P + R) to 2 places; NULL on a zero denominator."""
    return pct(r, f"({p}) + ({r})", 2)


DOC_DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"

FACTS = f"""facts AS (
  SELECT seq, arrived_at, doc_num,
    CAST(try_strptime(substr(doc_date, 1, 10), '%Y-%m-%d') AS DATE) AS doc_date,
    NULLIF(cust_code, '') AS cust_code, NULLIF(emp_code, '') AS emp_code,
    NULLIF(item_code, '') AS item_code, NULLIF(machine_code, '') AS machine_code,
    NULLIF(operation_code, '') AS operation_code,
    department_name, designer, delivery_period,
    COALESCE(press_qty, 0) AS press_qty, COALESCE(processed_qty, 0) AS processed_qty,
    COALESCE(produced_qty, 0) AS produced_qty, COALESCE(rejected_qty, 0) AS rejected_qty,
    COALESCE(today_manufactured_qty, 0) AS today_manufactured_qty,
    COALESCE(total_qty, 0) AS total_qty, COALESCE(wo_qty, 0) AS wo_qty,
    CAST(COALESCE(total_value, 0) AS DECIMAL(12,2)) AS total_value,
    COALESCE(repeat_flag = 1, false) AS repeat_order
  FROM raw_manufacturing_data
  WHERE doc_num IS NOT NULL AND doc_num <> ''
    AND regexp_matches(doc_date, '{DOC_DATE_RE}')
    AND try_strptime(substr(doc_date, 1, 10), '%Y-%m-%d') IS NOT NULL
),
numbered AS (SELECT row_number() OVER (ORDER BY seq) AS record_id, * FROM facts)"""


def _latest(key: str, attrs: list[str], out: list[str] | None = None) -> str:
    out = out or attrs
    sel = ", ".join(f"{a} AS {o}" for a, o in zip(attrs, out))
    return (
        f"SELECT {key}, {', '.join(out)} FROM (SELECT {key}, {sel}, "
        f"row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) AS rn FROM raw_manufacturing_data "
        f"WHERE {key} IS NOT NULL AND {key} <> '') WHERE rn = 1"
    )


def _merged(name: str, key: str, attrs: list[str], out: list[str], master: str) -> str:
    return (
        f"feed_{name} AS ({_latest(key, attrs, out)}),\n"
        f"{name} AS (SELECT * FROM feed_{name} UNION ALL "
        f"SELECT {key}, {', '.join(out)} FROM {master} m WHERE NOT EXISTS "
        f"(SELECT 1 FROM feed_{name} f WHERE f.{key} = m.{key}))"
    )


DIMS = ",\n".join(
    [
        _merged("customers", "cust_code", ["cust_name", "buyer"], ["cust_name", "buyer"], "customer_master"),
        _merged("employees", "emp_code", ["emp_name"], ["emp_name"], "employee_master"),
        _merged("items", "item_code", ["item_name"], ["item_name"], "item_master"),
        _merged("machines", "machine_code", ["per_day_machine_cost"], ["per_day_cost"], "machine_master"),
        _merged("operations", "operation_code", ["operation_name"], ["operation_name"], "operation_master"),
    ]
)

WITH = f"WITH {FACTS},\n{DIMS}\n"

P, R = "produced_qty", "rejected_qty"


def _sum(c: str) -> str:
    return f"CAST(SUM({c}) AS BIGINT)"


def _money(c: str) -> str:
    return f"CAST(SUM({c}) AS DECIMAL(22,2))"


def _half_away(n: str, d: str) -> str:
    """round(n / d) half away from zero, in HUGEINT; d <> 0."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def _avg_rate(n: str, d: str, positive: bool = True) -> str:
    """Mean of 100 * n / d rounded to 8 places, computed exactly in integers:
    each term to 12 places, the mean to 12 places, then to 8 places."""
    nn, dd = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    term = _half_away(f"{nn} * 100 * 1000000000000", dd)
    if positive:
        t, cnt = f"(CASE WHEN {d} > 0 THEN {term} ELSE 0 END)", "CAST(COUNT(*) AS HUGEINT)"
    else:
        t, cnt = f"(CASE WHEN {d} <> 0 THEN {term} END)", f"CAST(COUNT(CASE WHEN {d} <> 0 THEN 1 END) AS HUGEINT)"
    mean12 = _half_away(f"CAST(SUM({t}) AS HUGEINT)", cnt)
    mean8 = _half_away(mean12, "CAST(10000 AS HUGEINT)")
    return f"(CASE WHEN {cnt} > 0 THEN CAST({mean8} AS DOUBLE) / 100000000 END)"


RECORD_COLUMNS = f"""n.record_id, n.doc_num, n.doc_date, c.cust_name, c.buyer, e.emp_name, i.item_name,
  m.machine_code, m.per_day_cost AS machine_cost, o.operation_name, n.department_name, n.designer,
  n.delivery_period, n.press_qty, n.processed_qty, n.produced_qty, n.rejected_qty,
  n.today_manufactured_qty, n.total_qty, n.wo_qty, n.total_value, n.repeat_order"""

RECORD_JOINS = """FROM numbered n
  LEFT JOIN customers c ON n.cust_code = c.cust_code
  LEFT JOIN employees e ON n.emp_code = e.emp_code
  LEFT JOIN items i ON n.item_code = i.item_code
  LEFT JOIN machines m ON n.machine_code = m.machine_code
  LEFT JOIN operations o ON n.operation_code = o.operation_code"""

MANUFACTURING_DASHBOARD_NULLABLE = f"""{WITH}
SELECT {RECORD_COLUMNS},
  {pct('n.rejected_qty', 'n.produced_qty', 4)} AS rejection_rate_percent,
  {pct('n.produced_qty', 'n.wo_qty', 4)} AS production_efficiency_percent,
  {money_ratio('n.total_value', 'n.total_qty', 6)} AS value_per_unit,
  CAST(year(n.doc_date) AS INTEGER) AS production_year, CAST(month(n.doc_date) AS INTEGER) AS production_month,
  dayname(n.doc_date) AS production_day_name
{RECORD_JOINS}"""

MANUFACTURING_DASHBOARD = f"""{WITH}
SELECT {RECORD_COLUMNS},
  {pct_pos('n.rejected_qty', 'n.produced_qty', 4)} AS rejection_rate_percent,
  {pct_pos('n.produced_qty', 'n.wo_qty', 4)} AS production_efficiency_percent,
  {money_ratio_pos('n.total_value', 'n.total_qty', 6)} AS value_per_unit,
  CAST(year(n.doc_date) AS INTEGER) AS production_year, CAST(month(n.doc_date) AS INTEGER) AS production_month,
  monthname(n.doc_date) AS production_month_name, dayname(n.doc_date) AS production_day_name
{RECORD_JOINS}"""

QUALITY_METRICS = f"""{WITH}
SELECT c.cust_name, i.item_name, o.operation_name, f.department_name,
  {_sum('f.produced_qty')} AS total_produced, {_sum('f.rejected_qty')} AS total_rejected,
  {_avg_rate('f.rejected_qty', 'f.produced_qty', positive=False)} AS avg_rejection_rate,
  COUNT(*) AS total_orders
FROM facts f
  LEFT JOIN customers c ON f.cust_code = c.cust_code
  LEFT JOIN items i ON f.item_code = i.item_code
  LEFT JOIN operations o ON f.operation_code = o.operation_code
GROUP BY ALL"""

PRODUCTION_SUMMARY = f"""{WITH}
SELECT f.doc_date AS production_date, f.department_name, e.emp_name,
  {_sum('f.produced_qty')} AS daily_production, {_sum('f.rejected_qty')} AS daily_rejections,
  {_money('f.total_value')} AS daily_value, COUNT(DISTINCT f.item_code) AS unique_items_produced
FROM facts f LEFT JOIN employees e ON f.emp_code = e.emp_code
GROUP BY ALL"""

MACHINE_UTILIZATION = f"""{WITH}
SELECT m.machine_code, m.per_day_cost, o.operation_name,
  COUNT(*) AS total_operations, {_sum('f.produced_qty')} AS total_units_produced,
  {_money('f.total_value')} AS total_value_generated,
  {pct('SUM(f.produced_qty)', 'COUNT(*) * 100', 4)} AS avg_units_per_operation
FROM facts f
  LEFT JOIN machines m ON f.machine_code = m.machine_code
  LEFT JOIN operations o ON f.operation_code = o.operation_code
GROUP BY ALL"""

MANUFACTURING_KPIS = f"""WITH {FACTS}
SELECT COUNT(*) AS total_orders, COUNT(DISTINCT cust_code) AS unique_customers,
  COUNT(DISTINCT item_code) AS unique_items, COUNT(DISTINCT emp_code) AS active_employees,
  {_sum(P)} AS total_production, {_sum(R)} AS total_rejections, {_money('total_value')} AS total_revenue,
  {_avg_rate(R, P)} AS avg_rejection_rate, {_avg_rate(P, 'wo_qty')} AS avg_efficiency
FROM facts"""

DAILY_DEPARTMENT_SUMMARY = f"""WITH {FACTS}
SELECT doc_date AS production_date, department_name, COUNT(*) AS orders_processed,
  {_sum(P)} AS daily_production, {_sum(R)} AS daily_rejections, {_money('total_value')} AS daily_revenue,
  COUNT(DISTINCT emp_code) AS employees_active
FROM facts GROUP BY ALL ORDER BY production_date DESC"""

CUSTOMER_ANALYSIS = f"""{WITH}
SELECT c.cust_name, c.buyer, COUNT(*) AS total_orders, {_money('f.total_value')} AS total_revenue,
  {_sum('f.produced_qty')} AS total_units,
  {_avg_rate('f.rejected_qty', 'f.produced_qty')} AS avg_rejection_rate,
  MAX(f.doc_date) AS last_order_date, COUNT(DISTINCT f.item_code) AS unique_items_ordered
FROM customers c LEFT JOIN facts f ON c.cust_code = f.cust_code
GROUP BY c.cust_code, c.cust_name, c.buyer
ORDER BY total_revenue DESC NULLS LAST"""

CUSTOMER_SUMMARY = f"""WITH {FACTS}
SELECT cust_code, COUNT(*) AS total_orders, {_sum(P)} AS total_production, {_sum(R)} AS total_rejected,
  {_money('total_value')} AS total_business_value, {money_ratio('SUM(total_value)', 'COUNT(*)', 6)} AS avg_order_value
FROM facts GROUP BY cust_code"""

DAILY_PRODUCTION_SUMMARY = f"""WITH {FACTS}
SELECT doc_date AS production_date, cust_code, department_name, COUNT(*) AS total_records,
  {_sum(P)} AS total_produced, {_sum(R)} AS total_rejected, {_sum('today_manufactured_qty')} AS daily_manufactured,
  {_money('total_value')} AS total_value, {money_ratio('SUM(total_value)', 'COUNT(*)', 6)} AS avg_value
FROM facts GROUP BY ALL"""

MONTHLY_PRODUCTION_TRENDS = f"""WITH {FACTS}
SELECT CAST(year(doc_date) AS INTEGER) AS year, CAST(month(doc_date) AS INTEGER) AS month,
  monthname(doc_date) AS month_name, COUNT(*) AS total_operations,
  {_sum(P)} AS total_produced, {_sum(R)} AS total_rejected, {_money('total_value')} AS monthly_revenue,
  {money_ratio('SUM(total_value)', 'COUNT(*)', 2)} AS avg_order_value
FROM facts GROUP BY ALL ORDER BY year, month"""


def _scorecard(where: str) -> str:
    return f"""WITH {FACTS}
SELECT department_name, COUNT(*) AS total_operations, COUNT(DISTINCT cust_code) AS unique_customers,
  COUNT(DISTINCT emp_code) AS unique_employees, {_sum(P)} AS total_produced, {_sum(R)} AS total_rejected,
  {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent,
  {_money('total_value')} AS department_revenue
FROM facts WHERE department_name IS NOT NULL {where} GROUP BY department_name"""


DEPARTMENT_PERFORMANCE = _scorecard("")

SLICED_DEPARTMENT_PERFORMANCE = _scorecard(
    "AND doc_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31' "
    "AND item_code IN (SELECT watch_code FROM quality_watch_list WHERE code_kind = 'item')"
)

QUALITY_ANALYSIS = f"""WITH {FACTS}
SELECT doc_date, cust_code, department_name, machine_code, operation_code, produced_qty, rejected_qty,
  {pct_pos('rejected_qty', 'CAST(produced_qty AS BIGINT) + rejected_qty', 2)} AS rejection_rate_percent,
  total_value,
  CASE WHEN rejected_qty = 0 THEN 'Perfect'
    WHEN CAST(produced_qty AS BIGINT) + rejected_qty <> 0 AND 20 * CAST(rejected_qty AS HUGEINT) * sign(CAST(produced_qty AS BIGINT) + rejected_qty) <= abs(CAST(produced_qty AS HUGEINT) + rejected_qty) THEN 'Excellent'
    WHEN CAST(produced_qty AS BIGINT) + rejected_qty <> 0 AND 10 * CAST(rejected_qty AS HUGEINT) * sign(CAST(produced_qty AS BIGINT) + rejected_qty) <= abs(CAST(produced_qty AS HUGEINT) + rejected_qty) THEN 'Good'
    WHEN CAST(produced_qty AS BIGINT) + rejected_qty <> 0 AND 5 * CAST(rejected_qty AS HUGEINT) * sign(CAST(produced_qty AS BIGINT) + rejected_qty) <= abs(CAST(produced_qty AS HUGEINT) + rejected_qty) THEN 'Needs Improvement'
    ELSE 'Critical' END AS quality_grade
FROM facts WHERE produced_qty > 0 OR rejected_qty > 0"""

QUANTITY_KPIS = f"""WITH {FACTS}
SELECT {_sum('today_manufactured_qty')} AS manufactured_qty, {_sum('processed_qty')} AS processed_qty,
  {_sum(R)} AS rejected_qty,
  CAST(SUM(greatest(CAST(processed_qty AS BIGINT) - produced_qty - rejected_qty, 0)) AS BIGINT) AS wastage_qty
FROM facts"""


def _rejections_by(code: str, dim: str, attr: str) -> str:
    return f"""{WITH}
SELECT f.{code}, d.{attr}, COUNT(*) AS n_records, {_sum('f.produced_qty')} AS total_produced,
  {_sum('f.rejected_qty')} AS total_rejected,
  {pooled('SUM(f.rejected_qty)', 'SUM(f.produced_qty)')} AS rejection_rate_percent,
  {_avg_rate('f.produced_qty', 'f.wo_qty')} AS avg_efficiency
FROM facts f LEFT JOIN {dim} d ON f.{code} = d.{code}
GROUP BY f.{code}, d.{attr}"""


REJECTIONS_BY_EMPLOYEE = _rejections_by("emp_code", "employees", "emp_name")
REJECTIONS_BY_MACHINE = _rejections_by("machine_code", "machines", "per_day_cost")
REJECTIONS_BY_PRODUCT = _rejections_by("item_code", "items", "item_name")

TOP_REJECTION_SOURCES = f"""WITH {FACTS},
src AS (
  SELECT 'employee' AS source_kind, emp_code AS code, {_sum(R)} AS total_rejected, {_sum(P)} AS total_produced
  FROM facts WHERE emp_code IS NOT NULL GROUP BY emp_code
  UNION ALL
  SELECT 'machine', machine_code, {_sum(R)}, {_sum(P)} FROM facts WHERE machine_code IS NOT NULL GROUP BY machine_code),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY source_kind ORDER BY total_rejected DESC, code) AS INTEGER) AS rank FROM src)
SELECT source_kind, rank, code, total_rejected, total_produced,
  {pooled('total_rejected', 'total_produced')} AS rejection_rate_percent
FROM ranked WHERE rank <= 10"""

QUARTERLY_PRODUCTION = f"""WITH {FACTS}
SELECT CAST(year(doc_date) AS INTEGER) AS year, CAST(quarter(doc_date) AS INTEGER) AS quarter, COUNT(*) AS n_records,
  {_sum('today_manufactured_qty')} AS manufactured_qty, {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty,
  {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent
FROM facts GROUP BY ALL"""

MANUFACTURED_VS_REJECTED = f"""WITH {FACTS}
SELECT 'day' AS grain, doc_date AS period_start, {_sum('today_manufactured_qty')} AS manufactured_qty, {_sum(R)} AS rejected_qty FROM facts GROUP BY ALL
UNION ALL
SELECT 'month', CAST(date_trunc('month', doc_date) AS DATE), {_sum('today_manufactured_qty')}, {_sum(R)} FROM facts GROUP BY ALL
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', doc_date) AS DATE), {_sum('today_manufactured_qty')}, {_sum(R)} FROM facts GROUP BY ALL"""

PRODUCTION_COMPARISON = f"""WITH {FACTS},
q AS (SELECT department_name, CAST(year(doc_date) AS INTEGER) AS year, CAST(quarter(doc_date) AS INTEGER) AS quarter,
  {_sum(P)} AS produced_qty FROM facts GROUP BY ALL)
SELECT a.department_name, a.year, a.quarter, a.produced_qty, b.produced_qty AS prev_produced_qty,
  a.produced_qty - b.produced_qty AS change_qty,
  {pct('a.produced_qty - b.produced_qty', 'b.produced_qty', 2)} AS change_percent
FROM q a LEFT JOIN q b ON a.department_name IS NOT DISTINCT FROM b.department_name
  AND a.year * 4 + a.quarter = b.year * 4 + b.quarter + 1"""

PRODUCTION_FUNNEL = f"""WITH {FACTS},
t AS (SELECT {_sum('wo_qty')} AS o, {_sum('press_qty')} AS pr, {_sum('processed_qty')} AS pc, {_sum(P)} AS pd FROM facts)
SELECT 1 AS stage_order, 'ordered' AS stage, o AS total_qty, {pct('o', 'o', 2)} AS percent_of_ordered FROM t
UNION ALL SELECT 2, 'pressed', pr, {pct('pr', 'o', 2)} FROM t
UNION ALL SELECT 3, 'processed', pc, {pct('pc', 'o', 2)} FROM t
UNION ALL SELECT 4, 'produced', pd, {pct('pd', 'o', 2)} FROM t"""

REJECTION_SHARE = f"""WITH {FACTS},
g AS (SELECT department_name, {_sum(R)} AS rejected_qty FROM facts GROUP BY department_name)
SELECT department_name, rejected_qty, {pct('rejected_qty', '(SELECT SUM(rejected_qty) FROM g)', 4)} AS share_percent FROM g"""

WATCH_LIST_MONITOR = f"""WITH {FACTS},
hits AS (
  SELECT w.watch_code, w.code_kind, f.* FROM quality_watch_list w JOIN facts f
    ON (w.code_kind = 'machine' AND f.machine_code = w.watch_code) OR (w.code_kind = 'item' AND f.item_code = w.watch_code))
SELECT watch_code, code_kind, CAST(year(doc_date) AS INTEGER) AS year, CAST(quarter(doc_date) AS INTEGER) AS quarter,
  COUNT(*) AS n_records, {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty,
  {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent
FROM hits GROUP BY ALL"""

MACHINE_COST_PER_UNIT = f"""{WITH},
g AS (SELECT machine_code, CAST(date_trunc('month', doc_date) AS DATE) AS month_start,
  COUNT(DISTINCT doc_date) AS active_days, {_sum(P)} AS produced_qty FROM facts WHERE machine_code IS NOT NULL GROUP BY ALL)
SELECT g.machine_code, g.month_start, g.active_days, g.produced_qty, m.per_day_cost,
  CAST(m.per_day_cost * g.active_days AS DECIMAL(20,2)) AS machine_cost,
  CASE WHEN m.per_day_cost IS NOT NULL AND g.produced_qty > 0
    THEN {_exact('round(m.per_day_cost * 100) * g.active_days', 'g.produced_qty * 100', 6, 1)} END AS cost_per_unit
FROM g LEFT JOIN machines m ON g.machine_code = m.machine_code"""

EMPLOYEE_QUARTERLY_RANKING = f"""WITH {FACTS},
g AS (SELECT CAST(year(doc_date) AS INTEGER) AS year, CAST(quarter(doc_date) AS INTEGER) AS quarter, department_name, emp_code,
  {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty
  FROM facts WHERE emp_code IS NOT NULL AND department_name IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year, quarter, department_name ORDER BY produced_qty DESC) AS INTEGER) AS rank FROM g"""

DOCUMENT_SUMMARY = f"""WITH {FACTS}
SELECT doc_num, COUNT(*) AS n_lines, MIN(doc_date) AS first_date, MAX(doc_date) AS last_date,
  COUNT(DISTINCT cust_code) AS n_customers, {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty,
  {_money('total_value')} AS total_value, bool_or(repeat_order) AS any_repeat
FROM facts GROUP BY doc_num"""

REPEAT_ORDER_ANALYSIS = f"""WITH {FACTS}
SELECT CAST(year(doc_date) AS INTEGER) AS year, CAST(quarter(doc_date) AS INTEGER) AS quarter, repeat_order,
  COUNT(*) AS n_records, COUNT(DISTINCT cust_code) AS n_customers, {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty,
  {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent, {_money('total_value')} AS revenue
FROM facts GROUP BY ALL"""

DELIVERY_PERIOD_ANALYSIS = f"""WITH {FACTS}
SELECT delivery_period, COUNT(*) AS n_records, COUNT(DISTINCT doc_num) AS n_documents,
  {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty,
  {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent, {_money('total_value')} AS revenue
FROM facts GROUP BY delivery_period"""

DESIGNER_QUALITY = f"""WITH {FACTS}
SELECT designer, COUNT(*) AS n_records, COUNT(DISTINCT item_code) AS n_items, {_sum(P)} AS produced_qty,
  {_sum(R)} AS rejected_qty, {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent
FROM facts GROUP BY designer"""

WASTAGE_BY_DEPARTMENT_MONTH = f"""WITH {FACTS},
g AS (SELECT department_name, CAST(date_trunc('month', doc_date) AS DATE) AS month_start,
  {_sum('processed_qty')} AS processed_qty,
  CAST(SUM(greatest(CAST(processed_qty AS BIGINT) - produced_qty - rejected_qty, 0)) AS BIGINT) AS wastage_qty
  FROM facts GROUP BY ALL)
SELECT *, CASE WHEN processed_qty > 0 THEN {pct('wastage_qty', 'processed_qty', 2)} END AS wastage_percent FROM g"""

ROLLING_REJECTION_RATE = f"""WITH {FACTS},
d AS (SELECT department_name, doc_date AS production_date, SUM(produced_qty) AS p, SUM(rejected_qty) AS r
  FROM facts WHERE department_name IS NOT NULL GROUP BY ALL),
w AS (SELECT a.department_name, a.production_date, CAST(SUM(b.p) AS BIGINT) AS produced_7d, CAST(SUM(b.r) AS BIGINT) AS rejected_7d
  FROM d a JOIN d b ON a.department_name = b.department_name
    AND b.production_date BETWEEN a.production_date - INTERVAL 6 DAY AND a.production_date
  GROUP BY ALL)
SELECT *, {pooled('rejected_7d', 'produced_7d')} AS rate_7d_percent FROM w"""

CUMULATIVE_PRODUCTION_YTD = f"""WITH {FACTS},
m AS (SELECT department_name, CAST(date_trunc('month', doc_date) AS DATE) AS month_start, {_sum(P)} AS produced_qty
  FROM facts GROUP BY ALL)
SELECT *, CAST(SUM(produced_qty) OVER (PARTITION BY department_name, year(month_start) ORDER BY month_start) AS BIGINT) AS ytd_produced_qty FROM m"""

EMPLOYEE_MACHINE_REJECTIONS = f"""WITH {FACTS}
SELECT emp_code, machine_code, COUNT(*) AS n_records, {_sum(P)} AS produced_qty, {_sum(R)} AS rejected_qty,
  {pooled('SUM(rejected_qty)', 'SUM(produced_qty)')} AS rejection_rate_percent
FROM facts WHERE emp_code IS NOT NULL AND machine_code IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_BY_MONTH = f"""WITH {FACTS},
l AS (SELECT doc_date, CAST(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) - doc_date AS INTEGER) AS days_late FROM facts)
SELECT CAST(date_trunc('month', doc_date) AS DATE) AS month_start, COUNT(*) AS n_facts,
  COUNT(*) FILTER (WHERE days_late > 7) AS n_late, CAST(MAX(days_late) AS INTEGER) AS max_days_late
FROM l GROUP BY ALL"""

CHECK_TYPES_LIMITS = {
    "doc_num": 50, "cust_code": 20, "cust_name": 100, "buyer": 100, "emp_code": 20, "emp_name": 100,
    "item_code": 50, "item_name": 200, "machine_code": 50, "operation_code": 50, "operation_name": 100,
    "department_name": 100, "designer": 100, "delivery_period": 50,
}

CHECK_TYPES = (
    "WITH o AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'too_long' AS rule, '{c}' AS column_name, {c} AS value FROM raw_manufacturing_data WHERE length({c}) > {n}"
        for c, n in CHECK_TYPES_LIMITS.items()
    )
    + f"""
UNION ALL
SELECT 'bad_date', 'doc_date', doc_date FROM raw_manufacturing_data
WHERE doc_date <> '' AND NOT (regexp_matches(doc_date, '{DOC_DATE_RE}')
  AND try_strptime(substr(doc_date, 1, 10), '%Y-%m-%d') IS NOT NULL))
SELECT 'raw_manufacturing_data' AS table_name, rule, column_name, value, COUNT(*) AS n_rows FROM o GROUP BY ALL"""
)

CHECK_FOREIGN_KEYS = f"""WITH {FACTS}
""" + "\nUNION ALL\n".join(
    f"SELECT 'production_records' AS table_name, 'foreign_key' AS rule, '{c}' AS column_name, {c} AS value, COUNT(*) AS n_rows "
    f"FROM facts WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {m}) GROUP BY {c}"
    for c, m in [("cust_code", "customer_master"), ("emp_code", "employee_master"), ("item_code", "item_master"),
                 ("machine_code", "machine_master"), ("operation_code", "operation_master")]
)

DIMENSION_CONFLICTS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dimension, code, COUNT(*) AS n_versions, CAST(SUM(n) AS BIGINT) AS n_rows, MAX(s) AS winner_seq FROM (
  SELECT {k} AS code, COUNT(*) AS n, MAX(seq) AS s FROM raw_manufacturing_data WHERE {k} IS NOT NULL AND {k} <> ''
  GROUP BY {k}, {a}) GROUP BY code HAVING COUNT(*) > 1"""
    for t, k, a in [("customers", "cust_code", "cust_name, buyer"), ("employees", "emp_code", "emp_name"),
                    ("items", "item_code", "item_name"), ("machines", "machine_code", "per_day_machine_cost"),
                    ("operations", "operation_code", "operation_name")]
)

DUPLICATE_FEED_LINES = """SELECT MIN(seq) AS first_seq, MAX(seq) AS last_seq, COUNT(*) AS n_rows, doc_num
FROM raw_manufacturing_data
GROUP BY doc_num, doc_date, cust_code, cust_name, buyer, emp_code, emp_name, item_code, item_name, machine_code,
  per_day_machine_cost, operation_code, operation_name, department_name, designer, delivery_period, press_qty,
  processed_qty, produced_qty, rejected_qty, today_manufactured_qty, total_qty, wo_qty, total_value, repeat_flag
HAVING COUNT(*) > 1"""

QUARANTINE_FEED_ROWS = f"""SELECT seq, 'missing_doc_num' AS reason, 'doc_num' AS column_name, doc_num AS value
  FROM raw_manufacturing_data WHERE doc_num IS NULL OR doc_num = ''
UNION ALL SELECT seq, 'missing_doc_date', 'doc_date', doc_date FROM raw_manufacturing_data WHERE doc_date IS NULL OR doc_date = ''
UNION ALL SELECT seq, 'bad_doc_date', 'doc_date', doc_date FROM raw_manufacturing_data
  WHERE doc_date <> '' AND NOT (regexp_matches(doc_date, '{DOC_DATE_RE}')
    AND try_strptime(substr(doc_date, 1, 10), '%Y-%m-%d') IS NOT NULL)
""" + "".join(
    f"UNION ALL SELECT seq, 'empty_code', '{c}', {c} FROM raw_manufacturing_data WHERE {c} = ''\n"
    for c in ["cust_code", "emp_code", "item_code", "machine_code", "operation_code"]
)

LOAD_DIMENSIONS = {
    "load_customers": _latest("cust_code", ["cust_name", "buyer"]),
    "load_employees": _latest("emp_code", ["emp_name"]),
    "load_items": _latest("item_code", ["item_name"]),
    "load_machines": _latest("machine_code", ["per_day_machine_cost"], ["per_day_cost"]),
    "load_operations": _latest("operation_code", ["operation_name"]),
}


def _upsert(key: str, attrs: list[str], out: list[str], master: str) -> str:
    cols = ", ".join(out)
    return f"""WITH f AS ({_latest(key, attrs, out)})
SELECT f.{key}, {', '.join('f.' + c for c in out)}, CASE WHEN m.{key} IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM f LEFT JOIN {master} m ON f.{key} = m.{key}
UNION ALL
SELECT {key}, {cols}, 'kept' FROM {master} m WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.{key} = m.{key})"""


UPSERTS = {
    "upsert_customer_master": _upsert("cust_code", ["cust_name", "buyer"], ["cust_name", "buyer"], "customer_master"),
    "upsert_employee_master": _upsert("emp_code", ["emp_name"], ["emp_name"], "employee_master"),
    "upsert_item_master": _upsert("item_code", ["item_name"], ["item_name"], "item_master"),
    "upsert_machine_master": _upsert("machine_code", ["per_day_machine_cost"], ["per_day_cost"], "machine_master"),
    "upsert_operation_master": _upsert("operation_code", ["operation_name"], ["operation_name"], "operation_master"),
}

LOAD_DEPARTMENTS = """WITH n AS (SELECT DISTINCT department_name FROM raw_manufacturing_data
  WHERE department_name IS NOT NULL AND department_name <> ''
  AND department_name NOT IN (SELECT department_name FROM department_master))
SELECT CAST(department_id AS BIGINT) AS department_id, department_name FROM department_master
UNION ALL
SELECT (SELECT MAX(department_id) FROM department_master) + row_number() OVER (ORDER BY department_name),
  department_name FROM n"""

REFERENCE_SQL: dict[str, str] = {
    **LOAD_DIMENSIONS,
    **UPSERTS,
    "load_departments": LOAD_DEPARTMENTS,
    "manufacturing_dashboard_nullable": MANUFACTURING_DASHBOARD_NULLABLE,
    "manufacturing_dashboard": MANUFACTURING_DASHBOARD,
    "quality_metrics": QUALITY_METRICS,
    "production_summary": PRODUCTION_SUMMARY,
    "machine_utilization": MACHINE_UTILIZATION,
    "manufacturing_kpis": MANUFACTURING_KPIS,
    "daily_department_summary": DAILY_DEPARTMENT_SUMMARY,
    "customer_analysis": CUSTOMER_ANALYSIS,
    "customer_summary": CUSTOMER_SUMMARY,
    "daily_production_summary": DAILY_PRODUCTION_SUMMARY,
    "monthly_production_trends": MONTHLY_PRODUCTION_TRENDS,
    "department_performance": DEPARTMENT_PERFORMANCE,
    "sliced_department_performance": SLICED_DEPARTMENT_PERFORMANCE,
    "quality_analysis": QUALITY_ANALYSIS,
    "quantity_kpis": QUANTITY_KPIS,
    "rejections_by_employee": REJECTIONS_BY_EMPLOYEE,
    "rejections_by_machine": REJECTIONS_BY_MACHINE,
    "rejections_by_product": REJECTIONS_BY_PRODUCT,
    "top_rejection_sources": TOP_REJECTION_SOURCES,
    "quarterly_production": QUARTERLY_PRODUCTION,
    "manufactured_vs_rejected": MANUFACTURED_VS_REJECTED,
    "production_comparison": PRODUCTION_COMPARISON,
    "production_funnel": PRODUCTION_FUNNEL,
    "rejection_share": REJECTION_SHARE,
    "watch_list_monitor": WATCH_LIST_MONITOR,
    "machine_cost_per_unit": MACHINE_COST_PER_UNIT,
    "employee_quarterly_ranking": EMPLOYEE_QUARTERLY_RANKING,
    "document_summary": DOCUMENT_SUMMARY,
    "repeat_order_analysis": REPEAT_ORDER_ANALYSIS,
    "delivery_period_analysis": DELIVERY_PERIOD_ANALYSIS,
    "designer_quality": DESIGNER_QUALITY,
    "wastage_by_department_month": WASTAGE_BY_DEPARTMENT_MONTH,
    "rolling_rejection_rate": ROLLING_REJECTION_RATE,
    "cumulative_production_ytd": CUMULATIVE_PRODUCTION_YTD,
    "employee_machine_rejections": EMPLOYEE_MACHINE_REJECTIONS,
    "late_arrivals_by_month": LATE_ARRIVALS_BY_MONTH,
    "check_types": CHECK_TYPES,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "dimension_conflicts": DIMENSION_CONFLICTS,
    "duplicate_feed_lines": DUPLICATE_FEED_LINES,
    "quarantine_feed_rows": QUARANTINE_FEED_ROWS,
}

DEDUPLICATED_FACTS_NO_LOAD_TIME = f"""WITH {FACTS}
SELECT MIN(record_id) AS record_id, MIN(seq) AS seq, doc_num, doc_date, cust_code, emp_code, item_code, machine_code,
  operation_code, department_name, designer, delivery_period, press_qty, processed_qty, produced_qty, rejected_qty,
  today_manufactured_qty, total_qty, wo_qty, total_value, repeat_order, COUNT(*) AS n_copies
FROM numbered GROUP BY ALL"""

CODE_VARIANTS = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, upper(rtrim({c}, ' ')) AS folded, {c} AS variant, COUNT(*) AS n_rows "
    f"FROM raw_manufacturing_data WHERE {c} IS NOT NULL AND {c} <> '' GROUP BY {c}"
    for c in ["cust_code", "emp_code", "item_code", "machine_code", "operation_code", "department_name"]
) + """)
SELECT * FROM v WHERE (column_name, folded) IN (
  SELECT column_name, folded FROM v GROUP BY ALL HAVING COUNT(*) >= 2)"""

MACHINE_COST_PERIODS = """WITH r AS (
  SELECT machine_code, seq, arrived_at, per_day_machine_cost AS per_day_cost,
    lag(per_day_machine_cost) OVER (PARTITION BY machine_code ORDER BY seq) AS prev
  FROM raw_manufacturing_data
  WHERE machine_code IS NOT NULL AND machine_code <> '' AND per_day_machine_cost IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR prev <> per_day_cost THEN 1 ELSE 0 END)
  OVER (PARTITION BY machine_code ORDER BY seq) AS period FROM r),
p AS (SELECT machine_code, period, arg_min(per_day_cost, seq) AS per_day_cost, MIN(arrived_at) AS valid_from,
  COUNT(*) AS n_rows FROM s GROUP BY ALL)
SELECT machine_code, per_day_cost, valid_from,
  lead(valid_from) OVER (PARTITION BY machine_code ORDER BY period) AS valid_to, n_rows FROM p"""

QUARTERLY_OUTPUT_TREND = f"""WITH {FACTS},
q AS (SELECT department_name, 4 * year(doc_date) + quarter(doc_date) - 8094 AS x, CAST(SUM(produced_qty) AS DOUBLE) AS y
  FROM facts GROUP BY ALL)
SELECT department_name, COUNT(*) AS n_quarters, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  regr_intercept(y, x) + regr_slope(y, x) * (MAX(x) + 1) AS forecast_next
FROM q GROUP BY department_name HAVING COUNT(*) >= 2"""

MACHINE_REJECTION_ANOMALIES = f"""WITH {FACTS},
d AS (SELECT machine_code, doc_date AS production_date,
  CAST(SUM(rejected_qty) AS DOUBLE) / SUM(CAST(produced_qty AS BIGINT) + rejected_qty) AS daily_rate
  FROM facts WHERE machine_code IS NOT NULL GROUP BY ALL HAVING SUM(CAST(produced_qty AS BIGINT) + rejected_qty) > 0),
s AS (SELECT machine_code, AVG(daily_rate) AS m, stddev_pop(daily_rate) AS sd FROM d GROUP BY machine_code)
SELECT d.machine_code, d.production_date, d.daily_rate, (d.daily_rate - s.m) / s.sd AS z_score
FROM d JOIN s USING (machine_code) WHERE s.sd > 0 AND (d.daily_rate - s.m) / s.sd > 3"""

ADD_ROW_IDS = f"""{WITH},
new_depts AS (
  SELECT department_name, MIN(date_trunc('month', arrived_at AT TIME ZONE 'UTC')) AS m FROM raw_manufacturing_data
  WHERE department_name IS NOT NULL AND department_name <> ''
    AND department_name NOT IN (SELECT department_name FROM department_master) GROUP BY department_name),
departments AS (
  SELECT CAST(department_id AS BIGINT) AS department_id FROM department_master
  UNION ALL
  SELECT (SELECT MAX(department_id) FROM department_master) + row_number() OVER (ORDER BY m, department_name) FROM new_depts)
SELECT 'customers' AS table_name, row_number() OVER (ORDER BY cust_code) AS id, cust_code AS key_value FROM customers
UNION ALL SELECT 'employees', row_number() OVER (ORDER BY emp_code), emp_code FROM employees
UNION ALL SELECT 'items', row_number() OVER (ORDER BY item_code), item_code FROM items
UNION ALL SELECT 'machines', row_number() OVER (ORDER BY machine_code), machine_code FROM machines
UNION ALL SELECT 'operations', row_number() OVER (ORDER BY operation_code), operation_code FROM operations
UNION ALL SELECT 'departments', row_number() OVER (ORDER BY department_id), CAST(department_id AS VARCHAR) FROM departments
UNION ALL SELECT 'production_records', record_id, CAST(record_id AS VARCHAR) FROM numbered"""


def _dim_report(table: str, key: str, master: str) -> str:
    return f"""SELECT '{table}' AS table_name,
  (SELECT COUNT(*) FROM {master}) AS rows_before,
  (SELECT COUNT(DISTINCT f.{key}) FROM raw_manufacturing_data f JOIN {master} m ON f.{key} = m.{key}) AS rows_updated,
  (SELECT COUNT(DISTINCT {key}) FROM raw_manufacturing_data WHERE {key} IS NOT NULL AND {key} <> ''
     AND {key} NOT IN (SELECT {key} FROM {master})) AS rows_inserted,
  (SELECT COUNT(*) FROM {master}) + (SELECT COUNT(DISTINCT {key}) FROM raw_manufacturing_data
     WHERE {key} IS NOT NULL AND {key} <> '' AND {key} NOT IN (SELECT {key} FROM {master})) AS rows_after"""


LOAD_STAR_INCREMENTAL = f"""WITH {FACTS}
""" + "\nUNION ALL\n".join(
    [_dim_report(t, k, m) for t, k, m in [
        ("customers", "cust_code", "customer_master"), ("employees", "emp_code", "employee_master"),
        ("items", "item_code", "item_master"), ("machines", "machine_code", "machine_master"),
        ("operations", "operation_code", "operation_master")]]
    + [_dim_report("departments", "department_name", "department_master").replace(
        "(SELECT COUNT(DISTINCT f.department_name) FROM raw_manufacturing_data f JOIN department_master m ON f.department_name = m.department_name)", "0")]
    + ["SELECT 'production_records', 0, 0, COUNT(*), COUNT(*) FROM facts"]
)

STRICT_LOAD_GATE_RULES = ["not_null", "unique", "type", "foreign_key"]

EXPORT_DASHBOARD_EXTRACT = f"""WITH {FACTS}
SELECT CAST(year(doc_date) AS INTEGER) AS production_year, CAST(month(doc_date) AS INTEGER) AS production_month,
  COUNT(*) AS n_rows, CAST(SUM(total_value) AS DECIMAL(22,2)) AS total_value
FROM facts GROUP BY ALL"""

REFERENCE_SQL.update(
    {
        "code_variants": CODE_VARIANTS,
        "machine_cost_periods": MACHINE_COST_PERIODS,
        "quarterly_output_trend": QUARTERLY_OUTPUT_TREND,
        "machine_rejection_anomalies": MACHINE_REJECTION_ANOMALIES,
        "add_row_ids": ADD_ROW_IDS,
        "load_star_incremental": LOAD_STAR_INCREMENTAL,
        "export_dashboard_extract": EXPORT_DASHBOARD_EXTRACT,
    }
)

# Queries whose rows carry the load time: compared without that column.
REFERENCE_SQL_WITHOUT_LOAD_TIME = {
    "deduplicated_facts": DEDUPLICATED_FACTS_NO_LOAD_TIME,
    "load_production_records": "WITH " + FACTS + "\nSELECT * EXCLUDE (arrived_at) FROM numbered",
    "load_star_full": "WITH " + FACTS + "\nSELECT * EXCLUDE (arrived_at) FROM numbered",
}

# Results computed in floating point by different summation orders in Spark
# and DuckDB; they agree to about 1e-12 but not bit for bit, so they are
# compared with a tolerance and not offered for exact comparison.
FLOATING_POINT_RESULTS = {"quarterly_output_trend", "machine_rejection_anomalies"}

MACHINE_IDLE_DAYS = f"""{WITH},
plant AS (SELECT CAST(date_trunc('month', doc_date) AS DATE) AS month_start, COUNT(DISTINCT doc_date) AS plant_active_days
  FROM facts GROUP BY ALL),
used AS (SELECT machine_code, CAST(date_trunc('month', doc_date) AS DATE) AS month_start,
  COUNT(DISTINCT doc_date) AS machine_active_days FROM facts WHERE machine_code IS NOT NULL GROUP BY ALL),
life AS (SELECT machine_code, MIN(month_start) AS first_month, MAX(month_start) AS last_month FROM used GROUP BY ALL),
days AS (SELECT l.machine_code, p.month_start, p.plant_active_days, COALESCE(u.machine_active_days, 0) AS machine_active_days
  FROM life l JOIN plant p ON p.month_start BETWEEN l.first_month AND l.last_month
  LEFT JOIN used u ON u.machine_code = l.machine_code AND u.month_start = p.month_start)
SELECT d.machine_code, d.month_start, d.plant_active_days, d.machine_active_days,
  d.plant_active_days - d.machine_active_days AS idle_days, m.per_day_cost,
  CAST(m.per_day_cost * (d.plant_active_days - d.machine_active_days) AS DECIMAL(20,2)) AS idle_cost
FROM days d LEFT JOIN machines m ON d.machine_code = m.machine_code"""

REFERENCE_SQL["machine_idle_days"] = MACHINE_IDLE_DAYS

WORK_ORDER_MARGIN = f"""WITH {FACTS},
known AS (SELECT machine_code, seq, arrived_at, per_day_machine_cost AS cost FROM raw_manufacturing_data
  WHERE machine_code IS NOT NULL AND per_day_machine_cost IS NOT NULL),
first_cost AS (SELECT machine_code, arg_min(cost, seq) AS cost FROM known GROUP BY ALL),
days AS (SELECT machine_code, doc_date, COUNT(*) AS n FROM facts WHERE machine_code IS NOT NULL GROUP BY ALL),
in_force AS (SELECT d.machine_code, d.doc_date, arg_max(k.cost, k.seq) AS cost FROM days d JOIN known k
  ON k.machine_code = d.machine_code AND epoch_us(k.arrived_at) < epoch_us(CAST(d.doc_date + INTERVAL 1 DAY AS TIMESTAMP)) GROUP BY ALL),
rated AS (SELECT d.machine_code, d.doc_date, d.n, CAST(100 * COALESCE(i.cost, f.cost) AS HUGEINT) AS cents
  FROM days d JOIN first_cost f USING (machine_code) LEFT JOIN in_force i ON i.machine_code = d.machine_code AND i.doc_date = d.doc_date),
shares AS (SELECT machine_code, doc_date, sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS millionths FROM rated),
orders AS (SELECT doc_num, COUNT(*) AS n_records, COUNT(*) - COUNT(millionths) AS n_uncosted, SUM(total_value) AS revenue,
  CAST(CAST(COALESCE(SUM(millionths), 0) AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(6,6)) AS DECIMAL(28,6)) AS machine_cost
  FROM facts LEFT JOIN shares USING (machine_code, doc_date) GROUP BY doc_num)
SELECT doc_num, n_records, n_uncosted, CAST(revenue AS DECIMAL(22,2)) AS revenue, machine_cost,
  CAST(revenue - machine_cost AS DECIMAL(28,6)) AS margin FROM orders"""

MATCHED_REJECTION_RATES = f"""WITH {FACTS},
used AS (SELECT seq, emp_code, machine_code, {_exact('rejected_qty', 'CAST(produced_qty AS BIGINT) + rejected_qty', 8)} AS rate FROM facts
  WHERE emp_code IS NOT NULL AND machine_code IS NOT NULL AND produced_qty >= 0 AND rejected_qty >= 0
    AND CAST(produced_qty AS BIGINT) + rejected_qty > 0),
by_employee AS (SELECT f.seq, f.emp_code, any_value(f.rate) AS rate, AVG(p.rate) AS peers FROM used f
  JOIN used p ON p.machine_code = f.machine_code AND p.emp_code <> f.emp_code GROUP BY f.seq, f.emp_code),
by_machine AS (SELECT f.seq, f.machine_code, any_value(f.rate) AS rate, AVG(p.rate) AS peers FROM used f
  JOIN used p ON p.emp_code = f.emp_code AND p.machine_code <> f.machine_code GROUP BY f.seq, f.machine_code)
SELECT 'employee' AS source_kind, emp_code AS code, COUNT(*) AS n_records, AVG(rate) AS rate_percent, AVG(peers) AS peer_rate_percent FROM by_employee GROUP BY emp_code
UNION ALL
SELECT 'machine', machine_code, COUNT(*), AVG(rate), AVG(peers) FROM by_machine GROUP BY machine_code"""

_CENTS = "CAST(100 * {} AS HUGEINT)"

CUSTOMER_CONCENTRATION = f"""WITH {FACTS},
plant AS (SELECT SUM(total_value) AS value, SUM(rejected_qty) AS rejects FROM facts),
items AS (SELECT cust_code, item_code, SUM(total_value) AS revenue, SUM(rejected_qty) AS rejected_qty FROM facts WHERE cust_code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER so_far AS item_rank, SUM(revenue) OVER so_far AS top_value, SUM(rejected_qty) OVER so_far AS top_rejects,
    SUM(revenue) OVER own AS own_value, SUM(rejected_qty) OVER own AS own_rejects
  FROM items WINDOW own AS (PARTITION BY cust_code),
    so_far AS (PARTITION BY cust_code ORDER BY revenue DESC, item_code NULLS LAST ROWS UNBOUNDED PRECEDING))
SELECT cust_code, item_code, item_rank, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(rejected_qty AS BIGINT) AS rejected_qty,
  {pct(_CENTS.format('top_value'), _CENTS.format('own_value'), 4)} AS top_revenue_percent, {pct('top_rejects', 'own_rejects', 4)} AS top_rejected_percent,
  {pct(_CENTS.format('own_value'), _CENTS.format('plant.value'), 4)} AS customer_revenue_percent, {pct('own_rejects', 'plant.rejects', 4)} AS customer_rejected_percent
FROM ranked, plant"""

DASHBOARD_CUBE = f"""WITH {FACTS},
items AS ({_latest('item_code', ['item_name'])}),
named AS (SELECT f.*, COALESCE(NULLIF(trim(regexp_extract(i.item_name, '^[^0-9]*')), ''), 'Unknown') AS category,
    CAST(date_trunc('quarter', doc_date) AS DATE) AS quarter_start
  FROM facts f LEFT JOIN items i USING (item_code))
SELECT GROUPING(category) = 1 AS all_categories, category, GROUPING(quarter_start) = 1 AS all_quarters, quarter_start,
  GROUPING(department_name) = 1 AS all_departments, department_name, COUNT(*) AS n_records, COUNT(DISTINCT cust_code) AS n_customers,
  CAST(SUM(today_manufactured_qty) AS BIGINT) AS manufactured_qty, CAST(SUM(processed_qty) AS BIGINT) AS processed_qty,
  CAST(SUM(rejected_qty) AS BIGINT) AS rejected_qty,
  CAST(SUM(greatest(CAST(processed_qty AS BIGINT) - produced_qty - rejected_qty, 0)) AS BIGINT) AS wastage_qty,
  CAST(SUM(total_value) AS DECIMAL(22,2)) AS revenue
FROM named GROUP BY CUBE (category, quarter_start, department_name)"""

REPORT_REVISIONS = f"""WITH {FACTS},
added AS (SELECT CAST(date_trunc('month', CAST(arrived_at AS TIMESTAMP)) AS DATE) AS batch_month, CAST(date_trunc('month', doc_date) AS DATE) AS month_start,
    department_name, COUNT(*) AS n_facts, SUM(produced_qty) AS p, SUM(rejected_qty) AS r, SUM(total_value) AS v FROM facts GROUP BY ALL)
SELECT batch_month, month_start, department_name, n_facts,
  CAST(SUM(p) OVER earlier AS BIGINT) AS produced_before, CAST(SUM(p) OVER so_far AS BIGINT) AS produced_after,
  CAST(SUM(r) OVER earlier AS BIGINT) AS rejected_before, CAST(SUM(r) OVER so_far AS BIGINT) AS rejected_after,
  CAST(SUM(v) OVER earlier AS DECIMAL(22,2)) AS revenue_before, CAST(SUM(v) OVER so_far AS DECIMAL(22,2)) AS revenue_after
FROM added WINDOW
  earlier AS (PARTITION BY month_start, department_name ORDER BY batch_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  so_far AS (PARTITION BY month_start, department_name ORDER BY batch_month ROWS UNBOUNDED PRECEDING)"""

REFERENCE_SQL |= {
    "work_order_margin": WORK_ORDER_MARGIN,
    "matched_rejection_rates": MATCHED_REJECTION_RATES,
    "customer_concentration": CUSTOMER_CONCENTRATION,
    "dashboard_cube": DASHBOARD_CUBE,
    "report_revisions": REPORT_REVISIONS,
}
FLOATING_POINT_RESULTS.add("matched_rejection_rates")


def _fold(c: str) -> str:
    """Composed characters, upper case, single spaces, no outer spaces; NULL for ''."""
    return f"NULLIF(trim(upper(regexp_replace(nfc_normalize({c}), '[\\s\\p{{Z}}\\x0b\\x{{85}}]+', ' ', 'g')), ' '), '')"


_TRIMMED = "regexp_replace(doc_date, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')"
_TIME = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
_REPAIRED = f"""CAST(CASE WHEN regexp_matches({_TRIMMED}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME}') THEN try_strptime({_TRIMMED}[:10], '%Y-%m-%d')
    WHEN regexp_matches({_TRIMMED}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}{_TIME}') THEN try_strptime({_TRIMMED}[:10], '%Y/%m/%d')
    WHEN regexp_matches({_TRIMMED}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}{_TIME}') THEN try_strptime({_TRIMMED}[:10], '%d/%m/%Y') END AS DATE)"""
_CODES = ["cust_code", "emp_code", "item_code", "machine_code", "operation_code"]
_QUANTITIES = ["press_qty", "processed_qty", "produced_qty", "rejected_qty", "today_manufactured_qty", "total_qty", "wo_qty"]

CLEANED = f"""repaired AS (SELECT seq, {_fold('doc_num')} AS doc_num, {_REPAIRED} AS doc_date, {', '.join(f'{_fold(c)} AS {c}' for c in _CODES)},
    {_fold('department_name')} AS folded, designer, delivery_period, {', '.join(f'COALESCE({c}, 0) AS {c}' for c in _QUANTITIES)},
    CAST(COALESCE(total_value, 0) AS DECIMAL(12,2)) AS total_value, COALESCE(repeat_flag = 1, false) AS repeat_order FROM raw_manufacturing_data),
departments AS (SELECT {_fold('department_name')} AS folded, arg_min(department_name, department_id) AS master_name FROM department_master GROUP BY 1),
cleaned AS (SELECT seq, doc_num, doc_date, {', '.join(_CODES)}, COALESCE(master_name, folded) AS department_name, designer, delivery_period,
    {', '.join(_QUANTITIES)}, total_value, repeat_order
  FROM repaired LEFT JOIN departments USING (folded) WHERE doc_num IS NOT NULL AND doc_date IS NOT NULL),
kept AS (SELECT MIN(seq) AS seq, * EXCLUDE (seq), COUNT(*) AS n_copies FROM cleaned GROUP BY ALL)"""

CLEANED_PRODUCTION_RECORDS = f"WITH {CLEANED} SELECT * FROM kept"

CLEANING_RECONCILIATION = f"""WITH {FACTS}, {CLEANED},
rows AS (SELECT r.seq, f.seq IS NOT NULL AS in_load, c.seq IS NOT NULL AS in_clean, k.seq IS NOT NULL AS is_kept,
    CAST(date_trunc('month', f.doc_date) AS DATE) AS m0, f.department_name AS d0, CAST(date_trunc('month', c.doc_date) AS DATE) AS m1, c.department_name AS d1,
    COALESCE(r.produced_qty, 0) AS p, COALESCE(r.rejected_qty, 0) AS x, COALESCE(r.total_value, 0) AS v
  FROM raw_manufacturing_data r LEFT JOIN facts f USING (seq) LEFT JOIN cleaned c USING (seq) LEFT JOIN kept k USING (seq)),
entries AS (
  SELECT m0 AS m, d0 AS d, 'loaded' AS step, 1 AS n, p, x, v FROM rows WHERE in_load
  UNION ALL SELECT m0, d0, 'rejected', -1, p, x, v FROM rows WHERE in_load AND NOT in_clean
  UNION ALL SELECT m1, d1, 'recovered', 1, p, x, v FROM rows WHERE in_clean AND NOT in_load
  UNION ALL SELECT m0, d0, 'respelled', -1, p, x, v FROM rows WHERE in_load AND in_clean AND (m0 <> m1 OR d0 IS DISTINCT FROM d1)
  UNION ALL SELECT m1, d1, 'respelled', 1, p, x, v FROM rows WHERE in_load AND in_clean AND (m0 <> m1 OR d0 IS DISTINCT FROM d1)
  UNION ALL SELECT m1, d1, 'copies', -1, p, x, v FROM rows WHERE in_clean AND NOT is_kept
  UNION ALL SELECT m1, d1, 'cleaned', 1, p, x, v FROM rows WHERE is_kept)
SELECT m AS month_start, d AS department_name, step, CAST(SUM(n) AS BIGINT) AS n_records, CAST(SUM(n * p) AS BIGINT) AS produced_qty,
  CAST(SUM(n * x) AS BIGINT) AS rejected_qty, CAST(SUM(n * v) AS DECIMAL(22,2)) AS revenue
FROM entries GROUP BY m, d, step"""

_NAMED = [("cust_code", "cust_name", "customer_master"), ("emp_code", "emp_name", "employee_master"),
          ("item_code", "item_name", "item_master"), ("operation_code", "operation_name", "operation_master")]
_FED = " UNION ALL ".join(f"SELECT seq, '{c}' AS column_name, {n} AS name, {c} AS code FROM raw_manufacturing_data" for c, n, _ in _NAMED)
_KNOWN = " UNION ALL ".join(f"SELECT NULL, '{c}', {n}, {c} FROM {m}" for c, n, m in _NAMED)

RECOVER_MISSING_CODES = f"""WITH fed AS ({_FED}),
known AS (SELECT column_name, {_fold('name')} AS folded, COUNT(DISTINCT {_fold('code')}) AS n_codes, MIN({_fold('code')}) AS code
  FROM (SELECT * FROM fed UNION ALL {_KNOWN}) GROUP BY ALL)
SELECT f.seq, f.column_name, f.name, COALESCE(k.n_codes, 0) AS n_codes, CASE WHEN k.n_codes = 1 THEN k.code END AS code
FROM (SELECT *, {_fold('name')} AS folded FROM fed WHERE {_fold('code')} IS NULL) f LEFT JOIN known k USING (column_name, folded)"""

# Customers of one folded name or code reach each other in any number of steps; the
# smallest code that reaches a code names its customer.
CONSOLIDATED_CUSTOMERS = f"""WITH RECURSIVE {FACTS},
spellings AS (SELECT DISTINCT cust_code, cust_name FROM raw_manufacturing_data WHERE cust_code <> '' UNION SELECT cust_code, cust_name FROM customer_master),
tokens AS (SELECT cust_code, 'C' || COALESCE({_fold('cust_code')}, '') AS token FROM spellings
  UNION SELECT cust_code, 'N' || COALESCE({_fold('cust_name')}, '') FROM spellings WHERE cust_name IS NOT NULL),
links AS (SELECT DISTINCT a.cust_code AS a, b.cust_code AS b FROM tokens a JOIN tokens b USING (token)),
reached AS (SELECT DISTINCT a AS old_code, a AS other FROM links UNION SELECT r.old_code, l.b FROM reached r JOIN links l ON l.a = r.other),
codes AS (SELECT old_code, MIN(other) AS merged FROM reached GROUP BY old_code),
sizes AS (SELECT merged, COUNT(*) AS n_codes FROM codes GROUP BY merged),
fed AS (SELECT merged, arg_max({{'n': cust_name, 'b': buyer}}, seq) AS fed FROM raw_manufacturing_data JOIN codes ON cust_code = old_code
  WHERE cust_name IS NOT NULL GROUP BY merged),
stored AS (SELECT merged, arg_min({{'n': cust_name, 'b': buyer}}, cust_code) AS stored FROM customer_master JOIN codes ON cust_code = old_code GROUP BY merged),
business AS (SELECT merged, COUNT(*) AS n, COUNT(DISTINCT item_code) AS items, SUM(produced_qty) AS p, SUM(rejected_qty) AS r, SUM(total_value) AS v,
    MAX(doc_date) AS last_day FROM facts JOIN codes ON cust_code = old_code GROUP BY merged)
SELECT merged AS cust_code, n_codes, COALESCE(fed, stored).n AS cust_name, COALESCE(fed, stored).b AS buyer, COALESCE(n, 0) AS n_records, COALESCE(items, 0) AS n_items,
  CAST(COALESCE(p, 0) AS BIGINT) AS produced_qty, CAST(COALESCE(r, 0) AS BIGINT) AS rejected_qty, CAST(COALESCE(v, 0) AS DECIMAL(22,2)) AS revenue, last_day AS last_order_date
FROM sizes LEFT JOIN fed USING (merged) LEFT JOIN stored USING (merged) LEFT JOIN business USING (merged)"""

REFERENCE_SQL |= {
    "cleaned_production_records": CLEANED_PRODUCTION_RECORDS,
    "cleaning_reconciliation": CLEANING_RECONCILIATION,
    "recover_missing_codes": RECOVER_MISSING_CODES,
    "consolidated_customers": CONSOLIDATED_CUSTOMERS,
}
