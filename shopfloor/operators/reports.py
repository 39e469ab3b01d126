"""The star's reports: record views, quality and output summaries, KPIs.

Each function takes the fact table (and the dimensions it needs) and returns a
lazy DataFrame.  Reports that only aggregate facts read no dimension; reports
that show names join only the dimensions whose names they show.  Fact to
dimension joins are left joins on the exact code, so every fact survives and
an unknown code gets NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import ratios as r
from shopfloor.functions.dates import day_name, month_name

P, R = "produced_qty", "rejected_qty"


def _with_dims(facts: DataFrame, dims: dict[str, DataFrame], *names: str) -> DataFrame:
    """Left-join the named dimensions (``customers``, ``employees``, ...) to facts.

    Each dimension is projected to its key and attributes under dimension-side
    names, so that ``machine_code`` of the result is the dimension's.
    """
    out = facts
    for name in names:
        d = dims[name]
        key = d.columns[0]
        side = d.select(*[F.col(c).alias(f"{name}__{c}") for c in d.columns])
        out = out.join(side, out[key] == side[f"{name}__{key}"], "left")
    return out


def _record_view(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return _with_dims(facts, dims, "customers", "employees", "items", "machines", "operations")


def _record_columns():
    return [
        F.col("record_id"),
        F.col("doc_num"),
        F.col("doc_date"),
        F.col("customers__cust_name").alias("cust_name"),
        F.col("customers__buyer").alias("buyer"),
        F.col("employees__emp_name").alias("emp_name"),
        F.col("items__item_name").alias("item_name"),
        F.col("machines__machine_code").alias("machine_code"),
        F.col("machines__per_day_cost").alias("machine_cost"),
        F.col("operations__operation_name").alias("operation_name"),
        *[
            F.col(c)
            for c in [
                "department_name", "designer", "delivery_period", "press_qty",
                "processed_qty", "produced_qty", "rejected_qty", "today_manufactured_qty",
                "total_qty", "wo_qty", "total_value", "repeat_order",
            ]
        ],
    ]


def manufacturing_dashboard_nullable(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Wide record view, first definition: a ratio is NULL when its denominator is 0.

    Negative denominators are divided as they are.  One row per fact.
    """
    v = _record_view(facts, dims)
    return v.select(
        *_record_columns(),
        r.percent(R, P, 4).alias("rejection_rate_percent"),
        r.percent(P, "wo_qty", 4).alias("production_efficiency_percent"),
        r.ratio("total_value", "total_qty", 6).alias("value_per_unit"),
        F.year("doc_date").alias("production_year"),
        F.month("doc_date").alias("production_month"),
        day_name("doc_date").alias("production_day_name"),
    )


def manufacturing_dashboard(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Wide record view, final definition: a ratio is 0 unless its denominator is > 0."""
    v = _record_view(facts, dims)
    return v.select(
        *_record_columns(),
        r.percent_if_positive(R, P, 4).alias("rejection_rate_percent"),
        r.percent_if_positive(P, "wo_qty", 4).alias("production_efficiency_percent"),
        r.ratio_if_positive("total_value", "total_qty", 6).alias("value_per_unit"),
        F.year("doc_date").alias("production_year"),
        F.month("doc_date").alias("production_month"),
        month_name("doc_date").alias("production_month_name"),
        day_name("doc_date").alias("production_day_name"),
    )


def quality_metrics(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Quality per customer, item and operation name and department.

    Codes that share a name merge into one group; NULL is a group value.
    avg_rejection_rate is the mean of 100*R/P over facts with P <> 0.
    Facts are first reduced per code combination, so the dimension joins see
    one row per combination instead of one per fact.
    """
    term = r.rate_term(R, P, when="nonzero")
    per_code = facts.groupBy("cust_code", "item_code", "operation_code", "department_name").agg(
        r.big_sum(P).alias("_p"),
        r.big_sum(R).alias("_r"),
        F.sum(term).alias("_ts"),
        F.count(term).alias("_tn"),
        F.count(F.lit(1)).alias("_n"),
    )
    v = _with_dims(per_code, dims, "customers", "items", "operations")
    ts, tn = F.sum("_ts"), F.sum("_tn")
    return v.groupBy(
        F.col("customers__cust_name").alias("cust_name"),
        F.col("items__item_name").alias("item_name"),
        F.col("operations__operation_name").alias("operation_name"),
        F.col("department_name"),
    ).agg(
        F.sum("_p").alias("total_produced"),
        F.sum("_r").alias("total_rejected"),
        F.when(tn > 0, F.round(ts / tn.cast("decimal(20,0)"), 8).cast("double")).alias(
            "avg_rejection_rate"
        ),
        F.sum("_n").alias("total_orders"),
    )


def production_summary(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Daily output per department and employee name.

    Facts are reduced per day, department, employee and item before the
    employee names are joined; the distinct item count is taken afterwards.
    """
    per_item = facts.groupBy("doc_date", "department_name", "emp_code", "item_code").agg(
        r.big_sum(P).alias("_p"),
        r.big_sum(R).alias("_r"),
        r.money_sum("total_value").alias("_v"),
    )
    v = _with_dims(per_item, dims, "employees")
    return v.groupBy(
        F.col("doc_date").alias("production_date"),
        F.col("department_name"),
        F.col("employees__emp_name").alias("emp_name"),
    ).agg(
        F.sum("_p").alias("daily_production"),
        F.sum("_r").alias("daily_rejections"),
        F.sum("_v").cast("decimal(22,2)").alias("daily_value"),
        F.count_distinct("item_code").alias("unique_items_produced"),
    )


def machine_utilization(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Runs, units and value per machine (with its current cost) and operation name."""
    per_code = facts.groupBy("machine_code", "operation_code").agg(
        F.count(F.lit(1)).alias("_n"),
        r.big_sum(P).alias("_p"),
        r.money_sum("total_value").alias("_v"),
    )
    v = _with_dims(per_code, dims, "machines", "operations")
    n, p = F.sum("_n"), F.sum("_p")
    return v.groupBy(
        F.col("machines__machine_code").alias("machine_code"),
        F.col("machines__per_day_cost").alias("per_day_cost"),
        F.col("operations__operation_name").alias("operation_name"),
    ).agg(
        n.alias("total_operations"),
        p.alias("total_units_produced"),
        F.sum("_v").cast("decimal(22,2)").alias("total_value_generated"),
        F.round(p.cast("decimal(20,0)") / n.cast("decimal(20,0)"), 4)
        .cast("double")
        .alias("avg_units_per_operation"),
    )


def manufacturing_kpis(facts: DataFrame) -> DataFrame:
    """One row of headline figures; an empty fact table gives counts 0, the rest NULL."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("cust_code").alias("unique_customers"),
        F.count_distinct("item_code").alias("unique_items"),
        F.count_distinct("emp_code").alias("active_employees"),
        r.big_sum(P).alias("total_production"),
        r.big_sum(R).alias("total_rejections"),
        r.money_sum("total_value").alias("total_revenue"),
        r.mean(r.rate_term(R, P), 8).alias("avg_rejection_rate"),
        r.mean(r.rate_term(P, "wo_qty"), 8).alias("avg_efficiency"),
    )


def daily_department_summary(facts: DataFrame) -> DataFrame:
    """Per day and department, newest day first (first daily summary definition)."""
    return (
        facts.groupBy(F.col("doc_date").alias("production_date"), "department_name")
        .agg(
            F.count(F.lit(1)).alias("orders_processed"),
            r.big_sum(P).alias("daily_production"),
            r.big_sum(R).alias("daily_rejections"),
            r.money_sum("total_value").alias("daily_revenue"),
            F.count_distinct("emp_code").alias("employees_active"),
        )
        .orderBy(F.col("production_date").desc())
    )


def customer_analysis(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer with its order figures, highest revenue first.

    A customer without facts shows 1 order (the outer-joined row counts), rate
    0 and NULL sums.  One row per customer code, so names can repeat.  Facts
    are aggregated per code before the join, so a customer with a large share
    of the facts is reduced map-side instead of skewing the join.
    """
    term = r.rate_term(R, P)
    per_code = (
        facts.where(F.col("cust_code").isNotNull())
        .groupBy("cust_code")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            r.money_sum("total_value").alias("total_revenue"),
            r.big_sum(P).alias("total_units"),
            F.sum(term).alias("_ts"),
            F.max("doc_date").alias("last_order_date"),
            F.count_distinct("item_code").alias("_items"),
        )
    )
    j = customers.join(per_code, "cust_code", "left")
    n = F.col("_n")
    return (
        j.select(
            "cust_name",
            "buyer",
            F.coalesce(n, F.lit(1)).cast("long").alias("total_orders"),
            "total_revenue",
            "total_units",
            F.when(n.isNull(), F.lit(0.0))
            .otherwise(F.round(F.col("_ts") / n.cast("decimal(20,0)"), 8).cast("double"))
            .alias("avg_rejection_rate"),
            "last_order_date",
            F.coalesce(F.col("_items"), F.lit(0)).cast("long").alias("unique_items_ordered"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def customer_summary(facts: DataFrame) -> DataFrame:
    """Totals per customer code of the facts, NULL being one group."""
    return facts.groupBy("cust_code").agg(
        F.count(F.lit(1)).alias("total_orders"),
        r.big_sum(P).alias("total_production"),
        r.big_sum(R).alias("total_rejected"),
        r.money_sum("total_value").alias("total_business_value"),
        r.mean_money("total_value", 6).alias("avg_order_value"),
    )


def daily_production_summary(facts: DataFrame) -> DataFrame:
    """Per day, customer code and department (final daily summary definition)."""
    return facts.where(F.col("doc_date").isNotNull()).groupBy(
        F.col("doc_date").alias("production_date"), "cust_code", "department_name"
    ).agg(
        F.count(F.lit(1)).alias("total_records"),
        r.big_sum(P).alias("total_produced"),
        r.big_sum(R).alias("total_rejected"),
        r.big_sum("today_manufactured_qty").alias("daily_manufactured"),
        r.money_sum("total_value").alias("total_value"),
        r.mean_money("total_value", 6).alias("avg_value"),
    )


def monthly_production_trends(facts: DataFrame) -> DataFrame:
    """Calendar-month trend, oldest month first; months without facts are absent."""
    return (
        facts.where(F.col("doc_date").isNotNull())
        .groupBy(
            F.year("doc_date").alias("year"),
            F.month("doc_date").alias("month"),
            month_name("doc_date").alias("month_name"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_operations"),
            r.big_sum(P).alias("total_produced"),
            r.big_sum(R).alias("total_rejected"),
            r.money_sum("total_value").alias("monthly_revenue"),
            r.mean_money("total_value", 2).alias("avg_order_value"),
        )
        .orderBy("year", "month")
    )


def department_scorecard(facts: DataFrame) -> DataFrame:
    """Department figures with the pooled rejection rate 100*ΣR/Σ(P+R)."""
    return (
        facts.where(F.col("department_name").isNotNull())
        .groupBy("department_name")
        .agg(
            F.count(F.lit(1)).alias("total_operations"),
            F.count_distinct("cust_code").alias("unique_customers"),
            F.count_distinct("emp_code").alias("unique_employees"),
            r.big_sum(P).alias("total_produced"),
            r.big_sum(R).alias("total_rejected"),
            r.money_sum("total_value").alias("department_revenue"),
        )
        .select(
            "department_name", "total_operations", "unique_customers", "unique_employees",
            "total_produced", "total_rejected",
            r.pooled_rate("total_rejected", "total_produced").alias("rejection_rate_percent"),
            "department_revenue",
        )
    )


department_performance = department_scorecard

GRADES = [
    # (upper bound of R/(P+R), grade); checked in this order after R = 0.
    (0.05, "Excellent"),
    (0.10, "Good"),
    (0.20, "Needs Improvement"),
]


def rejection_share(p_col: str = P, r_col: str = R) -> Column:
    """The unrounded share R/(P+R) as an exact decimal; NULL when P+R = 0."""
    p = r.as_int_decimal(p_col)
    rej = r.as_int_decimal(r_col)
    total = p + rej
    return F.when(total != 0, rej / total)


def quality_grade(p_col: str = P, r_col: str = R, share: Column | None = None) -> Column:
    """Five-level grade on the unrounded share R/(P+R), compared exactly.

    Pass ``share`` as a column computed once (see :func:`rejection_share`) so
    the division is not repeated in every branch.
    """
    s = share if share is not None else rejection_share(p_col, r_col)
    grade = F.when(F.col(r_col) == 0, F.lit("Perfect"))
    for bound, name in GRADES:
        grade = grade.when(s <= F.lit(bound).cast("decimal(4,2)"), F.lit(name))
    return grade.otherwise(F.lit("Critical"))


def quality_analysis(facts: DataFrame) -> DataFrame:
    """Per-record rejection rate R/(P+R) and grade, for facts with P > 0 or R > 0."""
    shared = facts.where((F.col(P) > 0) | (F.col(R) > 0)).withColumn("_share", rejection_share())
    return shared.select(
        "doc_date", "cust_code", "department_name", "machine_code", "operation_code", P, R,
        r.percent_if_positive(R, F.col(P).cast("long") + F.col(R).cast("long"), 2).alias(
            "rejection_rate_percent"
        ),
        "total_value",
        quality_grade(share=F.col("_share")).alias("quality_grade"),
    )
