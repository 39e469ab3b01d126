"""Dashboard analyses over the fact table: KPI cards, rejection breakdowns,
quarterly and monthly trends, funnel, shares, slicers and rankings.

All of them aggregate first and join or window afterwards, on tables whose
size is bounded by the number of groups, never by the number of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import ratios as r
from shopfloor.functions.dates import month_start, utc_date

P, R, M = "produced_qty", "rejected_qty", "today_manufactured_qty"


def wastage(processed: str = "processed_qty", produced: str = P, rejected: str = R) -> Column:
    """Units lost in a record: max(processed - produced - rejected, 0), as a long."""
    return F.greatest(
        F.col(processed).cast("long") - F.col(produced).cast("long") - F.col(rejected).cast("long"),
        F.lit(0).cast("long"),
    )


def quantity_kpis(facts: DataFrame, waste: Column | None = None) -> DataFrame:
    """KPI cards: total manufactured, processed, rejected and wasted units."""
    w = waste if waste is not None else wastage()
    return facts.agg(
        r.big_sum(M).alias("manufactured_qty"),
        r.big_sum("processed_qty").alias("processed_qty"),
        r.big_sum(R).alias("rejected_qty"),
        F.sum(w).cast("long").alias("wastage_qty"),
    )


def _rejection_figures():
    return [
        F.count(F.lit(1)).alias("n_records"),
        r.big_sum(P).alias("total_produced"),
        r.big_sum(R).alias("total_rejected"),
        r.mean(r.rate_term(P, "wo_qty"), 8).alias("avg_efficiency"),
    ]


def rejections_by(facts: DataFrame, code: str, dim: DataFrame | None, attr: str | None) -> DataFrame:
    """Output, rejects, pooled rate and mean efficiency per code, NULL as a group,
    with one attribute of the code's dimension row."""
    g = facts.groupBy(code).agg(*_rejection_figures())
    if dim is not None:
        g = g.join(dim.select(code, attr), code, "left")
    cols = [code] + ([attr] if attr else [])
    return g.select(
        *cols, "n_records", "total_produced", "total_rejected",
        r.pooled_rate("total_rejected", "total_produced").alias("rejection_rate_percent"),
        "avg_efficiency",
    )


def rejections_by_employee(facts: DataFrame, employees: DataFrame) -> DataFrame:
    return rejections_by(facts, "emp_code", employees, "emp_name")


def rejections_by_machine(facts: DataFrame, machines: DataFrame) -> DataFrame:
    return rejections_by(facts, "machine_code", machines, "per_day_cost")


def rejections_by_product(facts: DataFrame, items: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Per item code; ``codes`` (a one-column DataFrame of item codes) restricts
    the result to a watch list through a semi join."""
    if codes is not None:
        facts = facts.join(codes.select(F.col(codes.columns[0]).alias("item_code")), "item_code", "left_semi")
    return rejections_by(facts, "item_code", items, "item_name")


def top_rejection_sources(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k employees and the k machines with most rejected units.

    Ranked by total rejected descending, ties by code ascending.  Codes are
    aggregated first; an ordered limit then keeps the top k per kind with a
    per-partition top-k and a merge, so no task ever sorts all codes.  The rank
    is numbered on the k rows that remain.
    """
    parts = []
    for kind, code in (("employee", "emp_code"), ("machine", "machine_code")):
        top = (
            facts.where(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("code"))
            .agg(r.big_sum(R).alias("total_rejected"), r.big_sum(P).alias("total_produced"))
            .orderBy(F.col("total_rejected").desc(), F.col("code"))
            .limit(k)
            .withColumn("source_kind", F.lit(kind))
        )
        parts.append(top)
    w = Window.partitionBy("source_kind").orderBy(F.col("total_rejected").desc(), F.col("code"))
    return (
        parts[0].unionByName(parts[1])
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select(
            "source_kind", "rank", "code", "total_rejected", "total_produced",
            r.pooled_rate("total_rejected", "total_produced").alias("rejection_rate_percent"),
        )
    )


def quarterly_production(facts: DataFrame) -> DataFrame:
    """Manufactured, produced and rejected units and the pooled rate per quarter."""
    return (
        facts.groupBy(F.year("doc_date").alias("year"), F.quarter("doc_date").alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            r.big_sum(M).alias("manufactured_qty"),
            r.big_sum(P).alias("produced_qty"),
            r.big_sum(R).alias("rejected_qty"),
        )
        .withColumn("rejection_rate_percent", r.pooled_rate("rejected_qty", "produced_qty"))
    )


GRAINS = ("day", "month", "quarter")


def manufactured_vs_rejected(facts: DataFrame, grains=GRAINS) -> DataFrame:
    """Manufactured beside rejected units per period, for each grain.

    The facts are reduced to days once; months and quarters roll up the days.
    """
    days = facts.groupBy(F.col("doc_date").alias("period_start")).agg(
        r.big_sum(M).alias("manufactured_qty"), r.big_sum(R).alias("rejected_qty")
    )
    out = None
    for grain in grains:
        if grain == "day":
            part = days
        else:
            part = days.groupBy(F.trunc("period_start", grain).alias("period_start")).agg(
                F.sum("manufactured_qty").alias("manufactured_qty"),
                F.sum("rejected_qty").alias("rejected_qty"),
            )
        part = part.select(F.lit(grain).alias("grain"), "period_start", "manufactured_qty", "rejected_qty")
        out = part if out is None else out.unionByName(part)
    return out


def production_comparison(facts: DataFrame, by: str = "department_name") -> DataFrame:
    """Quarterly produced units per group and the change from the previous
    calendar quarter; a gap of several quarters is not bridged.

    The previous quarter is found by an equi-join on (group, quarter index - 1)
    of the per-quarter sums, so no window has to span a group's history.
    """
    q = facts.groupBy(
        by, F.year("doc_date").alias("year"), F.quarter("doc_date").alias("quarter")
    ).agg(r.big_sum(P).alias("produced_qty")).withColumn(
        "_qi", F.col("year") * 4 + F.col("quarter")
    )
    prev = q.select(
        F.col(by).alias("_pby"), (F.col("_qi") + 1).alias("_qi"),
        F.col("produced_qty").alias("prev_produced_qty"),
    )
    j = q.join(prev, (q[by].eqNullSafe(prev["_pby"])) & (q["_qi"] == prev["_qi"]), "left")
    change = F.col("produced_qty") - F.col("prev_produced_qty")
    return j.select(
        q[by], "year", "quarter", "produced_qty", "prev_produced_qty",
        change.alias("change_qty"),
        r.percent(change, "prev_produced_qty", 2).alias("change_percent"),
    )


FUNNEL_STAGES = [(1, "ordered", "wo_qty"), (2, "pressed", "press_qty"), (3, "processed", "processed_qty"), (4, "produced", P)]


def production_funnel(facts: DataFrame) -> DataFrame:
    """Ordered, pressed, processed and produced totals as a percentage of ordered."""
    totals = facts.agg(*[r.big_sum(c).alias(name) for _, name, c in FUNNEL_STAGES])
    stages = F.array(
        *[
            F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col(name).alias("total_qty"))
            for i, name, _ in FUNNEL_STAGES
        ]
    )
    return totals.select(F.col("ordered").alias("_ordered"), F.explode(stages).alias("s")).select(
        "s.stage_order", "s.stage", "s.total_qty",
        r.percent("s.total_qty", "_ordered", 2).alias("percent_of_ordered"),
    )


def rejection_share(facts: DataFrame, by: str = "department_name") -> DataFrame:
    """Each group's percentage of all rejected units.

    The grand total is a window over the per-group sums (one row per group),
    which stays small however large the facts are.
    """
    g = facts.groupBy(by).agg(r.big_sum(R).alias("rejected_qty"))
    total = F.sum("rejected_qty").over(Window.partitionBy(F.lit(1)))
    return g.select(by, "rejected_qty", r.percent("rejected_qty", total, 4).alias("share_percent"))


def slice_facts(facts: DataFrame, items: DataFrame | None = None, start=None, end=None) -> DataFrame:
    """Dashboard slicers: keep facts of the given item codes and date range.

    ``items`` is a one-column DataFrame of item codes (semi join, exact match);
    ``start``/``end`` are inclusive dates.  Date bounds push down to the scan.
    """
    out = facts
    if start is not None:
        out = out.where(F.col("doc_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("doc_date") <= F.lit(end).cast("date"))
    if items is not None:
        out = out.join(items.select(F.col(items.columns[0]).alias("item_code")).distinct(), "item_code", "left_semi")
    return out


def watch_list_monitor(facts: DataFrame, watch: DataFrame) -> DataFrame:
    """Quarterly output, rejects and pooled rate of each watched machine or item."""
    parts = []
    for kind, code in (("machine", "machine_code"), ("item", "item_code")):
        codes = watch.where(F.col("code_kind") == kind).select(F.col("watch_code").alias(code), "code_kind")
        parts.append(
            facts.join(codes, code)
            .groupBy(F.col(code).alias("watch_code"), "code_kind",
                     F.year("doc_date").alias("year"), F.quarter("doc_date").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("n_records"), r.big_sum(P).alias("produced_qty"),
                 r.big_sum(R).alias("rejected_qty"))
        )
    return parts[0].unionByName(parts[1]).withColumn(
        "rejection_rate_percent", r.pooled_rate("rejected_qty", "produced_qty")
    )


def employee_quarterly_ranking(facts: DataFrame) -> DataFrame:
    """Employees ranked by produced units within department and quarter (ties share a rank)."""
    g = (
        facts.where(F.col("emp_code").isNotNull() & F.col("department_name").isNotNull())
        .groupBy(F.year("doc_date").alias("year"), F.quarter("doc_date").alias("quarter"),
                 "department_name", "emp_code")
        .agg(r.big_sum(P).alias("produced_qty"), r.big_sum(R).alias("rejected_qty"))
    )
    w = Window.partitionBy("year", "quarter", "department_name").orderBy(F.col("produced_qty").desc())
    return g.withColumn("rank", F.rank().over(w).cast("int"))


def pooled_breakdown(facts: DataFrame, keys: list, extra: list | None = None) -> DataFrame:
    """n_records, sums of P and R, the pooled rate and ``extra`` aggregates per key."""
    g = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"), *(extra or []),
        r.big_sum(P).alias("produced_qty"), r.big_sum(R).alias("rejected_qty"),
    )
    return g.withColumn("rejection_rate_percent", r.pooled_rate("rejected_qty", "produced_qty"))


def document_summary(facts: DataFrame) -> DataFrame:
    """One row per document number: lines, dates, customers, output, value."""
    return facts.groupBy("doc_num").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("doc_date").alias("first_date"),
        F.max("doc_date").alias("last_date"),
        F.count_distinct("cust_code").alias("n_customers"),
        r.big_sum(P).alias("produced_qty"),
        r.big_sum(R).alias("rejected_qty"),
        r.money_sum("total_value").alias("total_value"),
        F.bool_or("repeat_order").alias("any_repeat"),
    )


def repeat_order_analysis(facts: DataFrame) -> DataFrame:
    g = pooled_breakdown(
        facts,
        [F.year("doc_date").alias("year"), F.quarter("doc_date").alias("quarter"), "repeat_order"],
        [F.count_distinct("cust_code").alias("n_customers"), r.money_sum("total_value").alias("revenue")],
    )
    return g.select("year", "quarter", "repeat_order", "n_records", "n_customers", "produced_qty",
                    "rejected_qty", "rejection_rate_percent", "revenue")


def delivery_period_analysis(facts: DataFrame) -> DataFrame:
    g = pooled_breakdown(
        facts, ["delivery_period"],
        [F.count_distinct("doc_num").alias("n_documents"), r.money_sum("total_value").alias("revenue")],
    )
    return g.select("delivery_period", "n_records", "n_documents", "produced_qty", "rejected_qty",
                    "rejection_rate_percent", "revenue")


def designer_quality(facts: DataFrame) -> DataFrame:
    g = pooled_breakdown(facts, ["designer"], [F.count_distinct("item_code").alias("n_items")])
    return g.select("designer", "n_records", "n_items", "produced_qty", "rejected_qty", "rejection_rate_percent")


def employee_machine_rejections(facts: DataFrame) -> DataFrame:
    g = pooled_breakdown(
        facts.where(F.col("emp_code").isNotNull() & F.col("machine_code").isNotNull()),
        ["emp_code", "machine_code"],
    )
    return g.select("emp_code", "machine_code", "n_records", "produced_qty", "rejected_qty", "rejection_rate_percent")


def wastage_by_department_month(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("department_name", month_start("doc_date").alias("month_start")).agg(
        r.big_sum("processed_qty").alias("processed_qty"),
        F.sum(wastage()).cast("long").alias("wastage_qty"),
    )
    return g.withColumn(
        "wastage_percent",
        F.when(F.col("processed_qty") > 0, r.percent("wastage_qty", "processed_qty", 2)),
    )


def rolling_rejection_rate(facts: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day pooled rejection rate per department and day.

    Facts are reduced to department-days first; the range window then spans
    calendar days (a day number as the order key), whether or not each day has
    facts.  A window partition holds one department's days, not its facts.
    """
    d = (
        facts.where(F.col("department_name").isNotNull())
        .groupBy("department_name", F.col("doc_date").alias("production_date"))
        .agg(r.big_sum(P).alias("_p"), r.big_sum(R).alias("_r"))
        .withColumn("_day", F.unix_date("production_date"))
    )
    w = Window.partitionBy("department_name").orderBy("_day").rangeBetween(-(days - 1), 0)
    return d.select(
        "department_name", "production_date",
        F.sum("_p").over(w).alias("produced_7d"),
        F.sum("_r").over(w).alias("rejected_7d"),
    ).withColumn("rate_7d_percent", r.pooled_rate("rejected_7d", "produced_7d"))


def cumulative_production_ytd(facts: DataFrame) -> DataFrame:
    """Monthly produced units per department and the running total within each year."""
    m = facts.groupBy("department_name", month_start("doc_date").alias("month_start")).agg(
        r.big_sum(P).alias("produced_qty")
    )
    w = (
        Window.partitionBy("department_name", F.year("month_start"))
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return m.withColumn("ytd_produced_qty", F.sum("produced_qty").over(w))


def machine_cost_per_unit(facts: DataFrame, machines: DataFrame) -> DataFrame:
    """Active days, output and running cost at the current daily rate per machine and month."""
    g = (
        facts.where(F.col("machine_code").isNotNull())
        .groupBy("machine_code", month_start("doc_date").alias("month_start"))
        .agg(F.count_distinct("doc_date").alias("active_days"), r.big_sum(P).alias("produced_qty"))
        .join(machines.select("machine_code", "per_day_cost"), "machine_code", "left")
    )
    cost = (F.col("per_day_cost") * F.col("active_days").cast("decimal(10,0)")).cast("decimal(20,2)")
    return g.select(
        "machine_code", "month_start", "active_days", "produced_qty", "per_day_cost",
        cost.alias("machine_cost"),
        F.when(
            F.col("per_day_cost").isNotNull() & (F.col("produced_qty") > 0),
            F.round(cost / F.col("produced_qty").cast("decimal(20,0)"), 6).cast("double"),
        ).alias("cost_per_unit"),
    )


def late_arrivals_by_month(facts: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Facts per document month, how many arrived more than ``late_after_days``
    days after their document date, and the largest lateness."""
    days_late = F.datediff(utc_date("arrived_at"), F.col("doc_date"))
    return facts.groupBy(month_start("doc_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(days_late > late_after_days).alias("n_late"),
        F.max(days_late).cast("int").alias("max_days_late"),
    )


def quarter_bounds(quarters) -> list:
    """Inclusive date bounds of calendar quarters given as (year, quarter) pairs."""
    import datetime as dt

    out = []
    for year, q in quarters:
        start = dt.date(year, 3 * (q - 1) + 1, 1)
        end = dt.date(year + (q == 4), (3 * q) % 12 + 1, 1) - dt.timedelta(days=1)
        out.append((start, end))
    return out


def slice_by_quarters(facts: DataFrame, quarters) -> DataFrame:
    """Keep facts whose document date lies in one of the given (year, quarter)s.

    Written as date ranges so the bounds push down to the scan, where they skip
    row groups of stored facts.
    """
    cond = None
    for start, end in quarter_bounds(quarters):
        c = (F.col("doc_date") >= F.lit(start)) & (F.col("doc_date") <= F.lit(end))
        cond = c if cond is None else (cond | c)
    return facts if cond is None else facts.where(cond)


def machine_idle_days(facts: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine and month: days the plant produced but the machine did not,
    and their cost at the machine's current daily rate.

    The months are those from the machine's first to its last use in which the
    plant produced, so a month in which the machine stood still counts in full.
    """
    month = month_start("doc_date").alias("month_start")
    plant = facts.groupBy(month).agg(F.count_distinct("doc_date").alias("plant_active_days"))
    used = (
        facts.where(F.col("machine_code").isNotNull())
        .groupBy("machine_code", month)
        .agg(F.count_distinct("doc_date").alias("machine_active_days"))
    )
    months = F.sequence(F.min("month_start"), F.max("month_start"), F.expr("interval 1 month"))
    life = used.groupBy("machine_code").agg(months.alias("months")).select("machine_code", F.explode("months").alias("month_start"))
    used = life.join(used, ["machine_code", "month_start"], "left").fillna(0, ["machine_active_days"])
    idle = (F.col("plant_active_days") - F.col("machine_active_days")).cast("long")
    j = used.join(plant, "month_start").join(machines.select("machine_code", "per_day_cost"), "machine_code", "left")
    return j.select(
        "machine_code", "month_start", "plant_active_days", "machine_active_days",
        idle.alias("idle_days"), "per_day_cost",
        (F.col("per_day_cost") * idle.cast("decimal(10,0)")).cast("decimal(20,2)").alias("idle_cost"),
    )
