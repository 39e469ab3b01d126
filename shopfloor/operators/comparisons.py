"""Fair comparisons: margins at the rates of the day, matched rejection rates,
customer concentration and the slicer cube.

Facts are reduced to one row per combination of codes first.  What follows grows
with the number of combinations, and no task holds all facts of one code.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import ratios as r
from shopfloor.functions.dates import quarter_start, utc_date
from shopfloor.operators.analyses import wastage
from shopfloor.operators.ordered import in_ranges
from shopfloor.session import stored


def machine_day_rates(feed: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (``machine_code``, ``doc_date``) with ``rate``, the machine's daily cost in force at the end of that day.

    In force is the cost of the latest feed row that arrived by then, or the first
    known one for earlier days.  The history is cut down to one row per machine and
    day of arrival before it is put in order, so a busy machine has no more rows than
    a quiet one.
    """
    known = feed.where(F.col("per_day_machine_cost").isNotNull() & F.col("machine_code").isNotNull())
    said = F.struct("seq", F.col("per_day_machine_cost").alias("rate"))
    history = known.groupBy("machine_code", utc_date("arrived_at").alias("day")).agg(F.max(said).alias("last"), F.min(said).alias("first"))
    asked = days.select("machine_code", F.col("doc_date").alias("day")).distinct().withColumn("asked", F.lit(True))
    both = history.join(asked, ["machine_code", "day"], "full_outer")
    machine = Window.partitionBy("machine_code")
    until = machine.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.coalesce(F.max("last").over(until), F.min("first").over(machine))
    return both.withColumn("said", rate).where("asked").select("machine_code", F.col("day").alias("doc_date"), F.col("said.rate").alias("rate"))


def work_order_margin(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Per work order: its value less its share of the machines' daily costs.

    A machine's cost of a day is shared equally among all its records of that day.
    Records without a machine or a known cost are counted in ``n_uncosted``.
    """
    lines = facts.groupBy("doc_num", "machine_code", "doc_date").agg(F.count("*").alias("n"), r.money_sum("total_value").alias("value"))
    days = lines.where("machine_code is not null").groupBy("machine_code", "doc_date").agg(F.sum("n").alias("n_day"))
    rates = days.join(machine_day_rates(feed, days), ["machine_code", "doc_date"])
    share = F.round(F.col("rate") / F.col("n_day").cast("decimal(12,0)"), 6).cast("decimal(16,6)")
    costed = lines.join(rates.select("machine_code", "doc_date", share.alias("share")), ["machine_code", "doc_date"], "left")
    cost = F.coalesce(F.sum((F.col("share") * F.col("n").cast("decimal(12,0)")).cast("decimal(28,6)")), F.lit(0)).cast("decimal(28,6)")
    out = costed.groupBy("doc_num").agg(
        F.sum("n").alias("n_records"), F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)).alias("n_uncosted"),
        F.sum("value").cast("decimal(22,2)").alias("revenue"), cost.alias("machine_cost"),
    )
    return out.withColumn("margin", (F.col("revenue") - F.col("machine_cost")).cast("decimal(28,6)"))


def matched_rejection_rates(facts: DataFrame) -> DataFrame:
    """Employees beside others on their machines, and machines beside others that their employees run.

    The mean of a fact's peers comes from two sums: those of all facts that share its
    machine (or employee), less those of its own employee (or machine).  Facts are
    never joined to their peers.
    """
    p, rejected = F.col("produced_qty"), F.col("rejected_qty")
    used = facts.where(F.col("emp_code").isNotNull() & F.col("machine_code").isNotNull() & (p >= 0) & (rejected >= 0) & ((p > 0) | (rejected > 0)))
    rate = F.round(r.as_int_decimal(rejected) * 100 / (r.as_int_decimal(p) + r.as_int_decimal(rejected)).cast("decimal(12,0)"), 8).cast("decimal(11,8)")
    pairs = used.groupBy("emp_code", "machine_code").agg(F.count("*").alias("n"), F.sum(rate).cast("decimal(32,8)").alias("total"))
    out = None
    for kind, code, shared in (("employee", "emp_code", "machine_code"), ("machine", "machine_code", "emp_code")):
        all_ = pairs.groupBy(shared).agg(F.sum("n").alias("n_all"), F.sum("total").cast("decimal(32,8)").alias("total_all"))
        beside = pairs.join(all_, shared).withColumn("n_peers", F.col("n_all") - F.col("n")).where("n_peers > 0")
        peers = (F.col("total_all") - F.col("total")).cast("double") / F.col("n_peers")
        n = F.sum("n")
        part = beside.groupBy(F.col(code).alias("code")).agg(
            n.alias("n_records"), (F.sum("total").cast("double") / n).alias("rate_percent"), (F.sum(peers * F.col("n")) / n).alias("peer_rate_percent")
        ).select(F.lit(kind).alias("source_kind"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def customer_concentration(facts: DataFrame) -> DataFrame:
    """Each customer's items by revenue, with the part of its revenue and rejects that the top items hold.

    Customers' items are sorted into ranges; a customer with very many items spans
    several, and only one row per customer and range is needed to continue its rank
    and sums from one range to the next.
    """
    value, rejects = r.money_sum("total_value"), r.big_sum("rejected_qty")
    whole = facts.agg(value.alias("plant_revenue"), rejects.alias("plant_rejected"))
    items = facts.where("cust_code is not null").groupBy("cust_code", "item_code").agg(value.alias("revenue"), rejects.alias("rejected_qty"))
    rows = in_ranges(items.withColumns({"_down": -F.col("revenue"), "_none": F.col("item_code").isNull()}), "cust_code", "_down", "_none", "item_code")
    so_far = Window.partitionBy("_range", "cust_code").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    sums = {"item_rank": F.count("*"), "top_revenue": F.sum("revenue"), "top_rejected": F.sum("rejected_qty")}
    ranged = rows.withColumns({c: s.over(so_far) for c, s in sums.items()})

    parts = rows.groupBy("cust_code", "_range").agg(*[s.alias(f"own_{c}") for c, s in sums.items()])
    earlier = Window.partitionBy("cust_code").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    customer = Window.partitionBy("cust_code")
    parts = parts.select(
        "cust_code", "_range", *[F.coalesce(F.sum(f"own_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in sums],
        F.sum("own_top_revenue").over(customer).alias("all_revenue"), F.sum("own_top_rejected").over(customer).alias("all_rejected"),
    )
    out = ranged.join(parts, ["cust_code", "_range"]).crossJoin(F.broadcast(whole))  # the plant's totals are one row
    top = {c: F.col(c) + F.col(f"before_{c}") for c in sums}
    return out.select(
        "cust_code", "item_code", top["item_rank"].alias("item_rank"), "revenue", "rejected_qty",
        r.exact_percent(r.cents(top["top_revenue"]), r.cents("all_revenue"), 4).alias("top_revenue_percent"),
        r.exact_percent(top["top_rejected"], "all_rejected", 4).alias("top_rejected_percent"),
        r.exact_percent(r.cents("all_revenue"), r.cents("plant_revenue"), 4).alias("customer_revenue_percent"),
        r.exact_percent("all_rejected", "plant_rejected", 4).alias("customer_rejected_percent"),
    )


def item_category(name: Column) -> Column:
    """An item's category: its name up to the first digit, or 'Unknown'."""
    found = F.trim(F.regexp_extract(name, "^[^0-9]*", 0))
    return F.when(found != "", found).otherwise("Unknown")


def dashboard_cube(facts: DataFrame, items: DataFrame) -> DataFrame:
    """KPI quantities for every choice of category, quarter and department, each also set to all.

    Facts are read once and reduced per item, quarter, department and customer.  The
    settings are then formed with the customer as one more key, so that exact counts
    of distinct customers need no second pass and no customer's rows meet in one task.
    Each choice of slicers is grouped by itself: a task then holds the groups of one
    choice, not of all eight.
    """
    slicers = {"category": "all_categories", "quarter_start": "all_quarters", "department_name": "all_departments"}
    sums = ["manufactured_qty", "processed_qty", "rejected_qty", "wastage_qty"]
    small = facts.groupBy("item_code", quarter_start("doc_date").alias("quarter_start"), "department_name", "cust_code").agg(
        F.count("*").alias("n_records"), r.big_sum("today_manufactured_qty").alias("manufactured_qty"), r.big_sum("processed_qty").alias("processed_qty"),
        r.big_sum("rejected_qty").alias("rejected_qty"), F.sum(wastage()).alias("wastage_qty"), r.money_sum("total_value").alias("revenue"),
    )
    small = small.join(items.select("item_code", "item_name"), "item_code", "left").withColumn("category", item_category(F.col("item_name")))
    small = stored(small.select(*slicers, "cust_code", "n_records", *sums, "revenue"), "cube-cells")
    total = lambda: [F.sum(c).alias(c) for c in ("n_records", *sums, "revenue")]
    each = None
    for chosen in (set(c) for size in range(4) for c in combinations(slicers, size)):
        named = small.groupBy(*[c for c in slicers if c in chosen], "cust_code").agg(*total())
        left_out = {c: F.lit(None).cast(small.schema[c].dataType) for c in slicers if c not in chosen}
        named = named.withColumns({**left_out, **{flag: F.lit(c not in chosen) for c, flag in slicers.items()}})
        each = named if each is None else each.unionByName(named)
    keys = [k for c, flag in slicers.items() for k in (flag, c)]
    return each.groupBy(*keys).agg(F.count("cust_code").alias("n_customers"), *total()).select(
        *keys, "n_records", "n_customers", *sums, F.col("revenue").cast("decimal(22,2)").alias("revenue")
    )
