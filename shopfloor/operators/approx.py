"""Cheap approximate summaries: distinct reach, rate quantiles, heavy hitters.

Sketches (DataSketches HyperLogLog for distinct counts, Greenwald-Khanna for
quantiles) are merged map-side, so their cost per group is a fixed-size
buffer however many facts the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import month_start

# log2 of the distinct-count sketch's buckets: 2^14 buckets give a relative
# standard error near 0.8%, so a 5% error bound sits about six errors out.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_monthly(facts: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct customers, items, employees and documents per month."""
    return facts.groupBy(month_start("doc_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double").alias(name)
            for c, name in (("cust_code", "customers"), ("item_code", "items"),
                            ("emp_code", "employees"), ("doc_num", "documents"))
        ],
    )


def approx_rejection_rate_quantiles(
    facts: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate p50/p90/p99 of the per-record rate 100*R/(P+R) per department."""
    p = F.col("produced_qty").cast("long")
    rj = F.col("rejected_qty").cast("long")
    rows = facts.where(F.col("department_name").isNotNull() & ((p + rj) > 0)).select(
        "department_name", (F.lit(100.0) * rj / (p + rj)).alias("_rate")
    )
    g = rows.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("_rate", list(probs), accuracy).alias("_q"),
    )
    names = ["p50", "p90", "p99"]
    return g.select("department_name", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_rejected_items(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all records with rejects.

    Counts per item are exact (a grouped count, combined map-side); only the
    grand total comes back to the driver, as one number.
    """
    rows = facts.where(F.col("item_code").isNotNull() & (F.col("rejected_qty") > 0))
    per_item = rows.groupBy("item_code").agg(F.count(F.lit(1)).alias("est_records"))
    total = per_item.agg(F.sum("est_records").alias("n")).first()["n"] or 0
    return per_item.where(F.col("est_records") >= F.lit(share * total))
