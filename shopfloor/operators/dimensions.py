"""Building and merging the star's dimensions.

Each code dimension keeps, per exact code, the attributes of the code's
latest-arriving feed row (largest ``seq``), NULLs included, so a later NULL
overwrites an earlier value.  Codes are never trimmed or case-folded.

The per-code winner is a ``max_by`` of a struct: Spark combines it map-side,
so a code that carries a large share of the feed does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.ids import assign_ids
from shopfloor.schema import Dimension


def present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def latest_by_code(feed: DataFrame, dim: Dimension, *by: str) -> DataFrame:
    """One row per non-empty code with the attributes of its largest-seq row.

    With columns ``by``, one row for each of their values and each code.
    """
    attrs = F.struct(
        *[F.col(src).alias(dst) for src, dst in zip(dim.feed_columns, dim.columns)]
    )
    return (
        feed.where(present(dim.key))
        .groupBy(*by, dim.key)
        .agg(F.max_by(attrs, F.col("seq")).alias("_w"))
        .select(*by, dim.key, *[F.col(f"_w.{c}").alias(c) for c in dim.columns])
    )


def merge_into_master(
    master: DataFrame, batch: DataFrame, key: str, *, change: str | None = "change"
) -> DataFrame:
    """Upsert ``batch`` (one row per key) into ``master``.

    Keys in the batch take all their values from it, NULLs included; master
    keys that the batch lacks are kept.  With ``change`` set, a column tells
    each row's fate: 'updated' (in both), 'inserted' (batch only) or 'kept'.
    One full outer join on the key; neither side has repeated keys.
    """
    attrs = [c for c in batch.columns if c != key]
    m = master.select(key, *attrs, F.lit(True).alias("_in_master"))
    b = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in attrs], F.lit(True).alias("_in_batch"))
    joined = m.join(b, key, "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    in_master = F.col("_in_master").isNotNull()
    cols = [key] + [
        F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in attrs
    ]
    if change:
        cols.append(
            F.when(in_batch & in_master, "updated")
            .when(in_batch, "inserted")
            .otherwise("kept")
            .alias(change)
        )
    return joined.select(*cols)


def department_names(feed: DataFrame) -> DataFrame:
    """Distinct non-empty department names of the feed, exact spelling."""
    return feed.where(present("department_name")).select("department_name").distinct()


def add_departments(feed: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Departments of ``master`` plus the feed's unseen names with new ids.

    New names are numbered from max(master id) + 1 in code-point order of name
    (Spark compares strings by their UTF-8 bytes, which is code-point order).
    Without a master the names are numbered 1..n.
    """
    names = department_names(feed)
    if master is None:
        start = 1
        new = names
        kept = None
    else:
        top = master.agg(F.max("department_id").alias("m")).first()["m"]
        start = (top or 0) + 1
        new = names.join(master.select("department_name"), "department_name", "left_anti")
        kept = master.select(F.col("department_id").cast("long"), "department_name")
    numbered = assign_ids(new, "department_name", "department_id", start).select(
        "department_id", "department_name"
    )
    return numbered if kept is None else kept.unionByName(numbered)

