"""Order-dependent operators that stay balanced when one key is hot.

A window ``partitionBy(key).orderBy(seq)`` sends all rows of a key to one
task; when one machine or customer holds a third of the feed, that task holds
a third of the data.  These helpers sort the rows into ranges of the order key
(:func:`in_ranges`) and run the window per (key, range).  The only step that
sees a key's whole history is a window over one row per (key, range), whose
size is bounded by the number of ranges, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import stored


def in_ranges(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort ``df`` into ranges and store it with ``_range`` and ``_place``.

    Ranges are numbered in the order of the columns ``order_by``, of any type, and
    ``_place`` counts the rows of a range from 0.  Spark cuts the ranges by a
    sample; the rows are stored, so that a lost task cannot cut them anew.
    """
    place = F.monotonically_increasing_id()  # the partition's number, then the row's
    parts = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_place", place)
    return stored(
        parts.withColumns({"_range": F.shiftright("_place", 33).cast("int"), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)}), "ranges"
    )


def previous_in_order(
    df: DataFrame, keys: list[str], order_by: str, cols: list[str], *, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the key's previous row in
    ``order_by`` order (NULL on the key's first row).  ``order_by`` is unique."""
    b = in_ranges(df, order_by).drop("_place").withColumnRenamed("_range", "_bucket")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    out = b.withColumn("_rn", F.row_number().over(inner))
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(inner))
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("_last")
    )
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_cb"),
        F.lag("_last").over(per_key).alias("_carry"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("_bucket") == F.col("_cb")]
    j = out.join(carry, cond, "left")
    for c in cols:
        j = j.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)),
        )
    return j.select(*df.columns, *[prefix + c for c in cols])


def running_count(
    df: DataFrame, keys: list[str], order_by: str, flag: str, name: str
) -> DataFrame:
    """Add ``name``: per key, the number of rows up to and including this one
    (in ``order_by`` order) whose boolean ``flag`` is true."""
    b = in_ranges(df, order_by).drop("_place").withColumnRenamed("_range", "_bucket")
    f = F.col(flag).cast("long")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    out = b.withColumn("_within", F.sum(f).over(inner))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(f).alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_ob"),
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("_bucket") == F.col("_ob")]
    j = out.join(offsets, cond, "left")
    return j.withColumn(name, F.col("_within") + F.col("_offset")).select(*df.columns, name)
