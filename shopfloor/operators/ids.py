"""Dense, ordered row ids without a single-partition sort.

A global ``row_number()`` pulls every row into one task, and
``monotonically_increasing_id`` is neither dense nor stable across retries.
Instead the rows are sorted into stored ranges of the key, and each row's id is
its place in its range plus the rows of all earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.ordered import in_ranges


def assign_ids(df: DataFrame, order_by: str | list[str], name: str = "id", start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` is a column of any ordered type, or several, best unique and non-NULL.  Ties
    get distinct ids in an unspecified order.
    """
    rows = in_ranges(df, *([order_by] if isinstance(order_by, str) else order_by))
    # One row per range: small enough for one task and a broadcast.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, F.col("_offset") + F.col("_place") + F.lit(start).cast("long")).drop("_range", "_place", "_offset")


def add_row_id(df: DataFrame, order_by: str, name: str = "id") -> DataFrame:
    """Number a table's rows 1..n in ``order_by`` order, as its first column."""
    cols = [c for c in df.columns if c != name]
    return assign_ids(df, order_by, name).select(name, *cols)
