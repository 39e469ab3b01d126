"""Turning feed rows into fact rows.

The fact load keeps a feed row when its document number is present and its
document date parses (see :func:`shopfloor.functions.dates.parse_doc_date`).
Kept rows are renamed and converted: empty codes become NULL, missing
quantities 0, a missing value 0.00, and the repeat flag a boolean that is true
only for 1.  Re-sent lines are not merged; each feed row is one fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_doc_date
from shopfloor.operators.ids import assign_ids
from shopfloor.schema import FACT_COLUMNS, FEED_SCHEMA, MONEY_VALUE, QUANTITY_COLUMNS

CODE_COLUMNS = ["cust_code", "emp_code", "item_code", "machine_code", "operation_code"]


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def keep_condition() -> Column:
    """True for feed rows that become facts."""
    return (
        F.col("doc_num").isNotNull()
        & (F.col("doc_num") != "")
        & parse_doc_date("doc_date").isNotNull()
    )


def fact_rows(feed: DataFrame) -> DataFrame:
    """Kept feed rows converted to fact columns, without ids or load time.

    ``arrived_at`` is carried along for lateness measures; projections that do
    not use it let Catalyst prune it from the scan.
    """
    return feed.where(keep_condition()).select(
        "seq",
        "arrived_at",
        "doc_num",
        parse_doc_date("doc_date").alias("doc_date"),
        *[_blank_to_null(c).alias(c) for c in CODE_COLUMNS],
        "department_name",
        "designer",
        "delivery_period",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in QUANTITY_COLUMNS],
        F.coalesce(F.col("total_value"), F.lit(0).cast(MONEY_VALUE)).alias("total_value"),
        F.coalesce(F.col("repeat_flag") == 1, F.lit(False)).alias("repeat_order"),
    )


def load_production_records(
    feed: DataFrame, *, start_id: int = 1, created_at: Column | None = None
) -> DataFrame:
    """Facts numbered ``start_id..`` in seq order, with the load time.

    ``created_at`` defaults to the current timestamp, one value per query.
    """
    ts = created_at if created_at is not None else F.current_timestamp()
    rows = fact_rows(feed).drop("arrived_at")
    return assign_ids(rows, "seq", "record_id", start_id).withColumn(
        "created_at", ts
    ).select(*FACT_COLUMNS)


# Values an omitted feed column takes: what its fact column defaults to.
FEED_DEFAULTS = {**{c: 0 for c in QUANTITY_COLUMNS}, "total_value": 0, "repeat_flag": 0}


def apply_feed_defaults(df: DataFrame) -> DataFrame:
    """Complete a feed of an older layout to the declared feed columns.

    Omitted quantities become 0, an omitted value 0.00 and an omitted repeat
    flag 0 (not a repeat); other omitted columns become NULL.  Columns that are
    present, NULLs included, are kept as they are.
    """
    present = set(df.columns)
    cols = []
    for field in FEED_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in FEED_DEFAULTS:
            cols.append(F.lit(FEED_DEFAULTS[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """One row per feed row and reason that the fact load drops or alters it.

    Reasons: ``missing_doc_num``, ``missing_doc_date``, ``bad_doc_date`` (the
    row is not loaded) and ``empty_code`` for each code that is '' (the row is
    loaded with that code NULL).  ``value`` is the original text.
    """
    reasons = [
        (
            F.col("doc_num").isNull() | (F.col("doc_num") == ""),
            "missing_doc_num",
            "doc_num",
        ),
        (
            F.col("doc_date").isNull() | (F.col("doc_date") == ""),
            "missing_doc_date",
            "doc_date",
        ),
        (
            (F.col("doc_date") != "") & parse_doc_date("doc_date").isNull(),
            "bad_doc_date",
            "doc_date",
        ),
        *[(F.col(c) == "", "empty_code", c) for c in CODE_COLUMNS],
    ]
    entries = F.array(
        *[
            F.when(
                cond,
                F.struct(
                    F.lit(reason).alias("reason"),
                    F.lit(col).alias("column_name"),
                    F.col(col).alias("value"),
                ),
            )
            for cond, reason, col in reasons
        ]
    )
    return (
        feed.select("seq", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("q"))
        .select("seq", "q.reason", "q.column_name", "q.value")
    )
