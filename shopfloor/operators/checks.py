"""Constraint checks, reported as violation rows.

Parquet tables do not enforce keys, so each declared constraint of the star
becomes a job returning ``(table_name, rule, column_name, value, n_rows)``.
Every check is one grouped aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.dates import parse_doc_date
from shopfloor.schema import STRING_LIMITS

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

# Unique columns of the star: the seven keys and the department name.
UNIQUE_COLUMNS = {
    "customers": ["cust_code"],
    "employees": ["emp_code"],
    "items": ["item_code"],
    "machines": ["machine_code"],
    "operations": ["operation_code"],
    "departments": ["department_id", "department_name"],
    "production_records": ["record_id"],
}

# Columns that may not be NULL: declared names, keys and fact document fields.
REQUIRED_COLUMNS = {
    "customers": ["cust_code", "cust_name"],
    "employees": ["emp_code", "emp_name"],
    "items": ["item_code", "item_name"],
    "machines": ["machine_code"],
    "operations": ["operation_code", "operation_name"],
    "departments": ["department_id", "department_name"],
    "production_records": ["record_id", "doc_num", "doc_date"],
}


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` that occur on more than one row."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
            F.col("n_rows").cast("long"),
        )
    )


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return _union(
        [check_unique(tables[t], t, c) for t, cols in UNIQUE_COLUMNS.items() if t in tables for c in cols],
        spark,
    )


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column with NULLs: one aggregate pass per table, then unpivot."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("long").alias("n")) for c in columns])).alias("s")
    )
    return stacked.where(F.col("s.n") > 0).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
        F.col("s.c").alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.col("s.n").alias("n_rows"),
    )


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return _union([check_not_null(tables[t], t, cols) for t, cols in REQUIRED_COLUMNS.items() if t in tables], spark)


def check_foreign_keys(facts: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Fact codes that the referenced table lacks; NULL passes.

    ``references`` maps a fact code column to a DataFrame holding that column.
    One scan of the facts emits a (column, code) entry per non-NULL code and
    counts them with a map-side combined grouping; one anti join against the
    stacked reference codes then keeps the missing ones.
    """
    cols = list(references)
    entries = F.array(
        *[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in cols]
    )
    codes = (
        facts.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.column_name", "e.value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = None
    for c, ref in references.items():
        part = ref.select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        known = part if known is None else known.unionByName(part)
    missing = codes.join(known, ["column_name", "value"], "left_anti")
    return missing.select(
        F.lit("production_records").alias("table_name"), F.lit("foreign_key").alias("rule"),
        "column_name", "value", F.col("n_rows").cast("long"),
    )


def check_types(feed: DataFrame, limits: dict[str, int] = STRING_LIMITS) -> DataFrame:
    """Feed values that do not fit the star's types.

    ``too_long``: more code points than the target column allows.
    ``bad_date``: a non-empty document date that the fact load rejects.
    All offending (rule, column, value) triples come from one pass: each row
    emits its offences into an array that is exploded and counted.
    """
    offences = [
        F.when(F.char_length(F.col(c)) > n, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, n in limits.items()
    ]
    offences.append(
        F.when(
            (F.col("doc_date") != "") & parse_doc_date("doc_date").isNull(),
            F.struct(F.lit("bad_date").alias("rule"), F.lit("doc_date").alias("column_name"), F.col("doc_date").alias("value")),
        )
    )
    exploded = feed.select(F.explode(F.filter(F.array(*offences), lambda x: x.isNotNull())).alias("o"))
    return exploded.groupBy("o.rule", "o.column_name", "o.value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("raw_manufacturing_data").alias("table_name"), "rule", "column_name", "value", F.col("n_rows").cast("long")
    )
