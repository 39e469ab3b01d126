"""Feed quality: conflicting attributes, spelling variants, re-sent lines,
machine cost history, department spellings and customer clusters.

These jobs explain what the overwriting star loses or splits.  All of them
aggregate on keys first (map-side combine), so a hot code is reduced before
any shuffle; the order-dependent ones use :mod:`shopfloor.operators.ordered`.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.dimensions import present
from shopfloor.operators.ordered import previous_in_order, running_count
from shopfloor.schema import CODE_DIMENSIONS, FACT_COLUMNS

CODE_AND_DEPARTMENT_COLUMNS = [
    "cust_code", "emp_code", "item_code", "machine_code", "operation_code", "department_name",
]


# Common attribute slots of the five code dimensions, so one pass can carry all.
_ATTRIBUTE_SLOTS = {
    "customers": {"name": "cust_name", "buyer": "buyer"},
    "employees": {"name": "emp_name"},
    "items": {"name": "item_name"},
    "machines": {"cost": "per_day_machine_cost"},
    "operations": {"name": "operation_name"},
}


def dimension_conflicts(feed: DataFrame, dims=CODE_DIMENSIONS) -> DataFrame:
    """Codes whose feed rows carry more than one distinct attribute tuple.

    NULL counts as a value.  winner_seq is the largest seq, whose values the
    dimension keeps.  One scan of the feed emits an entry per (dimension, code)
    with its attributes in common slots; grouping on the entry counts rows per
    distinct tuple (NULL-safe), and a second grouping per code counts tuples.
    Both groupings combine map-side.
    """
    entries = []
    for d in dims:
        slots = _ATTRIBUTE_SLOTS[d.table]
        entries.append(
            F.when(
                present(d.key),
                F.struct(
                    F.lit(d.table).alias("dimension"),
                    F.col(d.key).alias("code"),
                    (F.col(slots["name"]) if "name" in slots else F.lit(None).cast("string")).alias("name"),
                    (F.col(slots["buyer"]) if "buyer" in slots else F.lit(None).cast("string")).alias("buyer"),
                    (F.col(slots["cost"]) if "cost" in slots else F.lit(None).cast("decimal(10,2)")).alias("cost"),
                ),
            )
        )
    exploded = feed.select("seq", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    versions = exploded.groupBy("e.dimension", "e.code", "e.name", "e.buyer", "e.cost").agg(
        F.count(F.lit(1)).alias("_n"), F.max("seq").alias("_s")
    )
    return (
        versions.groupBy("dimension", "code")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("_n").alias("n_rows"),
            F.max("_s").alias("winner_seq"),
        )
        .where(F.col("n_versions") > 1)
        .select("dimension", "code", "n_versions", "n_rows", "winner_seq")
    )


def fold_case_trailing(c: Column) -> Column:
    """Upper case with trailing spaces removed."""
    return F.upper(F.rtrim(c))


def code_variants(feed: DataFrame, columns=CODE_AND_DEPARTMENT_COLUMNS) -> DataFrame:
    """Spellings of a code or department that differ only in case or trailing spaces.

    One scan emits a (column, spelling) entry per present value; spellings
    are counted with a map-side combined grouping, and the window that finds
    folded forms with two or more spellings sees one row per spelling.
    """
    entries = F.array(
        *[F.when(present(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("variant"))) for c in columns]
    )
    stacked = (
        feed.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.column_name", "e.variant")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("folded", fold_case_trailing(F.col("variant")))
    )
    w = Window.partitionBy("column_name", "folded")
    return (
        stacked.withColumn("_k", F.count(F.lit(1)).over(w))
        .where(F.col("_k") >= 2)
        .select("column_name", "folded", "variant", "n_rows")
    )


def duplicate_feed_lines(feed: DataFrame) -> DataFrame:
    """Sets of feed rows equal in every column but seq and arrived_at."""
    content = [c for c in feed.columns if c not in ("seq", "arrived_at")]
    return (
        feed.groupBy(*content)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_rows") > 1)
        .select("first_seq", "last_seq", "n_rows", "doc_num")
    )


def deduplicated_facts(facts: DataFrame) -> DataFrame:
    """Facts with re-sent copies removed, keeping each set's smallest seq.

    Copies are equal in every fact column but record_id, seq and created_at.
    Ids follow seq order, so the kept row's id is the set's smallest id.
    """
    content = [c for c in FACT_COLUMNS if c not in ("record_id", "seq", "created_at")]
    kept = facts.groupBy(*content).agg(
        F.min_by(F.struct("record_id", "seq", "created_at"), F.col("seq")).alias("_k"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return kept.select(
        F.col("_k.record_id").alias("record_id"),
        F.col("_k.seq").alias("seq"),
        *content,
        F.col("_k.created_at").alias("created_at"),
        "n_copies",
    )


def machine_cost_periods(feed: DataFrame) -> DataFrame:
    """Periods of constant reported daily cost per machine, in arrival order.

    A period starts at a machine's first costed row and wherever the cost
    differs from the machine's previous costed row.  The previous row and the
    running period number come from range-bucketed windows, so a machine with
    a large share of the feed does not land in one task; valid_to is the next
    period's start, found by an equi-join on the period number.
    """
    rows = feed.where(present("machine_code") & F.col("per_day_machine_cost").isNotNull()).select(
        "machine_code", "seq", "arrived_at", F.col("per_day_machine_cost").alias("per_day_cost")
    )
    with_prev = previous_in_order(rows, ["machine_code"], "seq", ["per_day_cost"])
    starts = with_prev.withColumn(
        "_start",
        F.col("prev_per_day_cost").isNull() | (F.col("prev_per_day_cost") != F.col("per_day_cost")),
    )
    numbered = running_count(starts, ["machine_code"], "seq", "_start", "_period")
    periods = numbered.groupBy("machine_code", "_period").agg(
        F.min_by("per_day_cost", "seq").alias("per_day_cost"),
        F.min_by("arrived_at", "seq").alias("valid_from"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    nxt = periods.select(
        F.col("machine_code").alias("_m"), (F.col("_period") - 1).alias("_p"),
        F.col("valid_from").alias("valid_to"),
    )
    j = periods.join(nxt, (F.col("machine_code") == F.col("_m")) & (F.col("_period") == F.col("_p")), "left")
    return j.select("machine_code", "per_day_cost", "valid_from", "valid_to", "n_rows")


def fold_spacing_upper(c: Column) -> Column:
    """Unicode upper case, white-space runs made one space, ends trimmed."""
    spaced = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(spaced, r"^ | $", ""))


def department_name_resolution(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Map each feed department spelling to a master department.

    Exact name first, then equal folded names (smaller id wins), else none.
    """
    names = (
        feed.where(present("department_name"))
        .groupBy("department_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("_folded", fold_spacing_upper(F.col("department_name")))
    )
    exact = master.select(F.col("department_name").alias("_en"), F.col("department_id").cast("long").alias("_eid"))
    folded = master.groupBy(fold_spacing_upper(F.col("department_name")).alias("_fn")).agg(
        F.min(F.col("department_id").cast("long")).alias("_fid")
    )
    j = names.join(exact, names["department_name"] == exact["_en"], "left").join(
        folded, F.col("_folded") == F.col("_fn"), "left"
    )
    return j.select(
        "department_name",
        F.coalesce("_eid", "_fid").alias("department_id"),
        F.when(F.col("_eid").isNotNull(), "exact").when(F.col("_fid").isNotNull(), "folded").otherwise("none").alias("match"),
        "n_rows",
    )


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC composition, as a vectorised UDF over Arrow batches.

    Spark has no built-in normalisation; this small helper is the only Python
    on the path, and it sees one string column at a time.
    """
    return F.pandas_udf(_nfc_batch, "string")(c)


def fold_name(c: Column) -> Column:
    """NFC, upper case, white-space runs made one space, ends trimmed."""
    return fold_spacing_upper(nfc(c))
