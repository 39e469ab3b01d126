"""Cleaning the feed: repaired dates, one spelling per code and department, no re-sent lines.

A text is folded to compare it: composed characters, upper case, single spaces, no
outer spaces.  A text that folds to nothing counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import month_start, parse_doc_date
from shopfloor.operators.facts import CODE_COLUMNS, fact_rows
from shopfloor.operators.feed_quality import fold_name, fold_spacing_upper
from shopfloor.schema import CUSTOMERS, EMPLOYEES, ITEMS, OPERATIONS, QUANTITY_COLUMNS

#: Columns in which the copies of a cleaned line agree.
CONTENT_COLUMNS = [
    "doc_num", "doc_date", *CODE_COLUMNS, "department_name", "designer", "delivery_period", *QUANTITY_COLUMNS, "total_value", "repeat_order",
]
#: Dimensions whose codes can be recovered from the names beside them.
NAMED_DIMENSIONS = [CUSTOMERS, EMPLOYEES, ITEMS, OPERATIONS]


def _blank(c: str) -> Column:
    """True where a text is NULL or folds to nothing."""
    return F.col(c).isNull() | (fold_spacing_upper(F.col(c)) == "")


def _folded(c: str) -> Column:
    return F.nullif(fold_name(F.col(c)), F.lit(""))


def repaired_date(c: str) -> Column:
    """The date of a text in any order that the plant writes, NULL if it names none.

    Accepts ``YYYY-MM-DD``, ``YYYY/MM/DD`` and ``DD/MM/YYYY``, with or without a time,
    and spaces around it.
    """
    text = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+\z", "")
    text = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1")
    return parse_doc_date(F.regexp_replace(text, r"^([0-9]{4})/([0-9]{2})/([0-9]{2})", "$1-$2-$3"))


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be cleaned, unchanged, with a ``reason``.

    Reasons are ``missing_doc_num``, ``missing_doc_date`` and ``bad_doc_date``; a row
    without number and date has both, joined by a comma.
    """
    date = F.when(_blank("doc_date"), "missing_doc_date").when(repaired_date("doc_date").isNull(), "bad_doc_date")
    reason = F.concat_ws(",", F.when(_blank("doc_num"), "missing_doc_num"), date)
    return feed.withColumn("reason", reason).where("reason != ''")


def cleaned_rows(feed: DataFrame, departments: DataFrame) -> DataFrame:
    """The other feed rows as facts with cleaned columns, copies included.

    A department takes the name of the master department that folds alike, the one with
    the smallest id if there are several, or else its own folded form.  ``loaded_month``
    and ``loaded_department`` tell where the plain load puts the row; the month is NULL if
    it drops the row.
    """
    loaded_date = F.when(F.col("doc_num") != "", parse_doc_date("doc_date"))
    rows = feed.where(~_blank("doc_num")).select(
        "*",
        month_start(loaded_date).alias("loaded_month"),
        F.col("department_name").alias("loaded_department"),
        repaired_date("doc_date").alias("_date"),
        *[_folded(c).alias(f"_{c}") for c in ["doc_num", *CODE_COLUMNS, "department_name"]],
    ).where("_date is not null")
    names = departments.groupBy(_folded("department_name").alias("_department_name")).agg(
        F.min_by("department_name", "department_id").alias("_master_name")
    )
    return rows.join(names, "_department_name", "left").select(
        "seq",
        F.col("_doc_num").alias("doc_num"),
        F.col("_date").alias("doc_date"),
        *[F.col(f"_{c}").alias(c) for c in CODE_COLUMNS],
        F.coalesce("_master_name", "_department_name").alias("department_name"),
        "designer",
        "delivery_period",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in QUANTITY_COLUMNS],
        F.coalesce("total_value", F.lit(0).cast("decimal(12,2)")).alias("total_value"),
        F.coalesce(F.col("repeat_flag") == 1, F.lit(False)).alias("repeat_order"),
        "loaded_month",
        "loaded_department",
    )


def without_copies(cleaned: DataFrame) -> DataFrame:
    """One row per set of equal cleaned lines: the smallest ``seq``, and ``n_copies`` with itself."""
    kept = cleaned.groupBy(*CONTENT_COLUMNS).agg(F.min("seq").alias("seq"), F.count("*").alias("n_copies"))
    return kept.select("seq", *CONTENT_COLUMNS, "n_copies")


def _figures(sign: int, rows: str | None = None) -> list[Column]:
    """Signed sums of records, units and revenue, each row counted ``rows`` times."""
    times = F.lit(sign).cast("long") * (F.col(rows) if rows else F.lit(1))
    revenue = F.sum(F.col("total_value").cast("decimal(22,2)") * times.cast("decimal(12,0)")).cast("decimal(22,2)")
    return [F.sum(times).alias("n_records"), *[F.sum(F.col(c) * times).alias(c) for c in ("produced_qty", "rejected_qty")], revenue.alias("revenue")]


def cleaning_steps(feed: DataFrame, cleaned: DataFrame, kept: DataFrame) -> DataFrame:
    """Signed figures per month and department for each step from loaded to cleaned records.

    ``loaded`` less ``rejected``, plus ``recovered`` and ``respelled``, less ``copies``
    gives ``cleaned``.  ``cleaned`` and ``kept`` come from :func:`cleaned_rows` and
    :func:`without_copies`.  Rows are summed per pair of places first, so few rows are
    entered under several steps.
    """
    places = ["month_start", "department_name"]
    figures = ["n_records", "produced_qty", "rejected_qty", "revenue"]
    cleaned_place = [month_start("doc_date").alias("month_start"), "department_name"]

    loaded = fact_rows(feed).groupBy(*cleaned_place).agg(*_figures(1)).withColumn("step", F.lit("loaded"))
    lost = fact_rows(feed.where(_blank("doc_num"))).groupBy(*cleaned_place).agg(*_figures(-1)).withColumn("step", F.lit("rejected"))

    moves = cleaned.groupBy("loaded_month", "loaded_department", *cleaned_place).agg(*_figures(1))
    recovered = moves.where("loaded_month is null").withColumn("step", F.lit("recovered"))
    moved = moves.where("loaded_month is not null and not (loaded_month <=> month_start and loaded_department <=> department_name)")
    moved = moved.withColumn("step", F.lit("respelled"))
    left = moved.select(
        F.col("loaded_month").alias("month_start"), F.col("loaded_department").alias("department_name"), *[(-F.col(c)).alias(c) for c in figures], "step"
    )

    copies = kept.where("n_copies > 1").withColumn("_others", F.col("n_copies") - 1)
    dropped = copies.groupBy(*cleaned_place).agg(*_figures(-1, "_others")).withColumn("step", F.lit("copies"))
    final = kept.groupBy(*cleaned_place).agg(*_figures(1)).withColumn("step", F.lit("cleaned"))

    entries = loaded.select(*places, "step", *figures)
    for part in (lost, recovered, moved, left, dropped, final):
        entries = entries.unionByName(part.select(*places, "step", *figures))
    sums = [F.sum(c).cast("decimal(22,2)" if c == "revenue" else "long").alias(c) for c in figures]
    return entries.groupBy(*places, "step").agg(*sums)


def _pairs(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per row and named dimension: ``column_name``, ``name``, ``code`` and ``columns``."""
    each = [F.struct(F.lit(d.key).alias("column_name"), F.col(d.columns[0]).alias("name"), F.col(d.key).alias("code")) for d in NAMED_DIMENSIONS]
    return rows.select(*columns, F.inline(F.array(*each)))


def codes_of_names(feed: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """How many codes stand beside each folded name, and the code if there is one only."""
    known = _pairs(feed)
    for d in NAMED_DIMENSIONS:
        known = known.unionByName(masters[d.master].select(F.lit(d.key).alias("column_name"), F.col(d.columns[0]).alias("name"), F.col(d.key).alias("code")))
    # Spellings are reduced before they are folded, so folding sees few rows.
    folded = known.where(~_blank("name") & ~_blank("code")).distinct().select("column_name", _folded("name").alias("_name"), _folded("code").alias("code"))
    codes = folded.groupBy("column_name", "_name").agg(F.count_distinct("code").alias("n_codes"), F.min("code").alias("code"))
    return codes.withColumn("code", F.when(F.col("n_codes") == 1, F.col("code")))


def recovered_codes(feed: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Each missing code of a feed row, with the code that its name always goes with.

    ``code`` stays NULL for a name with no code or several.
    """
    missing = _pairs(feed, "seq").where(_blank("code")).drop("code")
    named = missing.where(~_blank("name")).withColumn("_name", _folded("name"))
    found = named.join(codes_of_names(feed, masters), ["column_name", "_name"], "left")
    nameless = missing.where(_blank("name")).select("seq", "column_name", "name", F.lit(0).cast("long").alias("n_codes"), F.lit(None).cast("string").alias("code"))
    return found.select("seq", "column_name", "name", F.coalesce("n_codes", F.lit(0)).cast("long").alias("n_codes"), "code").unionByName(nameless)


def with_recovered_codes(facts: DataFrame, recovered: DataFrame) -> DataFrame:
    """``facts`` with the recovered codes filled in; facts that lack no code are not joined."""
    keys = [d.key for d in NAMED_DIMENSIONS]
    lacking = F.lit(False)
    for key in keys:
        lacking |= _blank(key)
    fills = recovered.where("code is not null").groupBy("seq").agg(
        *[F.max(F.when(F.col("column_name") == key, F.col("code"))).alias(f"_{key}") for key in keys]
    )
    filled = facts.where(lacking).join(fills, "seq", "left").withColumns({key: F.coalesce(f"_{key}", key) for key in keys})
    return facts.where(~lacking).unionByName(filled.select(*facts.columns))


def merged_customer_map(feed: DataFrame, master: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each customer code (``old_code``) and the smallest code of the same customer (``cust_code``)."""
    codes = feed.where("cust_code != ''").select("cust_code").unionByName(master.select("cust_code")).distinct()
    merged = codes.join(clusters, "cust_code", "left")
    return merged.select(F.col("cust_code").alias("old_code"), F.coalesce("cluster_id", "cust_code").alias("cust_code"))


def with_merged_customers(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """``facts`` with each customer code replaced by that of the merged customer."""
    # Facts without a customer stay out of the join, where they would meet in one task.
    known = facts.where("cust_code is not null").withColumnRenamed("cust_code", "old_code").join(codes, "old_code")
    return known.select(*facts.columns).unionByName(facts.where("cust_code is null"))


def merged_customers(feed: DataFrame, master: DataFrame, codes: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per merged customer: its codes, newest name and buyer, and its business.

    ``facts`` have merged codes already.  A customer that the feed never names keeps the
    master's name of its smallest code there.
    """
    newest = feed.where("cust_code != '' and cust_name is not null").groupBy(F.col("cust_code").alias("old_code")).agg(
        F.max(F.struct("seq", "cust_name", "buyer")).alias("_fed")
    )
    older = master.select(F.col("cust_code").alias("old_code"), F.struct("cust_code", "cust_name", "buyer").alias("_kept"))
    names = codes.join(newest, "old_code", "left").join(older, "old_code", "left").groupBy("cust_code").agg(
        F.count("*").alias("n_codes"), F.max("_fed").alias("_fed"), F.min("_kept").alias("_kept")
    )
    items = facts.where("cust_code is not null").groupBy("cust_code", "item_code").agg(
        *_figures(1), F.max("doc_date").alias("last_order_date")
    )
    business = items.groupBy("cust_code").agg(
        *[F.sum(c).alias(c) for c in ("n_records", "produced_qty", "rejected_qty", "revenue")],
        F.count("item_code").alias("n_items"),
        F.max("last_order_date").alias("last_order_date"),
    )
    named = F.when(F.col("_fed").isNotNull(), F.struct("_fed.cust_name", "_fed.buyer")).otherwise(F.struct("_kept.cust_name", "_kept.buyer"))
    return names.join(business, "cust_code", "left").withColumn("_named", named).select(
        "cust_code", "n_codes", "_named.cust_name", "_named.buyer",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_items", "produced_qty", "rejected_qty")],
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"), "last_order_date",
    )
