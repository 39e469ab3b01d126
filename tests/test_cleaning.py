"""Cleaning of feed rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import cleaning
from shopfloor.operators.facts import apply_feed_defaults, fact_rows
from shopfloor.plans.cleaning import write_cleaned
from shopfloor.session import work_dir

COLUMNS = "seq long, doc_num string, doc_date string, cust_code string, cust_name string, department_name string, produced_qty int"
ROWS = [
    (1, "wo/1", "2024-05-01", "c1", "Acme", "cutting ", 5),
    (2, "WO/1 ", " 01/05/2024 10:00:00", "C1 ", "ACME", "CUTTING", 5),  # the same line in another spelling
    (3, "WO/2", "2024/05/02", " ", "acme ", None, 7),
    (4, "  ", "2024-05-03", "C2", "Both", "Cutting", 1),
    (5, "WO/3", "2024-02-30", "C3", "both", "Packing", 2),
    (6, None, None, None, "Both", "Packing", 3),
    (7, "WO/4", "2024-05-04", None, None, "new  dept", None),
]


@pytest.fixture(scope="module")
def feed(spark):
    return apply_feed_defaults(spark.createDataFrame(ROWS, COLUMNS).withColumn("arrived_at", F.lit("2024-06-01").cast("timestamp")))


@pytest.fixture(scope="module")
def departments(spark):
    return spark.createDataFrame([(4, "Cutting"), (2, "Cutting  ")], "department_id long, department_name string")


def test_every_row_is_kept_counted_or_rejected(spark, feed, departments):
    tables = write_cleaned(feed, departments, work_dir(spark, "cleaning-test"))
    kept = {r.seq: r for r in tables["cleaned_records"].collect()}
    rejected = {r.seq: r for r in tables["rejected_rows"].collect()}
    assert {s: r.n_copies for s, r in kept.items()} == {1: 2, 3: 1, 7: 1}
    assert (kept[1].doc_num, kept[1].doc_date, kept[1].cust_code, kept[1].department_name) == ("WO/1", dt.date(2024, 5, 1), "C1", "Cutting  ")
    assert (kept[3].cust_code, kept[3].department_name, kept[7].department_name) == (None, None, "NEW DEPT")
    assert {s: r.reason for s, r in rejected.items()} == {4: "missing_doc_num", 5: "bad_doc_date", 6: "missing_doc_num,missing_doc_date"}
    assert rejected[4].doc_num == "  " and rejected[5].doc_date == "2024-02-30"


def test_steps_lead_from_loaded_to_cleaned(feed, departments):
    cleaned = cleaning.cleaned_rows(feed, departments)
    steps = cleaning.cleaning_steps(feed, cleaned, cleaning.without_copies(cleaned)).collect()
    places = {}
    for r in steps:
        sign = -1 if r.step == "cleaned" else 1
        n, units = places.get((r.month_start, r.department_name), (0, 0))
        places[r.month_start, r.department_name] = (n + sign * r.n_records, units + sign * r.produced_qty)
    assert set(places.values()) == {(0, 0)}
    assert {r.step for r in steps} == {"loaded", "rejected", "recovered", "respelled", "copies", "cleaned"}


def test_codes_come_from_names_of_one_code_only(spark, feed):
    masters = {
        d.master: spark.createDataFrame([], d.schema) for d in cleaning.NAMED_DIMENSIONS
    }
    recovered = cleaning.recovered_codes(feed, masters).where("column_name = 'cust_code'")
    assert {r.seq: (r.n_codes, r.code) for r in recovered.collect()} == {3: (1, "C1"), 6: (2, None), 7: (0, None)}
    spaced = fact_rows(feed.withColumn("doc_date", F.lit("2024-05-01")))
    filled = {r.seq: r.cust_code for r in cleaning.with_recovered_codes(spaced, recovered).collect()}
    assert filled == {1: "c1", 2: "C1 ", 3: "C1", 4: "C2", 5: "C3", 7: None}


def test_an_empty_feed_gives_empty_tables(spark, feed, departments):
    tables = write_cleaned(feed.limit(0), departments, work_dir(spark, "cleaning-test"))
    assert [t.count() for t in tables.values()] == [0, 0]
