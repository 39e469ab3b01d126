"""Nine hand-made feed rows with exact expected results for every report.

The rows are made up for the test.  They put rates exactly on the grade
boundaries, zero denominators, a NULL that overwrites a buyer, a dropped row
that still feeds the dimensions, empty codes and a rate of exactly 14.375.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import analyses as an
from shopfloor.operators import reports as rep
from shopfloor.operators.dimensions import add_departments, latest_by_code
from shopfloor.operators.facts import fact_rows, load_production_records
from shopfloor.plans.star import feed_dimensions
from shopfloor.schema import CUSTOMERS, FEED_SCHEMA, MACHINES

HEAD = [
    # seq, doc_num, doc_date, cust_code, cust_name, buyer, emp_code, emp_name, item_code, item_name,
    # machine_code, cost, operation_code, operation_name, department_name
    (1, "D1", "2024-01-15", "C1", "Acme", "Ann", "E1", "Kim", "I1", "Tag", "M1", "100.00", "O1", "Cut", "Weave"),
    (2, "D1", "2024-01-15 08:30:00", "C1", "Acme", "Ann", "E2", "Lee", "I2", "Label", "M1", "100.00", "O2", "Fold", "Weave"),
    (3, "D2", "2024-02-29", "C2", "Birch", "Bo", "E1", "Kim", "I1", "Tag", "M2", "250.50", "O1", "Cut", "Print"),
    (4, "D3", "2024-02-29", "C2", "Birch", "Bo", "E3", "Kim", "I3", "Tag", "M2", "250.50", "O1", "Cut", "Print"),
    (5, "D4", "2024-04-01", "C1", "Acme", None, "E2", "Lee", "I1", "Tag", "M1", "120.00", "O2", "Fold", "Weave"),
    (6, "D5", "2024-04-01", None, None, None, None, None, None, None, None, None, None, None, None),
    (7, "", "2024-04-02", "C3", "Cedar", "Di", "E1", "Kim", "I1", "Tag", "M3", "75.00", "O1", "Cut", "Pack"),
    (8, "D6", "", "C2", "Birch", "Cy", "E2", "Lee", "I2", "Label", "M2", "250.50", "O2", "Fold", "Print"),
    (9, "D7", "2025-01-03", "", "Ghost", None, "E3", "Kim", "I3", "Tag", "M2", "250.50", "O1", "Cut", ""),
]
QTY = {
    # press, processed, produced, rejected, today, total, wo, value, repeat
    1: (110, 105, 95, 5, 90, 100, 100, "1000.00", 1),
    2: (100, 100, 90, 10, 80, 3, 120, "100.00", 0),
    3: (120, 110, 80, 20, 70, 100, 100, "500.01", 2),
    4: (10, 7, 0, 7, 0, 0, 0, "20.00", None),
    5: (200, 190, 200, 0, 150, 200, 160, "2400.00", 1),
    6: (None,) * 9,
    7: (1, 1, 1, 0, 1, 1, 1, "1.00", 0),
    8: (1, 1, 1, 0, 1, 1, 1, "1.00", 0),
    9: (170, 165, 137, 23, 100, 160, 150, "800.00", 0),
}


def _dec(v):
    return D(v) if v is not None else None


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    base = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    for h in HEAD:
        seq = h[0]
        q = QTY[seq]
        rows.append(
            (seq, base + dt.timedelta(hours=seq), h[1], h[2], h[3], h[4], h[5], h[6], h[7], h[8], h[9], h[10],
             _dec(h[11]), h[12], h[13], h[14], None, None, *q[:7], _dec(q[7]), q[8])
        )
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def facts(feed):
    return load_production_records(feed)


@pytest.fixture(scope="module")
def dims(feed):
    return feed_dimensions(feed)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_customers_keep_latest_row_with_nulls(feed):
    got = rows(latest_by_code(feed, CUSTOMERS), "cust_code", "cust_name", "buyer")
    assert got == [("C1", "Acme", None), ("C2", "Birch", "Cy"), ("C3", "Cedar", "Di")]


def test_machines_take_latest_cost(feed):
    got = rows(latest_by_code(feed, MACHINES), "machine_code", "per_day_cost")
    assert got == [("M1", D("120.00")), ("M2", D("250.50")), ("M3", D("75.00"))]


def test_departments_numbered_by_name(feed):
    assert rows(add_departments(feed), "department_id", "department_name") == [(1, "Pack"), (2, "Print"), (3, "Weave")]


def test_fact_filter_and_ids(facts):
    assert rows(facts, "record_id", "seq") == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 9)]
    r9 = [r for r in facts.collect() if r["seq"] == 9][0]
    assert r9["cust_code"] is None and r9["department_name"] == ""
    assert [r["repeat_order"] for r in facts.orderBy("seq").collect()] == [True, False, False, False, True, False, False]


def test_record_views(facts, dims):
    nullable = {r["record_id"]: r for r in rep.manufacturing_dashboard_nullable(facts, dims).collect()}
    final = {r["record_id"]: r for r in rep.manufacturing_dashboard(facts, dims).collect()}
    expected = {
        1: (5.2632, 95.0, 10.0, "January", "Monday"),
        2: (11.1111, 75.0, 33.333333, "January", "Monday"),
        3: (25.0, 80.0, 5.0001, "February", "Thursday"),
        4: (None, None, None, "February", "Thursday"),
        5: (0.0, 125.0, 12.0, "April", "Monday"),
        6: (None, None, None, "April", "Monday"),
        7: (16.7883, 91.3333, 5.0, "January", "Friday"),
    }
    for rid, (rate, eff, vpu, month, day) in expected.items():
        n, f = nullable[rid], final[rid]
        assert (n["rejection_rate_percent"], n["production_efficiency_percent"], n["value_per_unit"]) == (rate, eff, vpu)
        assert (f["rejection_rate_percent"], f["production_efficiency_percent"], f["value_per_unit"]) == tuple(
            0.0 if v is None else v for v in (rate, eff, vpu)
        )
        assert (f["production_month_name"], f["production_day_name"]) == (month, day)
        assert n["production_day_name"] == day
    assert nullable[5]["buyer"] is None and nullable[5]["machine_cost"] == D("120.00")


def test_quality_metrics(facts, dims):
    got = rows(rep.quality_metrics(facts, dims), "cust_name", "item_name", "operation_name", "department_name",
               "total_produced", "total_rejected", "avg_rejection_rate", "total_orders")
    assert got == sorted([
        ("Acme", "Tag", "Cut", "Weave", 95, 5, 5.26315789, 1),
        ("Acme", "Label", "Fold", "Weave", 90, 10, 11.11111111, 1),
        ("Birch", "Tag", "Cut", "Print", 80, 27, 25.0, 2),
        ("Acme", "Tag", "Fold", "Weave", 200, 0, 0.0, 1),
        (None, None, None, None, 0, 0, None, 1),
        (None, "Tag", "Cut", "", 137, 23, 16.78832117, 1),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_production_summary(facts, dims):
    got = rows(rep.production_summary(facts, dims), "production_date", "department_name", "emp_name",
               "daily_production", "daily_rejections", "daily_value", "unique_items_produced")
    d = dt.date
    assert got == sorted([
        (d(2024, 1, 15), "Weave", "Kim", 95, 5, D("1000.00"), 1),
        (d(2024, 1, 15), "Weave", "Lee", 90, 10, D("100.00"), 1),
        (d(2024, 2, 29), "Print", "Kim", 80, 27, D("520.01"), 2),
        (d(2024, 4, 1), "Weave", "Lee", 200, 0, D("2400.00"), 1),
        (d(2024, 4, 1), None, None, 0, 0, D("0.00"), 0),
        (d(2025, 1, 3), "", "Kim", 137, 23, D("800.00"), 1),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_machine_utilization(facts, dims):
    got = rows(rep.machine_utilization(facts, dims), "machine_code", "per_day_cost", "operation_name",
               "total_operations", "total_units_produced", "total_value_generated", "avg_units_per_operation")
    assert got == [
        ("M1", D("120.00"), "Cut", 1, 95, D("1000.00"), 95.0),
        ("M1", D("120.00"), "Fold", 2, 290, D("2500.00"), 145.0),
        ("M2", D("250.50"), "Cut", 3, 217, D("1320.01"), 72.3333),
        (None, None, None, 1, 0, D("0.00"), 0.0),
    ]


def test_kpis(facts):
    r = rep.manufacturing_kpis(facts).first()
    assert tuple(r) == (7, 2, 3, 3, 602, 65, D("4820.01"), 8.30894145, 66.61904762)


def test_kpis_of_no_facts(facts):
    r = rep.manufacturing_kpis(facts.where(F.lit(False))).first()
    assert tuple(r) == (0, 0, 0, 0, None, None, None, None, None)


def test_daily_department_summary_newest_first(facts):
    got = [tuple(r) for r in rep.daily_department_summary(facts).collect()]
    assert [g[0] for g in got] == sorted([g[0] for g in got], reverse=True)
    d = dt.date
    assert sorted(got, key=lambda t: (t[0], str(t[1]))) == sorted([
        (d(2025, 1, 3), "", 1, 137, 23, D("800.00"), 1),
        (d(2024, 4, 1), "Weave", 1, 200, 0, D("2400.00"), 1),
        (d(2024, 4, 1), None, 1, 0, 0, D("0.00"), 0),
        (d(2024, 2, 29), "Print", 2, 80, 27, D("520.01"), 2),
        (d(2024, 1, 15), "Weave", 2, 185, 15, D("1100.00"), 2),
    ], key=lambda t: (t[0], str(t[1])))


def test_customer_analysis(facts, dims):
    got = [tuple(r) for r in rep.customer_analysis(facts, dims["customers"]).collect()]
    assert got == [
        ("Acme", None, 3, D("3500.00"), 385, 5.45808967, dt.date(2024, 4, 1), 2),
        ("Birch", "Cy", 2, D("520.01"), 80, 12.5, dt.date(2024, 2, 29), 2),
        ("Cedar", "Di", 1, None, None, 0.0, None, 0),
    ]


def test_customer_summary(facts):
    got = rows(rep.customer_summary(facts), "cust_code", "total_orders", "total_production", "total_rejected",
               "total_business_value", "avg_order_value")
    assert got == [
        ("C1", 3, 385, 15, D("3500.00"), 1166.666667),
        ("C2", 2, 80, 27, D("520.01"), 260.005),
        (None, 2, 137, 23, D("800.00"), 400.0),
    ]


def test_daily_production_summary(facts):
    got = rows(rep.daily_production_summary(facts), "production_date", "cust_code", "department_name",
               "total_records", "total_produced", "total_rejected", "daily_manufactured", "total_value", "avg_value")
    d = dt.date
    assert got == sorted([
        (d(2024, 1, 15), "C1", "Weave", 2, 185, 15, 170, D("1100.00"), 550.0),
        (d(2024, 2, 29), "C2", "Print", 2, 80, 27, 70, D("520.01"), 260.005),
        (d(2024, 4, 1), "C1", "Weave", 1, 200, 0, 150, D("2400.00"), 2400.0),
        (d(2024, 4, 1), None, None, 1, 0, 0, 0, D("0.00"), 0.0),
        (d(2025, 1, 3), None, "", 1, 137, 23, 100, D("800.00"), 800.0),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_monthly_trends_in_order(facts):
    got = [tuple(r) for r in rep.monthly_production_trends(facts).collect()]
    assert got == [
        (2024, 1, "January", 2, 185, 15, D("1100.00"), 550.0),
        (2024, 2, "February", 2, 80, 27, D("520.01"), 260.01),
        (2024, 4, "April", 2, 200, 0, D("2400.00"), 1200.0),
        (2025, 1, "January", 1, 137, 23, D("800.00"), 800.0),
    ]


def test_department_performance(facts):
    got = rows(rep.department_performance(facts), *rep.department_performance(facts).columns)
    assert got == sorted([
        ("Weave", 3, 1, 2, 385, 15, 3.75, D("3500.00")),
        ("Print", 2, 1, 2, 80, 27, 25.23, D("520.01")),
        ("", 1, 0, 1, 137, 23, 14.38, D("800.00")),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_quality_grades_on_the_boundaries(facts):
    got = rows(rep.quality_analysis(facts), "produced_qty", "rejected_qty", "rejection_rate_percent", "quality_grade")
    assert got == sorted([
        (95, 5, 5.0, "Excellent"), (90, 10, 10.0, "Good"), (80, 20, 20.0, "Needs Improvement"),
        (0, 7, 100.0, "Critical"), (200, 0, 0.0, "Perfect"), (137, 23, 14.38, "Needs Improvement"),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_quantity_kpis(facts):
    assert tuple(an.quantity_kpis(facts).first()) == (490, 677, 65, 20)


@pytest.mark.parametrize(
    "p,r,rate,grade",
    [(5, -5, 0.0, "Critical"), (94996, 5004, 5.0, "Good"), (2_000_000_000, 2_000_000_000, 50.0, "Critical")],
)
def test_grade_edges(spark, p, r, rate, grade):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "C", "D", "M", "O", p, r, D("1.00"))],
        "doc_date date, cust_code string, department_name string, machine_code string, operation_code string,"
        " produced_qty int, rejected_qty int, total_value decimal(12,2)",
    )
    got = rep.quality_analysis(df).first()
    assert (got["rejection_rate_percent"], got["quality_grade"]) == (rate, grade)


def test_negative_produced_gives_negative_rate_then_zero(spark, feed):
    bent = feed.where(F.col("seq") == 1).withColumn("produced_qty", F.lit(-10)).withColumn("rejected_qty", F.lit(1))
    facts = load_production_records(bent)
    dims = feed_dimensions(bent)
    assert rep.manufacturing_dashboard_nullable(facts, dims).first()["rejection_rate_percent"] == -10.0
    assert rep.manufacturing_dashboard(facts, dims).first()["rejection_rate_percent"] == 0.0


def test_fact_rows_drop_rows_without_document(feed):
    kept = {r["seq"] for r in fact_rows(feed).collect()}
    assert kept == {1, 2, 3, 4, 5, 6, 9}


def test_codes_compare_exactly_unless_collated(spark, feed):
    from shopfloor.functions.text import collated

    # Made-up row: the same customer code in lower case.
    lower = feed.where(F.col("seq") == 1).withColumn("cust_code", F.lit("c1")).withColumn("seq", F.lit(100))
    both = feed.unionByName(lower)
    assert latest_by_code(both, CUSTOMERS).where(F.upper("cust_code") == "C1").count() == 2
    folded = latest_by_code(collated(both, ["cust_code"]), CUSTOMERS)
    assert folded.where(F.upper("cust_code") == "C1").count() == 1


def test_slice_star_by_items_and_quarters(spark, feed):
    from shopfloor.plans.star import build_star, slice_star

    star = build_star(feed)
    items = spark.createDataFrame([("I1",)], "item_code string")
    sliced = slice_star(star, items, [(2024, 1), (2024, 2)])
    assert sorted(r["seq"] for r in sliced.production_records.collect()) == [1, 3, 5]
