"""Loads: resuming the incremental load, the strict gate, idempotent upserts,
full rebuilds and the dashboard extract."""

import os

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.dimensions import latest_by_code, merge_into_master
from shopfloor.plans import loading
from shopfloor.schema import CODE_DIMENSIONS, CUSTOMERS
from shopfloor.session import work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables
from tests.compare import same_rows
from tests.conftest import data_dir


def _without_load_time(df):
    return df.drop("created_at").collect()


@pytest.fixture(scope="module")
def small(spark):
    t = Tables(spark, data_dir("sf0.001"))
    return t.feed(), t.masters()


def _same_star(star, want):
    for table in ["customers", "employees", "items", "machines", "operations"]:
        ok, why = same_rows(star[table].collect(), want[table].select(*star[table].columns).collect())
        assert ok, f"{table}: {why}"
    ok, why = same_rows(_without_load_time(star["production_records"]), _without_load_time(want["production_records"]))
    assert ok, why


def test_incremental_load_resumes_after_a_stop(spark, small, monkeypatch):
    feed, masters = small
    feed = feed.where(F.col("arrived_at") < F.lit("2023-08-10").cast("timestamp"))
    out = work_dir(spark, "test-incremental")
    commit = loading._commit_batch

    def stop_at_third(spark, state, row):
        if row[0] == 3:
            raise KeyboardInterrupt  # after the facts were written, before they are committed
        commit(spark, state, row)

    monkeypatch.setattr(loading, "_commit_batch", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        loading.load_star_incremental_to(spark, feed, masters, out)
    monkeypatch.undo()
    state = loading.load_star_incremental_to(spark, feed, masters, out)
    star = loading.incremental_star(spark, state)
    want = loading.incremental_star_tables(feed, masters)
    _same_star(star, want)
    ok, why = same_rows(star["departments"].collect(), want["departments"].collect())
    assert ok, why
    # Another call finds every row committed and changes nothing.
    assert loading.load_star_incremental_to(spark, feed, masters, out).applied.keys() == state.applied.keys()


@pytest.mark.parametrize("new_rows_only", [False, True])
def test_incremental_load_of_a_feed_cut_within_a_month(spark, small, new_rows_only):
    feed, masters = small
    cut, end = (F.lit(d).cast("timestamp") for d in ("2023-05-16", "2023-07-01"))
    whole = feed.where(F.col("arrived_at") < end)
    out = work_dir(spark, "test-later-feed")
    loading.load_star_incremental_to(spark, whole.where(F.col("arrived_at") < cut), masters, out)
    later = whole.where(F.col("arrived_at") >= cut) if new_rows_only else whole
    star = loading.incremental_star(spark, loading.load_star_incremental_to(spark, later, masters, out))
    _same_star(star, loading.incremental_star_tables(whole, masters))
    report = {r["table_name"]: r for r in loading.incremental_report(whole, masters, star).collect()}
    for table, rows in star.items():
        r = report[table]
        assert r["rows_after"] == rows.count() == r["rows_before"] + r["rows_inserted"], r


def test_incremental_load_reads_only_the_rows_of_each_month_per_batch(spark, small, monkeypatch):
    feed, masters = small
    feed = feed.where(F.col("arrived_at") < F.lit("2023-06-10").cast("timestamp"))
    merge, read = loading.merge_stacked, []

    def merged(current, batch):
        read.append({r[0] for r in batch.select(F.input_file_name()).distinct().collect()})
        return merge(current, batch)

    monkeypatch.setattr(loading, "merge_stacked", merged)
    loading.load_star_incremental_to(spark, feed, masters, work_dir(spark, "test-batches"))
    assert len(read) == 3 and all(read)
    assert len(set.union(*read)) == sum(map(len, read))  # no file serves two months


def test_strict_load_writes_nothing_when_a_rule_fails(spark, small):
    feed, _ = small
    out = work_dir(spark, "test-strict")
    with pytest.raises(loading.StrictLoadError) as err:
        loading.strict_load(spark, feed, out)
    failed = {r["rule"] for r in err.value.report if not r["passed"]}
    assert failed
    assert not os.path.exists(out.replace("file:", ""))


def test_strict_load_passes_on_clean_rows(spark, small):
    from shopfloor.functions.dates import parse_doc_date
    from shopfloor.schema import STRING_LIMITS

    feed, _ = small
    clean = feed.where(F.col("doc_num").isNotNull() & (F.col("doc_num") != "") & parse_doc_date("doc_date").isNotNull())
    for c in ["cust_code", "emp_code", "item_code", "machine_code", "operation_code"]:
        clean = clean.where(F.col(c) != "")
    for c in ["cust_name", "emp_name", "item_name", "operation_name"]:
        clean = clean.where(F.col(c).isNotNull())
    for c, n in STRING_LIMITS.items():
        clean = clean.where(F.col(c).isNull() | (F.char_length(c) <= n))
    report = {r["rule"]: r for r in loading.gate_report(clean).collect()}
    assert all(r["passed"] for r in report.values()), report
    out = work_dir(spark, "test-strict-ok")
    assert loading.strict_load(spark, clean, out).count() == clean.count()


def test_upsert_twice_changes_nothing_and_marks_feed_codes_updated(spark, small):
    feed, masters = small
    first = merge_into_master(masters["customer_master"], latest_by_code(feed, CUSTOMERS), "cust_code")
    base = first.drop("change")
    second = merge_into_master(base, latest_by_code(feed, CUSTOMERS), "cust_code")
    ok, why = same_rows(second.drop("change").collect(), base.collect())
    assert ok, why
    feed_codes = {r[0] for r in latest_by_code(feed, CUSTOMERS).select("cust_code").collect()}
    for r in second.collect():
        assert r["change"] == ("updated" if r["cust_code"] in feed_codes else "kept")


def test_upsert_job_writes_a_new_snapshot(spark):
    folder = data_dir("sf0.001")
    before = os.path.getmtime(os.path.join(folder, "customer_master.parquet"))
    got = loading.upsert_customer_master(spark, folder)
    assert set(r["change"] for r in got.collect()) <= {"updated", "inserted", "kept"}
    assert os.path.getmtime(os.path.join(folder, "customer_master.parquet")) == before


def test_full_rebuild_replaces_tables(spark, small):
    feed, _ = small
    out = work_dir(spark, "test-full")
    a = loading.load_star_full_to(spark, feed, out).drop("created_at").collect()
    b = loading.load_star_full_to(spark, feed, out).drop("created_at").collect()
    ok, why = same_rows(a, b)
    assert ok, why
    version, folder = star_io.published(spark, out)
    assert version == 2
    assert any(p.startswith("doc_month=") for p in os.listdir(f"{folder.replace('file:', '')}/production_records"))
    written = star_io.read_star(spark, out)
    assert set(written) == {d.table for d in CODE_DIMENSIONS} | {"departments", "production_records"}


def test_extract_reruns_replace_the_extract(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    feed = t.feed()
    from shopfloor.operators import reports as rep
    from shopfloor.operators.facts import load_production_records
    from shopfloor.plans.star import merged_dimensions

    dash = rep.manufacturing_dashboard(load_production_records(feed), merged_dimensions(feed, t.masters()))
    out = work_dir(spark, "test-extract")
    first = loading.export_extract(spark, dash, out).collect()
    second = loading.export_extract(spark, dash, out).collect()
    ok, why = same_rows(first, second)
    assert ok, why
    assert sum(r["n_rows"] for r in second) == dash.count()
    fewer = dash.where("production_year = 2024")
    third = loading.export_extract(spark, fewer, out).collect()
    assert {r["production_year"] for r in third} == {2024}
    assert loading.read_extract(spark, out, dash.schema).count() == fewer.count()


def test_published_views_answer_sql(spark):
    got = {r["view_name"]: r["n_rows"] for r in loading.publish_report_views(spark, data_dir("sf0.001")).collect()}
    assert set(got) == set(loading.FINAL_VIEWS)
    assert got["manufacturing_kpis"] == 1
    again = spark.sql("SELECT COUNT(*) FROM daily_production_summary").first()[0]
    assert again == got["daily_production_summary"]
    assert "cust_code" in spark.table("daily_production_summary").columns
