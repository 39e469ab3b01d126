"""Operators checked against brute force on small inputs, with the multi-range
paths forced by tiny range sizes."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import approx, clusters, feed_quality
from shopfloor.operators.components import connected_components
from shopfloor.operators.ids import assign_ids
from shopfloor.operators.ordered import previous_in_order, running_count
from shopfloor.plans.star import report_facts
from shopfloor.sources.feed import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def keyed(spark):
    rnd = random.Random(7)
    # Made-up rows: a hot key holding most rows, a NULL key and unique sparse order values.
    seqs = rnd.sample(range(1, 10**9), 3000)
    rows = []
    for s in seqs:
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None, "c"])
        rows.append((k, s, rnd.choice([1, 1, 2, None])))
    return spark.createDataFrame(rows, "k string, seq long, v int"), rows


@pytest.fixture
def ranges(spark, request):
    """Sort into this many ranges."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("ranges", [1, 40], indirect=True)
def test_assign_ids_to_text_keys(spark, ranges):
    names = [f"{chr(65 + i % 26)}é{i}" for i in range(2000)]
    got = {r["k"]: r["id"] for r in assign_ids(spark.createDataFrame([(n,) for n in names], "k string"), "k").collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}


def test_long_chains_are_one_component(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(300)]
    links = spark.createDataFrame([*chain, ("x", "x"), ("y", "z"), ("y", None)], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert got == {**{f"c{i:03d}": "c000" for i in range(301)}, "x": "x", "y": "y", "z": "y"}


@pytest.mark.parametrize("ranges", [1, 40], indirect=True)
def test_assign_ids_dense_in_order(spark, keyed, ranges):
    df, rows = keyed
    got = {r["seq"]: r["id"] for r in assign_ids(df, "seq", "id", 5).collect()}
    want = {s: i + 5 for i, s in enumerate(sorted(r[1] for r in rows))}
    assert got == want


@pytest.mark.parametrize("ranges", [1, 40], indirect=True)
def test_previous_in_order(keyed, ranges):
    df, rows = keyed
    got = {r["seq"]: r["prev_v"] for r in previous_in_order(df, ["k"], "seq", ["v"]).collect()}
    want, last = {}, {}
    for k, s, v in sorted(rows, key=lambda t: t[1]):
        want[s] = last.get(k)
        last[k] = v
    assert got == want


@pytest.mark.parametrize("ranges", [1, 40], indirect=True)
def test_running_count(keyed, ranges):
    df, rows = keyed
    flagged = df.withColumn("f", F.coalesce(F.col("v") == 1, F.lit(False)))
    got = {r["seq"]: r["n"] for r in running_count(flagged, ["k"], "seq", "f", "n").collect()}
    want, acc = {}, {}
    for k, s, v in sorted(rows, key=lambda t: t[1]):
        acc[k] = acc.get(k, 0) + (1 if v == 1 else 0)
        want[s] = acc[k]
    assert got == want


def _fold(s):
    return " ".join(unicodedata.normalize("NFC", s).upper().split())


def test_customer_clusters_match_union_find(spark):
    t = Tables(spark, data_dir("odd"))
    feed, master = t.feed(), t.master("customer_master")
    got = {r["cust_code"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.customer_name_clusters(feed, master).collect()}
    pairs = [(r["cust_code"], r["cust_name"]) for r in feed.select("cust_code", "cust_name").collect()
             if r["cust_code"] not in (None, "")]
    pairs += [(r["cust_code"], r["cust_name"]) for r in master.collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for code, name in pairs:
        find(("code", code))
        union(("code", code), ("tok", "C:" + _fold(code)))
        if name is not None:
            union(("code", code), ("tok", "N:" + _fold(name)))
    comps = {}
    for node in list(parent):
        if node[0] == "code":
            comps.setdefault(find(node), []).append(node[1])
    want = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    assert got == want


def test_department_resolution(spark):
    t = Tables(spark, data_dir("odd"))
    feed, master = t.feed(), t.master("department_master")
    got = {r["department_name"]: (r["department_id"], r["match"], r["n_rows"])
           for r in feed_quality.department_name_resolution(feed, master).collect()}
    m = [(r["department_id"], r["department_name"]) for r in master.collect()]
    exact = {n: i for i, n in m}
    folded = {}
    for i, n in sorted(m):
        folded.setdefault(" ".join(n.upper().split()), i)
    counts = {}
    for r in feed.select("department_name").collect():
        if r[0] not in (None, ""):
            counts[r[0]] = counts.get(r[0], 0) + 1
    want = {}
    for name, n in counts.items():
        if name in exact:
            want[name] = (exact[name], "exact", n)
        elif " ".join(name.upper().split()) in folded:
            want[name] = (folded[" ".join(name.upper().split())], "folded", n)
        else:
            want[name] = (None, "none", n)
    assert got == want


def test_approximations_within_their_bounds(spark):
    facts = report_facts(Tables(spark, data_dir("sf0.01")).feed())
    est = {r["month_start"]: r for r in approx.approx_distinct_monthly(facts).collect()}
    exact = {
        r["m"]: r
        for r in facts.groupBy(F.trunc("doc_date", "month").alias("m")).agg(
            *[F.count_distinct(c).alias(c) for c in ["cust_code", "item_code", "emp_code", "doc_num"]]
        ).collect()
    }
    for m, r in est.items():
        for name, col in [("customers", "cust_code"), ("items", "item_code"), ("employees", "emp_code"), ("documents", "doc_num")]:
            assert abs(r[name] - exact[m][col]) <= 0.05 * exact[m][col]

    q = {r["department_name"]: r for r in approx.approx_rejection_rate_quantiles(facts).collect()}
    vals = {}
    for r in facts.where(F.col("department_name").isNotNull()).select("department_name", "produced_qty", "rejected_qty").collect():
        t = r[1] + r[2]
        if t > 0:
            vals.setdefault(r[0], []).append(100.0 * r[2] / t)

    def exact_q(v, p):
        v = sorted(v)
        import math

        return v[max(0, math.ceil(p * len(v)) - 1)]

    for dep, v in vals.items():
        assert q[dep]["n_rows"] == len(v)
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            lo, hi = exact_q(v, max(0.0, p - 0.01)), exact_q(v, min(1.0, p + 0.01))
            assert lo <= q[dep][name] <= hi

    hitters = {r["item_code"]: r["est_records"] for r in approx.top_rejected_items(facts).collect()}
    rows = facts.where(F.col("item_code").isNotNull() & (F.col("rejected_qty") > 0))
    counts = {r[0]: r[1] for r in rows.groupBy("item_code").count().collect()}
    n = sum(counts.values())
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in hitters
        if c < 0.009 * n:
            assert item not in hitters
    for item, e in hitters.items():
        assert abs(e - counts[item]) <= 0.001 * n
