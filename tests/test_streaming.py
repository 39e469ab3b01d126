"""Stream jobs on small made-up files: exactly-once facts across a restart and
an interrupted attempt, and days that close once."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shopfloor.operators.facts import load_production_records, quarantine_rows
from shopfloor.streaming import jobs
from tests.compare import same_rows
from tests.test_golden_rows import feed  # noqa: F401  (fixture of made-up rows)


def _stage(feed_df, src, seqs, name):
    feed_df.where(F.col("seq").isin(seqs)).coalesce(1).write.parquet(os.path.join(src, name))


def test_ingest_is_exactly_once_across_restart_and_lost_attempt(spark, feed):  # noqa: F811
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, facts, quarantine, ckpt = (os.path.join(root, d) for d in ("src", "facts", "quarantine", "ckpt"))
    _stage(feed, src, [1, 2, 3, 4], "a")
    jobs.ingest_facts(jobs.feed_stream(spark, f"{src}/*/*.parquet"), facts, quarantine, ckpt).awaitTermination()
    # Rows of an attempt that never committed, as a crash would leave them (made up).
    ghost = load_production_records(feed).withColumn("doc_month", F.trunc("doc_date", "month"))
    ghost.withColumn(jobs.BATCH, F.lit(0).cast("long")).withColumn(jobs.ATTEMPT, F.lit("lost")).write.mode(
        "append"
    ).partitionBy("doc_month").parquet(facts)
    _stage(feed, src, [5, 6, 7, 8, 9], "b")
    jobs.ingest_facts(jobs.feed_stream(spark, f"{src}/*/*.parquet"), facts, quarantine, ckpt).awaitTermination()
    got = jobs.read_ingested_facts(spark, facts).drop("created_at").collect()
    want = load_production_records(feed).drop("created_at").collect()
    ok, why = same_rows(got, want)
    assert ok, why
    q_got = jobs.read_quarantine(spark, quarantine, facts).collect()
    ok, why = same_rows(q_got, quarantine_rows(feed).collect())
    assert ok, why


def test_days_close_once_across_restarts(spark, feed):  # noqa: F811
    root = tempfile.mkdtemp(prefix="stream-daily-")
    src, out, ckpt = (os.path.join(root, d) for d in ("src", "out", "ckpt"))
    # Copies of one made-up row, dated 2025-01-03, that arrive at other times.
    row = feed.where(F.col("seq") == 9)
    at = lambda seq, time: row.withColumns({"seq": F.lit(seq), "arrived_at": F.lit(time).cast("timestamp")})

    def send(name, *rows):
        part = rows[0]
        for other in rows[1:]:
            part = part.unionByName(other)
        part.coalesce(1).write.parquet(os.path.join(src, name))
        stream = jobs.closed_days(jobs.feed_stream(spark, f"{src}/*/*.parquet"), "department_name")
        jobs.append_stream(stream, out, ckpt).awaitTermination()
        return [(r["key"], r["production_date"].isoformat(), r["n_records"]) for r in spark.read.schema(stream.schema).parquet(out).collect()]

    assert send("a", at(99, "2025-01-04 12:00:00")) == []
    assert send("b", at(100, "2025-01-06 23:59:59")) == []
    # The last of these is late by one second; the day is closed by then, as the heartbeat tells.
    assert send("c", at(101, "2025-01-07 00:00:00"), jobs.heartbeat(spark, dt.datetime(2025, 1, 8))) == [("", "2025-01-03", 2)]
    assert send("d", feed) == [("", "2025-01-03", 2)]
