"""The stored monthly report and its log, on the facts of the odd feed."""

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.dates import utc_date
from shopfloor.plans import revisions
from shopfloor.session import work_dir
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables
from tests.compare import same_rows
from tests.conftest import data_dir


def test_log_survives_a_stop_and_a_repeat(spark, monkeypatch):
    feed = Tables(spark, data_dir("odd")).feed()
    whole, parts = work_dir(spark, "revisions"), work_dir(spark, "revisions")
    revisions.update_report(spark, feed, whole)
    cut = F.add_months(F.trunc(utc_date("arrived_at"), "month"), 0) < F.lit("2024-06-01").cast("date")
    revisions.update_report(spark, feed.where(cut), parts)
    before = revisions.read_log(spark, parts).count()

    # A stop after everything is written but before it is published.
    def stopped(spark, base, write):
        write(work_dir(spark, "lost-version"))
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(star_io, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            revisions.update_report(spark, feed, parts)
    assert revisions.read_log(spark, parts).count() == before
    for _ in range(2):  # the second call finds nothing new
        revisions.update_report(spark, feed, parts)
    for read in (revisions.read_log, revisions.read_report):
        ok, why = same_rows(read(spark, parts).collect(), read(spark, whole).collect())
        assert ok, why
    last = revisions.read_log(spark, parts).groupBy("month_start", "department_name").agg(
        *[F.max_by(f"{c}_after", "batch_month") for c in revisions.FIGURES]
    )
    ok, why = same_rows(last.collect(), revisions.read_report(spark, parts).collect())
    assert ok, why
